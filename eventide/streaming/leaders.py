"""Rankings that stay current on a stream: totals per item, and the leaders of each group.

Two keyed states follow each other. The first holds each item's total and its
group; whatever changes goes on to the second, which holds all totals of a group,
puts a new one in place of the old, and tells the leaders if they changed. No
micro-batch reads earlier output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

PARTS = ["item", "group", "amount", "at", "tie"]


def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each item in a task's rows: the sum, and the group of its first row."""
    parts = []
    for rows in batches:
        parts.append(rows)
        if len(parts) > 20:
            parts = [combined(pd.concat(parts))]
    if parts:
        yield combined(pd.concat(parts))


def combined(rows: pd.DataFrame) -> pd.DataFrame:
    ordered = rows.sort_values(["at", "tie"], kind="stable")
    first = ordered.drop_duplicates("item").set_index("item")
    return first.assign(amount=ordered.groupby("item")["amount"].sum()).reset_index()[PARTS]


class Totals(StatefulProcessor):
    """State of one item: its total, and the group that its first row names."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "amount bigint, at bigint, tie bigint, group string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        known = self.total.get()
        parts = [(r.at, r.tie, r.group, r.amount) for r in rows]
        if known:
            amount, at, tie, group = known
            parts.append((at, tie, group, amount))
        at, tie, group, _ = min(parts, key=lambda p: p[:2])
        amount = sum(p[3] for p in parts)
        self.total.update((amount, at, tie, group))
        if known and known[3] is not None and known[3] != group:
            yield Row(group=known[3], item=key[0], amount=None)
        if group is not None:
            yield Row(group=group, item=key[0], amount=amount)


class Leaders(StatefulProcessor):
    """State of one group: every item's total, and the leaders among them."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "item string", "amount bigint")
        self.leaders = handle.getValueState("leaders", "items array<string>, amounts array<bigint>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        items, amounts = self.leaders.get() or ([], [])
        before = list(zip(items, amounts, strict=True))
        best, refill = dict(before), False
        for r in sorted(rows, key=lambda r: r.amount is not None):
            if r.amount is None:
                self.totals.removeKey((r.item,))
                refill |= best.pop(r.item, None) is not None
            else:
                self.totals.updateValue((r.item,), (r.amount,))
                refill |= r.amount < best.get(r.item, r.amount)
                best[r.item] = r.amount
        if refill:  # a leader fell back or left: someone outside the leaders may follow
            best = {item: amount for (item,), (amount,) in self.totals.iterator()}
        after = sorted(best.items(), key=lambda b: (-b[1], b[0]))[: self.k]
        if after != before:
            self.leaders.update(([i for i, _ in after], [a for _, a in after]))
            yield Row(group=key[0], leaders=[{"item": i, "amount": a} for i, a in after])


def current_leaders(rows: DataFrame, item: str, group: str, amount: str, k: int = 5) -> DataFrame:
    """``group, leaders`` whenever the ``k`` items with the largest sums of ``amount`` in a group change.

    ``rows`` is a stream with ``log_time`` and ``log_offset``, each row once. An
    item belongs to the group of its first row in arrival order; rows without an
    item, and items without a group, are left out. Equal sums rank by item.
    ``leaders`` is an array of ``item, amount``; empty if a group has lost its last item.
    """
    parts = rows.where(F.col(item).isNotNull()).select(
        F.col(item).alias("item"), F.col(group).alias("group"), F.col(amount).cast("long").alias("amount"), F.unix_micros("log_time").alias("at"), F.col("log_offset").alias("tie"))
    summed = parts.mapInPandas(add_up, parts.schema)
    changes = summed.groupBy("item").transformWithState(Totals(), "group string, item string, amount bigint", "Append", "None")
    return changes.groupBy("group").transformWithState(Leaders(k), "group string, leaders array<struct<item: string, amount: bigint>>", "Append", "None")
