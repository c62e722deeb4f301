"""Event-time windows: inactivity sessions, tumbling and hopping windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import chunk_id

#: How many hopping windows of a key, one after the other, are counted in one task.
STRETCH_STEPS = 120


def sessions(
    df: DataFrame,
    keys: list[str],
    time: str,
    gap_seconds: int = 20,
    aggs: dict | None = None,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Inactivity sessions per key: rows whose times are at most ``gap_seconds``
    apart, chained, form one session (a gap of exactly ``gap_seconds`` merges).

    Returns ``keys, session_start, session_end, <aggs>`` where ``session_end``
    is the last event time. ``aggs`` maps output names to mergeable aggregate
    kinds over a column: ``("count", None)``, ``("sum", col)``. Null key values
    form their own group.

    Plan: sessions are first found inside each (key, time chunk) with a lag
    window; only an island at most ``gap_seconds`` from the border of its chunk
    can touch a neighbour chunk, so those few islands are chained per key in a
    second, small window and merged. The others aren't shuffled again. A key with
    a large share of rows is split across its chunks.
    On a stream, Spark's ``session_window`` is used; its end is last event plus
    gap, so ``session_end`` is reported as ``max(time)``.
    """
    aggs = aggs or {"trade_count": ("count", None)}
    if df.isStreaming:
        grouped = df.groupBy(*keys, F.session_window(F.col(time), f"{gap_seconds} seconds").alias("_sw"))
        exprs = [F.min(time).alias("session_start"), F.max(time).alias("session_end")]
        for name, (kind, c) in aggs.items():
            exprs.append(F.count(F.lit(1)).alias(name) if kind == "count" else F.sum(c).alias(name))
        return grouped.agg(*exprs).drop("_sw")

    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    base = df.withColumn("_c", chunk_id(F.col(time), chunk_seconds))
    w = Window.partitionBy(*keys, "_c").orderBy(time)
    flagged = base.withColumn(
        "_new", F.when(F.lag(time).over(w).isNull() | (F.col(time) - gap > F.lag(time).over(w)), 1).otherwise(0)
    ).withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    part_exprs = [F.min(time).alias("_s"), F.max(time).alias("_e")]
    for name, (kind, c) in aggs.items():
        part_exprs.append(F.count(F.lit(1)).alias(name) if kind == "count" else F.sum(c).alias(name))
    islands = flagged.groupBy(*keys, "_c", "_local").agg(*part_exprs)
    near_border = (chunk_id(F.col("_s") - gap, chunk_seconds) < F.col("_c")) | (chunk_id(F.col("_e") + gap, chunk_seconds) > F.col("_c"))
    # Rows without a time are sessions of their own.
    islands = islands.withColumn("_edge", F.coalesce(near_border, F.lit(False)))

    inner = islands.where(~F.col("_edge")).select(*keys, F.col("_s").alias("session_start"), F.col("_e").alias("session_end"), *aggs.keys())

    edges = islands.where(F.col("_edge"))
    we = Window.partitionBy(*keys).orderBy("_s")
    edges = edges.withColumn(
        "_new", F.when(F.lag("_e").over(we).isNull() | (F.col("_s") - gap > F.lag("_e").over(we)), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(we.rowsBetween(Window.unboundedPreceding, 0)))
    merge_exprs = [F.min("_s").alias("session_start"), F.max("_e").alias("session_end")]
    merge_exprs += [F.sum(name).alias(name) for name in aggs]
    merged = edges.groupBy(*keys, "_sid").agg(*merge_exprs).drop("_sid")
    out = inner.unionByName(merged)
    casts = {name: F.col(name).cast("long") for name, (kind, _) in aggs.items() if kind == "count"}
    return out.withColumns(casts) if casts else out


def window_counts(
    df: DataFrame,
    keys: list[str],
    time: str,
    size_seconds: int,
    step_seconds: int | None = None,
    count_name: str = "trade_count",
) -> DataFrame:
    """Rows per key and epoch-aligned window ``[start, start + size)``.

    Tumbling windows when ``step_seconds`` is None, hopping windows otherwise
    (each row counts in ``size / step`` windows). Null key values form groups.

    Plan for hopping windows: a row is shuffled once, by key and stretch of time,
    not once per window. There its windows are counted by one frame for each hop.
    A key with a large share of rows is split across its stretches; the few rows
    whose windows start in two of them go to both.
    """
    if step_seconds is None or df.isStreaming or size_seconds % step_seconds:
        size = f"{size_seconds} seconds"
        win = F.window(time, size) if step_seconds is None else F.window(time, size, f"{step_seconds} seconds")
        counts = df.groupBy(*keys, win.alias("_w")).agg(F.count(F.lit(1)).alias(count_name))
        return counts.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), count_name)

    # Steps are numbered from the epoch, and so are the windows that start with them.
    hops, step = size_seconds // step_seconds, chunk_id(F.col(time), step_seconds)
    stretches = F.sequence(F.floor((step - hops + 1) / STRETCH_STEPS), F.floor(step / STRETCH_STEPS))
    dealt = df.select(*keys, step.alias("_step"), F.explode(stretches).alias("_c"))
    w = Window.partitionBy(*keys, "_c").orderBy("_step")
    windows = [F.struct((F.col("_step") - k).alias("n"), F.count(F.lit(1)).over(w.rangeBetween(-k, hops - 1 - k)).alias("rows")) for k in range(hops)]
    # A window comes out once, at its first row: so a row has no new windows that hold the row before it.
    new = F.least(F.coalesce(F.col("_step") - F.lag("_step").over(w), F.lit(hops)), F.lit(hops)).cast("int")
    counts = dealt.select(*keys, "_c", F.slice(F.array(*windows), F.lit(1), new).alias("_new")).select(*keys, "_c", F.explode("_new").alias("_w"))
    start = F.col("_w.n") * (step_seconds * 1_000_000)
    return counts.where(F.floor(F.col("_w.n") / STRETCH_STEPS) == F.col("_c")).select(
        *keys, F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + size_seconds * 1_000_000).alias("window_end"),
        F.col("_w.rows").alias(count_name))
