"""Dated lookup tables: periods worked out by hand, and whole changelogs against looking at each record in turn."""

import os
import random

import pytest

from eventide.plans import history
from eventide.sources.topics import ENVELOPE, read_topic, table_path
from tests.topics import at


def plain(rows: list[tuple]) -> set[tuple]:
    """Periods of (offset, time, key, value) records, key by key."""
    found = set()
    for key in {r[2] for r in rows} - {None}:
        own = sorted({r for r in rows if r[2] == key}, key=lambda r: (r[1], r[0]))
        for record, after in zip(own, [*own[1:], None]):
            if record[3] is not None and (after is None or after[1] > record[1]):
                found.add((key, record[1], after and after[1], record[3], record[0]))
    return found


def test_periods(spark):
    hour = 3600
    rows = [(1, at(hour), "A", "x"), (2, at(2 * hour), "A", "y"), (2, at(2 * hour), "A", "y"), (3, at(3 * hour), "A", None), (4, at(5), "B", "lost"), (5, at(5), "B", ""), (6, at(9), None, "z")]
    df = spark.createDataFrame([(o, 0, t, k, v) for o, t, k, v in rows], ENVELOPE)
    got = {tuple(r) for r in history.dated_values(df, ["msg_key"]).collect()}
    assert got == {("A", at(hour), at(2 * hour), "x", 1), ("A", at(2 * hour), at(3 * hour), "y", 2), ("B", at(5), None, "", 5)} == plain(rows)


@pytest.mark.parametrize("chunk", [3, 50, 3600])
def test_chunks_never_matter(spark, chunk):
    rng = random.Random(chunk)
    rows = [(i, at(rng.randint(0, 300)), rng.choice("AAAAB"), rng.choice(["u", "v", None])) for i in range(400)]
    df = spark.createDataFrame([(o, 0, t, k, v) for o, t, k, v in rows], ENVELOPE)
    assert {tuple(r) for r in history.dated_values(df, ["msg_key"], chunk).collect()} == plain(rows)


def test_all_changelogs_are_written(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = {}
    for r in history.dated_lookup_tables(spark, tables).collect():
        got.setdefault(r.topic, set()).add(tuple(r)[1:])
    for topic in history.CHANGELOGS:
        rows = [(r.log_offset, r.log_time, r.msg_key, r.msg_value) for r in read_topic(spark, table_path(tables, topic)).collect()]
        assert got[topic] == plain(rows)
