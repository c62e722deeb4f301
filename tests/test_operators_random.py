"""Chunked operators against brute-force versions on random rows.

Chunks are made tiny so that almost every key spans many chunks and the
carries between chunks are exercised.
"""

import datetime as dt
import random

import pandas as pd
import pytest

from eventide.operators.joins import as_of_join, pairs_within
from eventide.operators.running import moving_stats, running_sum
from eventide.operators.windows import sessions, window_counts

T0 = dt.datetime(2026, 5, 4)


def random_events(n, keys, seconds, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(keys)
        rows.append((i, key, T0 + dt.timedelta(seconds=rnd.randrange(seconds)), rnd.randrange(-5, 50), rnd.random() * 100))
    return rows


@pytest.mark.parametrize("chunk", [7, 60, 100000])
def test_running_sum_matches_cumsum(spark, chunk):
    rows = random_events(400, ["a", "b", "c", None], 3000, 1)
    df = spark.createDataFrame(rows, "off long, k string, t timestamp, v int, x double")
    got = {r.off: r.total for r in running_sum(df, "k", ["t", "off"], "v", "total", chunk_time="t", chunk_seconds=chunk).collect()}
    pdf = pd.DataFrame(rows, columns=["off", "k", "t", "v", "x"]).fillna({"k": "<null>"}).sort_values(["t", "off"])
    pdf["total"] = pdf.groupby("k")["v"].cumsum()
    assert got == dict(zip(pdf["off"], pdf["total"]))


@pytest.mark.parametrize("chunk", [5, 45, 100000])
def test_moving_stats_match_rolling_means(spark, chunk):
    rows = random_events(500, ["a", "b", "c"], 4000, 2)
    df = spark.createDataFrame(rows, "off long, k string, t timestamp, v int, x double")
    out = moving_stats(df, "k", ["t", "off"], {"x": "x"}, size=20, chunk_time="t", chunk_seconds=chunk).collect()
    got = {r.off: (r.x_avg, r.x_prev_avg) for r in out}
    pdf = pd.DataFrame(rows, columns=["off", "k", "t", "v", "x"]).sort_values(["t", "off"])
    g = pdf.groupby("k")["x"]
    pdf["avg"] = g.transform(lambda s: s.rolling(20).mean())
    pdf["prev"] = g.transform(lambda s: s.shift(1).rolling(20).mean())
    for off, avg, prev in zip(pdf["off"], pdf["avg"], pdf["prev"]):
        a, p = got[off]
        assert (a is None) == pd.isna(avg) and (p is None) == pd.isna(prev)
        if a is not None:
            assert a == pytest.approx(avg) and (p is None or p == pytest.approx(prev))


def brute_sessions(rows, gap):
    by_key = {}
    for off, k, t, v, x in rows:
        by_key.setdefault(k, []).append(t)
    out = []
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk", [3, 30, 100000])
def test_sessions_match_brute_force(spark, chunk):
    rows = random_events(600, ["a", "b", None], 6000, 3)
    rows += [(1000 + i, "c", T0 + dt.timedelta(seconds=20 * i), 1, 1.0) for i in range(30)]
    df = spark.createDataFrame(rows, "off long, k string, t timestamp, v int, x double")
    got = sessions(df, ["k"], "t", 20, {"n": ("count", None)}, chunk_seconds=chunk).collect()
    assert sorted(((r.k, r.session_start, r.session_end, r.n) for r in got), key=str) == brute_sessions(rows, 20)


def shuffled_rows(node) -> int:
    """Rows written by all shuffles of a finished plan."""
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(node.executedPlan())
    if "QueryStage" in name:
        return shuffled_rows(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_only_sessions_near_a_chunk_border_are_shuffled_again(spark):
    rows = [(k, T0 + dt.timedelta(hours=h, seconds=s)) for k in ("a", None) for h in range(5) for s in (100, 1000, 2000)]
    rows += [("b", T0 + dt.timedelta(seconds=s)) for s in (3579, 3580, 3600, 3621, 7179, 7200)] + [("b", None), ("b", None)]
    out = sessions(spark.createDataFrame(rows, "k string, t timestamp"), ["k"], "t", 20)
    got = [(r.k, r.session_start, r.session_end, r.trade_count) for r in out.collect()]
    at = lambda s: T0 + dt.timedelta(seconds=s)
    assert sorted((r[1:] for r in got if r[0] == "b"), key=str) == sorted([(at(3579), at(3600), 3), (at(3621), at(3621), 1), (at(7179), at(7179), 1),
                                                                          (at(7200), at(7200), 1), (None, None, 1), (None, None, 1)], key=str)
    assert len(got) == len(set(got)) + 1 == len(rows) - 2
    # Every row once, and the sessions that end at 3580 and start at 3600 and 7200.
    assert shuffled_rows(out._jdf.queryExecution().executedPlan()) == len(rows) + 3


@pytest.mark.parametrize("size, step", [(20, 5), (20, 20), (20, 7), (3, 1)])
def test_hopping_counts_match_brute_force(spark, size, step):
    rows = [(k, T0 + dt.timedelta(seconds=t.total_seconds() / 2)) for _, k, at, _, _ in random_events(500, ["a", "b", None], 5000, 6) for t in [at - T0]]
    rows += [("busy", T0)] * 50 + [("busy", T0 - dt.timedelta(microseconds=1)), ("old", dt.datetime(1969, 12, 31, 23, 59, 59)), ("a", None)]
    got = window_counts(spark.createDataFrame(rows, "k string, t timestamp"), ["k"], "t", size, step, "n").collect()
    epoch, want = dt.datetime(1970, 1, 1), {}
    for k, t in rows:
        last = t and (t - epoch) // dt.timedelta(seconds=step) * step
        for start in range(last, last - size - step, -step) if t else []:
            opens = epoch + dt.timedelta(seconds=start)
            if t < opens + dt.timedelta(seconds=size):
                want[k, opens, opens + dt.timedelta(seconds=size)] = want.get((k, opens, opens + dt.timedelta(seconds=size)), 0) + 1
    assert len(got) == len(want) and {(r.k, r.window_start, r.window_end): r.n for r in got} == want


@pytest.mark.parametrize("chunk", [4, 50, 100000])
def test_as_of_join_matches_brute_force(spark, chunk):
    rnd = random.Random(4)
    stream = [(i, rnd.choice(["a", "b", None]), T0 + dt.timedelta(seconds=rnd.randrange(600))) for i in range(300)]
    table = [(i, rnd.choice(["a", "b", None]), T0 + dt.timedelta(seconds=rnd.randrange(600)), rnd.choice([None, 1.0, 2.0, 3.5])) for i in range(200)]
    s = spark.createDataFrame(stream, "sid long, k string, ts timestamp")
    t = spark.createDataFrame(table, "off long, k string, log_time timestamp, val double")
    got = {r.sid: r.table_value for r in as_of_join(s, t, "k", stream_time="ts", table_tiebreak="off", table_value="val", how="left", chunk_seconds=chunk).collect()}
    want = {}
    for sid, k, ts in stream:
        cands = [(lt, off, val) for off, tk, lt, val in table if tk is not None and tk == k and lt <= ts]
        want[sid] = max(cands)[2] if cands else None
    assert got == want
    inner = {r.sid for r in as_of_join(s, t, "k", stream_time="ts", table_tiebreak="off", table_value="val", how="inner", chunk_seconds=chunk).collect()}
    assert inner == {sid for sid, v in want.items() if v is not None}


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_pairs_within_match_brute_force(spark, how):
    rnd = random.Random(5)
    left = [(i, rnd.choice(["a", "b"]), T0 + dt.timedelta(seconds=rnd.randrange(0, 3600, 10))) for i in range(80)]
    right = [(100 + i, rnd.choice(["a", "b"]), T0 + dt.timedelta(seconds=rnd.randrange(0, 3600, 10))) for i in range(80)]
    rows = [(*r, True) for r in left] + [(*r, False) for r in right]
    rows += [(998, None, T0, True), (999, "a", None, False)]  # without key or time: match nothing
    df = spark.createDataFrame(rows, "id long, k string, t timestamp, is_left boolean")
    got = [(r.left and r.left.id, r.right and r.right.id) for r in pairs_within(df, "k", "t", "is_left", 300, how).collect()]
    pairs = [(a, b) for a, ka, ta in left for b, kb, tb in right if ka == kb and abs((ta - tb).total_seconds()) <= 300]
    want = list(pairs)
    if how in ("left", "full"):
        want += [(a, None) for a, _, _ in left if a not in {p[0] for p in pairs}]
    if how == "full":
        want += [(None, b) for b, _, _ in right if b not in {p[1] for p in pairs}]
    assert sorted(got, key=str) == sorted(want, key=str)
