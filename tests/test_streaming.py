"""Streaming jobs equal their batch forms, across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from eventide.plans import  text
from eventide.sources.topics import ENVELOPE, read_topic, read_topic_stream, table_path
from eventide.streaming import reports
from tests.topics import at


def split_topic(spark, tables_dir, name, folder, parts=4):
    """Copy a topic dump into ``parts`` files in arrival order, one write per file."""
    df = read_topic(spark, table_path(tables_dir, name))
    bounds = df.select(F.percentile_approx(F.unix_micros("log_time"), [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    chunks = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("log_time") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("log_time") <= hi)
        chunks.append(df.where(cond).orderBy("log_time", "log_offset").coalesce(1))
    return chunks


def feed(chunks, folder):
    for chunk in chunks:
        chunk.write.mode("append").parquet(folder)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_sessions_drop_only_clearly_late_trades(spark, scratch):
    import datetime as dt

    from eventide.sources.topics import ENVELOPE
    from tests.topics import trade

    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    day = dt.datetime(2026, 5, 4)
    batches = [[10 * 60], [11 * 60], [11 * 60 + 1], [10 * 60 + 1, 10 * 60 + 55], [24 * 60]]
    offset = 0
    for minutes in batches:
        rows = []
        for m in minutes:
            ts = day + dt.timedelta(minutes=m)
            rows.append((offset, 0, ts, "AAAA", trade(ts=ts)))
            offset += 1
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(src)
    run(reports.session_counts(spark, src, out, checkpoint=ck, max_files_per_trigger=1))
    got = sorted((r.session_start, r.trade_count) for r in spark.read.parquet(out).collect())
    at = [day + dt.timedelta(minutes=m) for m in (10 * 60, 10 * 60 + 55, 11 * 60, 11 * 60 + 1)]
    assert got == [(t, 1) for t in at]


def test_labelled_tap_on_a_stream(spark, sf0001, scratch):
    from eventide.sources.sinks import tap
    from eventide.sources.topics import distinct_records, read_topic_stream

    src = os.path.join(scratch, "src")
    feed(split_topic(spark, sf0001, "text_lines", src), src)
    stream = distinct_records(read_topic_stream(spark, src))
    run(tap(stream, "lines", F.col("msg_key"), F.col("msg_value"), sink="memory", name="tapped_lines", trigger_once=True))
    got = sorted(r.line for r in spark.sql("SELECT line FROM tapped_lines").collect())
    want = sorted(r.line for r in text.print_tagged_lines(spark, sf0001).collect())
    assert got == want
