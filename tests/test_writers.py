"""Writers: typed tables with quarantine outputs, routed topic folders, the streamed retail job."""

import os

from pyspark.sql import functions as F

from eventide.plans import retail, stocks, text, writers
from tests.test_streaming import feed, run, split_topic


def test_decoded_table_and_rejects(spark, sf0001, tmp_path):
    out = str(tmp_path)
    counts = writers.write_decoded(spark, sf0001, "trade_feed", out)
    assert counts["records"] == stocks.decode_trades(spark, sf0001).count()
    assert counts["rejects"] == stocks.trade_rejects(spark, sf0001).count()
    assert set(spark.read.parquet(os.path.join(out, "rejects")).columns) == {"log_offset", "log_time", "msg_value", "reason"}


def test_keyed_lines_one_folder_per_topic(spark, sf0001, tmp_path):
    out = str(tmp_path)
    writers.write_keyed_lines(spark, sf0001, out)
    assert sorted(os.listdir(os.path.join(out, "topics")))[-2:] == ["topic=t1", "topic=t2"]
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == text.ingest_rejects(spark, sf0001).count()


def test_retail_stream_resumes_without_copies(spark, sf0001, tmp_path):
    src, out, ck = (os.path.join(str(tmp_path), x) for x in ("src", "out", "ck"))
    chunks = split_topic(spark, sf0001, "purchase_feed", src)
    feed(chunks[:2], src)
    run(writers.retail_stream(spark, src, out, ck, max_files_per_trigger=1))
    feed(chunks[2:], src)
    run(writers.retail_stream(spark, src, out, ck, max_files_per_trigger=1))
    got = {r.output: r.rows for r in writers.output_counts(spark, out).collect()}
    want = {r.output: r.rows for r in retail.retail_fanout_counts(spark, sf0001).collect()}
    assert got == want
    total = sum(spark.read.parquet(os.path.join(out, name)).count() for name, n in want.items() if n)
    assert total == sum(want.values())


def test_batch_fan_out_writes_every_output_once(spark, sf0001, tmp_path):
    counts = retail.run_retail_job(spark, sf0001, str(tmp_path))
    want = {r.output: r.rows for r in retail.retail_fanout_counts(spark, sf0001).collect()}
    assert counts == want


def test_many_topics_tagged_and_counted_once(spark, sf0001):
    both = stocks.read_many_topics(spark, sf0001)
    per_topic = {r.topic: r["count"] for r in both.groupBy("topic").count().collect()}
    from eventide.plans import feeds

    assert per_topic == {
        "ticker": feeds.topic(spark, sf0001, "ticker_feed").count(),
        "clicks": feeds.topic(spark, sf0001, "click_feed").count(),
    }


def test_all_outputs_come_from_one_reading(spark, tmp_path):
    from eventide.sources.sinks import fan_out

    rows = spark.range(50).withColumn("reading", F.expr("uuid()"))
    assert fan_out(rows, {"all": lambda df: df, "few": lambda df: df.where("id < 7")}, str(tmp_path)) == {"all": 50, "few": 7}
    everything, few = ({tuple(r) for r in spark.read.parquet(str(tmp_path / name)).collect()} for name in ("all", "few"))
    assert few < everything
