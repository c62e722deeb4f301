"""Late trades leave the session job through a topic of their own.

:func:`split_late_trades` divides the trade topic into ``on_time`` and ``late``,
two topics in one folder. The session jobs read ``on_time``; no trade there is
behind their watermark, so every trade is either in a session or in ``late``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import as_of_join
from eventide.plans.feeds import chunk_seconds
from eventide.plans.stocks import SUMMARY_KEYS, with_lateness
from eventide.sources import records as R
from eventide.sources.sinks import append_once_per_batch
from eventide.sources.topics import ENVELOPE_COLUMNS, read_topic, read_topic_stream, with_clock
from eventide.streaming.reports import DISORDER, start_batches

PROGRESS = "batch_id bigint, newest timestamp, trades bigint, late bigint"


def with_event_time(records: DataFrame) -> DataFrame:
    """Trades that decode, with ``event_time`` and the envelope as it was."""
    trades = R.accepted(R.decode(records.withColumn("payload", F.col("msg_value")), R.TRADE))
    return trades.withColumn("event_time", F.coalesce("transactionTimestamp", "log_time")).withColumnRenamed("payload", "msg_value")


def split_late_trades(spark: SparkSession, trades: str, target: str, clock: str | None = None, checkpoint: str | None = None,
                      trigger_once: bool = True, processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Write trades to ``target/on_time`` or, if over 15 minutes behind an earlier one, to ``target/late``.

    A trade waits until the topic has been read past its log time, so batches
    follow each other in arrival order however the files are cut, and copies of a
    record meet there or come too late. Each batch notes the newest event time in
    ``target/progress`` for the next one, with the number of late trades.
    """
    read = with_clock(with_event_time(read_topic_stream(spark, trades, max_files_per_trigger)), "log_time", DISORDER, clock)
    arrived = read.groupBy(*ENVELOPE_COLUMNS, "event_time").agg(F.count(F.lit(1)).alias("copies")).drop("copies")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = session.read.schema(PROGRESS).parquet(f"{target}/progress/batch={batch_id - 1}").first() if batch_id else None
        newest = last.newest if last else None
        marked = with_lateness(batch, newest).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in (("on_time", marked.where("not late")), ("late", marked.where("late"))):
                append_once_per_batch(rows.select(*ENVELOPE_COLUMNS), batch_id, f"{target}/{name}", ["log_offset"])
            progress = marked.agg(F.greatest(F.max("event_time"), F.lit(newest).cast("timestamp")).alias("newest"), F.count(F.lit(1)).alias("trades"),
                                  F.count_if("late").alias("late"))
            progress.select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("overwrite").parquet(f"{target}/progress/batch={batch_id}")
        finally:
            marked.unpersist()

    return start_batches(arrived, per_batch, "late_trades", checkpoint, trigger_once, processing_time)


def late_trade_report(spark: SparkSession, target: str) -> DataFrame:
    """Trades and late trades of each batch that :func:`split_late_trades` has written to ``target``."""
    return spark.read.schema(PROGRESS).parquet(f"{target}/progress").select("batch_id", "newest", "trades", "late")


def trades_with_session(spark: SparkSession, split: str, sessions: DataFrame) -> DataFrame:
    """Every trade once: those on time with the session they belong to, late ones without."""
    columns = ["log_offset", *SUMMARY_KEYS, "event_time"]
    on_time, late = (with_event_time(read_topic(spark, f"{split}/{name}")).select(*columns) for name in ("on_time", "late"))
    key = F.struct(*SUMMARY_KEYS).alias("key")
    closed = sessions.select(key, "session_start", F.unix_micros("session_start").alias("tie"), F.struct("session_start", "session_end").alias("session"))
    found = as_of_join(on_time.select("*", key), closed, "key", "event_time", "session_start", "tie", "session", "left", chunk_seconds(spark))
    placed = found.select(*columns, F.lit(False).alias("late"), "table_value.session_start", "table_value.session_end")
    return placed.unionByName(late.withColumn("late", F.lit(True)), allowMissingColumns=True)
