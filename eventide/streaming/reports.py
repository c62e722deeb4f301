"""Streaming jobs that bring topics together or keep a report current.

They wait for event time: a row comes out once the watermark says that nothing
before it is missing. ``clock`` names a folder of heartbeats (see
:func:`eventide.sources.topics.heartbeat`) that lets time pass while a topic is
quiet. State lives in RocksDB and in the checkpoint, so a stopped job goes on
where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tagged_line
from eventide.plans.orders import with_address
from eventide.plans.stocks import SESSION_GAP_SECONDS, SUMMARY_KEYS
from eventide.sources import records as R
from eventide.sources.sinks import append_once_per_batch, checkpoint_location, labelled_lines, print_lines
from eventide.sources.topics import distinct_records, read_topic_stream, with_clock
from eventide.streaming.current_values import join_current_values, once_passed
from eventide.streaming.jobs import COPIES_WITHIN, run_to_folder, upsert_changes
from eventide.streaming.leaders import current_leaders

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: How far records of one topic may be out of time order when they are read.
DISORDER = "10 minutes"
#: Trades up to 15 minutes late still count; the watermark also drops what lies exactly on it.
LATENESS = "901 seconds"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries started inside run with this setting; the session's own comes back afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which timers and several states per key need."""
    return setting(spark, PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def one_state_per_core(spark: SparkSession):
    """Queries started inside divide their state by the cores there are; on streams Spark can't join small parts while running."""
    return setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))


def orders_with_address(spark: SparkSession, orders: str, addresses: str, target: str, clock: str | None = None, checkpoint: str | None = None,
                        trigger_once: bool = True, processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Write each order with the address that was current when it arrived; no address, no row.

    An order waits until both topics have been read past its time, so it doesn't
    matter which of them is read ahead.
    """
    placed = with_clock(read_topic_stream(spark, orders, max_files_per_trigger), "log_time", DISORDER, clock)
    moved = with_clock(read_topic_stream(spark, addresses, max_files_per_trigger), "log_time", DISORDER, clock)
    placed = placed.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()).select("log_offset", "log_time", "msg_key", "msg_value")
    joined = join_current_values(once_passed(placed, "log_offset", "log_time"), moved, "msg_key", "log_offset",
                                 ["log_offset", "msg_key", "msg_value"], F.col("log_time"), 1)
    with rocksdb_state(spark):
        return run_to_folder(with_address(joined, "table_value"), target, "orders_with_address", checkpoint, trigger_once, processing_time)


def closed_sessions(spark: SparkSession, trades: str, clock: str | None = None, lateness: str = LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trade counts of each session on a stream, once the watermark has closed it.

    A session ends 20 seconds after its last trade. Trades later than
    ``lateness`` are dropped.
    """
    t = R.accepted(R.decode(read_topic_stream(spark, trades, max_files_per_trigger), R.TRADE))
    t = t.withColumn("event_time", F.coalesce("transactionTimestamp", "log_time")).select("log_offset", "event_time", *SUMMARY_KEYS)
    once = with_clock(t, "event_time", lateness, clock).dropDuplicates(["log_offset", "event_time"])
    counted = once.groupBy(*SUMMARY_KEYS, F.session_window("event_time", f"{SESSION_GAP_SECONDS} seconds").alias("session")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("trade_count"))
    return counted.select(*SUMMARY_KEYS, "session_start", "session_end", "trade_count")


def session_counts(spark: SparkSession, trades: str, target: str, clock: str | None = None, checkpoint: str | None = None,
                   trigger_once: bool = True, processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Write the trade count of each session when it closes."""
    closed = closed_sessions(spark, trades, clock, max_files_per_trigger=max_files_per_trigger)
    return run_to_folder(closed, target, "session_counts", checkpoint, trigger_once, processing_time)


def news_sessions(spark: SparkSession, trades: str, news: str, target: str, clock: str | None = None, checkpoint: str | None = None,
                  trigger_once: bool = True, processing_time: str = "10 seconds", max_files_per_trigger: int | None = None, lanes: int = 16):
    """Write and print each closed session with the news of its industry that was current at its last trade.

    A session waits until the news topic has been read that far. Few industries
    hold all sessions, so those of each are dealt to ``lanes`` tasks.
    """
    sessions = closed_sessions(spark, trades, clock, max_files_per_trigger=max_files_per_trigger)
    sessions = sessions.withColumn("session", F.to_json(F.struct(*SUMMARY_KEYS, F.unix_micros("session_start").alias("start"))))
    headlines = with_clock(read_topic_stream(spark, news, max_files_per_trigger), "log_time", DISORDER, clock).withColumnRenamed("msg_key", "industry")
    joined = join_current_values(sessions, headlines, "industry", "session", [*SUMMARY_KEYS, "session_start", "session_end", "trade_count"],
                                 F.col("session_end"), SESSION_GAP_SECONDS, "left", lanes)
    message = F.format_string("%d shares purchased %s related news [%s]", "trade_count", "symbol", "table_value")
    rows = joined.select(*SUMMARY_KEYS, "session_start", "session_end", F.col("trade_count").alias("summaryCount"),
                         tagged_line("Transactions and News", F.col("industry"), message).alias("line"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_once_per_batch(batch, batch_id, target, [*SUMMARY_KEYS, "session_start"])
            print_lines(batch)
        finally:
            batch.unpersist()

    with rocksdb_state(spark):
        return start_batches(rows, per_batch, "news_sessions", checkpoint, trigger_once, processing_time)


def start_batches(df: DataFrame, per_batch, name: str, checkpoint: str | None, trigger_once: bool, processing_time: str):
    writer = df.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_location(df.sparkSession, name, checkpoint))
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=processing_time)).start()


def volume_report(spark: SparkSession, trades: str, table: str, checkpoint: str | None = None, trigger_once: bool = True,
                  processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Keep one line for each industry with its five symbols of the largest share volume.

    Changed lines are printed, and upserted into ``table``;
    :func:`eventide.streaming.jobs.read_upserted_table` reads it.
    """
    t = R.accepted(R.decode(read_topic_stream(spark, trades, max_files_per_trigger), R.TRADE)).select("log_offset", "log_time", "symbol", "industry", "shares")
    leaders = current_leaders(distinct_records(t, COPIES_WITHIN), "symbol", "industry", "shares")
    entries = F.transform("leaders", lambda x, i: F.format_string("%d)%s:%s ", i + 1, x["item"], F.format_number(x["amount"], 0)))
    lines = leaders.select(F.col("group").alias("key"), F.concat_ws("", entries).alias("line"), (F.size("leaders") == 0).alias("deleted"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upsert_changes(batch, batch_id, table)
            print_lines(labelled_lines(batch.where("not deleted"), "Stock volume by industry", F.col("key"), F.col("line")))
        finally:
            batch.unpersist()

    with rocksdb_state(spark):
        return start_batches(lines, per_batch, "volume_report", checkpoint, trigger_once, processing_time)


def ticker_changes(spark: SparkSession, ticker: str, target: str, interval: str = "15 seconds", clock: str | None = None, checkpoint: str | None = None,
                   trigger_once: bool = True, processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Write the ticker table's changes: for each symbol, the last one of every ``interval`` of log time in which it had any.

    The interval is one of the log, not of the job's triggers, so changes stay
    the same when a job catches up on many intervals at once. Deletes have a null price.
    """
    records = with_clock(read_topic_stream(spark, ticker, max_files_per_trigger), "log_time", DISORDER, clock).where(F.col("msg_key").isNotNull())
    last = records.groupBy("msg_key", F.window("log_time", interval).alias("interval")).agg(
        F.max_by(F.struct("log_offset", "msg_value"), F.struct("log_time", "log_offset")).alias("last"))
    changes = last.select(F.col("msg_key").alias("symbol"), F.col("interval.start").alias("interval_start"), "last.log_offset",
                          F.from_json("last.msg_value", "price double")["price"].alias("price"), F.col("last.msg_value").isNull().alias("deleted"))
    return run_to_folder(changes, target, "ticker_changes", checkpoint, trigger_once, processing_time)
