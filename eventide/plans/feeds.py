"""Typed, once-per-record views of the topic dumps shared by the jobs.

Every feed is read from its earliest record, redelivered copies are dropped on
``log_offset`` and JSON payloads are decoded with the rules of
:mod:`eventide.sources.records`. Decoding happens before the dedup shuffle and
only the columns a job uses survive column pruning, so the shuffle moves typed
fields rather than raw payload text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import records as R
from eventide.sources.topics import distinct_records, read_topic, table_path


# Session setting for the time-chunk width, in seconds, of the per-key ordered scans.
CHUNK_SECONDS_CONF = "spark.eventide.chunkSeconds"
DEFAULT_CHUNK_SECONDS = 3600


def chunk_seconds(spark: SparkSession) -> int:
    """Time-chunk width for running totals, as-of lookups, sessions and moving averages.

    Results do not depend on it; it sets how finely a busy key is split across
    tasks. Pick it so the busiest key's rows in one chunk fit a task: an hour
    suits gigabytes, a minute or less suits a topic of many terabytes.
    """
    return int(spark.conf.get(CHUNK_SECONDS_CONF, str(DEFAULT_CHUNK_SECONDS)))


def topic(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Envelopes of topic ``name``, once per record.

    With ``columns``, only those (and ``log_offset``) are read and shuffled.
    """
    records = read_topic(spark, table_path(tables_dir, name))
    if columns:
        records = records.select(*dict.fromkeys(["log_offset", *columns]))
    return distinct_records(records)


def raw_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Envelopes of topic ``name`` as delivered, copies included."""
    return read_topic(spark, table_path(tables_dir, name))


def decoded(spark: SparkSession, tables_dir: str, name: str, record: R.RecordType) -> DataFrame:
    """Decoded payloads of ``name`` with ``reject_reason``, copies still present."""
    return R.decode(raw_topic(spark, tables_dir, name), record)


def accepted(spark: SparkSession, tables_dir: str, name: str, record: R.RecordType) -> DataFrame:
    """Decoded records of ``name`` once each, without the raw payload."""
    return distinct_records(R.accepted(decoded(spark, tables_dir, name, record)))


def rejects(spark: SparkSession, tables_dir: str, name: str, record: R.RecordType) -> DataFrame:
    """Undecodable records of ``name`` once each, raw payload kept."""
    return distinct_records(R.rejected(decoded(spark, tables_dir, name, record)))


def purchases(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded purchases: envelope columns plus the twelve purchase fields.

    With ``columns``, only those (and ``log_offset``) go through the dedup shuffle.
    """
    p = R.accepted(decoded(spark, tables_dir, "purchase_feed", R.PURCHASE))
    if columns:
        p = p.select(*dict.fromkeys(["log_offset", *columns]))
    return distinct_records(p)


def purchase_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(spark, tables_dir, "purchase_feed", R.PURCHASE)


def trades(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded trades plus ``event_time``: the trade's own time, else ``log_time``.

    With ``columns``, only those (and ``log_offset``) go through the dedup
    shuffle; the feed's largest shuffle then moves just what the job reads.
    """
    t = R.accepted(decoded(spark, tables_dir, "trade_feed", R.TRADE))
    t = t.withColumn("event_time", F.coalesce(F.col("transactionTimestamp"), F.col("log_time")))
    if columns:
        t = t.select(*dict.fromkeys(["log_offset", *columns]))
    return distinct_records(t)


def trade_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(spark, tables_dir, "trade_feed", R.TRADE)


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded clicks plus ``click_time``."""
    c = R.accepted(decoded(spark, tables_dir, "click_feed", R.CLICK))
    c = c.withColumn("click_time", R.click_time(F.col("timestamp"))).drop("timestamp")
    return distinct_records(c)


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(spark, tables_dir, "click_feed", R.CLICK)


def beers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(spark, tables_dir, "beer_feed", R.BEER)


def beer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(spark, tables_dir, "beer_feed", R.BEER)


def tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker records once each, with ``price`` decoded; null values are deletes."""
    t = raw_topic(spark, tables_dir, "ticker_feed")
    parsed = F.from_json(F.col("msg_value"), "price double, symbol string")
    return distinct_records(t.withColumn("price", parsed["price"]))
