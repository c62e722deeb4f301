"""The full history of every changelog as one dated table: what was current at any past moment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import chunk_id
from eventide.plans import feeds
from eventide.sources.sinks import work_folder

CHANGELOGS = ["address_log", "company_log", "customer_names", "news_log", "ticker_feed"]


def dated_values(records: DataFrame, keys: list[str], chunk_seconds: int = 3600) -> DataFrame:
    """``keys, valid_from, valid_to, msg_value, log_offset``: the periods in which each value of a changelog was current.

    A record is current from its ``log_time`` until the key's next one;
    ``valid_to`` is exclusive, and null for the last. A null value ends a period
    and has none of its own. Of records with the same time only the last offset
    was ever current; copies of a record change nothing. Null keys are left out.

    Plan: each key is cut into time chunks, so a key that changes very often is
    spread over tasks; a chunk's last record ends where the key's next chunk begins.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    rows = records.where(known).withColumn("_c", chunk_id(F.col("log_time"), chunk_seconds))
    following = F.lead("log_time").over(Window.partitionBy(*keys, "_c").orderBy("log_time", "log_offset"))
    starts = rows.groupBy(*keys, "_c").agg(F.min("log_time").alias("_first"))
    ends = starts.select(*keys, "_c", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_c")).alias("_next"))
    dated = rows.withColumn("_following", following).join(ends, [*keys, "_c"]).withColumn("valid_to", F.coalesce("_following", "_next"))
    current = dated.where(F.col("msg_value").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("log_time"))))
    return current.select(*keys, F.col("log_time").alias("valid_from"), "valid_to", "msg_value", "log_offset")


def write_dated_tables(spark: SparkSession, tables_dir: str, path: str, topics: list[str] = CHANGELOGS) -> None:
    """Write the dated values of several changelogs to ``path``, one folder for each topic."""
    parts = [feeds.raw_topic(spark, tables_dir, t).select(F.lit(t).alias("topic"), "msg_key", "log_time", "log_offset", "msg_value") for t in topics]
    dated = dated_values(reduce(DataFrame.unionByName, parts), ["topic", "msg_key"], feeds.chunk_seconds(spark))
    dated.write.mode("overwrite").partitionBy("topic").parquet(path)


def dated_lookup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which address, company, name, headline or price was current when? Written to a new folder and read from there."""
    folder = work_folder(spark, "dated")
    write_dated_tables(spark, tables_dir, folder)
    schema = "topic string, msg_key string, valid_from timestamp, valid_to timestamp, msg_value string, log_offset bigint"
    return spark.read.schema(schema).parquet(folder).select("topic", "msg_key", "valid_from", "valid_to", "msg_value", "log_offset")
