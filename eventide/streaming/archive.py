"""One archive of many topics: every record exactly once, with a manifest of each topic and day."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefn import utc_day
from eventide.sources.topics import ENVELOPE_COLUMNS, read_topic_stream
from eventide.streaming.reports import start_batches

RECORDS = "log_offset bigint, log_partition int, log_time timestamp, msg_key string, msg_value string, batch_id bigint, topic string, day date"
PARTS = "topic string, day date, records bigint, copies bigint, deletes bigint, first_offset bigint, last_offset bigint, batch_id bigint"


def write_part(rows: DataFrame, batch_id: int, path: str, *folders: str) -> None:
    """Write a batch's rows under its number; a repeated batch replaces its own."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *folders).parquet(path)


def archive_topics(spark: SparkSession, topics: Mapping[str, str], target: str, checkpoint: str | None = None, trigger_once: bool = True,
                   processing_time: str = "1 minute", max_files_per_trigger: int | None = None):
    """Add the records of ``topics`` (a path for each name) to ``target/records``, envelopes unchanged.

    A redelivered copy is dropped however much later it comes. It has its
    record's log time, so each batch looks up its offsets in the archive's days
    that it touches, and no state grows with the topics.
    """
    day = utc_day(F.col("log_time")).alias("day")
    read = [read_topic_stream(spark, path, max_files_per_trigger).select(F.lit(name).alias("topic"), day, *ENVELOPE_COLUMNS) for name, path in topics.items()]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        delivered = batch.groupBy("topic", "day", *ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("times")).persist(StorageLevel.MEMORY_AND_DISK)
        marked = delivered.withColumn("known", F.lit(False))
        try:
            if batch_id:
                days = delivered.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
                earlier = read_archive(batch.sparkSession, target).where((F.col("batch_id") < batch_id) & F.col("day").between(F.lit(days.first), F.lit(days.last)))
                marked = delivered.join(earlier.select("topic", "day", "log_offset", F.lit(True).alias("known")), ["topic", "day", "log_offset"], "left")
            new = ~F.coalesce("known", F.lit(False))
            write_part(marked.where(new).select("topic", "day", *ENVELOPE_COLUMNS), batch_id, f"{target}/records", "topic", "day")
            parts = marked.groupBy("topic", "day").agg(
                F.count_if(new).alias("records"), (F.sum("times") - F.count_if(new)).alias("copies"), F.count_if(new & F.col("msg_value").isNull()).alias("deletes"),
                F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"))
            write_part(parts, batch_id, f"{target}/manifest")
        finally:
            delivered.unpersist()

    return start_batches(reduce(DataFrame.unionByName, read), per_batch, "archive_topics", checkpoint, trigger_once, processing_time)


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """The archived records with their ``topic`` and UTC ``day``."""
    return spark.read.schema(RECORDS).parquet(f"{target}/records")


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Records, dropped copies, deletes and the range of offsets of each topic and UTC day."""
    total = [F.sum(c).alias(c) for c in ("records", "copies", "deletes")]
    parts = spark.read.schema(PARTS).parquet(f"{target}/manifest")
    return parts.groupBy("topic", "day").agg(*total, F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
