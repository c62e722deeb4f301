"""Jobs that write their results: typed tables with quarantined rejects, routed topics.

Batch writers replace their output folders. The streaming retail job writes
every output of a micro-batch under that batch's id, so a replayed batch
replaces its own rows and a restart adds no copies.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import retail, text
from eventide.sources import records as R
from eventide.sources.sinks import append_once_per_batch, checkpoint_location, fan_out
from eventide.sources.topics import distinct_records, read_topic, read_topic_stream, table_path
from eventide.streaming.jobs import COPIES_WITHIN

RECORD_TYPES = {
    "purchase_feed": R.PURCHASE,
    "trade_feed": R.TRADE,
    "click_feed": R.CLICK,
    "beer_feed": R.BEER,
}


def write_decoded(spark: SparkSession, tables_dir: str, topic: str, out_dir: str) -> dict[str, int]:
    """Decode ``topic`` once: the typed table to ``out_dir/records`` and rejects to
    ``out_dir/rejects``. Returns the rows written to each."""
    decoded = R.decode(read_topic(spark, table_path(tables_dir, topic)), RECORD_TYPES[topic])
    return fan_out(decoded, {
        "records": lambda rows: distinct_records(R.accepted(rows)),
        "rejects": lambda rows: distinct_records(R.rejected(rows)),
    }, out_dir)


def write_keyed_lines(spark: SparkSession, tables_dir: str, out_dir: str, topics: list[str] | None = None) -> None:
    """Write parsed ``key:value`` lines with one folder per topic, and the rejects."""
    text.ingest_keyed_lines(spark, tables_dir, topics).write.mode("overwrite").partitionBy("topic").parquet(os.path.join(out_dir, "topics"))
    text.ingest_rejects(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))


def retail_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str | None = None,
    trigger_once: bool = True,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
):
    """The retail job on a purchase stream: one read feeds every output.

    Each micro-batch is decoded and masked once, persisted, and written to
    patterns, rewards, purchases, coffee, electronics, audit and rejects under
    its batch id; replaying a batch after a failure overwrites the same rows.
    """
    decoded = R.decode(read_topic_stream(spark, source, max_files_per_trigger), R.PURCHASE)
    decoded = distinct_records(decoded, COPIES_WITHIN)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            purchases = retail.masked(R.accepted(batch))
            for name, make in retail.retail_outputs().items():
                append_once_per_batch(make(purchases), batch_id, os.path.join(out_dir, name), ["log_offset"])
            append_once_per_batch(R.rejected(batch), batch_id, os.path.join(out_dir, "rejects"), ["log_offset"])
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_location(spark, "retail", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=processing_time)
    return writer.start()


def output_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per output folder written by :func:`retail_stream`, counting distinct records."""
    from pyspark.errors import AnalysisException

    names = [*retail.retail_outputs().keys(), "rejects"]
    parts = []
    for name in names:
        try:
            df = spark.read.parquet(os.path.join(out_dir, name))
        except AnalysisException:
            continue
        parts.append(df.select(F.lit(name).alias("output"), "log_offset"))
    outputs = spark.createDataFrame([(n,) for n in names], "output string")
    if not parts:
        return outputs.withColumn("rows", F.lit(0).cast("long"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("output").agg(F.countDistinct("log_offset").alias("rows"))
    # An output that never received a row has no data files; it counts 0.
    return outputs.join(counted, "output", "left").select("output", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
