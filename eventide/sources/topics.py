"""Topics stored as envelope tables.

A topic dump holds one row per delivered record::

    log_offset    bigint     position in the log; identifies a record
    log_partition int        topic partition
    log_time      timestamp  time the log appended the record
    msg_key       string     record key, may be null
    msg_value     string     payload, may be null

Arrival order is ascending ``(log_time, log_offset)``. A feed may hold a
redelivered record twice as an exact copy with the same ``log_offset``;
:func:`distinct_records` keeps one copy. The same functions read a topic as a
batch DataFrame or as a stream of parquet files.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("log_offset", T.LongType(), False),
        T.StructField("log_partition", T.IntegerType(), False),
        T.StructField("log_time", T.TimestampType(), False),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Path of the parquet dump of topic or table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump as a batch DataFrame of envelopes, from the earliest record."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, starting: str = "earliest"
) -> DataFrame:
    """Read a topic folder as a stream of envelopes.

    ``starting="earliest"`` delivers every record; ``"latest"`` only records
    appended after the stream is defined: the highest offset present at that
    moment is captured once and earlier offsets are filtered out.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    if starting == "latest":
        stream = stream.where(F.col("log_offset") > F.lit(_highest_offset(spark, path)))
    elif starting != "earliest":
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    return stream


def topic_files(tables_dir: str, name: str) -> str:
    """The dump of topic ``name`` as a path that streams can read, whether it is a folder or a single file."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def heartbeat(spark: SparkSession, clock: str, time: datetime) -> None:
    """Note in the folder ``clock`` that all records up to ``time`` have been delivered.

    Jobs that wait for time to pass would wait forever on a quiet topic; see :func:`with_clock`.
    """
    spark.createDataFrame([(0, 0, time, None, None)], ENVELOPE).coalesce(1).write.mode("append").parquet(clock)


def with_clock(stream: DataFrame, time: str, delay: str, clock: str | None = None) -> DataFrame:
    """``stream`` with a watermark ``delay`` behind the largest ``time`` read, or behind the last :func:`heartbeat` in ``clock``."""
    if clock is None:
        return stream.withWatermark(time, delay)
    beats = read_topic_stream(stream.sparkSession, clock).select(F.col("log_time").alias(time), F.lit(True).alias("_beat"))
    both = stream.withColumn("_beat", F.lit(False)).unionByName(beats, allowMissingColumns=True).withWatermark(time, delay)
    # Rows come out of a generator, so filters stop above the watermark and it sees every heartbeat.
    return both.select(F.explode(F.array(F.struct("*"))).alias("_r")).select("_r.*").where("not _beat").drop("_beat")


def _highest_offset(spark: SparkSession, path: str) -> int:
    """Highest ``log_offset`` in a topic folder, -1 when it holds no records yet."""
    from pyspark.errors import AnalysisException

    try:
        highest = read_topic(spark, path).agg(F.max("log_offset")).first()[0]
    except AnalysisException:
        return -1
    return -1 if highest is None else int(highest)


def read_kafka_topics(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Read Kafka topics into the envelope layout plus ``topic``.

    Needs the Spark Kafka connector on the classpath; file-backed topics use
    :func:`read_topic` instead.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def distinct_records(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Keep one copy of each record.

    Copies are exact repeats of the whole row, and every projection that keeps
    ``log_offset`` tells records apart, so in batch this is ``distinct()``: a
    hash aggregate that dedups on the map side before one shuffle, with keys
    spread evenly by ``log_offset``. Apply it after projecting to the columns a
    job needs, so the shuffle carries only those.

    On a stream the state keeps every ``log_offset`` seen unless ``watermark``
    bounds it on ``log_time``. A copy shares its record's ``log_time``, so it is
    either still known or behind the watermark, however late it comes. A record
    read for the first time that far behind the newest one would be lost, so
    choose a watermark longer than partitions or files can be out of step.
    """
    if records.isStreaming:
        if watermark is not None:
            return records.withWatermark("log_time", watermark).dropDuplicatesWithinWatermark(["log_offset"])
        return records.dropDuplicates(["log_offset"])
    return records.distinct()


def arrival_order(*extra: str) -> Column:
    """Sort key of arrival order: ``(log_time, log_offset)`` as one struct."""
    return F.struct(F.col("log_time"), F.col("log_offset"), *[F.col(c) for c in extra])


def read_many_topics(spark: SparkSession, paths: Mapping[str, str], stream: bool = False) -> DataFrame:
    """Read several topics as one DataFrame tagged with its ``topic`` name.

    Each topic keeps its envelope; copies are removed per ``(topic, log_offset)``.
    """
    parts = []
    for topic, path in paths.items():
        df = read_topic_stream(spark, path) if stream else read_topic(spark, path)
        parts.append(df.select(F.lit(topic).alias("topic"), *ENVELOPE_COLUMNS))
    union = parts[0]
    for df in parts[1:]:
        union = union.unionByName(df)
    return union.dropDuplicates(["topic", "log_offset"]) if stream else union.distinct()
