"""Sinks: topic folders, labelled taps, idempotent stores and one-pass fan-out.

Batch writes replace their output folder; streaming writes go through a
checkpoint so that a restarted query neither loses nor repeats records.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.text import tagged_line


def checkpoint_root(spark) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def checkpoint_location(spark, name: str, explicit: str | None = None) -> str:
    """Checkpoint folder for streaming query ``name``.

    An explicit location wins; otherwise it is a sub-folder of the shared
    ``spark.checkpoint.dir``. There is no machine-local fallback.
    """
    if explicit:
        return explicit
    root = checkpoint_root(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir or pass a checkpoint location")
    return os.path.join(root, name)


def work_folder(spark, name: str) -> str:
    """A new folder for files that all machines must see, in ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder; a cluster has none that would do.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4()}"


def labelled_lines(df: DataFrame, label: str, key: Column, value: Column, *extra: str) -> DataFrame:
    """Render each record as ``[label]: key, value`` for a console or text tap."""
    return df.select(*extra, tagged_line(label, key, value).alias("line"))


def print_lines(lines: DataFrame) -> None:
    """Print the ``line`` of each record of a batch on the console of the worker that holds it."""
    lines.select("line").foreach(lambda r: print(r.line, flush=True))


def tap(df: DataFrame, label: str, key: Column, value: Column, sink: str = "console", name: str | None = None, trigger_once: bool = False):
    """Start a labelled rendering of a streaming DataFrame as its own query.

    The tap only reads ``df``; ``df`` itself continues unchanged to its other
    outputs. ``sink`` is ``console`` for inspection or ``memory`` (with
    ``name``) to query the lines. Returns the tap's streaming query.
    """
    lines = labelled_lines(df, label, key, value)
    writer = lines.writeStream.format(sink).outputMode("append")
    if sink == "console":
        writer = writer.option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_once_per_batch(df: DataFrame, batch_id: int, path: str, key_cols: list[str], partition_cols: tuple[str, ...] = ()) -> None:
    """Append a micro-batch to a parquet store so that replaying it adds nothing.

    Rows are written under ``batch_id=<id>``; a replayed batch overwrites the
    same partition (dynamic partition overwrite), so the store holds each batch
    once. Rows are unique within the batch on ``key_cols``. ``partition_cols``
    divide a batch's rows further, into folders of their own.
    """
    (
        df.dropDuplicates(key_cols)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_cols)
        .parquet(path)
    )


def fan_out(df: DataFrame, outputs: Mapping[str, Callable[[DataFrame], DataFrame]], base_path: str) -> dict[str, int]:
    """Write several outputs derived from one input, reading it once.

    The input is persisted for the duration of the writes (spilling to disk if
    needed) so every output sees the same rows without a second read. Returns
    the number of rows written per output.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    counts: dict[str, int] = {}
    try:
        for name, make in outputs.items():
            written = Observation()
            out = make(cached).observe(written, F.count(F.lit(1)).alias("rows"))
            out.write.mode("overwrite").parquet(os.path.join(base_path, name))
            counts[name] = written.get["rows"]
    finally:
        cached.unpersist()
    return counts
