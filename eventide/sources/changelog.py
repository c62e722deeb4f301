"""Changelog topics materialised as tables: the newest value per key wins.

A record with a null key is ignored; a record with a null value deletes its
key. The newest record is the last in arrival order ``(log_time, log_offset)``.
One ``max_by`` aggregate per key does the work; it aggregates partially before
the shuffle, so a key that changes very often costs no more than any other.
Exact copies of a record pick the same winner, so no dedup pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.topics import arrival_order


def latest_per_key(records: DataFrame, key: str = "msg_key", value: str = "msg_value", keep_deletes: bool = False) -> DataFrame:
    """Newest record per key: ``key, value, log_offset, log_time``.

    Keys whose newest record is a delete are absent unless ``keep_deletes``,
    which returns them with a null value (a table's change stream needs them).
    """
    last = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(value).alias("v"), "log_offset", "log_time"), arrival_order()).alias("_last"))
    )
    if not keep_deletes:
        last = last.where(F.col("_last.v").isNotNull())
    return last.select(
        F.col(key), F.col("_last.v").alias(value), F.col("_last.log_offset").alias("log_offset"), F.col("_last.log_time").alias("log_time")
    )
