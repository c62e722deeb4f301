"""Per-key running values over arrival order: running sums and moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import chunk_id


def running_sum(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out: str,
    chunk_time: str = "log_time",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Null values add nothing. Once a sum passes 64 bits, that key's later sums mean nothing.

    Plan: rows are cut into (key, time chunk). Each chunk sums locally with a
    window; the total of all earlier chunks of the key comes from a small
    per-chunk table with its own prefix sum. ``order`` must start with
    ``chunk_time`` so chunks follow the order.
    """
    c = df.withColumn("_c", chunk_id(F.col(chunk_time), chunk_seconds))
    w = Window.partitionBy(key, "_c").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = c.withColumn("_local", F.try_sum(value).over(w))
    totals = c.groupBy(key, "_c").agg(F.try_sum(value).alias("_tot"))
    wp = Window.partitionBy(key).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_before", F.coalesce(F.try_sum("_tot").over(wp), F.lit(0))).select(
        F.col(key).alias("_bk"), F.col("_c").alias("_bc"), "_before"
    )
    # Null keys form a group of their own, so the carry is joined null-safely. That also keeps Spark
    # from filtering one side only, so both sides share one read and one shuffle of the rows.
    cond = F.col(key).eqNullSafe(F.col("_bk")) & F.col("_c").eqNullSafe(F.col("_bc"))
    joined = local.join(before, cond, "inner")
    return joined.withColumn(out, F.try_add(F.coalesce("_local", F.lit(0)), F.col("_before"))).drop("_c", "_local", "_before", "_bk", "_bc")


def moving_stats(
    df: DataFrame,
    key: str,
    order: list[str],
    values: dict[str, str],
    size: int = 20,
    chunk_time: str = "log_time",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Moving averages over the last ``size`` rows of each key, and deviations.

    For each value column ``v`` (mapped to a prefix ``p`` in ``values``) adds:

    * ``p_avg``: mean of the last ``size`` values including this row, null while
      fewer than ``size`` rows exist;
    * ``p_prev_avg``: mean of the ``size`` values before this row, null until
      ``size`` earlier rows exist.

    Plan: each (key, time chunk) is processed in its own window, preceded by a
    halo of the ``size`` rows that come before the chunk. The halo is the last
    ``size`` rows of the key's earlier chunks: the latest ``size`` rows of each
    chunk are kept (a per-group limit), arranged per key in time order, and
    the trailing ``size`` of them before each chunk are attached. The per-key
    step touches at most ``size`` rows per chunk, never the whole key.
    """
    cols = list(values.keys())
    c = df.withColumn("_c", chunk_id(F.col(chunk_time), chunk_seconds))
    order_struct = F.struct(*[F.col(o) for o in order])
    c = c.withColumn("_ord", order_struct)

    w_desc = Window.partitionBy(key, "_c").orderBy(F.col("_ord").desc())
    tails = c.select(key, "_c", "_ord", *cols).withColumn("_rn", F.row_number().over(w_desc)).where(F.col("_rn") <= size).drop("_rn")
    w_tail = Window.partitionBy(key).orderBy("_ord")
    tails = (
        tails.withColumn("_next_c", F.lead("_c").over(w_tail))
        .withColumn("_hist", F.collect_list(F.struct("_ord", *cols)).over(w_tail.rowsBetween(-(size - 1), 0)))
        .where(F.col("_next_c").isNotNull() & (F.col("_next_c") != F.col("_c")))
    )
    halo = tails.select(key, F.col("_next_c").alias("_c"), F.explode("_hist").alias("_h")).select(
        key, "_c", F.col("_h._ord").alias("_ord"), *[F.col(f"_h.{v}").alias(v) for v in cols], F.lit(True).alias("_halo")
    )
    body = c.withColumn("_halo", F.lit(False))
    union = body.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(key, "_c").orderBy("_ord")
    cur = w.rowsBetween(-(size - 1), 0)
    prev = w.rowsBetween(-size, -1)
    out = union
    for v, prefix in values.items():
        out = (
            out.withColumn(f"{prefix}_avg", F.when(F.count(v).over(cur) == size, F.avg(v).over(cur)))
            .withColumn(f"{prefix}_prev_avg", F.when(F.count(v).over(prev) == size, F.avg(v).over(prev)))
        )
    return out.where(~F.col("_halo")).drop("_c", "_ord", "_halo")
