"""Joins: time-bounded stream-stream joins, as-of lookups and replicated lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timefn import chunk_id


def lookup_join(left: DataFrame, table: DataFrame, on: Column | list, how: str = "left") -> DataFrame:
    """Join ``left`` with a lookup ``table``.

    There is no hint: Spark replicates the table if the bytes it measures while
    running are few, and shuffles both sides otherwise.
    """
    return left.join(table, on, how)


def pairs_within(rows: DataFrame, key: str, time: str, is_left: str, within_seconds: int, how: str = "inner") -> DataFrame:
    """Pairs of a left and a right row of one table, with equal ``key`` and times at most ``within_seconds`` apart.

    ``is_left`` names the boolean column that tells the sides apart. Returns
    ``key, left, right``; the last two are structs of the other columns. With
    ``how`` ``left`` or ``full``, rows without a partner come out once, with a
    null struct for the other side. Rows with a null key or time match nothing
    and are left out.

    Batch plan: the table is read and shuffled once. Every row goes to the time
    bucket it lies in and to both neighbours, so a busy key is split by time
    and a row sees all its partners in its own bucket. On a stream this is
    Spark's stream-stream join; the watermark on ``time`` bounds its state.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    row = F.struct(*[F.col(c) for c in rows.columns if c not in (key, is_left)])
    if rows.isStreaming:
        bound = F.expr(f"INTERVAL {within_seconds} SECONDS")
        left = rows.where(F.col(is_left)).select(F.col(key).alias("_lk"), F.col(time).alias("_lt"), row.alias("left"))
        right = rows.where(~F.col(is_left)).select(F.col(key).alias("_rk"), F.col(time).alias("_rt"), row.alias("right"))
        near = (F.col("_lk") == F.col("_rk")) & (F.col("_rt") >= F.col("_lt") - bound) & (F.col("_rt") <= F.col("_lt") + bound)
        joined = left.join(right, near, {"inner": "inner", "left": "leftOuter", "full": "fullOuter"}[how])
        return joined.select(F.coalesce("_lk", "_rk").alias(key), "left", "right")

    home = chunk_id(F.col(time), within_seconds)
    near = rows.select(
        key, F.col(is_left).alias("_left"), F.unix_micros(time).alias("_t"), row.alias("_row"), home.alias("_home"),
        F.explode(F.sequence(home - 1, home + 1)).alias("_b"),
    )
    reach = within_seconds * 1_000_000
    span = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(-reach, reach)
    seen = near.select(
        "*",
        F.collect_list(F.when(~F.col("_left"), F.col("_row"))).over(span).alias("_rights"),
        F.count(F.when(F.col("_left"), 1)).over(span).alias("_lefts"),
    ).where(F.col("_b") == F.col("_home"))
    nobody = F.array(F.lit(None).cast(near.schema["_row"].dataType))
    partners = F.when(F.col("_left"), F.when(F.lit(how != "inner") & (F.size("_rights") == 0), nobody).otherwise(F.col("_rights")))
    if how == "full":
        partners = partners.when(F.col("_lefts") == 0, F.array("_row"))
    return seen.select(key, F.when(F.col("_left"), F.col("_row")).alias("left"), F.explode(partners).alias("right"))


def has_partner(rows: DataFrame, key: str, time: str, is_partner: str, within_seconds: int, out: str) -> DataFrame:
    """Rows where ``is_partner`` is false, with boolean ``out``: is a partner with an equal ``key`` at most ``within_seconds`` away?

    Rows with a null key have no partner; rows with a null time are left out.
    Partners go to their own time bucket and both neighbours, so a busy key is
    split by time, and partners are counted without forming pairs.
    """
    home = chunk_id(F.col(time), within_seconds)
    # Rows without a key look for nobody: their own time spreads them over the tasks.
    buckets = F.when(F.col(key).isNull(), F.array(F.unix_micros(time))).when(F.col(is_partner), F.sequence(home - 1, home + 1)).otherwise(F.array(home))
    near = rows.where(F.col(time).isNotNull()).withColumn("_t", F.unix_micros(time)).withColumn("_b", F.explode(buckets))
    reach = within_seconds * 1_000_000
    span = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(-reach, reach)
    counted = near.withColumn(out, F.col(key).isNotNull() & (F.count(F.when(F.col(is_partner), 1)).over(span) > 0))
    return counted.where(~F.col(is_partner)).drop("_t", "_b")


def as_of_join(
    stream: DataFrame,
    table: DataFrame,
    key: str,
    stream_time: str = "log_time",
    table_time: str = "log_time",
    table_tiebreak: str = "log_offset",
    table_value: str = "msg_value",
    how: str = "inner",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Give each ``stream`` row the ``table`` value current at its time.

    Both sides carry the join key in column ``key``. The current value is that
    of the newest ``table`` record (by ``table_time``, then ``table_tiebreak``)
    with the same key at or before the stream row's ``stream_time``; at equal
    times the table record counts as earlier. Null keys never match. A null table value is a delete. With
    ``how="inner"`` stream rows without a current value are dropped; with
    ``"left"`` they get a null ``table_value``.

    Plan: both sides are cut into time chunks per key. Within a chunk a window
    carries the last table value forward; the value entering a chunk is the
    newest table record of any earlier chunk, found on a small per-(key, chunk)
    summary. Hot keys thus spread over their chunks.
    """
    s = stream.withColumn("_c", chunk_id(F.col(stream_time), chunk_seconds))
    t = table.where(F.col(key).isNotNull()).select(
        F.col(key),
        F.col(table_time).alias("_t_time"),
        F.col(table_tiebreak).alias("_t_tie"),
        F.col(table_value).alias("_t_val"),
    ).withColumn("_c", chunk_id(F.col("_t_time"), chunk_seconds))

    # Newest table record per (key, chunk), then the newest of all earlier chunks.
    last_in_chunk = t.groupBy(key, "_c").agg(
        F.max_by(F.struct(F.col("_t_val").alias("v")), F.struct("_t_time", "_t_tie")).alias("_last")
    )
    # Counted, since Spark would read the stream's source anew for a plain distinct().
    stream_chunks = s.groupBy(key, "_c").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    # A chunk's marker sorts before its own summary, so it only sees earlier chunks.
    marks = stream_chunks.select(key, "_c", F.lit(None).cast(last_in_chunk.schema["_last"].dataType).alias("_last"), F.lit(0).alias("_tag")).unionByName(
        last_in_chunk.withColumn("_tag", F.lit(1))
    )
    w_prev = Window.partitionBy(key).orderBy("_c", "_tag").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        marks.withColumn("_in", F.last("_last", ignorenulls=True).over(w_prev))
        .where(F.col("_tag") == 0)
        .select(key, "_c", F.col("_in").alias("_carry"))
    )

    # Inside a chunk: carry first, then table and stream rows in time order.
    # A stream row has a null _tv; a delete is a non-null struct with a null v.
    tv_type = T.StructType([T.StructField("v", t.schema["_t_val"].dataType, True)])
    s_rows = s.withColumn("_row", F.struct(*[F.col(c) for c in stream.columns])).select(
        key, "_c", F.col(stream_time).alias("_o1"), F.lit(1).alias("_o2"), F.lit(None).cast("long").alias("_o3"),
        F.lit(None).cast(tv_type).alias("_tv"), F.col("_row"),
    )
    row_type = s_rows.schema["_row"].dataType
    # Null-safe, so that Spark filters no side on its own: each input is then read and deduplicated once.
    used = stream_chunks.select(F.col(key).alias("_uk"), F.col("_c").alias("_uc"))
    t_rows = t.join(used, F.col(key).eqNullSafe(F.col("_uk")) & F.col("_c").eqNullSafe(F.col("_uc")), "left_semi").select(
        key, "_c", F.col("_t_time").alias("_o1"), F.lit(0).alias("_o2"), F.col("_t_tie").alias("_o3"),
        F.struct(F.col("_t_val").alias("v")).alias("_tv"), F.lit(None).cast(row_type).alias("_row"),
    )
    c_rows = carry.where(F.col("_carry").isNotNull()).select(
        key, "_c", F.lit(None).cast("timestamp").alias("_o1"), F.lit(-1).alias("_o2"), F.lit(None).cast("long").alias("_o3"),
        F.struct(F.col("_carry.v").alias("v")).alias("_tv"), F.lit(None).cast(row_type).alias("_row"),
    )
    w = Window.partitionBy(key, "_c").orderBy(F.when(F.col("_o2") == -1, 0).otherwise(1), "_o1", "_o2", "_o3").rowsBetween(
        Window.unboundedPreceding, 0
    )
    scanned = (
        s_rows.unionByName(t_rows)
        .unionByName(c_rows)
        .withColumn("_cur", F.last("_tv", ignorenulls=True).over(w))
        .where(F.col("_o2") == 1)
    )
    out = scanned.select("_row.*", F.col("_cur.v").alias("table_value"))
    if how == "inner":
        out = out.where(F.col("table_value").isNotNull())
    return out
