"""Reports on traders' results and on what moves the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.running import running_sum
from eventide.plans import feeds

POSITION = ["customerId", "symbol"]


def closed_positions(trades: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Cost and proceeds of the shares each trader has both bought and sold of a symbol, first bought first sold.

    The n-th share sold closes the n-th share bought, so of the two sides the
    smaller is closed whole and the larger up to the same number. A running
    number of shares tells how many of each trade lie below it: no purchase is
    paired with a sale, and a busy trader is split by time.
    """
    shares = trades.where("customerId is not null and symbol is not null and shares >= 1").withColumn("shares", F.col("shares").cast("long"))
    side = lambda bought: F.sum(F.when(F.col("purchase") == bought, F.col("shares")).otherwise(0))
    totals = shares.groupBy(*POSITION).agg(side(True).alias("bought"), side(False).alias("sold"))
    totals = totals.select(*POSITION, F.least("bought", "sold").alias("closed_shares"), (F.col("bought") - F.col("sold")).alias("open_shares"))
    numbered = running_sum(shares.withColumn("_side", F.struct(*POSITION, "purchase")), "_side", ["event_time", "log_offset"], "shares", "_last",
                           "event_time", chunk_seconds)
    closed = F.least("_last", "closed_shares") - (F.col("_last") - F.col("shares"))
    priced = numbered.join(totals.where("closed_shares > 0"), POSITION).withColumn("_value", closed * F.col("sharePrice")).where(closed > 0)
    value = lambda bought: F.sum(F.when(F.col("purchase") == bought, F.col("_value")))
    return priced.groupBy(*POSITION, "closed_shares", "open_shares").agg(value(True).alias("cost"), value(False).alias("proceeds")).select(
        *POSITION, "closed_shares", "cost", "proceeds", "open_shares")


def trader_closed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What had the shares that each trader sold cost, and what did they bring in?"""
    trades = feeds.trades(spark, tables_dir, [*POSITION, "event_time", "shares", "sharePrice", "purchase"])
    return closed_positions(trades, feeds.chunk_seconds(spark))


def volume_around(news: DataFrame, trades: DataFrame, hours: int = 1, chunk_seconds: int = 3600) -> DataFrame:
    """Shares traded in an industry in the ``hours`` before each headline, and from it on.

    Both are differences of the industry's running volume at three moments. The
    moments are put among the trades and read the running sum there, so a trade
    is counted once however many headlines it lies near.
    """
    at = lambda n: F.col("published") + F.expr(f"INTERVAL {n * hours} HOURS")
    moments = F.explode(F.array(*[F.struct(F.lit(n).alias("moment"), at(n).alias("time")) for n in (-1, 0, 1)]))
    asked = news.select("*", moments.alias("_m")).select("industry", "_m.time", F.lit(0).alias("is_trade"), F.lit(0).cast("long").alias("shares"),
                                                         F.struct(*[F.col(c) for c in news.columns]).alias("_news"), "_m.moment")
    traded = trades.where(F.col("industry").isNotNull()).groupBy("industry", F.col("event_time").alias("time")).agg(F.sum(F.col("shares").cast("long")).alias("shares"))
    both = asked.unionByName(traded.withColumn("is_trade", F.lit(1)), allowMissingColumns=True)
    summed = running_sum(both, "industry", ["time", "is_trade"], "shares", "volume", "time", chunk_seconds).where("is_trade = 0")
    volume = lambda n: F.max(F.when(F.col("moment") == n, F.col("volume")))
    found = summed.groupBy("_news").agg((volume(0) - volume(-1)).alias("shares_before"), (volume(1) - volume(0)).alias("shares_after"))
    return found.select("_news.*", "shares_before", "shares_after", F.try_divide("shares_after", "shares_before").alias("ratio"))


def news_volume_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How did an industry's trading volume change from the hour before a headline to the hour after?"""
    news = feeds.topic(spark, tables_dir, "news_log").where("msg_key is not null and msg_value is not null").select(
        F.col("log_offset").alias("news_offset"), F.col("msg_key").alias("industry"), F.col("msg_value").alias("headline"), F.col("log_time").alias("published"))
    return volume_around(news, feeds.trades(spark, tables_dir, ["industry", "event_time", "shares"]), chunk_seconds=feeds.chunk_seconds(spark))
