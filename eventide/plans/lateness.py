"""How late events reach the log, to choose how long streaming windows must stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefn import utc_day
from eventide.plans import feeds


def event_lateness_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events of a topic and UTC day came within 15 minutes and 24 hours, and how late was the last?

    Records without an event time of their own are left out. An event dated
    after its log time has a negative delay.
    """
    topics = {
        "purchases": (feeds.purchases(spark, tables_dir, ["log_time", "purchaseDate"]), "purchaseDate"),
        "trades": (feeds.trades(spark, tables_dir, ["log_time", "transactionTimestamp"]), "transactionTimestamp"),
        "clicks": (feeds.clicks(spark, tables_dir), "click_time"),
    }
    per_day = []
    for topic, (records, event_time) in topics.items():
        delay = F.unix_micros("log_time") - F.unix_micros(event_time)
        delays = records.where(F.col(event_time).isNotNull()).select(utc_day(F.col("log_time")).alias("day"), delay.alias("delay"))
        per_day.append(delays.groupBy(F.lit(topic).alias("topic"), "day").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("delay") <= 15 * 60 * 1_000_000).alias("within_15_minutes"),
            F.count_if(F.col("delay") <= 24 * 3600 * 1_000_000).alias("within_24_hours"),
            (F.max("delay") / 1_000_000).alias("max_delay_seconds"),
        ))
    purchases, trades, clicks = per_day
    return purchases.unionByName(trades).unionByName(clicks)
