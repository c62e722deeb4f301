"""Order jobs: orders enriched with the customer's address from the address changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import as_of_join, lookup_join
from eventide.plans import feeds
from eventide.sources.changelog import latest_per_key

JOIN_TEXT = " send to "


def latest_address_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_key(feeds.raw_topic(spark, tables_dir, "address_log"))


def latest_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest address, deletes applied."""
    return latest_address_table(spark, tables_dir).select(
        F.col("msg_key").alias("customer_id"), F.col("msg_value").alias("address"), "log_offset", "log_time"
    )


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = feeds.topic(spark, tables_dir, "order_feed", ["log_time", "msg_key", "msg_value"])
    return o.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())


def with_address(df: DataFrame, address: str) -> DataFrame:
    return df.select(
        F.col("log_offset").alias("order_offset"),
        F.col("msg_key").alias("customer_id"),
        F.col("msg_value").alias("order_value"),
        F.col(address).alias("address"),
        F.concat(F.col("msg_value"), F.lit(JOIN_TEXT), F.col(address)).alias("joined"),
    )


def enrich_orders_with_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the address current when it arrived; no address, no row."""
    # Copies of a changelog record cannot change which record is current.
    addresses = feeds.raw_topic(spark, tables_dir, "address_log")
    j = as_of_join(
        orders(spark, tables_dir), addresses, "msg_key", stream_time="log_time", how="inner", chunk_seconds=feeds.chunk_seconds(spark)
    )
    return with_address(j, "table_value")


def enrich_orders_global_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer's final address from a replicated table."""
    table = latest_address_table(spark, tables_dir).select("msg_key", F.col("msg_value").alias("_address"))
    j = lookup_join(orders(spark, tables_dir), table, "msg_key", "inner")
    return with_address(j, "_address")


def retail_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has each customer bought and ordered, when last, and where do they live?

    Every topic is summed up by customer before the three are brought together,
    so counts don't multiply. A customer known to one topic only has a row too.
    """
    p = feeds.purchases(spark, tables_dir, ["customerId", "price", "quantity", "purchaseDate"]).where(F.col("customerId").isNotNull())
    bought = p.groupBy(F.col("customerId").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price") * F.col("quantity")).alias("spent"), F.max("purchaseDate").alias("last_purchase")
    )
    ordered = orders(spark, tables_dir).groupBy(F.col("msg_key").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("log_time").alias("last_order")
    )
    addresses = latest_addresses(spark, tables_dir).select("customer_id", "address")
    return bought.join(ordered, "customer_id", "full").join(addresses, "customer_id", "full").select(
        "customer_id", F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce("spent", F.lit(0.0)).alias("spent"), "last_purchase",
        F.coalesce("orders", F.lit(0)).alias("orders"), "last_order", "address",
    )
