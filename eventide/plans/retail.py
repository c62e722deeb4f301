"""Retail jobs over the purchase and beer topics.

Purchases are decoded once per record; card numbers are masked before any
output leaves the job. Departments compare ignoring case only (no trimming).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.cards import mask_credit_card
from eventide.functions.timefn import format_payload_date, utc_day
from eventide.operators.joins import has_partner, pairs_within
from eventide.operators.running import running_sum
from eventide.operators.usercode import StatefulTransformer, transform_with_state
from eventide.plans import feeds
from eventide.sources.sinks import work_folder
from eventide.sources.topics import arrival_order

PURCHASE_FIELDS = [
    "customerId", "firstName", "lastName", "creditCardNumber", "itemPurchased", "department",
    "employeeId", "quantity", "price", "purchaseDate", "zipCode", "storeId",
]
# Field order of a purchase payload as written by the producer.
PAYLOAD_ORDER = [
    "firstName", "lastName", "customerId", "creditCardNumber", "itemPurchased", "department",
    "employeeId", "quantity", "price", "purchaseDate", "zipCode", "storeId",
]
MIN_PRICE = 5.0
WATCHED_EMPLOYEE = "000000"
COFFEE = "coffee"
ELECTRONICS = "electronics"
CORRELATION_SECONDS = 20 * 60
OUTPUT_PARTITIONS = 6
# Dollars per unit of each currency's rate: dollars = amount / rate.
CURRENCY_RATES = {"EURO": 1.09, "POUNDS": 1.2929, "DOLLARS": 1.0}


def decode_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase table with log time, one row per decodable record."""
    return feeds.purchases(spark, tables_dir).select("log_offset", *PURCHASE_FIELDS, "log_time")


def purchase_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records that cannot be decoded, raw payload kept."""
    return feeds.purchase_rejects(spark, tables_dir)


def masked(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("creditCardNumber", mask_credit_card(F.col("creditCardNumber")))


def mask_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with its card number masked."""
    return masked(feeds.purchases(spark, tables_dir)).select("log_offset", *PURCHASE_FIELDS)


def amount() -> Column:
    """Purchase amount: unit price times quantity, in double arithmetic."""
    return F.col("price") * F.col("quantity")


def points(total: Column) -> Column:
    """Whole reward points of an amount, truncated toward zero; null if 64 bits can't hold them."""
    return F.when((total >= -(2.0**63)) & (total < 2.0**63), total).cast("long")


def patterns(purchases: DataFrame) -> DataFrame:
    return purchases.select("log_offset", "zipCode", F.col("itemPurchased").alias("item"), F.col("purchaseDate").alias("date"), amount().alias("amount"))


def purchase_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip code, item, date and amount of each purchase."""
    return patterns(masked(feeds.purchases(spark, tables_dir)))


def rewards(purchases: DataFrame) -> DataFrame:
    """Reward points of each purchase on its own: ``price × quantity`` truncated."""
    total = amount()
    return purchases.select(
        "log_offset",
        "log_time",
        F.format_string("%s,%s", F.col("lastName"), F.col("firstName")).alias("customerId"),
        F.col("customerId").alias("customerKey"),
        total.alias("purchaseTotal"),
        points(total).alias("currentRewardPoints"),
        points(total).alias("totalRewardPoints"),
        F.lit(0).alias("daysFromLastPurchase"),
    )


def purchase_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward points per purchase, without history."""
    return rewards(feeds.purchases(spark, tables_dir)).drop("log_time")


def over_min_price(purchases: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    return purchases.where(F.col("price") > F.lit(min_price))


def purchases_over_five_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked purchases with unit price above 5.00, keyed by purchase time in epoch ms."""
    p = over_min_price(masked(feeds.purchases(spark, tables_dir)))
    return p.select(
        "log_offset", F.unix_millis("purchaseDate").alias("purchase_key"), "customerId", "creditCardNumber",
        "itemPurchased", "price", "quantity", "purchaseDate",
    )


def route_column(department: Column) -> Column:
    """``coffee`` or ``electronics`` by department ignoring case; null for the rest."""
    d = F.lower(department)
    return F.when(d == COFFEE, F.lit(COFFEE)).when(d == ELECTRONICS, F.lit(ELECTRONICS))


def route_coffee_electronics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked purchases routed to coffee or electronics; other departments dropped."""
    p = masked(feeds.purchases(spark, tables_dir)).withColumn("route", route_column(F.col("department")))
    return p.where(F.col("route").isNotNull()).select(
        "log_offset", "route", "customerId", "department", "itemPurchased", "price", "creditCardNumber", "purchaseDate"
    )


def audit_rows(purchases: DataFrame, employee: str = WATCHED_EMPLOYEE) -> DataFrame:
    return purchases.where(F.col("employeeId") == F.lit(employee)).select("log_offset", "purchaseDate", "employeeId", "itemPurchased")


def audit_employee_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases handled by the watched employee id, for the audit store."""
    return audit_rows(feeds.purchases(spark, tables_dir))


def retail_outputs() -> dict:
    """The outputs fed by one read of the masked purchases, as functions of it."""
    return {
        "patterns": lambda p: patterns(p),
        "rewards": lambda p: rewards(p).drop("log_time"),
        "purchases": lambda p: over_min_price(p).select("log_offset", F.unix_millis("purchaseDate").alias("purchase_key"), *PURCHASE_FIELDS),
        "coffee": lambda p: p.where(route_column(F.col("department")) == COFFEE).select("log_offset", *PURCHASE_FIELDS),
        "electronics": lambda p: p.where(route_column(F.col("department")) == ELECTRONICS).select("log_offset", *PURCHASE_FIELDS),
        "audit": lambda p: audit_rows(p),
    }


def retail_fanout_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole retail job into a new folder; how many rows did it write to each output?"""
    counts = run_retail_job(spark, tables_dir, work_folder(spark, "retail"))
    return spark.createDataFrame(list(counts.items()), "output string, rows bigint")


def run_retail_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write every retail output and the rejects from one read of the purchase topic.

    Returns the rows written per output.
    """
    from eventide.sources import records as R
    from eventide.sources.sinks import fan_out
    from eventide.sources.topics import distinct_records

    d = feeds.decoded(spark, tables_dir, "purchase_feed", R.PURCHASE)
    # Only rejects need their payload; without the others' the shuffle is smaller.
    once = distinct_records(d.withColumn("msg_value", F.when(F.col("reject_reason").isNotNull(), F.col("msg_value"))))
    outputs = {name: lambda rows, make=make: make(masked(R.accepted(rows))) for name, make in retail_outputs().items()}
    return fan_out(once, {**outputs, "rejects": R.rejected}, out_dir)


def zip_daily_purchase_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and amount per zip code and UTC day."""
    p = feeds.purchases(spark, tables_dir).where(F.col("purchaseDate").isNotNull())
    return p.groupBy("zipCode", utc_day(F.col("purchaseDate")).alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(amount()).alias("amount")
    )


REWARD_COLUMNS = ["log_offset", "customerKey", "customerId", "purchaseTotal", "currentRewardPoints", "totalRewardPoints", "daysFromLastPurchase"]


def rewards_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the customer's reward points accumulated so far in arrival order."""
    p = feeds.purchases(spark, tables_dir, ["log_time", "customerId", "firstName", "lastName", "price", "quantity"])
    r = rewards(p.where(F.col("customerId").isNotNull())).drop("totalRewardPoints")
    r = running_sum(
        r, "customerKey", ["log_time", "log_offset"], "currentRewardPoints", "totalRewardPoints", chunk_seconds=feeds.chunk_seconds(spark)
    )
    return r.select(*REWARD_COLUMNS)


def whole_points(total: float) -> int | None:
    """:func:`points` of one amount."""
    return int(total) if -(2.0**63) <= total < 2.0**63 else None


def added(balance: int | None, points: int | None) -> int | None:
    """A balance after more points. It stays unknown once 64 bits can't hold it."""
    after = None if balance is None else balance + (points or 0)
    return after if after is not None and -(2**63) <= after < 2**63 else None


class RewardAccumulator(StatefulTransformer):
    """User code: keeps a customer's point balance and stamps it on each purchase."""

    def init(self):
        return 0

    def transform(self, record: dict, state):
        total = record["price"] * record["quantity"]
        points = whole_points(total)
        state = added(state, points)
        row = {
            "log_offset": record["log_offset"],
            "customerKey": record["customerId"],
            "customerId": f"{_java_str(record['lastName'])},{_java_str(record['firstName'])}",
            "purchaseTotal": total,
            "currentRewardPoints": points,
            "totalRewardPoints": state,
            "daysFromLastPurchase": 0,
        }
        return row, state


def _java_str(v) -> str:
    return "null" if v is None else str(v)


REWARD_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("customerKey", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("purchaseTotal", T.DoubleType()),
        T.StructField("currentRewardPoints", T.LongType()),
        T.StructField("totalRewardPoints", T.LongType()),
        T.StructField("daysFromLastPurchase", T.IntegerType()),
    ]
)


def rewards_running_total_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running reward points computed by opaque per-customer user code."""
    p = feeds.purchases(spark, tables_dir).where(F.col("customerId").isNotNull())
    p = p.select("log_offset", "log_time", "customerId", "firstName", "lastName", "price", "quantity")
    return transform_with_state(p, "customerId", ["log_time", "log_offset"], RewardAccumulator(), REWARD_SCHEMA)


def reward_balances(purchases: DataFrame) -> DataFrame:
    """Points, purchases and last purchase of each customer, on a batch or a stream."""
    return purchases.where(F.col("customerId").isNotNull()).groupBy(F.col("customerId").alias("customerKey")).agg(
        F.try_sum(points(amount())).alias("points"),
        F.count(F.lit(1)).alias("purchases"),
        F.max_by("log_offset", arrival_order()).alias("last_offset"),
    )


def latest_reward_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current reward balance, purchase count and last purchase offset."""
    return reward_balances(feeds.purchases(spark, tables_dir))


def _correlate(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    return correlate(feeds.purchases(spark, tables_dir), how)


def correlate(purchases: DataFrame, how: str = "inner") -> DataFrame:
    """Coffee/electronics pairs of one customer within 20 minutes, on a batch or a stream.

    On a stream the purchases must carry a watermark on ``purchaseDate``; it
    bounds the join state and releases unmatched rows once their window closes.
    """
    route = route_column(F.col("department"))
    rows = purchases.where(route.isNotNull()).select(
        "customerId", "log_offset", "itemPurchased", "price", "purchaseDate", (route == COFFEE).alias("is_coffee")
    )
    pairs = pairs_within(rows, "customerId", "purchaseDate", "is_coffee", CORRELATION_SECONDS, how)
    return pairs.select(
        F.col("left.log_offset").alias("coffee_offset"), F.col("right.log_offset").alias("electronics_offset"), "customerId",
        F.array_compact(F.array("left.itemPurchased", "right.itemPurchased")).alias("itemsPurchased"),
        (F.coalesce("left.price", F.lit(0.0)) + F.coalesce("right.price", F.lit(0.0))).alias("totalAmount"),
        F.col("left.purchaseDate").alias("firstPurchaseTime"), F.col("right.purchaseDate").alias("secondPurchaseTime"),
    )


def correlate_coffee_electronics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coffee and electronics purchases of one customer within 20 minutes of each other."""
    return _correlate(spark, tables_dir, "inner")


def correlate_coffee_electronics_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation plus coffee purchases without a match."""
    return _correlate(spark, tables_dir, "left")


def correlate_coffee_electronics_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation plus unmatched purchases of both sides."""
    return _correlate(spark, tables_dir, "full")


def coffee_share_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a store's electronics buyers also had coffee within 20 minutes, per UTC day?

    The coffee may come from any store and from the neighbouring day.
    """
    route = route_column(F.col("department"))
    p = feeds.purchases(spark, tables_dir, ["customerId", "storeId", "department", "purchaseDate"]).where(route.isNotNull())
    bought = has_partner(p.withColumn("is_coffee", route == COFFEE), "customerId", "purchaseDate", "is_coffee", CORRELATION_SECONDS, "coffee_near")
    return bought.groupBy("storeId", utc_day(F.col("purchaseDate")).alias("day")).agg(
        F.count(F.lit(1)).alias("electronics"), F.count_if("coffee_near").alias("with_coffee")
    ).withColumn("share", F.col("with_coffee") / F.col("electronics"))


def published(purchases: DataFrame, partitions: int = OUTPUT_PARTITIONS) -> DataFrame:
    """Masked purchases as keyed JSON records, with the output partition of their customer."""
    date_text = format_payload_date(F.col("purchaseDate"))
    key = F.to_json(F.struct(F.col("customerId"), date_text.alias("transactionDate")))
    value_fields = [date_text.alias("purchaseDate") if f == "purchaseDate" else F.col(f) for f in PAYLOAD_ORDER]
    return purchases.withColumns({
        "msg_key": key, "msg_value": F.to_json(F.struct(*value_fields)), "out_partition": F.pmod(F.xxhash64("customerId"), F.lit(partitions)).cast("int")})


def publish_purchases_by_purchase_key(spark: SparkSession, tables_dir: str, partitions: int = OUTPUT_PARTITIONS) -> DataFrame:
    """Masked purchases as JSON records keyed by (customerId, purchase time).

    ``out_partition`` is a hash of the customer id, so all of a customer's
    records go to the same output partition.
    """
    p = published(masked(feeds.purchases(spark, tables_dir)), partitions)
    return p.select("log_offset", "customerId", "msg_key", "msg_value", "out_partition")


def write_purchases_by_customer(df: DataFrame, path: str) -> None:
    """Write published purchases with one output partition per customer hash.

    Every task adds its own files to the partitions, so nothing is shuffled and
    the number of writers grows with the input.
    """
    df.write.mode("overwrite").partitionBy("out_partition").parquet(path)


def stamp_processing_time(spark: SparkSession, tables_dir: str, clock: Column | None = None) -> DataFrame:
    """Each purchase stamped with the wall-clock time of processing.

    ``clock`` defaults to ``current_timestamp()``, one value per query (per
    micro-batch on a stream); tests pass a fixed literal.
    """
    clock = F.current_timestamp() if clock is None else clock
    return feeds.purchases(spark, tables_dir).select("log_offset", *PURCHASE_FIELDS, clock.alias("processed_at"))


def decode_beer_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed beer purchases."""
    return feeds.beers(spark, tables_dir).select("log_offset", "currency", "totalSale", "numberCases", "beerType")


def beer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.beer_rejects(spark, tables_dir)


def to_dollars(total: Column, currency: Column, rates: dict[str, float] = CURRENCY_RATES) -> Column:
    """Amount in dollars: ``total / rate``; null for a missing or unknown currency."""
    rate_map = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_divide(total, F.try_element_at(rate_map, currency))


def convert_beer_to_dollars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each beer sale in dollars."""
    b = feeds.beers(spark, tables_dir)
    return b.select("log_offset", "currency", "totalSale", to_dollars(F.col("totalSale"), F.col("currency")).alias("dollars"))


def beer_sales_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, cases and dollar revenue per beer type."""
    b = feeds.beers(spark, tables_dir)
    return b.groupBy("beerType").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("numberCases").cast("long")).alias("cases"),
        F.sum(to_dollars(F.col("totalSale"), F.col("currency"))).alias("dollars"),
    )
