"""Stock-desk jobs over the trade, ticker, click, company, customer-name and news topics.

Trades are decoded once per record; ``event_time`` is the trade's own time,
else the record's log time. Symbols, industries and customer ids compare
exactly (case and spaces matter).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import chunk_id, hour_start
from eventide.operators.joins import as_of_join, lookup_join
from eventide.operators.ranking import top_k
from eventide.operators.windows import sessions, window_counts
from eventide.operators.running import moving_stats
from eventide.plans import feeds
from eventide.sources.changelog import latest_per_key
from eventide.sources.topics import arrival_order

# Grouping key of windowed trade counts: the trade summary's (customer, ticker, industry).
SUMMARY_KEYS = ["customerId", "symbol", "industry"]
# Trade columns each family of jobs reads; only these pass the dedup shuffle.
SESSION_COLUMNS = [*SUMMARY_KEYS, "event_time"]
VOLUME_COLUMNS = ["symbol", "shares", "industry", "log_time"]
SESSION_GAP_SECONDS = 20
WINDOW_SECONDS = 20
HOP_SECONDS = 5
TOP_K = 5
MOVING_WINDOW_TRADES = 20
# Late trades are accepted while their session is retained.
RETENTION_SECONDS = 15 * 60
# Ticker table changes are coalesced per key within each commit interval.
COMMIT_INTERVAL_SECONDS = 10


def decode_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade table, one row per decodable trade record."""
    t = feeds.trades(spark, tables_dir)
    return t.select(
        "log_offset", "log_time", "symbol", "sector", "industry", "shares", "sharePrice", "customerId", "transactionTimestamp", "purchase"
    )


def trade_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records that could not be decoded, with their raw payload."""
    return feeds.trade_rejects(spark, tables_dir)


def trade_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with its event time (own timestamp, else log time)."""
    return feeds.trades(spark, tables_dir, ["symbol", "event_time"]).select("log_offset", "symbol", "event_time")


def share_volume(trades: DataFrame) -> DataFrame:
    """Total shares per symbol and the industry of the symbol's first trade."""
    return (
        trades.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.sum(F.col("shares").cast("long")).alias("shares"),
            F.min_by("industry", arrival_order()).alias("industry"),
        )
    )


def share_volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares traded per symbol, sales and purchases alike, with its first industry."""
    return share_volume(feeds.trades(spark, tables_dir, VOLUME_COLUMNS)).select("symbol", "shares", "industry")


def top5(volumes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest symbols per industry by shares, ties by symbol."""
    ranked = top_k(volumes.where(F.col("industry").isNotNull()), ["industry"], [F.col("shares").desc(), F.col("symbol").asc()], k)
    return ranked.select("industry", F.col("rank").cast("int").alias("rank"), "symbol", "shares")


def top5_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which five symbols trade the most shares in each industry?"""
    return top5(share_volume(feeds.trades(spark, tables_dir, VOLUME_COLUMNS)))


def top5_report_lines(ranked: DataFrame) -> DataFrame:
    """One line per industry such as ``1)AAAA:12,345 2)BBBB:900 `` (trailing space)."""
    entry = F.format_string("%d)%s:%s ", F.col("rank"), F.col("symbol"), F.format_number(F.col("shares"), 0))
    return (
        ranked.groupBy("industry")
        .agg(F.sort_array(F.collect_list(F.struct("rank", entry.alias("text")))).alias("_e"))
        .select("industry", F.array_join(F.transform("_e", lambda e: e["text"]), "").alias("report"))
    )


def top5_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text report of each industry's five largest symbols by traded shares."""
    return top5_report_lines(top5_by_industry(spark, tables_dir))


def reduce_stock_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: the first trade's fields, with shares summed over all trades."""
    t = feeds.trades(spark, tables_dir).where(F.col("symbol").isNotNull())
    first = F.min_by(F.struct("sector", "industry", "sharePrice", "customerId", "transactionTimestamp", "purchase"), arrival_order())
    agg = t.groupBy("symbol").agg(first.alias("_f"), F.sum(F.col("shares").cast("long")).alias("shares"))
    return agg.select(
        "symbol", "_f.sector", "_f.industry", "shares", "_f.sharePrice", "_f.customerId", "_f.transactionTimestamp", "_f.purchase"
    )


def industry_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and shares per industry and UTC hour of event time."""
    t = feeds.trades(spark, tables_dir, ["industry", "event_time", "shares"]).where(F.col("industry").isNotNull())
    return t.groupBy("industry", hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("shares").cast("long")).alias("shares")
    )


def top5_by_industry_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and industry, the five symbols with the most shares traded."""
    t = feeds.trades(spark, tables_dir, ["symbol", "industry", "event_time", "shares"])
    t = t.where(F.col("symbol").isNotNull() & F.col("industry").isNotNull())
    sums = t.groupBy(hour_start(F.col("event_time")).alias("hour_start"), "industry", "symbol").agg(
        F.sum(F.col("shares").cast("long")).alias("shares")
    )
    ranked = top_k(sums, ["hour_start", "industry"], [F.col("shares").desc(), F.col("symbol").asc()], TOP_K)
    return ranked.select("hour_start", "industry", F.col("rank").cast("int").alias("rank"), "symbol", "shares")


def symbol_hourly_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and UTC hour of event time."""
    t = feeds.trades(spark, tables_dir, ["symbol", "event_time", "shares", "sharePrice"]).where(F.col("symbol").isNotNull())
    agg = t.groupBy("symbol", hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.sum(F.col("shares").cast("long")).alias("shares"), F.sum(F.col("sharePrice") * F.col("shares")).alias("value")
    )
    return agg.withColumn("averagePrice", F.try_divide(F.col("value"), F.col("shares")))


def approx_distinct_traders_per_symbol(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per symbol (relative std. error ``rsd``)."""
    t = feeds.trades(spark, tables_dir, ["symbol", "customerId"]).where(F.col("symbol").isNotNull())
    return t.groupBy("symbol").agg(F.approx_count_distinct("customerId", rsd).cast("long").alias("traders"))


def approx_trade_share_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of trade size per industry (rank error about 1/accuracy)."""
    t = feeds.trades(spark, tables_dir, ["industry", "shares"]).where(F.col("industry").isNotNull())
    q = t.groupBy("industry").agg(F.percentile_approx("shares", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("industry", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def trade_sessions(trades: DataFrame, keys: list[str] = SUMMARY_KEYS, aggs: dict | None = None) -> DataFrame:
    """Inactivity sessions of trades per key on event time."""
    chunk = feeds.chunk_seconds(trades.sparkSession)
    return sessions(trades, keys, "event_time", SESSION_GAP_SECONDS, aggs or {"trade_count": ("count", None)}, chunk_seconds=chunk)


def session_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per (customer, symbol, industry) session closed by 20 s of inactivity."""
    return trade_sessions(feeds.trades(spark, tables_dir, SESSION_COLUMNS)).select(*SUMMARY_KEYS, "session_start", "session_end", "trade_count")


def customer_trade_session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer session (any symbol): total shares, total value and average price."""
    t = feeds.trades(spark, tables_dir, ["customerId", "event_time", "shares", "sharePrice"]).where(F.col("customerId").isNotNull())
    t = t.withColumn("_value", F.col("sharePrice") * F.col("shares")).withColumn("_shares", F.col("shares").cast("long"))
    s = trade_sessions(t, ["customerId"], {"totalShares": ("sum", "_shares"), "totalPrice": ("sum", "_value")})
    return s.select(
        "customerId", "session_start", "session_end", F.col("totalShares").cast("long").alias("totalShares"), "totalPrice",
        F.try_divide(F.col("totalPrice"), F.col("totalShares")).alias("averagePrice"),
    )


def with_lateness(trades: DataFrame, newest_before: datetime | None = None, retention_seconds: int = RETENTION_SECONDS, chunk_seconds: int = 60) -> DataFrame:
    """Add ``late``: did the trade come more than ``retention_seconds`` of event time behind one that arrived earlier?

    ``newest_before`` is the largest event time of trades that arrived before all of these.
    The running maximum is computed per log-time chunk plus a prefix over the
    small table of chunk maxima, so no single task sees the whole feed.
    """
    c = trades.withColumn("_c", chunk_id(F.col("log_time"), chunk_seconds))
    w = Window.partitionBy("_c").orderBy("log_time", "log_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local_max", F.max("event_time").over(w))
    # Counted and joined null-safely: otherwise Spark would read the trades anew for the chunk maxima.
    chunk_max = c.groupBy("_c").agg(F.max("event_time").alias("_m"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    earlier = F.max("_m").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1))
    before = chunk_max.select(F.col("_c").alias("_bc"), earlier.alias("_before"))
    stamped = lookup_join(local, before, F.col("_c").eqNullSafe(F.col("_bc")), "inner")
    stream_time = F.greatest("_local_max", "_before", F.lit(newest_before).cast("timestamp"))
    late = F.col("event_time") < stream_time - F.expr(f"INTERVAL {retention_seconds} SECONDS")
    return stamped.withColumn("late", F.coalesce(late, F.lit(False))).drop("_c", "_bc", "_local_max", "_before")


def late_trade_session_counts(
    spark: SparkSession, tables_dir: str, retention_seconds: int = RETENTION_SECONDS, chunk_seconds: int = 60
) -> DataFrame:
    """Session counts that accept a late trade only while its window is retained.

    Trades more than ``retention_seconds`` behind an earlier arrival are
    dropped, as a stream with such a watermark would drop them; the rest form sessions.
    """
    trades = feeds.trades(spark, tables_dir, [*SESSION_COLUMNS, "log_time"])
    on_time = with_lateness(trades, None, retention_seconds, chunk_seconds).where("not late")
    return trade_sessions(on_time).select(*SUMMARY_KEYS, "session_start", "session_end", "trade_count")


def latest_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_key(feeds.raw_topic(spark, tables_dir, "news_log"))


def latest_news_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each industry's latest headline, deletes applied."""
    return latest_news(spark, tables_dir).select(
        F.col("msg_key").alias("industry"), F.col("msg_value").alias("headline"), "log_time", "log_offset"
    )


def latest_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current company name per symbol, deletes applied."""
    return latest_per_key(feeds.raw_topic(spark, tables_dir, "company_log")).select(
        F.col("msg_key").alias("symbol"), F.col("msg_value").alias("companyName"), "log_offset"
    )


def latest_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer name per trader id, deletes applied."""
    return latest_per_key(feeds.raw_topic(spark, tables_dir, "customer_names")).select(
        F.col("msg_key").alias("customerId"), F.col("msg_value").alias("customerName"), "log_offset"
    )


def session_counts_with_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts with the industry's latest news as of the session's last trade."""
    s = trade_sessions(feeds.trades(spark, tables_dir, SESSION_COLUMNS)).withColumnRenamed("trade_count", "summaryCount")
    news = feeds.topic(spark, tables_dir, "news_log").select(F.col("msg_key").alias("industry"), "log_time", "log_offset", "msg_value")
    joined = as_of_join(
        s, news, "industry", stream_time="session_end", how="left", chunk_seconds=feeds.chunk_seconds(spark)
    ).withColumnRenamed("table_value", "news")
    message = F.format_string("%d shares purchased %s related news [%s]", F.col("summaryCount"), F.col("symbol"), F.col("news"))
    return joined.select(*SUMMARY_KEYS, "session_start", "session_end", "summaryCount", "news", message.alias("message"))


def session_counts_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts enriched with the final company and customer names."""
    s = trade_sessions(feeds.trades(spark, tables_dir, SESSION_COLUMNS)).withColumnRenamed("trade_count", "summaryCount")
    companies = latest_company_names(spark, tables_dir).select("symbol", "companyName")
    names = latest_customer_names(spark, tables_dir).select("customerId", "customerName")
    out = lookup_join(s, companies, "symbol", "left")
    out = lookup_join(out, names, "customerId", "left")
    return out.select(*SUMMARY_KEYS, "session_start", "session_end", "summaryCount", "customerName", "companyName")


def encode_trade_summaries_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched session summaries as keyed JSON records, null fields omitted."""
    s = session_counts_with_names(spark, tables_dir)
    value = F.to_json(
        F.struct(
            "customerId", F.col("symbol").alias("stockTicker"), "industry", "summaryCount", "customerName", "companyName"
        )
    )
    return s.select(*SUMMARY_KEYS, "session_start", "session_end", F.col("customerId").alias("msg_key"), value.alias("msg_value"))


def tumbling_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per (customer, symbol, industry) in epoch-aligned 20 s windows."""
    return window_counts(feeds.trades(spark, tables_dir, SESSION_COLUMNS), SUMMARY_KEYS, "event_time", WINDOW_SECONDS)


def hopping_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per (customer, symbol, industry) in 20 s windows starting every 5 s."""
    return window_counts(feeds.trades(spark, tables_dir, SESSION_COLUMNS), SUMMARY_KEYS, "event_time", WINDOW_SECONDS, HOP_SECONDS)


def cogroup_clicks_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and 20 s window, its clicks and its trades as two sorted lists."""
    c = feeds.clicks(spark, tables_dir).where(F.col("symbol").isNotNull() & F.col("click_time").isNotNull())
    t = feeds.trades(spark, tables_dir, ["symbol", "event_time", "customerId", "shares"]).where(F.col("symbol").isNotNull())
    click_type = "struct<click_time:timestamp,log_offset:bigint,link:string>"
    trade_type = "struct<event_time:timestamp,log_offset:bigint,customerId:string,shares:int>"
    click = F.struct("click_time", "log_offset", "link")
    trade = F.struct("event_time", "log_offset", "customerId", "shares")
    both = c.select(
        "symbol", F.col("click_time").alias("_t"), click.alias("_click"), F.lit(None).cast(trade_type).alias("_trade")
    ).unionByName(
        t.select("symbol", F.col("event_time").alias("_t"), F.lit(None).cast(click_type).alias("_click"), trade.alias("_trade"))
    )
    g = both.groupBy("symbol", F.window("_t", f"{WINDOW_SECONDS} seconds").alias("_w")).agg(
        F.sort_array(F.collect_list("_click")).alias("clicks"), F.sort_array(F.collect_list("_trade")).alias("trades")
    )
    return g.select("symbol", F.col("_w.start").alias("window_start"), "clicks", "trades")


def stock_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, 20-trade moving averages of price and volume, and deviations.

    ``priceDifferential`` is the percent deviation of the price from the mean
    of the previous 20 prices (0.0 until 20 earlier trades exist, null if that
    mean is 0); ``shareDifferential`` likewise for shares.
    """
    t = feeds.trades(spark, tables_dir, ["log_time", "symbol", "sharePrice", "shares"]).where(F.col("symbol").isNotNull())
    t = t.select("log_offset", "log_time", "symbol", F.col("sharePrice"), F.col("shares"), F.col("shares").cast("double").alias("_vol"))
    m = moving_stats(
        t, "symbol", ["log_time", "log_offset"], {"sharePrice": "price", "_vol": "volume"}, MOVING_WINDOW_TRADES,
        chunk_seconds=feeds.chunk_seconds(spark),
    )

    def deviation(value: Column, prev_avg: Column) -> Column:
        return F.when(prev_avg.isNull(), F.lit(0.0)).otherwise((F.try_divide(value, prev_avg) - 1) * 100)

    return m.select(
        "log_offset",
        "symbol",
        F.col("sharePrice").alias("currentPrice"),
        deviation(F.col("sharePrice"), F.col("price_prev_avg")).alias("priceDifferential"),
        deviation(F.col("_vol"), F.col("volume_prev_avg")).alias("shareDifferential"),
        F.col("shares").alias("currentShareVolume"),
        F.col("price_avg").alias("currentAveragePrice"),
        F.col("volume_avg").alias("currentAverageVolume"),
    )


def trades_with_ticker_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with its symbol's ticker price current when the trade arrived."""
    t = feeds.trades(spark, tables_dir, ["log_time", "symbol", "sharePrice"]).where(F.col("symbol").isNotNull())
    ticks = feeds.tickers(spark, tables_dir).select(F.col("msg_key").alias("symbol"), "log_time", "log_offset", "price")
    j = as_of_join(t, ticks, "symbol", stream_time="log_time", table_value="price", how="left", chunk_seconds=feeds.chunk_seconds(spark))
    return j.select("log_offset", "symbol", "sharePrice", F.col("table_value").alias("ticker_price"))


def latest_ticker_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker topic as a table: each symbol's latest price, deletes applied."""
    last = latest_per_key(feeds.raw_topic(spark, tables_dir, "ticker_feed"))
    return last.select(
        F.col("msg_key").alias("symbol"), F.from_json("msg_value", "price double")["price"].alias("price"), "log_offset"
    )


def portfolio_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each trader hold of each symbol, and what is it worth at the latest price?"""
    t = feeds.trades(spark, tables_dir, ["customerId", "symbol", "shares", "purchase"])
    shares = F.col("shares").cast("long")
    held = t.where(F.col("customerId").isNotNull() & F.col("symbol").isNotNull()).groupBy("customerId", "symbol").agg(
        F.sum(F.when(F.col("purchase"), shares).otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("purchase"), 0).otherwise(shares)).alias("sold"),
    )
    for table, key in (
        (latest_ticker_prices(spark, tables_dir), "symbol"),
        (latest_company_names(spark, tables_dir), "symbol"),
        (latest_customer_names(spark, tables_dir), "customerId"),
    ):
        held = lookup_join(held, table.drop("log_offset"), key, "left")
    position = F.col("bought") - F.col("sold")
    return held.select(
        "customerId", "symbol", "customerName", "companyName", "bought", "sold", position.alias("position"), "price",
        (position * F.col("price")).alias("marketValue"),
    )


def ticker_price_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker topic as a stream: every price record, deletes left out."""
    t = feeds.tickers(spark, tables_dir).where(F.col("msg_value").isNotNull())
    return t.select("log_offset", "log_time", F.col("msg_key").alias("symbol"), "price")


def ticker_change_log(spark: SparkSession, tables_dir: str, interval_seconds: int = COMMIT_INTERVAL_SECONDS) -> DataFrame:
    """The ticker table's change stream, coalesced to the last change per symbol
    in each commit interval of log time. A delete appears with a null price."""
    t = feeds.tickers(spark, tables_dir).where(F.col("msg_key").isNotNull())
    bucket = F.timestamp_micros(chunk_id(F.col("log_time"), interval_seconds) * F.lit(interval_seconds * 1_000_000))
    last = t.groupBy(F.col("msg_key").alias("symbol"), bucket.alias("interval_start")).agg(
        F.max_by(F.struct("price", "log_offset", "log_time", F.col("msg_value").isNull().alias("deleted")), arrival_order()).alias("_l")
    )
    return last.select("symbol", "interval_start", "_l.price", F.col("_l.deleted").alias("deleted"), "_l.log_offset", "_l.log_time")


def decode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click events with their click time."""
    return feeds.clicks(spark, tables_dir).select("log_offset", "symbol", "link", "click_time")


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.click_rejects(spark, tables_dir)


def click_counts_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per symbol and UTC hour of click time."""
    c = feeds.clicks(spark, tables_dir).where(F.col("symbol").isNotNull() & F.col("click_time").isNotNull())
    return c.groupBy("symbol", hour_start(F.col("click_time")).alias("hour_start")).agg(F.count(F.lit(1)).alias("clicks"))


def load_topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade topic once per record, payloads untouched."""
    return feeds.topic(spark, tables_dir, "trade_feed").select("log_offset", "log_partition", "log_time", "msg_key", "msg_value")


def read_many_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker and click topics as one DataFrame tagged with topic, partition and offset."""
    from eventide.sources.topics import read_many_topics as read_many, table_path

    both = read_many(spark, {"ticker": table_path(tables_dir, "ticker_feed"), "clicks": table_path(tables_dir, "click_feed")})
    return both.select("topic", "log_partition", "log_offset", "log_time", "msg_key", "msg_value")
