"""DuckDB reference queries for the stock-desk jobs (see :mod:`eventide.plans.stocks`)."""

from __future__ import annotations

from eventide.plans.feeds_sql import CLICKS, TRADES, bucket, latest

_HOUR = bucket("event_time", 3600)

DECODE_TRADES = f"""WITH {TRADES}
SELECT log_offset, log_time, symbol, sector, industry, shares, sharePrice, customerId, transactionTimestamp, purchase FROM trades"""

TRADE_EVENT_TIME = f"""WITH {TRADES}
SELECT log_offset, symbol, event_time FROM trades"""

_SHARE_VOLUME = f"""{TRADES},
volume AS (
    SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares,
           arg_min(industry, (log_time, log_offset)) AS industry
    FROM trades WHERE symbol IS NOT NULL GROUP BY symbol
)"""

SHARE_VOLUME_BY_SYMBOL = f"""WITH {_SHARE_VOLUME}
SELECT symbol, shares, industry FROM volume"""

_TOP5 = f"""{_SHARE_VOLUME},
ranked AS (
    SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS INTEGER) AS rank, symbol, shares
    FROM volume WHERE industry IS NOT NULL
    QUALIFY rank <= 5
)"""

TOP5_BY_INDUSTRY = f"""WITH {_TOP5}
SELECT industry, rank, symbol, shares FROM ranked"""

TOP5_REPORT = f"""WITH {_TOP5}
SELECT industry, string_agg(CAST(rank AS VARCHAR) || ')' || symbol || ':' || format('{{:,}}', shares) || ' ', '' ORDER BY rank) AS report
FROM ranked GROUP BY industry"""

REDUCE_STOCK_TRANSACTIONS = f"""WITH {TRADES},
firsts AS (
    SELECT * FROM trades WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_time, log_offset) = 1
),
totals AS (SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares FROM trades WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT f.symbol, f.sector, f.industry, t.shares, f.sharePrice, f.customerId, f.transactionTimestamp, f.purchase
FROM firsts f JOIN totals t USING (symbol)"""

INDUSTRY_VOLUME_HOURLY = f"""WITH {TRADES}
SELECT industry, {_HOUR} AS hour_start, count(*) AS trades, CAST(sum(shares) AS BIGINT) AS shares
FROM trades WHERE industry IS NOT NULL GROUP BY ALL"""

TOP5_BY_INDUSTRY_HOURLY = f"""WITH {TRADES},
sums AS (
    SELECT {_HOUR} AS hour_start, industry, symbol, CAST(sum(shares) AS BIGINT) AS shares
    FROM trades WHERE symbol IS NOT NULL AND industry IS NOT NULL GROUP BY ALL
)
SELECT hour_start, industry, CAST(row_number() OVER (PARTITION BY hour_start, industry ORDER BY shares DESC, symbol) AS INTEGER) AS rank, symbol, shares
FROM sums QUALIFY rank <= 5"""

SYMBOL_HOURLY_AVERAGE_PRICE = f"""WITH {TRADES},
agg AS (
    SELECT symbol, {_HOUR} AS hour_start, CAST(sum(shares) AS BIGINT) AS shares, sum(sharePrice * shares) AS value
    FROM trades WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, hour_start, shares, value, CASE WHEN shares = 0 THEN NULL ELSE value / shares END AS averagePrice FROM agg"""


def _sessions(keys: list[str], where: str = "true", measures: str = "count(*) AS trade_count") -> str:
    part = ", ".join(keys)
    return f"""gaps AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 20 SECONDS THEN 1 ELSE 0 END AS is_new
    FROM trades WHERE {where}
    WINDOW w AS (PARTITION BY {part} ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY {part} ORDER BY event_time, is_new DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM gaps
),
sessions AS (
    SELECT {part}, min(event_time) AS session_start, max(event_time) AS session_end, {measures}
    FROM numbered GROUP BY {part}, sid
)"""


_KEYS = ["customerId", "symbol", "industry"]

SESSION_TRADE_COUNTS = f"""WITH {TRADES},
{_sessions(_KEYS)}
SELECT customerId, symbol, industry, session_start, session_end, trade_count FROM sessions"""

CUSTOMER_TRADE_SESSION_TOTALS = f"""WITH {TRADES},
{_sessions(["customerId"], "customerId IS NOT NULL", "CAST(sum(shares) AS BIGINT) AS totalShares, sum(sharePrice * shares) AS totalPrice")}
SELECT customerId, session_start, session_end, totalShares, totalPrice,
       CASE WHEN totalShares = 0 THEN NULL ELSE totalPrice / totalShares END AS averagePrice
FROM sessions"""

SESSION_COUNTS_WITH_NEWS = f"""WITH {TRADES},
{_sessions(_KEYS)},
news AS (SELECT DISTINCT * FROM news_log WHERE msg_key IS NOT NULL),
matched AS (
    SELECT s.*, n.msg_value AS news_value, n.log_time AS n_time, n.log_offset AS n_offset
    FROM sessions s LEFT JOIN news n ON n.msg_key = s.industry AND n.log_time <= s.session_end
    QUALIFY row_number() OVER (PARTITION BY s.customerId, s.symbol, s.industry, s.session_start ORDER BY n.log_time DESC NULLS LAST, n.log_offset DESC NULLS LAST) = 1
)
SELECT customerId, symbol, industry, session_start, session_end, trade_count AS summaryCount, news_value AS news,
       CAST(trade_count AS VARCHAR) || ' shares purchased ' || COALESCE(symbol, 'null') || ' related news [' || COALESCE(news_value, 'null') || ']' AS message
FROM matched"""

_NAMED_SESSIONS = f"""{TRADES},
{_sessions(_KEYS)},
{latest("companies", "company_log")},
{latest("clients", "customer_names")},
named AS (
    SELECT s.customerId, s.symbol, s.industry, s.session_start, s.session_end, s.trade_count AS summaryCount,
           cl.msg_value AS customerName, co.msg_value AS companyName
    FROM sessions s
    LEFT JOIN companies co ON co.msg_key = s.symbol
    LEFT JOIN clients cl ON cl.msg_key = s.customerId
)"""

SESSION_COUNTS_WITH_NAMES = f"""WITH {_NAMED_SESSIONS}
SELECT * FROM named"""


def _json_field(name: str, expr: str, numeric: bool = False) -> str:
    value = f"CAST({expr} AS VARCHAR)" if numeric else f"CAST(to_json({expr}) AS VARCHAR)"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE '\"{name}\":' || {value} END"


ENCODE_TRADE_SUMMARIES_JSON = f"""WITH {_NAMED_SESSIONS}
SELECT customerId, symbol, industry, session_start, session_end, customerId AS msg_key,
       '{{' || concat_ws(',', {_json_field("customerId", "customerId")}, {_json_field("stockTicker", "symbol")},
                        {_json_field("industry", "industry")}, {_json_field("summaryCount", "summaryCount", True)},
                        {_json_field("customerName", "customerName")}, {_json_field("companyName", "companyName")}) || '}}' AS msg_value
FROM named"""


def _window_counts(step: int) -> str:
    return f"""WITH {TRADES},
starts AS (
    SELECT customerId, symbol, industry,
           {bucket("event_time", step)} - to_microseconds(k * {step * 1_000_000}) AS window_start
    FROM trades, range(0, {20 // step}) r(k)
)
SELECT customerId, symbol, industry, window_start, window_start + INTERVAL 20 SECONDS AS window_end, count(*) AS trade_count
FROM starts GROUP BY ALL"""


TUMBLING_TRADE_COUNTS = _window_counts(20)
HOPPING_TRADE_COUNTS = _window_counts(5)

COGROUP_CLICKS_TRADES = f"""WITH {TRADES}, {CLICKS},
c AS (
    SELECT symbol, {bucket("click_time", 20)} AS window_start,
           list({{'click_time': click_time, 'log_offset': log_offset, 'link': link}} ORDER BY click_time, log_offset, link) AS clicks
    FROM clicks WHERE symbol IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT symbol, {bucket("event_time", 20)} AS window_start,
           list({{'event_time': event_time, 'log_offset': log_offset, 'customerId': customerId, 'shares': shares}}
                ORDER BY event_time, log_offset, customerId NULLS FIRST, shares) AS trades
    FROM trades WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, window_start, COALESCE(c.clicks, []) AS clicks, COALESCE(t.trades, []) AS trades
FROM c FULL OUTER JOIN t USING (symbol, window_start)"""

STOCK_PERFORMANCE = f"""WITH {TRADES},
w AS (
    SELECT log_offset, symbol, sharePrice, shares,
           count(*) OVER last20 AS n_cur, avg(sharePrice) OVER last20 AS avg_price, avg(shares) OVER last20 AS avg_volume,
           count(*) OVER prev20 AS n_prev, avg(sharePrice) OVER prev20 AS prev_price, avg(shares) OVER prev20 AS prev_volume
    FROM trades WHERE symbol IS NOT NULL
    WINDOW last20 AS (PARTITION BY symbol ORDER BY log_time, log_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           prev20 AS (PARTITION BY symbol ORDER BY log_time, log_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT log_offset, symbol, sharePrice AS currentPrice,
       CASE WHEN n_prev < 20 THEN 0.0 WHEN prev_price = 0 THEN NULL ELSE (sharePrice / prev_price - 1) * 100 END AS priceDifferential,
       CASE WHEN n_prev < 20 THEN 0.0 WHEN prev_volume = 0 THEN NULL ELSE (shares / prev_volume - 1) * 100 END AS shareDifferential,
       shares AS currentShareVolume,
       CASE WHEN n_cur = 20 THEN avg_price END AS currentAveragePrice,
       CASE WHEN n_cur = 20 THEN avg_volume END AS currentAverageVolume
FROM w"""

TRADES_WITH_TICKER_PRICE = f"""WITH {TRADES},
ticks AS (SELECT DISTINCT * FROM ticker_feed),
matched AS (
    SELECT t.log_offset, t.symbol, t.sharePrice, k.msg_value AS tick_value
    FROM trades t LEFT JOIN ticks k ON k.msg_key = t.symbol AND k.log_time <= t.log_time
    WHERE t.symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.log_offset ORDER BY k.log_time DESC NULLS LAST, k.log_offset DESC NULLS LAST) = 1
)
SELECT log_offset, symbol, sharePrice,
       CASE WHEN tick_value IS NULL OR NOT json_valid(tick_value) THEN NULL ELSE CAST(json_extract(tick_value, '$.price') AS DOUBLE) END AS ticker_price
FROM matched"""

LATEST_TICKER_PRICES = f"""WITH {latest("ticks", "ticker_feed")}
SELECT msg_key AS symbol, CAST(json_extract(msg_value, '$.price') AS DOUBLE) AS price, log_offset
FROM ticks WHERE msg_value IS NOT NULL"""

TICKER_PRICE_STREAM = """SELECT DISTINCT log_offset, log_time, msg_key AS symbol, CAST(json_extract(msg_value, '$.price') AS DOUBLE) AS price
FROM ticker_feed WHERE msg_value IS NOT NULL"""

LATEST_COMPANY_NAMES = f"""WITH {latest("companies", "company_log")}
SELECT msg_key AS symbol, msg_value AS companyName, log_offset FROM companies WHERE msg_value IS NOT NULL"""

LATEST_CUSTOMER_NAMES = f"""WITH {latest("clients", "customer_names")}
SELECT msg_key AS customerId, msg_value AS customerName, log_offset FROM clients WHERE msg_value IS NOT NULL"""

LATEST_NEWS_BY_INDUSTRY = f"""WITH {latest("news", "news_log")}
SELECT msg_key AS industry, msg_value AS headline, log_time, log_offset FROM news WHERE msg_value IS NOT NULL"""

DECODE_CLICKS = f"""WITH {CLICKS}
SELECT log_offset, symbol, link, click_time FROM clicks"""

CLICK_COUNTS_PER_SYMBOL = f"""WITH {CLICKS}
SELECT symbol, {bucket("click_time", 3600)} AS hour_start, count(*) AS clicks
FROM clicks WHERE symbol IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL"""

LOAD_TOPIC_DEDUP = """SELECT DISTINCT log_offset, log_partition, log_time, msg_key, msg_value FROM trade_feed"""

READ_MANY_TOPICS = """SELECT DISTINCT 'ticker' AS topic, log_partition, log_offset, log_time, msg_key, msg_value FROM ticker_feed
UNION ALL
SELECT DISTINCT 'clicks' AS topic, log_partition, log_offset, log_time, msg_key, msg_value FROM click_feed"""

TRADE_REJECTS = f"""WITH {TRADES}
SELECT log_offset, log_time, msg_value, reject_reason AS reason FROM trades_raw_all WHERE reject_reason IS NOT NULL"""

CLICK_REJECTS = f"""WITH {CLICKS}
SELECT log_offset, log_time, msg_value, reject_reason AS reason FROM clicks_all WHERE reject_reason IS NOT NULL"""

TRADE_SESSIONS_LATE_OUTPUT = f"""WITH {TRADES.replace("trades AS (", "every_trade AS (")},
marked AS (
    SELECT *, COALESCE(event_time < max(event_time) OVER (ORDER BY log_time, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 15 MINUTES, false) AS late
    FROM every_trade
),
trades AS (SELECT * FROM marked WHERE NOT late),
{_sessions(_KEYS)}
SELECT m.log_offset, m.customerId, m.symbol, m.industry, m.event_time, m.late, s.session_start, s.session_end
FROM marked m LEFT JOIN sessions s ON NOT m.late AND m.event_time BETWEEN s.session_start AND s.session_end
 AND s.customerId IS NOT DISTINCT FROM m.customerId AND s.symbol IS NOT DISTINCT FROM m.symbol AND s.industry IS NOT DISTINCT FROM m.industry"""
