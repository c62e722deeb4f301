"""DuckDB reference queries for :mod:`eventide.plans.trading`: both pair the rows that the jobs only count."""

from __future__ import annotations

from eventide.plans.feeds_sql import TRADES

TRADER_CLOSED_POSITIONS = f"""WITH {TRADES},
numbered AS (
    SELECT customerId, symbol, purchase, sharePrice, shares,
           sum(shares) OVER (PARTITION BY customerId, symbol, purchase ORDER BY event_time, log_offset) AS upto
    FROM trades WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND shares >= 1
),
pairs AS (
    SELECT b.customerId, b.symbol, b.sharePrice AS paid, s.sharePrice AS got,
           least(b.upto, s.upto) - greatest(b.upto - b.shares, s.upto - s.shares) AS n
    FROM numbered b JOIN numbered s ON b.customerId = s.customerId AND b.symbol = s.symbol AND b.purchase AND NOT s.purchase
     AND b.upto - b.shares < s.upto AND s.upto - s.shares < b.upto
),
held AS (
    SELECT customerId, symbol, sum(CASE WHEN purchase THEN shares ELSE -shares END) AS open_shares FROM numbered GROUP BY ALL
)
SELECT customerId, symbol, CAST(sum(n) AS BIGINT) AS closed_shares, sum(n * paid) AS cost, sum(n * got) AS proceeds,
       CAST(any_value(open_shares) AS BIGINT) AS open_shares
FROM pairs JOIN held USING (customerId, symbol) GROUP BY customerId, symbol"""

NEWS_VOLUME_IMPACT = f"""WITH {TRADES},
news AS (SELECT DISTINCT * FROM news_log WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL),
near AS (
    SELECT n.log_offset AS news_offset, n.msg_key AS industry, n.msg_value AS headline, n.log_time AS published,
           CAST(COALESCE(sum(t.shares) FILTER (t.event_time < n.log_time), 0) AS BIGINT) AS shares_before,
           CAST(COALESCE(sum(t.shares) FILTER (t.event_time >= n.log_time), 0) AS BIGINT) AS shares_after
    FROM news n LEFT JOIN trades t ON t.industry = n.msg_key
     AND t.event_time >= n.log_time - INTERVAL 1 HOUR AND t.event_time < n.log_time + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, CASE WHEN shares_before <> 0 THEN shares_after / shares_before END AS ratio FROM near"""
