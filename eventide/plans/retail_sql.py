"""DuckDB reference queries for the retail jobs (see :mod:`eventide.plans.retail`)."""

from __future__ import annotations

from eventide.plans.feeds_sql import BEERS, PURCHASES, masked_card

_FIELDS = "customerId, firstName, lastName, creditCardNumber, itemPurchased, department, employeeId, quantity, price, purchaseDate, zipCode, storeId"
_MASKED = f"""{PURCHASES},
masked AS (SELECT * REPLACE ({masked_card("creditCardNumber")} AS creditCardNumber) FROM purchases)"""

DECODE_PURCHASES = f"""WITH {PURCHASES}
SELECT log_offset, {_FIELDS}, log_time FROM purchases"""

PURCHASE_REJECTS = f"""WITH {PURCHASES}
SELECT log_offset, log_time, msg_value, reject_reason AS reason FROM purchases_all WHERE reject_reason IS NOT NULL"""

MASK_PURCHASES = f"""WITH {_MASKED}
SELECT log_offset, {_FIELDS} FROM masked"""

PURCHASE_PATTERNS = f"""WITH {PURCHASES}
SELECT log_offset, zipCode, itemPurchased AS item, purchaseDate AS date, price * quantity AS amount FROM purchases"""

_REWARD = """COALESCE(lastName, 'null') || ',' || COALESCE(firstName, 'null') AS customerId, customerId AS customerKey,
       price * quantity AS purchaseTotal, CAST(trunc(price * quantity) AS BIGINT) AS currentRewardPoints"""

PURCHASE_REWARDS = f"""WITH {PURCHASES}
SELECT log_offset, {_REWARD}, CAST(trunc(price * quantity) AS BIGINT) AS totalRewardPoints, 0 AS daysFromLastPurchase
FROM purchases"""

PURCHASES_OVER_FIVE_BY_TIME = f"""WITH {_MASKED}
SELECT log_offset, epoch_ms(purchaseDate) AS purchase_key, customerId, creditCardNumber, itemPurchased, price, quantity, purchaseDate
FROM masked WHERE price > 5.0"""

ROUTE_COFFEE_ELECTRONICS = f"""WITH {_MASKED},
routed AS (
    SELECT *, CASE WHEN lower(department) = 'coffee' THEN 'coffee' WHEN lower(department) = 'electronics' THEN 'electronics' END AS route
    FROM masked
)
SELECT log_offset, route, customerId, department, itemPurchased, price, creditCardNumber, purchaseDate FROM routed WHERE route IS NOT NULL"""

AUDIT_EMPLOYEE_PURCHASES = f"""WITH {PURCHASES}
SELECT log_offset, purchaseDate, employeeId, itemPurchased FROM purchases WHERE employeeId = '000000'"""

RETAIL_FANOUT_COUNTS = f"""WITH {PURCHASES}
SELECT 'patterns' AS output, (SELECT count(*) FROM purchases) AS rows
UNION ALL SELECT 'rewards', (SELECT count(*) FROM purchases)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases WHERE price > 5.0)
UNION ALL SELECT 'coffee', (SELECT count(*) FROM purchases WHERE lower(department) = 'coffee')
UNION ALL SELECT 'electronics', (SELECT count(*) FROM purchases WHERE lower(department) = 'electronics')
UNION ALL SELECT 'audit', (SELECT count(*) FROM purchases WHERE employeeId = '000000')
UNION ALL SELECT 'rejects', (SELECT count(*) FROM purchases_all WHERE reject_reason IS NOT NULL)"""

ZIP_DAILY_PURCHASE_AMOUNTS = f"""WITH {PURCHASES}
SELECT zipCode, CAST(timezone('UTC', purchaseDate) AS DATE) AS day, count(*) AS purchases, sum(price * quantity) AS amount
FROM purchases WHERE purchaseDate IS NOT NULL GROUP BY ALL"""

REWARDS_RUNNING_TOTAL = f"""WITH {PURCHASES}
SELECT log_offset, customerId AS customerKey, COALESCE(lastName, 'null') || ',' || COALESCE(firstName, 'null') AS customerId,
       price * quantity AS purchaseTotal, CAST(trunc(price * quantity) AS BIGINT) AS currentRewardPoints,
       CAST(sum(CAST(trunc(price * quantity) AS BIGINT)) OVER (PARTITION BY customerId ORDER BY log_time, log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS totalRewardPoints,
       0 AS daysFromLastPurchase
FROM purchases WHERE customerId IS NOT NULL"""

REWARDS_RUNNING_TOTAL_USER_STATE = REWARDS_RUNNING_TOTAL

LATEST_REWARD_BALANCES = f"""WITH {PURCHASES}
SELECT customerId AS customerKey, CAST(sum(CAST(trunc(price * quantity) AS BIGINT)) AS BIGINT) AS points, count(*) AS purchases,
       arg_max(log_offset, (log_time, log_offset)) AS last_offset
FROM purchases WHERE customerId IS NOT NULL GROUP BY customerId"""

_SIDES = f"""{PURCHASES},
coffee AS (
    SELECT customerId, log_offset AS coffee_offset, itemPurchased AS ci, price AS cp, purchaseDate AS firstPurchaseTime
    FROM purchases WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL AND lower(department) = 'coffee'
),
electronics AS (
    SELECT customerId, log_offset AS electronics_offset, itemPurchased AS ei, price AS ep, purchaseDate AS secondPurchaseTime
    FROM purchases WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL AND lower(department) = 'electronics'
)"""


def _correlation(join: str) -> str:
    return f"""WITH {_SIDES}
SELECT c.coffee_offset, e.electronics_offset, COALESCE(c.customerId, e.customerId) AS customerId,
       list_filter([c.ci, e.ei], lambda x: x IS NOT NULL) AS itemsPurchased,
       COALESCE(c.cp, 0.0) + COALESCE(e.ep, 0.0) AS totalAmount, c.firstPurchaseTime, e.secondPurchaseTime
FROM coffee c {join} electronics e
  ON c.customerId = e.customerId
 AND e.secondPurchaseTime BETWEEN c.firstPurchaseTime - INTERVAL 20 MINUTES AND c.firstPurchaseTime + INTERVAL 20 MINUTES"""


CORRELATE_COFFEE_ELECTRONICS = _correlation("JOIN")
CORRELATE_COFFEE_ELECTRONICS_LEFT = _correlation("LEFT JOIN")
CORRELATE_COFFEE_ELECTRONICS_OUTER = _correlation("FULL OUTER JOIN")

DECODE_BEER_PURCHASES = f"""WITH {BEERS}
SELECT log_offset, currency, totalSale, numberCases, beerType FROM beers"""

_RATE = "CASE currency WHEN 'EURO' THEN 1.09 WHEN 'POUNDS' THEN 1.2929 WHEN 'DOLLARS' THEN 1.0 END"

CONVERT_BEER_TO_DOLLARS = f"""WITH {BEERS}
SELECT log_offset, currency, totalSale, totalSale / {_RATE} AS dollars FROM beers"""

BEER_SALES_BY_TYPE = f"""WITH {BEERS}
SELECT beerType, count(*) AS purchases, CAST(sum(numberCases) AS BIGINT) AS cases, sum(totalSale / {_RATE}) AS dollars
FROM beers GROUP BY beerType"""

BEER_REJECTS = f"""WITH {BEERS}
SELECT log_offset, log_time, msg_value, reject_reason AS reason FROM beers_all WHERE reject_reason IS NOT NULL"""
