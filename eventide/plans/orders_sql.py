"""DuckDB reference queries for the order jobs (see :mod:`eventide.plans.orders`)."""

from __future__ import annotations

from eventide.plans.feeds_sql import latest

_ORDERS = "orders AS (SELECT DISTINCT * FROM order_feed WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL)"

LATEST_ADDRESSES = f"""WITH {latest("addresses", "address_log")}
SELECT msg_key AS customer_id, msg_value AS address, log_offset, log_time FROM addresses WHERE msg_value IS NOT NULL"""

ENRICH_ORDERS_WITH_ADDRESS = f"""WITH {_ORDERS},
addresses AS (SELECT DISTINCT * FROM address_log WHERE msg_key IS NOT NULL),
matched AS (
    SELECT o.log_offset, o.msg_key, o.msg_value, a.msg_value AS address
    FROM orders o JOIN addresses a ON a.msg_key = o.msg_key AND a.log_time <= o.log_time
    QUALIFY row_number() OVER (PARTITION BY o.log_offset ORDER BY a.log_time DESC, a.log_offset DESC) = 1
)
SELECT log_offset AS order_offset, msg_key AS customer_id, msg_value AS order_value, address, msg_value || ' send to ' || address AS joined
FROM matched WHERE address IS NOT NULL"""

ENRICH_ORDERS_GLOBAL_ADDRESS = f"""WITH {_ORDERS}, {latest("addresses", "address_log")}
SELECT o.log_offset AS order_offset, o.msg_key AS customer_id, o.msg_value AS order_value, a.msg_value AS address,
       o.msg_value || ' send to ' || a.msg_value AS joined
FROM orders o JOIN addresses a ON a.msg_key = o.msg_key WHERE a.msg_value IS NOT NULL"""
