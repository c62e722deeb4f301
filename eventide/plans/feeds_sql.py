"""DuckDB SQL fragments that decode the topic dumps, for reference queries.

The reference queries restate each job in plain SQL over views named after
the topics, with an independent formulation (DuckDB JSON functions, range
joins, gaps-and-islands); tests compare them with the Spark jobs.
"""

from __future__ import annotations

# Accepted payload date forms (DuckDB strptime), with or without a comma after the year.
DATE_FORMATS = "['%b %d, %Y %I:%M:%S %p', '%b %d, %Y, %I:%M:%S %p']"

_NUM_INT = "('UBIGINT', 'BIGINT')"
_NUM_DOUBLE = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_STRINGISH = "('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')"


def parse_date(expr: str) -> str:
    """UTC timestamp (with time zone) from payload date text; NULL if another form."""
    return f"timezone('UTC', try_strptime(replace({expr}, chr(8239), ' '), {DATE_FORMATS}))"


def bucket(expr: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding timestamp ``expr``."""
    size = seconds * 1_000_000
    return f"timezone('UTC', make_timestamp(epoch_us({expr}) - (epoch_us({expr}) % {size})))"


def decoded(cte: str, table: str, fields: list[tuple[str, str]]) -> str:
    """A CTE ``cte`` with the records of ``table`` once each, decoded.

    ``fields`` lists (name, kind) with kind in str, int, double, bool, date,
    clock (a ``{seconds, nanos}`` object). Missing numbers read 0, missing
    booleans false. Adds ``reject_reason`` (NULL when decoded or when the value
    is NULL) and ``ok``.
    """
    sel = []
    type_ok = []
    date_ok = []
    for name, kind in fields:
        t = f"json_type(j, '$.{name}')"
        missing = f"({t} IS NULL OR {t} = 'NULL')"
        if kind == "str":
            sel.append(f"json_extract_string(j, '$.{name}') AS {name}")
            type_ok.append(f"({missing} OR {t} IN {_STRINGISH})")
        elif kind == "int":
            sel.append(f"CASE WHEN {missing} THEN 0 WHEN {t} IN {_NUM_INT} THEN CAST(json_extract(j, '$.{name}') AS INTEGER) END AS {name}")
            type_ok.append(f"({missing} OR {t} IN {_NUM_INT})")
        elif kind == "double":
            sel.append(f"CASE WHEN {missing} THEN 0.0 WHEN {t} IN {_NUM_DOUBLE} THEN CAST(json_extract(j, '$.{name}') AS DOUBLE) END AS {name}")
            type_ok.append(f"({missing} OR {t} IN {_NUM_DOUBLE})")
        elif kind == "bool":
            sel.append(f"CASE WHEN {missing} THEN false WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(j, '$.{name}') AS BOOLEAN) END AS {name}")
            type_ok.append(f"({missing} OR {t} = 'BOOLEAN')")
        elif kind == "date":
            raw = f"json_extract_string(j, '$.{name}')"
            sel.append(f"{parse_date(raw)} AS {name}")
            type_ok.append(f"({missing} OR {t} = 'VARCHAR')")
            date_ok.append(f"({missing} OR {parse_date(raw)} IS NOT NULL)")
        elif kind == "clock":
            secs = f"json_type(j, '$.{name}.seconds')"
            sel.append(
                f"CASE WHEN {t} = 'OBJECT' AND {secs} IN {_NUM_INT} THEN timezone('UTC', make_timestamp("
                f"CAST(json_extract(j, '$.{name}.seconds') AS BIGINT) * 1000000 + "
                f"COALESCE(CAST(json_extract(j, '$.{name}.nanos') AS BIGINT), 0) // 1000)) END AS click_time"
            )
            type_ok.append(f"({missing} OR {t} = 'OBJECT')")
        else:
            raise ValueError(kind)
    types = " AND ".join(type_ok) or "true"
    dates = " AND ".join(date_ok) or "true"
    return f"""{cte}_src AS (
    SELECT DISTINCT log_offset, log_partition, log_time, msg_key, msg_value,
        CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN CAST(msg_value AS JSON) END AS j
    FROM {table}
),
{cte}_all AS (
    SELECT log_offset, log_partition, log_time, msg_key, msg_value, {", ".join(sel)},
        CASE
            WHEN msg_value IS NULL THEN NULL
            WHEN j IS NULL THEN 'not a JSON object'
            WHEN NOT ({types}) THEN 'malformed JSON or a field of the wrong type'
            WHEN NOT ({dates}) THEN 'date in an unaccepted form'
        END AS reject_reason
    FROM {cte}_src
),
{cte} AS (
    SELECT * FROM {cte}_all WHERE msg_value IS NOT NULL AND reject_reason IS NULL
)"""


PURCHASE_FIELDS = [
    ("firstName", "str"), ("lastName", "str"), ("customerId", "str"), ("creditCardNumber", "str"),
    ("itemPurchased", "str"), ("department", "str"), ("employeeId", "str"), ("quantity", "int"),
    ("price", "double"), ("purchaseDate", "date"), ("zipCode", "str"), ("storeId", "str"),
]
TRADE_FIELDS = [
    ("symbol", "str"), ("sector", "str"), ("industry", "str"), ("shares", "int"), ("sharePrice", "double"),
    ("customerId", "str"), ("transactionTimestamp", "date"), ("purchase", "bool"),
]
CLICK_FIELDS = [("symbol", "str"), ("link", "str"), ("timestamp", "clock")]
BEER_FIELDS = [("currency", "str"), ("totalSale", "double"), ("numberCases", "int"), ("beerType", "str")]

PURCHASES = decoded("purchases", "purchase_feed", PURCHASE_FIELDS)
TRADES = decoded("trades_raw", "trade_feed", TRADE_FIELDS) + """,
trades AS (SELECT *, COALESCE(transactionTimestamp, log_time) AS event_time FROM trades_raw)"""
CLICKS = decoded("clicks", "click_feed", CLICK_FIELDS)
BEERS = decoded("beers", "beer_feed", BEER_FIELDS)


def latest(cte: str, table: str) -> str:
    """CTE with the newest record per non-null key of changelog ``table``; deletes kept."""
    return f"""{cte}_all AS (
    SELECT DISTINCT * FROM {table} WHERE msg_key IS NOT NULL
),
{cte} AS (
    SELECT * FROM {cte}_all QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_time DESC, log_offset DESC) = 1
)"""


def masked_card(expr: str) -> str:
    """Masked card number: four or more dash groups keep the fourth, else ``xxxx``."""
    parts = f"string_split(regexp_replace({expr}, '-+$', ''), '-')"
    return f"CASE WHEN {expr} IS NULL THEN NULL WHEN len({parts}) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || {parts}[4] END"
