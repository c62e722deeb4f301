"""Typed records decoded from JSON payloads.

Payloads come from a JSON writer that omits null fields and ignores unknown
ones. Decoding follows a lenient reader's rules:

* a missing number or boolean reads as its zero value (0, 0.0, false), a
  missing string as null;
* dates are text in the form of :mod:`eventide.functions.timefn`;
* a value that is not a JSON object, has a field of the wrong type, or has a
  date in another form is a reject and keeps its raw text and a reason;
* a null value (an empty record) yields neither a row nor a reject.

``decode`` returns the envelope columns, the typed fields, ``reject_reason`` and
``is_empty``; :func:`accepted` and :func:`rejected` split it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timefn import parse_payload_date

# Zero values read for missing numbers and booleans.
_DEFAULTS = {
    T.IntegerType(): 0,
    T.LongType(): 0,
    T.DoubleType(): 0.0,
    T.BooleanType(): False,
}


@dataclass(frozen=True)
class RecordType:
    """A payload layout: ordered fields, which of them are dates, which are nested."""

    name: str
    fields: list[tuple[str, T.DataType]]
    date_fields: tuple[str, ...] = ()
    zero_defaults: bool = True
    nested: dict[str, T.DataType] = field(default_factory=dict)

    def parse_schema(self) -> T.StructType:
        cols = []
        for name, dtype in self.fields:
            if name in self.date_fields:
                dtype = T.StringType()
            cols.append(T.StructField(name, dtype, True))
        cols.append(T.StructField("_corrupt", T.StringType(), True))
        return T.StructType(cols)

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]


PURCHASE = RecordType(
    "purchase",
    [
        ("firstName", T.StringType()),
        ("lastName", T.StringType()),
        ("customerId", T.StringType()),
        ("creditCardNumber", T.StringType()),
        ("itemPurchased", T.StringType()),
        ("department", T.StringType()),
        ("employeeId", T.StringType()),
        ("quantity", T.IntegerType()),
        ("price", T.DoubleType()),
        ("purchaseDate", T.TimestampType()),
        ("zipCode", T.StringType()),
        ("storeId", T.StringType()),
    ],
    date_fields=("purchaseDate",),
)

TRADE = RecordType(
    "trade",
    [
        ("symbol", T.StringType()),
        ("sector", T.StringType()),
        ("industry", T.StringType()),
        ("shares", T.IntegerType()),
        ("sharePrice", T.DoubleType()),
        ("customerId", T.StringType()),
        ("transactionTimestamp", T.TimestampType()),
        ("purchase", T.BooleanType()),
    ],
    date_fields=("transactionTimestamp",),
)

TICKER = RecordType("ticker", [("price", T.DoubleType()), ("symbol", T.StringType())], zero_defaults=False)

CLICK_TIME = T.StructType([T.StructField("seconds", T.LongType()), T.StructField("nanos", T.LongType())])
CLICK = RecordType("click", [("symbol", T.StringType()), ("link", T.StringType()), ("timestamp", CLICK_TIME)])

BEER = RecordType(
    "beer",
    [
        ("currency", T.StringType()),
        ("totalSale", T.DoubleType()),
        ("numberCases", T.IntegerType()),
        ("beerType", T.StringType()),
    ],
)


def _looks_like_object(value: Column) -> Column:
    return value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$")


def decode(records: DataFrame, record: RecordType, value_col: str = "msg_value") -> DataFrame:
    """Decode the JSON payloads of ``records`` into the fields of ``record``.

    Keeps all input columns, adds one column per field and ``reject_reason``,
    which is null for decoded rows and for null values.
    """
    value = F.col(value_col)
    # Inside an array, text behind the object is an error, which the reader ignores behind a value of its own.
    schema = T.StructType([T.StructField("all", T.ArrayType(record.parse_schema())), T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"all":['), value, F.lit("]}")), schema, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parsed struct comes out of a generator, so filters on decoded fields
    # stop above it instead of being rewritten into one parse per reference.
    staged = records.select("*", F.explode(F.array(parsed)).alias("_p"))
    p = F.get(F.col("_p.all"), F.lit(0))

    bad_date = F.lit(False)
    for name in record.date_fields:
        raw = p[name]
        bad_date = bad_date | (raw.isNotNull() & parse_payload_date(raw).isNull())
    if record is CLICK:
        bad_date = bad_date | (p["timestamp"]["seconds"].isNotNull() & click_time(p["timestamp"]).isNull())

    # The JSON reader turns numbers, booleans, objects and arrays in a string
    # field into text. Where the payload looks as if it held such a field, its
    # own fields tell; those of nested objects don't count.
    strings = [name for name, dtype in record.fields if dtype == T.StringType() or name in record.date_fields]
    own = F.map_entries(F.from_json(value, "map<string, variant>"))
    wrong = F.exists(own, lambda e: e["key"].isin(strings) & ~F.schema_of_variant(e["value"]).isin("STRING", "VOID"))
    not_string = F.when(value.rlike(rf'"({"|".join(strings)})"\s*:\s*[^"\sn]'), F.coalesce(wrong, F.lit(False))).otherwise(F.lit(False))

    reason = (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(~_looks_like_object(value), F.lit("not a JSON object"))
        .when(F.col("_p._corrupt").isNotNull() | p.isNull() | (F.size("_p.all") > 1) | not_string, F.lit("malformed JSON or a field of the wrong type"))
        .when(bad_date, F.lit("date in an unaccepted form"))
    )

    out_cols = []
    for name, dtype in record.fields:
        c = p[name]
        if name in record.date_fields:
            c = parse_payload_date(c)
        elif record.zero_defaults and dtype in _DEFAULTS:
            c = F.coalesce(c, F.lit(_DEFAULTS[dtype]).cast(dtype))
        out_cols.append(c.alias(name))
    return staged.select(
        *[F.col(c) for c in records.columns], *out_cols, reason.alias("reject_reason"), value.isNull().alias("is_empty")
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows that decoded into a record, without the raw payload."""
    return decoded.where(~F.col("is_empty") & F.col("reject_reason").isNull()).drop("reject_reason", "is_empty", "msg_value")


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejects with their raw payload: ``log_offset, log_time, msg_value, reason``."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "log_offset", "log_time", "msg_value", F.col("reject_reason").alias("reason")
    )


def click_time(ts_struct: Column) -> Column:
    """Click time: ``seconds`` plus ``nanos`` after the epoch, at microsecond precision; null if no timestamp can hold it."""
    micros = F.try_add(F.try_multiply(ts_struct["seconds"], F.lit(1_000_000)), F.floor(F.coalesce(ts_struct["nanos"], F.lit(0)) / F.lit(1000)))
    return F.when(ts_struct.isNull() | ts_struct["seconds"].isNull(), F.lit(None)).otherwise(F.timestamp_micros(micros))
