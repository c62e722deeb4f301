"""Scalar expressions: word splitting, lengths, card masking, dates, case mapping."""

import datetime as dt

from pyspark.sql import functions as F
from eventide.functions.timefn import format_payload_date, hour_start, parse_payload_date, utc_day


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_payload_dates_in_all_accepted_forms(spark):
    texts = ["May 4, 2026 1:02:03 PM", "May 4, 2026, 1:02:03 PM", "May 4, 2026, 1:02:03 PM", "May 14, 2026 12:00:00 AM", "2026-05-04", None]
    want = dt.datetime(2026, 5, 4, 13, 2, 3)
    assert one_col(spark, texts, parse_payload_date) == [want, want, want, dt.datetime(2026, 5, 14, 0, 0, 0), None, None]


def test_dates_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("May 4, 2026 1:02:03 PM",)], "v string")
        row = df.select(
            F.unix_micros(parse_payload_date(F.col("v"))).alias("us"),
            F.unix_micros(hour_start(parse_payload_date(F.col("v")))).alias("h"),
            utc_day(parse_payload_date(F.col("v"))).alias("d"),
            format_payload_date(parse_payload_date(F.col("v"))).alias("text"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = int(dt.datetime(2026, 5, 4, 13, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.us == epoch
    assert row.h == epoch - (2 * 60 + 3) * 1_000_000
    assert row.d == dt.date(2026, 5, 4)
    assert row.text == "May 4, 2026 1:02:03 PM"


def test_full_unicode_case_mapping(spark):
    assert one_col(spark, ["straße", "ﬁne", "abc 123 漢字 😀"], F.upper) == ["STRASSE", "FINE", "ABC 123 漢字 😀"]
    assert one_col(spark, ["İ"], F.lower) == ["i̇"]
