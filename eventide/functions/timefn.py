"""Time expressions that do not depend on the session time zone.

Payload dates are zone-less text in UTC, like ``May 4, 2026 1:02:03 PM``, also
with a comma after the year or a narrow no-break space (U+202F) before AM/PM.
Windows and calendar buckets are computed from epoch microseconds so that the
result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted payload date form: month abbreviation, day, year, optional comma,
# 12-hour clock with seconds, AM/PM marker. The appended zone pins it to UTC.
PAYLOAD_DATE_PATTERN = "MMM d, yyyy[,] h:mm:ss a X"
_NARROW_NBSP = "\u202f"


def parse_payload_date(text: Column) -> Column:
    """Parse payload date text as a UTC timestamp; null when it has another form."""
    normalised = F.regexp_replace(text, _NARROW_NBSP, " ")
    return F.try_to_timestamp(F.concat(normalised, F.lit(" Z")), F.lit(PAYLOAD_DATE_PATTERN))


def format_payload_date(ts: Column) -> Column:
    """Render a timestamp in the payload date form (UTC), inverse of the parser."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, "MMM d, yyyy h:mm:ss a")


def epoch_bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of ``ts``."""
    return epoch_bucket_start(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def chunk_id(ts: Column, seconds: int) -> Column:
    """Number of the epoch-aligned chunk of ``seconds`` that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
