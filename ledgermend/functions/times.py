"""Timestamp arithmetic and formatting for `timestamp_ntz` columns that hold UTC.

`date_format`, `date_trunc` and `timestamp_diff` convert such columns through the session time zone,
which shifts values that fall in its DST gap. These helpers don't depend on any time zone setting.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    floor,
    left,
    length,
    lit,
    lpad,
    pmod,
    right,
    rpad,
    translate,
    when,
)

EASTERN = "America/New_York"

# Durations in microseconds, the unit of `epoch_micros`.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_naive_utc(value: date) -> datetime:
    """Convert to naive UTC, as stored in tables. Naive input is assumed UTC; dates become midnight."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal, normalizing the value with `to_naive_utc`."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")


def interval(micros: Column | int) -> Column:
    """Convert microseconds to an interval for timestamp arithmetic and comparisons."""
    return expr("INTERVAL '0.000001' SECOND") * micros


def epoch_micros(utc_ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((utc_ts - expr(_EPOCH)).cast("decimal(18,6)") * SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of `epoch_micros`."""
    return expr(_EPOCH) + interval(micros)


def floor_time(utc_ts: Column, step_micros: int) -> Column:
    """Round a timestamp down to a multiple of `step_micros`, such as the start of the hour."""
    return utc_ts - interval(pmod(epoch_micros(utc_ts), lit(step_micros)))


def format_zoned_iso(utc_ts: Column, zone: str = EASTERN) -> Column:
    """Format as ISO 8601 local time with a UTC offset, omitting the six-digit fraction if zero."""
    local_ts = _to_local_time(utc_ts, zone)
    local_iso = translate(local_ts.cast("string"), " ", "T")
    offset_seconds = (local_ts - utc_ts).cast("bigint")
    hours = floor(F.abs(offset_seconds) / 3600)
    minutes = floor(F.abs(offset_seconds) / 60) % 60
    with_fraction = rpad(local_iso, len("yyyy-mm-ddThh:mm:ss.ffffff"), "0")
    return concat(
        when(local_iso.contains("."), with_fraction).otherwise(local_iso),
        when(offset_seconds < 0, "-").otherwise("+"),
        lpad(hours.cast("string"), 2, "0"),
        lit(":"),
        lpad(minutes.cast("string"), 2, "0"),
    )


def format_process_date(utc_ts: Column, zone: str = EASTERN) -> Column:
    """Format as midnight of the local date, without an offset, as the posting service expects."""
    return concat(
        _to_local_time(utc_ts, zone).cast("date").cast("string"), lit("T00:00:00")
    )


def parse_zoned_iso(text: Column) -> Column:
    """Parse the format produced by `format_zoned_iso` into UTC. Invalid timestamps yield null."""
    pattern = (
        r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?[+-]([01]\d|2[0-3]):[0-5]\d\z"
    )
    offset_length = lit(len("+hh:mm"))
    local_ts = left(text, length(text) - offset_length).try_cast("timestamp_ntz")
    offset = right(text, offset_length).try_cast("interval hour to minute")
    return when(text.rlike(pattern), local_ts - offset)


def _to_local_time(utc_ts: Column, zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)
