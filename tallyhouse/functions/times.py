"""Date and timestamp parsing, and UTC calendar arithmetic. Results are independent of the session time zone.

Accepted formats are `3/5/2025` (month first), `March 5, 2025`, `2025-3-5` and `2025/3/5`. Year-first formats may be
followed by `T` or a space, a time with up to microsecond precision, and `Z` or an offset. Spark's casts are far more
lenient (`12:00:00` resolves to today), so each cast is guarded by a regex.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tallyhouse.functions.text import padded_pattern

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MONTH_NAMES = "January February March April May June July August September October November December".split()

# Matches the years 1678 to 2261.
YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[789]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

_DATE = rf"(?<year>{YEAR_PATTERN})(?<mark>[-/])(?<month>\d\d?)\k<mark>(?<day>\d\d?)"
_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_SECOND = r":[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|(?<offset>[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))"

_ISO_DATE = rf"\A{YEAR_PATTERN}-\d\d-\d\d\z"
_ISO_INSTANT = rf"\A{YEAR_PATTERN}-\d\d-\d\dT{_MINUTE}{_SECOND}{_ZONE}\z"
_SECOND_PRECISION_TIMESTAMP = padded_pattern(
    rf"{_DATE}[T ](?<time>{_MINUTE}{_SECOND}){_ZONE}?"
)
_MINUTE_PRECISION_TIMESTAMP = padded_pattern(rf"{_DATE}[T ](?<time>{_MINUTE}){_ZONE}?")
_YEAR_FIRST = padded_pattern(rf"{_DATE}(?:[T ]{_MINUTE}(?:{_SECOND})?{_ZONE}?)?")
_MONTH_FIRST = padded_pattern(rf"(?<month>\d\d?)/(?<day>\d\d?)/(?<year>{YEAR_PATTERN})")
_MONTH_NAMED = padded_pattern(rf"(?:{'|'.join(MONTH_NAMES)}) \d\d?, {YEAR_PATTERN}")

_ISO_DATE_REPLACEMENT = "${year}-${month}-${day}"


def parse_date(text: Column) -> Column:
    """Parse the calendar date as written, without time zone conversion. Invalid input returns null."""
    return (
        when(text.rlike(_ISO_DATE), text)
        .otherwise(_to_iso_date_string(text))
        .try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse text as a timestamp, or return null. The time zone defaults to UTC and the time to midnight."""
    iso_string = (
        when(text.rlike(_ISO_INSTANT), text)
        .when(
            text.rlike(_SECOND_PRECISION_TIMESTAMP),
            regexp_replace(
                text,
                _SECOND_PRECISION_TIMESTAMP,
                _ISO_DATE_REPLACEMENT + " ${time}UTC${offset}",
            ),
        )
        .when(
            text.rlike(_MINUTE_PRECISION_TIMESTAMP),
            regexp_replace(
                text,
                _MINUTE_PRECISION_TIMESTAMP,
                _ISO_DATE_REPLACEMENT + " ${time}:00UTC${offset}",
            ),
        )
        .otherwise(concat(_to_iso_date_string(text), lit(" 0:00:00Z")))
    )
    return iso_string.try_cast("timestamp")


def _to_iso_date_string(text: Column) -> Column:
    month = find_in_set(
        regexp_extract(text, "[A-Za-z]+", 0), lit(",".join(MONTH_NAMES))
    )
    named_month_iso = concat_ws(
        "-", regexp_extract(text, r"\d{4}", 0), month, regexp_extract(text, r"\d+", 0)
    )
    return (
        when(
            text.rlike(_YEAR_FIRST),
            regexp_replace(text, _YEAR_FIRST, _ISO_DATE_REPLACEMENT),
        )
        .when(
            text.rlike(_MONTH_FIRST),
            regexp_replace(text, _MONTH_FIRST, _ISO_DATE_REPLACEMENT),
        )
        .when(text.rlike(_MONTH_NAMED), named_month_iso)
    )


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the timestamp's UTC month as `YYYY-MM`."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """The instant in ISO 8601, such as `2025-03-01T08:00:00Z`."""
    timestamp_ntz = expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(timestamp) * expr(
        "INTERVAL '0.000001' SECOND"
    )
    return concat(replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_literal(value: date | datetime) -> Column:
    """Build a literal from a date or timezone-aware datetime. Plain `lit` corrupts early years via Java's Julian calendar."""
    return lit(value.isoformat()).cast(
        "timestamp" if isinstance(value, datetime) else "date"
    )


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
