"""Best-effort parsing of dates and timestamps that validation rejects.

Loads never infer formats, because a date like `4.5.2025` depends on the locale. Inferred values are suggestions for
fixing the source data or the quarantined rows, and each reports the format it assumed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    find_in_set,
    least,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_millis,
    timestamp_seconds,
    trim,
    try_element_at,
    try_make_timestamp,
    upper,
    when,
)

from tallyhouse.functions.text import strip
from tallyhouse.functions.time_formats import month_number
from tallyhouse.functions.times import (
    MONTH_NAMES,
    YEAR_PATTERN,
    parse_date,
    utc_date,
    utc_midnight,
)
from tallyhouse.plans.intake import cells
from tallyhouse.schemas import Tables

_YEAR = rf"({YEAR_PATTERN})"
_DAY = r"(3[01]|[12]\d|0?[1-9])(?:st|nd|rd|th)?"
_MONTH = r"(1[0-2]|0?[1-9])"
_SHORT_MONTHS = [name[:3].lower() for name in MONTH_NAMES]
_MONTH_NAME = rf"({'|'.join([*MONTH_NAMES, 'sept', *_SHORT_MONTHS])})\.?"

# Date formats, most likely first, as (regex, order of the year, month and day capture groups).
DATE_FORMS = {
    "year_first": (rf"{_YEAR}[-/. ]{_MONTH}[-/. ]{_DAY}", "ymd"),
    "month_first": (rf"{_MONTH}[-/]{_DAY}[-/]{_YEAR}", "mdy"),
    "day_first": (rf"{_DAY}[-/. ]{_MONTH}[-/. ]{_YEAR}", "dmy"),
    "day_then_month_name": (
        rf"{_DAY}(?: of |[-/. ]*){_MONTH_NAME}[-/, ]*{_YEAR}",
        "dmy",
    ),
    "month_name_then_day": (rf"{_MONTH_NAME}[-/ ]*{_DAY}[-/, ]+{_YEAR}", "mdy"),
    "compact": (rf"{_YEAR}(\d\d)(\d\d)", "ymd"),
}

# Time zone abbreviations used in the shop's markets, limited to those with one common meaning.
ZONE_OFFSETS = {
    "AEDT": "+11:00",
    "AEST": "+10:00",
    "BST": "+01:00",
    "CAT": "+02:00",
    "CEST": "+02:00",
    "CET": "+01:00",
    "EAT": "+03:00",
    "EDT": "-04:00",
    "EST": "-05:00",
    "PDT": "-07:00",
    "PST": "-08:00",
    "SAST": "+02:00",
    "WAT": "+01:00",
}

_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Tokens around a date or time that can be ignored.
_FILLER = rf"(?i)\b(?:{'|'.join([*_WEEKDAYS, *(day[:3] for day in _WEEKDAYS)])}|at|on)\b\.?|[,()]|\bT(?=\d)"

# Matches log-style timestamps with a trailing year: `Tue Mar 25 14:30:00 UTC 2025`.
_YEAR_LAST = rf"(?i)\b({_MONTH_NAME} \d\d?) (\d.*) {_YEAR}\z"

# Captures hour, minute, second, the a or p of am/pm, and the time zone. An hour without minutes requires am/pm.
_TIME = (
    r"(?i)\A(\d\d?)(?:[:h.](\d\d)(?::([0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?|(?= ?[ap]\.?m))"
    r" ?(?:([ap])\.?m\b\.?)? ?([a-z+-].*)?\z"
)

# Tokens indicating that a string contains a time or time zone.
_TIME_WORDS = [
    "noon",
    "midday",
    "morning",
    "afternoon",
    "evening",
    "night",
    "Z",
    "UTC",
    "GMT",
    *ZONE_OFFSETS,
]
_TIME_LIKE = rf"(?i)\d|/|\b(?:[ap]\.?m|{'|'.join(_TIME_WORDS)})\b"

# Captures the sign, hours and minutes of a UTC offset.
_OFFSET = r"(?i)\A(?:UTC|GMT)? ?([+-])(0?\d|1[0-7]|18(?!:?(?!00)\d))(?::?([0-5]\d))?\z"

# Day 0 of spreadsheet serial dates.
_SPREADSHEET_EPOCH = "1899-12-30"


def infer_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Add `form`, `guessed_date` (as written) and `guessed_ts` (an instant), all null when no format matches.

    Unrelated words around a date are ignored. If a time or time zone is present but cannot be parsed, only the date is
    inferred.
    """
    text = col("_text")
    normalized = regexp_replace(strip(column), r"\p{IsWhite_Space}+", " ")
    candidates = [
        _extract_date_parts(text, rank, name, *spec)
        for rank, (name, spec) in enumerate(DATE_FORMS.items())
    ]
    remainder = trim(
        regexp_replace(regexp_replace("_date.rest", _FILLER, " "), " +", " ")
    )
    parts_df = (
        df.withColumn("_text", regexp_replace(normalized, _YEAR_LAST, "$1 $4 $3"))
        .withColumn("_date", least(*candidates))
        .withColumn(
            "_rest",
            regexp_replace(remainder, r"\A(\d\d)(\d\d)(\d\d)(?!\d)", "$1:$2:$3"),
        )
        .withColumn(
            "_time",
            array(*[regexp_extract("_rest", _TIME, group) for group in range(1, 6)]),
        )
    )
    date_cols = ["_date.y", "_date.m", "_date.d"]
    timestamp = try_make_timestamp(
        *date_cols,
        *_extract_time_parts(col("_time")),
        _normalize_time_zone(df.sparkSession, col("_time")[4]),
    )
    is_fully_parsed = col("_rest").rlike(_TIME) | ~col("_rest").rlike(_TIME_LIKE)
    parsed = _inference_struct(
        col("_date.form"),
        concat_ws("-", *date_cols).try_cast("date"),
        when(is_fully_parsed, timestamp),
    )
    inferred_df = parts_df.withColumn(
        "_guess",
        coalesce(_parse_epoch_time(text), when(col("_date").isNotNull(), parsed)),
    )
    has_date = col("_guess.guessed_date").isNotNull()
    return inferred_df.withColumn("_guess", when(has_date, col("_guess"))).select(
        *df.columns, "_guess.*"
    )


def infer_rejected_timestamps(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each distinct value in `columns` that validation cannot parse, with its count and inferred timestamp."""
    value = col("value")
    unparsed = cells(tables, columns).where(
        value.isNotNull() & parse_date(value).isNull()
    )
    counts = unparsed.groupBy("entity", "column_name", value.alias("raw_text")).agg(
        count("*").alias("row_count")
    )
    return infer_timestamps(counts, "raw_text")


def _extract_date_parts(
    text: Column, rank: int, format_name: str, pattern: str, group_order: str
) -> Column:
    """Extract the first date in this format and the remaining text as a struct that sorts by position, then `rank`."""
    pattern = rf"(?is)\A(.*?)(?<![\d:]){pattern}(?![\d:])(.*)"
    prefix = regexp_extract(text, pattern, 1)
    suffix = regexp_extract(text, pattern, 5)
    year, month, day = (
        regexp_extract(text, pattern, group_order.index(part) + 2) for part in "ymd"
    )
    if _MONTH_NAME in pattern:
        month = month_number(month)
    fields = {
        "at": length(prefix),
        "rank": lit(rank),
        "form": lit(format_name),
        "rest": concat_ws(" ", prefix, suffix),
    }
    fields |= {
        part: value.cast("int") for part, value in zip("ymd", (year, month, day))
    }
    return when(
        text.rlike(pattern),
        struct(*[value.alias(name) for name, value in fields.items()]),
    )


def _extract_time_parts(time_groups: Column) -> list[Column]:
    """Return hour, minute and second from the `_TIME` capture groups, defaulting to midnight if there is no time."""
    hour, minute, second = (concat(lit("0"), time_groups[group]) for group in range(3))
    hour = hour.cast("int")
    am_pm = lower(time_groups[3])
    hour = when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + when(am_pm == "p", 12).otherwise(0)
    )
    return [hour, minute.cast("int"), second.cast("decimal(16,6)")]


def _normalize_time_zone(spark: SparkSession, raw_zone: Column) -> Column:
    """Return a time zone that Spark accepts, or null. Even Spark's `try_` functions fail on an unknown zone."""
    zone_ids = spark.sparkContext._jvm.String.join(
        ",", spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    abbreviations = map_from_arrays(
        lit(list(ZONE_OFFSETS)), lit(list(ZONE_OFFSETS.values()))
    )
    sign, hours, minutes = (
        regexp_extract(raw_zone, _OFFSET, group) for group in (1, 2, 3)
    )
    return (
        when(upper(raw_zone).isin("", "Z", "UTC", "GMT"), "UTC")
        .when(
            raw_zone.rlike(_OFFSET),
            concat(sign, lpad(hours, 2, "0"), lpad(minutes, 2, "0")),
        )
        .when(find_in_set(raw_zone, lit(zone_ids)) > 0, raw_zone)
        .otherwise(try_element_at(abbreviations, upper(raw_zone)))
    )


def _parse_epoch_time(text: Column) -> Column:
    """Parse a spreadsheet serial date or a Unix timestamp in seconds or milliseconds."""
    formats = {
        "spreadsheet_day": (
            5,
            utc_midnight(date_add(lit(_SPREADSHEET_EPOCH), text.cast("int"))),
        ),
        "epoch_seconds": (10, timestamp_seconds(text.cast("bigint"))),
        "epoch_millis": (13, timestamp_millis(text.cast("bigint"))),
    }
    candidates = [
        when(
            text.rlike(rf"\A\d{{{digits}}}\z"),
            _inference_struct(lit(name), utc_date(timestamp), timestamp),
        )
        for name, (digits, timestamp) in formats.items()
    ]
    return coalesce(*candidates)


def _inference_struct(format_name: Column, date: Column, timestamp: Column) -> Column:
    return struct(
        format_name.alias("form"),
        date.alias("guessed_date"),
        timestamp.alias("guessed_ts"),
    )
