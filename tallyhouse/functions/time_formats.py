"""Parse dates and timestamps in additional caller-supplied formats, such as `DD.MM.YYYY hh:mm`.

Supported fields are `YYYY`; `MM`, `M` and `Mon` (three-letter English name, case-insensitive); `DD` and `D`; `hh` and
`h`; `mm`; `ss`; and `±hhmm` or `±hh:mm`. A doubled letter matches exactly two digits, and a single letter matches one
or two. All other characters match literally. Limits and defaults are the same as in `times`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    format_string,
    lit,
    lower,
    regexp_extract,
    when,
)

from tallyhouse.functions.text import padded_pattern
from tallyhouse.functions.times import (
    MONTH_NAMES,
    YEAR_PATTERN,
    parse_date,
    parse_instant,
)

_SHORT_MONTHS = [name[:3].lower() for name in MONTH_NAMES]

# Maps each format field to its datetime component and regex. Longer fields come first so they match first.
_FIELDS = {
    "±hh:mm": ("offset", r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"),
    "±hhmm": ("offset", r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"),
    "YYYY": ("year", YEAR_PATTERN),
    "Mon": ("month", f"(?i:{'|'.join(_SHORT_MONTHS)})"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "DD": ("day", r"\d\d"),
    "D": ("day", r"\d\d?"),
    "hh": ("hour", r"[01]\d|2[0-3]"),
    "h": ("hour", r"[01]?\d|2[0-3]"),
    "mm": ("minute", r"[0-5]\d"),
    "ss": ("second", r"[0-5]\d"),
}
_DEFAULTS = {"hour": "0", "minute": "00", "second": "00", "offset": "Z"}


class InvalidTimeFormatError(ValueError):
    """Raised when a format is missing the year, month or day, or repeats a component."""


def month_number(name: Column) -> Column:
    """Return the number of the English month matching the first three letters (case-insensitive), or 0 if none does."""
    return find_in_set(lower(name.substr(1, 3)), lit(",".join(_SHORT_MONTHS)))


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Try `parse_date`, then fall back to the first format that matches the full string and yields a valid date."""
    return coalesce(
        parse_date(text),
        *[_to_iso_string(text, fmt).try_cast("date") for fmt in formats],
    )


def parse_instant_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Try `parse_instant`, then fall back to `formats` in the same way as `parse_date_with_formats`."""
    return coalesce(
        parse_instant(text),
        *[_to_iso_string(text, fmt).try_cast("timestamp") for fmt in formats],
    )


def _to_iso_string(text: Column, fmt: str) -> Column:
    tokens = re.split(f"({'|'.join(_FIELDS)})", fmt)
    parts = [_FIELDS[field][0] for field in tokens[1::2]]
    if len(set(parts)) < len(parts) or not {"year", "month", "day"} <= set(parts):
        raise InvalidTimeFormatError(
            f"The time format {fmt!r} must have a year, a month and a day, and no part twice."
        )
    pattern = padded_pattern(
        "".join(
            f"({_FIELDS[token][1]})" if token in _FIELDS else re.escape(token)
            for token in tokens
        )
    )

    values = {part: lit(default) for part, default in _DEFAULTS.items()}
    values |= {
        part: regexp_extract(text, pattern, group)
        for group, part in enumerate(parts, start=1)
    }
    if "Mon" in tokens:
        values["month"] = month_number(values["month"])
    ordered_values = [values[part] for part in ("year", "month", "day", *_DEFAULTS)]
    return when(
        text.rlike(pattern), format_string("%s-%s-%s %s:%s:%s%s", *ordered_values)
    )
