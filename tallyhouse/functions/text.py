"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    substr,
    upper,
    when,
)

# Patterns for a run of Unicode whitespace, and for the content between leading and trailing whitespace.
PADDING = r"\p{IsWhite_Space}*+"
_UNPADDED = r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The only values that mark an account as inactive.
FALSE_TOKENS = ("false", "0")

# Placeholders that DataFrame libraries write for missing values.
NULL_TOKENS = ("nan", "nat", "none", "<na>")

# Matches A@B.C with no extra @ signs or whitespace. Possessive quantifiers keep matching linear on long input.
_EMAIL = r"(?U)\A[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\z"


def padded_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the full string, allowing leading and trailing whitespace."""
    return rf"\A{PADDING}(?:{pattern}){PADDING}\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` only removes plain spaces."""
    return regexp_extract(text, _UNPADDED, 0)


def strip_lower(text: Column | str) -> Column:
    return lower(strip(text))


def strip_upper(text: Column | str) -> Column:
    return upper(strip(text))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_email(text: Column | str) -> Column:
    """Check whether normalised text matches the email address format."""
    return regexp_like(text, lit(_EMAIL))


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean flag that is true unless explicitly false. Null and unrecognised values default to true."""
    return ~coalesce(strip_lower(text).isin(*FALSE_TOKENS), lit(False))


def is_null_token(text: Column | str) -> Column:
    """Check whether the text is a null placeholder, ignoring case but not whitespace. Never returns null."""
    return coalesce(lower(text).isin(*NULL_TOKENS), lit(False))


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
