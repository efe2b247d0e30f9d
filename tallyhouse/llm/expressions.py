"""Text column expressions shared by several operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def json_literal(value: list | dict, schema: str) -> Column:
    """Build a literal of nested arrays, maps and structs. It is constant-folded, so the JSON is parsed only once."""
    return from_json(lit(json.dumps(value)), schema)


def tokenize(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lowercase ASCII letters and extract all matches of `pattern`. Null text returns an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text returns 0."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")
