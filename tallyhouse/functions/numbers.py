"""Exact numbers from text. Nothing here goes through binary floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    get,
    lit,
    nullif,
    regexp_extract_all,
    when,
)

from tallyhouse.functions.text import padded_pattern, strip
from tallyhouse.schemas import MONEY, MONEY_TOTAL, NUMBER

_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = padded_pattern(rf"{_MANTISSA}(?:[eE][+-]?+\d++)?+")
_PLAIN_DECIMAL = r"\A\d++\.?+\d*+\z"
_PLAIN_INTEGER = r"\A\d{1,18}+\z"

# A whole decimal as it is cast to text. Without ANSI mode, zero is written 0E-18.
_WHOLE_DECIMAL = r"\A(-?\d++)(?:\.0++|(?<=\A0)E-\d++)?\z"

# Zeros that a cast gets wrong: it calls 0e99 too large, and expands 1e-999999999 digit by digit.
_ZERO_WITH_EXPONENT_OR_UNDERFLOW = padded_pattern(
    rf"[+-]?+(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++|{_MANTISSA}[eE]-0*+\d{{6,}}+"
)


def parse_number(text: Column) -> Column:
    """The decimal written in the text, to 18 places, or null. `NaN`, `inf` and `12,50` are not numbers."""
    digits = (
        when(text.rlike(_PLAIN_DECIMAL), text)
        .when(text.rlike(_ZERO_WITH_EXPONENT_OR_UNDERFLOW), "0")
        .when(text.rlike(_NUMBER), strip(text))
    )
    return digits.try_cast(NUMBER)


def parse_id(text: Column) -> Column:
    """The whole 64-bit number written in the text, or null. `007` and `7.0` are 7; `7.5` is not an id."""
    return when(text.rlike(_PLAIN_INTEGER), text.cast("bigint")).otherwise(
        to_id(parse_number(text))
    )


def to_id(number: Column) -> Column:
    """The number if it is whole and fits 64 bits. Going through text mentions, and so computes, it only once."""
    return get(
        regexp_extract_all(number.cast("string"), lit(_WHOLE_DECIMAL)), 0
    ).try_cast("bigint")


def to_quantity(number: Column) -> Column:
    """Cut the fraction off; null beyond 32 bits."""
    return number.try_cast("int")


def to_total(number: Column) -> Column:
    """Cents of an order total, halves going away from zero; null if too large to store."""
    return F.round(number, MONEY.scale).try_cast(MONEY)


def to_price(number: Column) -> Column:
    """Cents of a unit price, halves going to the even cent; null if too large to store."""
    return bround(number, MONEY.scale).try_cast(MONEY)


def line_value() -> Column:
    return col("quantity") * col("unit_price")


def money_sum(amount: Column | str) -> Column:
    """The exact sum; null if there is nothing to add."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_money_to_zero(total: Column | str) -> Column:
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def money_mean(total: Column, count: Column) -> Column:
    """`total / count` in cents, halves going away from zero; null if the count is zero.

    Integer division rounds once. `round(avg(x), 2)` rounds twice and is a cent off on large groups.
    """
    signed_count = when(total < 0, -count).otherwise(count)
    cents = call_function("div", total * 200 + signed_count, nullif(count * 2, lit(0)))
    return (cents * lit(Decimal("0.01"))).cast(MONEY)
