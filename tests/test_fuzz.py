"""Fuzz tests comparing the Spark parsers with pure Python references on randomly mutated synthetic strings."""

import csv
import io
import re
from calendar import month_name
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal, InvalidOperation
from random import Random

from pyspark.sql.functions import col

from tallyhouse.functions.numbers import (
    parse_id,
    parse_number,
    to_price,
    to_quantity,
    to_total,
)
from tallyhouse.functions.times import parse_date, parse_instant
from tallyhouse.plans.guessing import infer_timestamps
from tests.support import assert_same_rows, make_df, collect_rows

NUMBERS = [
    "12.125",
    "-0.005",
    "125e-2",
    "1E3",
    "007",
    "9999999999.99",
    "2147483647",
    "9223372036854775807",
    "0.0e0",
]
TIMES = [
    "2025-03-05T08:09:10+02:00",
    "1678/1/1 0:00",
    "2024-2-29 23:59:59.5Z",
    "12/31/2261",
    "May 5, 2025",
]
JSON = '{"order_id": 12, "x": [1.5, {"currency": "\\""}], "total_amount":-3.25e1, "status": "a,b"}'


def mutate_texts(seed_texts, alphabet, count=20_000) -> set[str]:
    """Generate strings by applying up to three random insertions, deletions or substitutions to a seed text."""
    rng, texts = Random(0), set()
    for text in rng.choices(seed_texts, k=count):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


def make_text_df(texts):
    return make_df([(text,) for text in texts], "text string").repartition(8)


def reference_parse_numbers(text: str) -> tuple:
    """Parse the text into the expected (number, id, quantity, total, price) tuple."""
    try:
        number = Decimal(text).quantize(
            Decimal("1e-18"), ROUND_HALF_UP, Context(prec=38)
        )
    except InvalidOperation:
        return (None,) * 5
    truncated = int(number)
    rounded = [
        number.quantize(Decimal("0.01"), rounding)
        for rounding in (ROUND_HALF_UP, ROUND_HALF_EVEN)
    ]
    return (
        number,
        truncated if truncated == number and -(2**63) <= truncated < 2**63 else None,
        truncated if -(2**31) <= truncated < 2**31 else None,
        *[amount if abs(amount) < 10**10 else None for amount in rounded],
    )


def moment(text: str) -> datetime | None:
    time_pattern = r"(?:[T ](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?"
    if match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text):
        text = match.expand(r"\3-\1-\2")
    elif (match := re.fullmatch(r"(\w+) (\d\d?), (\d{4})", text)) and match[
        1
    ] in month_name:
        text = f"{match[3]}-{list(month_name).index(match[1])}-{match[2]}"
    if not (
        match := re.fullmatch(rf"(\d{{4}})([-/])(\d\d?)\2(\d\d?){time_pattern}", text)
    ):
        return None
    year, _, *fields, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    if not 1678 <= int(year) <= 2261 or offset > timedelta(hours=18):
        return None
    try:
        tz = timezone(-offset if sign == "-" else offset)
        return datetime(*map(int, [year, *fields, fraction.ljust(6, "0")]), tz)
    except ValueError:
        return None


def test_number_parsing_matches_reference():
    texts = mutate_texts(NUMBERS, "0059.eE+- ,\t")
    text_col = col("text")
    number = parse_number(text_col)
    parsed_df = make_text_df(texts).select(
        text_col,
        number,
        parse_id(text_col),
        to_quantity(number),
        to_total(number),
        to_price(number),
    )
    assert_same_rows(
        parsed_df, [(text, *reference_parse_numbers(text)) for text in texts]
    )


def test_date_and_instant_parsing_matches_reference():
    expected = {
        text: moment(text.strip()) for text in mutate_texts(TIMES, "01236789-/:.TZ+ \n")
    }
    parsed_df = make_text_df(expected).select(
        "text", parse_date(col("text")), parse_instant(col("text"))
    )
    assert_same_rows(
        parsed_df, [(text, ts and ts.date(), ts) for text, ts in expected.items()]
    )


def test_infer_timestamps_never_raises_and_matches_reference_on_valid_input():
    nonstandard = [
        "5 Mar 2025 2:30 pm SAST",
        "20250305 14h30 +0200",
        "05.03.2025 14:30 Europe/Paris",
        "1751000534",
        "45817",
    ]
    inferred_df = infer_timestamps(
        make_text_df(mutate_texts(TIMES + nonstandard, "01239-/:.TZ+ ", 5000)), "text"
    )
    for text, inferred_ts in collect_rows(inferred_df.select("text", "guessed_ts")):
        assert moment(text.strip()) in (None, inferred_ts), text
