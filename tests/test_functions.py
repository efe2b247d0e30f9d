"""Tests for parsing dirty text values. All malformed values are synthetic."""

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions.numbers import (
    money_mean,
    parse_id,
    parse_number,
    to_price,
    to_quantity,
    to_total,
)
from tallyhouse.functions.text import is_email, parse_flag, strip
from tallyhouse.functions.time_formats import (
    InvalidTimeFormatError,
    parse_date_with_formats,
    parse_instant_with_formats,
)
from tallyhouse.functions.times import (
    parse_date,
    parse_instant,
    time_literal,
    utc_date,
    utc_week,
)
from tallyhouse.plans.guessing import infer_timestamps
from tallyhouse.session import overridden
from tests.support import at, make_df, collect_rows


def assert_parses(parser, expected: dict, invalid_inputs=()):
    expected = expected | dict.fromkeys(invalid_inputs)
    df = make_df([(text,) for text in expected], "text string")
    assert dict(collect_rows(df.select("text", parser(col("text"))))) == expected


def test_strip_removes_exactly_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    ]
    unchanged = {
        f"{char}a": f"{char}a"
        for char in separators + "\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}😀"
    }
    assert_parses(
        strip,
        {f"{char}a\nb{char}": "a\nb" for char in whitespace}
        | unchanged
        | {" \t": "", "": "", None: None},
    )


def test_is_email_validates_format():
    valid = ["a@b.c", "é+x@sub.shop.example", "a@..c", "a@b.c."]
    invalid = [
        "",
        "a.b",
        "@b.c",
        "a@.c",
        "a@b.",
        "a@b",
        "a@b@c.d",
        "a b@c.d",
        "a@b.c\n",
        "a@b\N{NO-BREAK SPACE}.c",
    ]
    backtracking_input = "a@" + "b." * 200_000 + "@"
    assert_parses(
        is_email,
        dict.fromkeys(valid, True)
        | dict.fromkeys([*invalid, backtracking_input], False),
    )


def test_parse_flag_treats_only_false_and_zero_as_false():
    true_cases = dict.fromkeys(["true", "1", "no", "f", "0.0", "", None], True)
    assert_parses(parse_flag, true_cases | {" FALSE\t": False, "0": False})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_returns_decimal_or_null(spark, ansi):
    numbers = {
        "5.": "5",
        ".5": "0.5",
        " +7\t": "7",
        "125e-2": "1.25",
        "1E3": "1000",
        "5e-19": "1e-18",
        "4e-19": "0",
    }
    numbers |= {
        "0e99": "0",
        "1e-999999999": "0",
        "9" * 20: "9" * 20,
        "0" * 50 + "1": "1",
    }
    invalid = [
        None,
        "",
        ".",
        "e5",
        "NaN",
        "inf",
        "12,50",
        "1d",
        "1 2",
        "0x10",
        "١٢",
        "1e20",
        "1e9999999999",
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(
            parse_number,
            {text: Decimal(value) for text, value in numbers.items()},
            invalid,
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_id_accepts_only_64_bit_integers(spark, ansi):
    ids = {
        "007": 7,
        "7.0": 7,
        "-0.0": 0,
        "1e2": 100,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(parse_id, ids, ["7.5", "1e-17", "1e-18", str(2**63), "#REF"])


def test_quantities_are_truncated_toward_zero():
    quantities = {"2.7": 2, "-2.7": -2, "0.5": 0, "2147483647.9": 2**31 - 1}
    assert_parses(
        lambda text: to_quantity(parse_number(text)), quantities, ["2147483648"]
    )


def test_totals_round_half_up_and_prices_round_half_even():
    totals = {
        "0.125": Decimal("0.13"),
        "-0.125": Decimal("-0.13"),
        "2.675": Decimal("2.68"),
    }
    prices = {
        "0.125": Decimal("0.12"),
        "0.135": Decimal("0.14"),
        "0.1251": Decimal("0.13"),
    }
    assert_parses(lambda text: to_total(parse_number(text)), totals, ["9999999999.995"])
    assert_parses(lambda text: to_price(parse_number(text)), prices, ["9999999999.995"])


def test_money_mean_avoids_double_rounding():
    cases = {
        ("100.00", 20_001): "0.00",
        ("100.00", 20_000): "0.01",
        ("-0.05", 2): "-0.03",
        ("0.00", 3): "0.00",
    }
    totals_df = make_df(
        [*[(Decimal(total), n) for total, n in cases], (Decimal(1), 0)],
        "total decimal(38,2), n bigint",
    )
    means = collect_rows(totals_df.select(money_mean(col("total"), col("n"))))
    assert [mean for (mean,) in means] == [*map(Decimal, cases.values()), None]


INVALID_TIMESTAMPS = [
    None,
    "",
    "1001",
    "12:00:00",
    "1751000534",
    "2025-02-30",
    "2025-03/05",
    "13/1/2025",
    "1677-12-31",
    "2262-01-01",
    "march 5, 2025",
    "Mar 5, 2025",
    "February 29, 2025",
    "3/5/2025 10:00",
    "2025-03-05 junk",
    "2025-03-05Z",
    "2025-03-05T24:00",
    "2025-03-05T10:00:60",
    "2025-03-05T10:00:00.1234567",
    "2025-03-05T10:00+18:01",
    "2025-02-30T10:00:00Z",
]


def test_dates_are_parsed_without_timezone_conversion():
    date_strings = [
        "2025-03-05",
        " 2025/3/5\n",
        "3/5/2025",
        "March 05, 2025",
        "2025-03-05T00:30:00+02:00",
    ]
    assert_parses(
        parse_date, dict.fromkeys(date_strings, date(2025, 3, 5)), INVALID_TIMESTAMPS
    )


def test_instants_are_converted_to_utc():
    six_am_utc = [
        "2025-03-05T08:00:00+02:00",
        "2025-03-05T06:00:00Z",
        "2025-03-05 06:00:00",
        "2025/3/5 0:30-05:30",
    ]
    expected = dict.fromkeys(six_am_utc, at("2025-03-05T06:00")) | {
        "March 5, 2025": at("2025-03-05"),
        "1678-1-1T0:00:00.000001": at("1678-01-01T00:00:00.000001"),
        "2025-03-01T1:00+18:00": at("2025-02-28T07:00"),
    }
    assert_parses(parse_instant, expected, INVALID_TIMESTAMPS)


def test_date_and_week_boundaries_use_utc():
    expected_dates = {
        "2025-03-02T23:59:59Z": date(2025, 3, 2),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_parses(lambda text: utc_date(parse_instant(text)), expected_dates)
    assert_parses(
        lambda text: utc_week(parse_instant(text)),
        {"2025-03-02T23:59:59Z": date(2025, 2, 24)},
    )


def test_time_literals_preserve_early_years():
    values = (date(1, 1, 1), date(1582, 10, 10), at("1582-10-10T05:00:00.000001"))
    assert collect_rows(
        make_df([(1,)], "n int").select(*map(time_literal, values)).toDF("a", "b", "c")
    ) == [values]


def test_infer_timestamps_parses_nonstandard_formats():
    ts = at("2025-03-25T14:30")
    formats = [
        "%d/%m/%Y %H:%M",
        "%d.%m.%Y %Hh%M",
        "%d-%b-%Y %I:%M %p",
        "%a, %d %b %Y %H:%M:%S GMT",
        "%Y%m%d %H:%M",
    ]
    expected = dict.fromkeys([ts.strftime(fmt) for fmt in formats], ts) | {
        "March 25th, 2025 16:30 SAST": ts,
        "2025-03-25 15:30:00 Europe/Berlin": ts,
        "2025-03-25T16:30:00+0200": ts,
        str(int(ts.timestamp())): ts,
        str(int(ts.timestamp()) * 1000): ts,
        "45741": at("2025-03-25"),
        "2025-03-25 tbc": at("2025-03-25"),
        "4.5.2025": at("2025-05-04"),
        "Sept 1 2025 12:05 am": at("2025-09-01T00:05"),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "soon",
            "31/02/2025",
            "0000-00-00",
            "2025-3-5 14:30 XYZ",
            "2025-3-5 25:61",
        ]
    )
    inferred_df = infer_timestamps(
        make_df([(text,) for text in expected], "text string"), "text"
    )
    assert dict(collect_rows(inferred_df.select("text", "guessed_ts"))) == expected


def test_inferred_timestamp_is_null_unless_time_parses_fully():
    cases = {
        "14:30": [
            "20250325T143000Z",
            "25.03.2025 14.30",
            "Tue Mar 25 14:30:00 UTC 2025",
            "tue,  25-MAR-2025, 2.30 PM",
        ],
        "14:00": ["25 Mar 2025 2pm", "2 pm on 25 Mar 2025"],
        "12:30": [
            "25 Mar 2025 14:30 (SAST)",
            "25 Mar 2025 14:30 GMT +02:00",
            "2025.3.25 7h00 utc-5:30",
        ],
        "10:30": ["25.3.2025 10.30"],
        "00:00": ["25 Mar 2025 12am", "25 Mar 2025 18:00 +18", "Tue 25 Mar 2025"],
        None: [
            f"25 Mar 2025 {suffix}"
            for suffix in ("13:30 am", "14", "noon", "SAST", "14:30 +18:30", "14:30:60")
        ],
    }
    expected = [
        (text, date(2025, 3, 25), time and at(f"2025-03-25T{time}"))
        for time in cases
        for text in cases[time]
    ]
    inferred_df = infer_timestamps(
        make_df([row[:1] for row in expected], "text string"), "text"
    )
    assert (
        collect_rows(inferred_df.select("text", "guessed_date", "guessed_ts"))
        == expected
    )


def test_explicit_formats_require_full_match_and_valid_values():
    formats = ["D Mon YYYY h:mm ±hh:mm", "YYYYMMDD"]
    expected = {
        "5 MAR 2025 1:00 +18:00": at("2025-03-04T07:00"),
        "\t20250305": at("2025-03-05"),
    }
    invalid = [
        "5 Mar 2025 24:00 +00:00",
        "5 Mar 2025 1:00 +18:01",
        "20250230",
        "16770305",
        "2025035",
    ]
    assert_parses(
        lambda text: parse_instant_with_formats(text, formats), expected, invalid
    )
    assert_parses(
        lambda text: parse_date_with_formats(text, formats),
        {"5 Mar 2025 1:00 +18:00": date(2025, 3, 5)},
        invalid,
    )
    with pytest.raises(InvalidTimeFormatError):
        parse_date_with_formats(lit(""), ["DD.MM"])
