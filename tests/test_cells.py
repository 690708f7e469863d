"""Test cell parsing. The malformed values are synthetic edge cases for each format."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.functions import cells

WHITE_SPACE = "".join(
    map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)])
) + "".join(map(chr, [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
ARABIC_THREE = "\N{ARABIC-INDIC DIGIT THREE}"


def read(spark, parser, values):
    df = spark.createDataFrame([(value,) for value in values], "`a cell` string")
    return dict(df.select("a cell", parser("a cell")).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_text_trims_only_unicode_whitespace(spark):
    expected = {
        None: None,
        "": None,
        WHITE_SPACE: None,
        f"{WHITE_SPACE}Ñandú  real{WHITE_SPACE}": "Ñandú  real",
        "007": "007",
        "a\nb\n": "a\nb",
        "\x1fkept\x00": "\x1fkept\x00",
        ZERO_WIDTH_SPACE: ZERO_WIDTH_SPACE,
        "é" + " " * 200_000 + "é ": "é" + " " * 200_000 + "é",
    }
    assert read(spark, cells.text, expected) == expected


def test_parses_numbers(spark, either_ansi_mode):
    valid = {
        "5": "5",
        "5.": "5",
        ".5": "0.5",
        "+007": "7",
        "\xa0-2.50\t": "-2.5",
        "1,234.50": "1234.5",
        "1,234,567": "1234567",
        "1.5E+2": "150",
        "1e-9999": "0",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999": "0",
        "0." + "3" * 60: "0.3333",
        "9999999999.9999": "9999999999.9999",
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "12,5",
        "1,23",
        "1234,567",
        ",123",
        "1..2",
        "1 2",
        "$ 5",
    ]
    invalid += [
        "NaN",
        "inf",
        "1d",
        "2f",
        "0x10",
        "1_0",
        "1e",
        "e1",
        "1e10",
        "9999999999.99995",
    ]
    invalid += [ARABIC_THREE, f"1{ARABIC_THREE}1", "\x1f5", "5\x00", "1e999999999"]
    expected = {**dict.fromkeys(invalid), **{k: Decimal(v) for k, v in valid.items()}}
    assert read(spark, cells.number, expected) == expected


def test_parses_timestamps(spark, either_ansi_mode):
    valid = {
        "3/7/2024": datetime(2024, 7, 3),
        "03/07/2024 9:05": datetime(2024, 7, 3, 9, 5),
        " 29/2/2024 23:59:59\n": datetime(2024, 2, 29, 23, 59, 59),
        "2024-07-03": datetime(2024, 7, 3),
        "2024-07-03 09:05:01": datetime(2024, 7, 3, 9, 5, 1),
        "1/1/1900": datetime(1900, 1, 1),
        # This time falls in a daylight saving gap in the session time zone.
        "3/9/2023 0:30": datetime(2023, 9, 3, 0, 30),
    }
    invalid = [
        None,
        "",
        "ayer",
        "4/13/2024",
        "7/5/24",
        "29/2/2023",
        "0/1/2024",
        "1/1/1899",
    ]
    invalid += [
        "1/1/2100",
        "1/1/2024 24:00",
        "1/1/2024 1:60",
        "1/1/2024 1:00:60",
        "2024",
    ]
    invalid += [
        "1/1/2024 1:5",
        "1/1/2024  1:05",
        "2024-7-3",
        "2024-07-03 9:05",
        "2024-07",
    ]
    invalid += [
        "2024-07-03T09:05",
        "2024-07-03 09:05:01.5",
        "1/1/2024\n1/1/2024",
        "now",
    ]
    expected = {**dict.fromkeys(invalid), **valid}
    assert read(spark, cells.timestamp, expected) == expected


def test_parses_only_day_first_dates(spark, either_ansi_mode):
    expected = dict.fromkeys(
        [None, "31/02/2024", "2024-07-05", "5/7/2024 10:00", "5/7/24"]
    )
    expected |= {"5/7/2024": date(2024, 7, 5), "\t05/07/2024 ": date(2024, 7, 5)}
    assert read(spark, cells.date, expected) == expected


def parse_number_reference(text):
    mantissa = text.strip(WHITE_SPACE).partition("e")[0]
    first_group, *groups = mantissa.lstrip("+-").partition(".")[0].split(",")
    if groups and not (
        1 <= len(first_group) <= 3 and all(len(group) == 3 for group in groups)
    ):
        return None
    normalized = text.strip(WHITE_SPACE).replace(",", "", len(groups))
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", normalized):
        return None
    if abs(Decimal(normalized)) >= 10**10:
        return None
    return Decimal(normalized).quantize(Decimal("0.0001"), ROUND_HALF_UP)


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_random_numbers_match_decimal_reference(spark, rng):
    fragments = ["1", "5", "49", "123", ",", ".", ".", "-", "+", " ", "\xa0"]
    suffixes = ["", "", "", "e2", "e-3", "e+9", "e"]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) + rng.choice(suffixes)
        for _ in range(3000)
    }
    assert read(spark, cells.number, texts) == {
        text: parse_number_reference(text) for text in texts
    }
