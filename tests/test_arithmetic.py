from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.compare import rows
from tillbook import clock
from tillbook.functions import money, periods


def test_multiply_amount_preserves_decimal_precision(spark):
    cases = [
        (Decimal("0.00000001"), 3),
        (Decimal("-1.23456789"), 10**11),
        (Decimal("99999999999999999999.99999999"), 7),
        (Decimal("5.5"), 0),
        (Decimal("5.5"), 1),
    ]
    df = spark.createDataFrame(
        [*cases, (None, 2)], f"amount {money.AMOUNT_TYPE}, count bigint"
    )
    expected = [
        Decimal(f"{int(amount.scaleb(8)) * count}e-8") for amount, count in cases
    ]
    products = [
        row[0] for row in rows(df.select(money.multiply_amount("amount", "count")))
    ]
    assert products == [*expected, None]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("0.1234496", "1", 0.1234),
        ("0.37035", "3", 0.1235),
        ("-0.37035", "3", -0.1235),
        ("20", "96", 0.2083),
        ("1", "0", None),
        ("1", "-1", None),
    ],
)
def test_ratio_is_rounded_once_half_away_from_zero(spark, part, whole, expected):
    amounts = (lit(value).cast(money.AMOUNT_TYPE) for value in (part, whole))
    assert (
        spark.range(1).select(money.rounded_ratio(*amounts, 4)).first()[0] == expected
    )


def test_closing_month_cutoff_is_inclusive(spark):
    received_times = [
        datetime(2024, 1, 1, 9),
        datetime(2024, 1, 1, 9, 0, 0, 1),
        datetime(2024, 1, 31),
    ]
    df = spark.createDataFrame(
        [(ts,) for ts in received_times], "recibido timestamp_ntz"
    )
    months_df = df.select(periods.month_name(periods.closing_month("recibido")))
    assert rows(months_df) == [("2023-12",), ("2024-01",), ("2024-01",)]


def test_month_offsets_cross_year_boundary():
    assert clock.month_key(date(2024, 1, 31), -1) == "2023-12"
    assert clock.get_close_time(datetime(2024, 1, 15), -1) == datetime(2023, 12, 1, 9)


def test_get_local_now_uses_given_time_zone():
    offset = clock.get_local_now("UTC") - clock.get_local_now("America/Lima")
    assert offset.total_seconds() == pytest.approx(5 * 3600, abs=2)


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        periods.timestamp_ntz_literal(datetime(2024, 8, 1, tzinfo=timezone.utc))
