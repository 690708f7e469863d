"""Test the dashboard models against hand-calculated results."""

from datetime import datetime

import pytest

from tests import shops
from tests.compare import assert_same, rows
from tests.shops import JULY
from tillbook.plans.finance.model import monthly_finance
from tillbook.plans.stock.levels import stock_alerts
from tillbook.plans.stock.model import (
    UNREADABLE_SNAPSHOTS_TABLE,
    inventory_status,
    preview,
    simple_stock,
)
from tillbook.sources.schemas import SheetError
from tillbook.sources.tables import Warehouse

RUN_TIME = datetime(2024, 8, 1, 9)


@pytest.fixture
def variant(tmp_path):
    """Return a factory that writes `make_small_shop()` with overrides; None omits a sheet."""

    def build(**overrides):
        merged = shops.make_small_shop() | overrides
        return shops.write(
            tmp_path / "shop", {k: v for k, v in merged.items() if v is not None}
        )

    return build


def make_table_without_customers(sheet):
    return shops.table(sheet, shops.make_small_shop()[sheet]).drop_columns(
        "cliente_nota"
    )


def test_inventory_starts_from_the_latest_snapshot_only(spark, corner_shop):
    assert_same(
        inventory_status(spark, corner_shop),
        [
            ("P1", "Arroz", 50, 10, 7, 43, "OK"),
            ("P2", "Aceite", 10, 5, 5, 5, "ALERTA: Stock Bajo"),
            ("P3", "Jabon", 2, 1, 3, -1, "REVISAR: Stock Negativo"),
            ("P4", "Vela", 0, 0, 0, 0, "ALERTA: Stock Bajo"),
        ],
    )


def test_finance_is_sorted_by_month_descending_nulls_last(spark, corner_shop):
    assert rows(monthly_finance(spark, corner_shop, run_time=RUN_TIME)) == [
        ("2024-08", 4, 4, 0, 4, 1),
        ("2024-07", 96, 20, 30, -10, 0.2083),
        ("2024-06", 90, 27, 0, 27, 0.3),
        ("2024-05", 0, 0, 100, -100, 0),
        (None, 0, 0, 7, -7, 0),
    ]


def test_simple_stock_overwrites_output_on_rerun(spark, corner_shop, tmp_path):
    simple_stock(spark, corner_shop, str(tmp_path))
    rerun_df = simple_stock(spark, corner_shop, str(tmp_path))
    assert rows(preview(rerun_df, "id_producto", size=9)) == [
        ("P1", "Arroz", 100, 7, 93),
        ("P2", "Aceite", 10, 5, 5),
        ("P3", "Jabon", 2, 3, -1),
        ("P4", "Vela", 0, 0, 0),
        (None, None, 0, 0, 0),
    ]


def test_red_alerts_are_sorted_first(spark, messy_shop):
    colours = [row.color for row in stock_alerts(spark, messy_shop).collect()]
    assert colours == sorted(colours, reverse=True)
    assert "rojo" in colours


def test_unparseable_latest_snapshot_is_reported_and_uses_initial_stock(
    spark, variant, tmp_path
):
    shop = variant(
        snapshots_inventario=[("P1", "2024-05", "60"), ("P1", "2024-06", "#REF!")]
    )
    inventory_df = inventory_status(spark, shop, str(tmp_path / "bi"))
    assert ("P1", "Arroz", 100, 10, 7, 93, "OK") in rows(inventory_df)
    reported_df = (
        Warehouse(spark, str(tmp_path / "bi")).table(UNREADABLE_SNAPSHOTS_TABLE).read()
    )
    assert rows(reported_df) == [("P1", "2024-06", "#REF!")]


def test_margin_is_zero_for_month_with_negative_revenue(spark, variant):
    shop = variant(
        detalle_ventas=[("L1", "V1", "P1", "-1", None, "8", "10", JULY)], gastos=[]
    )
    assert ("2024-07", -10, -2, 0, -2, 0) in rows(monthly_finance(spark, shop))


def test_missing_column_raises_instead_of_defaulting_to_zero(spark, variant):
    expenses = shops.table("gastos", shops.make_small_shop()["gastos"]).drop_columns(
        "monto"
    )
    with pytest.raises(SheetError, match="monto"):
        monthly_finance(spark, variant(gastos=expenses))
