from datetime import datetime, timedelta
from itertools import islice

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import shops
from tests.compare import assert_same, rows
from tests.shops import AFTER_CLOSE, JULY
from tillbook.clock import DEFAULT_CLOSE_TIME
from tillbook.jobs.month_close import (
    CloseError,
    MonthClose,
    close_month,
    month_end_cycle,
)
from tillbook.jobs.repairs import purge_ghost_rows
from tillbook.plans.stock.model import build_shop_inventory
from tillbook.sources import tables
from tillbook.sources.schemas import (
    ARCHIVES,
    LINES,
    LINES_ARCHIVE,
    SNAPSHOTS,
    SheetError,
)
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

STEP_COUNT = 7
CHANGED_SHEETS = (*ARCHIVES, *ARCHIVES.values(), SNAPSHOTS)
POST_CLOSE_LINE = ("L10", "V1", "P1", "3", "30", "8", "10", AFTER_CLOSE)


@pytest.fixture
def before():
    sheets = shops.make_small_shop()
    # One line is already archived, and one arrives just after the close cutoff.
    sheets["detalle_ventas_historicas"].append(sheets["detalle_ventas"][0])
    sheets["detalle_ventas"].append(POST_CLOSE_LINE)
    return sheets


@pytest.fixture
def after(before):
    stock = {"P1": "43", "P2": "5", "P3": "-1", "P4": "0"}
    snapshots = [(product, "2024-07", units) for product, units in stock.items()]
    return {
        "ventas": [],
        "detalle_ventas": [POST_CLOSE_LINE],
        "ventas_historicas": before["ventas_historicas"] + before["ventas"],
        LINES_ARCHIVE.name: before[LINES_ARCHIVE.name] + before["detalle_ventas"][:-1],
        "snapshots_inventario": before["snapshots_inventario"] + snapshots,
    }


@pytest.fixture
def warehouse(spark, tmp_path, before):
    return Warehouse(spark, shops.write(tmp_path, before))


def assert_sheets(warehouse, expected):
    shop = Shop(warehouse.spark, warehouse.root)
    for sheet in CHANGED_SHEETS:
        assert_same(shop.raw(sheet), expected[sheet.name])


def run_steps(warehouse, count):
    steps = MonthClose(warehouse, DEFAULT_CLOSE_TIME).steps()
    assert len(list(islice(steps, count))) == count
    return steps


def append_lines(warehouse, *lines):
    warehouse.table(LINES.name).append(
        warehouse.spark.createDataFrame(lines, LINES.schema)
    )


def get_stock(warehouse, product_id):
    inventory_df = build_shop_inventory(Shop(warehouse.spark, warehouse))
    (row,) = inventory_df.filter(col("id_producto") == product_id).collect()
    return row.stock_actual


def test_close_is_idempotent_when_rerun_days_later(warehouse, after):
    assert len(list(MonthClose(warehouse, DEFAULT_CLOSE_TIME).steps())) == STEP_COUNT
    assert not list(
        MonthClose(warehouse, DEFAULT_CLOSE_TIME + timedelta(days=3)).steps()
    )
    assert_sheets(warehouse, after)


@pytest.mark.parametrize("done", range(1, STEP_COUNT))
def test_interrupted_close_is_atomic_and_resumes_with_original_rows(
    warehouse, before, after, done
):
    run_steps(warehouse, done)
    assert_sheets(warehouse, before)
    MonthClose(warehouse, DEFAULT_CLOSE_TIME + timedelta(hours=5)).run()
    assert_sheets(warehouse, after)


@pytest.mark.parametrize("done", [1, 4, 6])
def test_row_loaded_during_close_is_not_archived_and_is_deducted_once(
    warehouse, after, done
):
    late_line = ("L11", "V1", "P1", "10", "100", "8", "10", JULY)
    steps = run_steps(warehouse, done)
    append_lines(warehouse, late_line)
    list(steps)
    assert_sheets(warehouse, after | {"detalle_ventas": [POST_CLOSE_LINE, late_line]})
    assert get_stock(warehouse, "P1") == 30


def test_archive_mismatch_aborts_close_and_retry_recovers(warehouse, before, after):
    steps = run_steps(warehouse, 4)
    archive = warehouse.table(LINES_ARCHIVE.name)
    copied_part = archive.parts()[-1]
    archive.append(
        archive.read(parts=[copied_part]).replace("10.50", "10.5"), copied_part.label
    )
    with pytest.raises(CloseError, match=LINES_ARCHIVE.name):
        list(steps)
    for sheet in ARCHIVES:
        assert_same(warehouse.table(sheet.name).read(), before[sheet.name])
    MonthClose(warehouse, DEFAULT_CLOSE_TIME).run()
    assert_sheets(warehouse, after)


def test_unfinished_close_blocks_other_rewrites(spark, warehouse):
    run_steps(warehouse, 3)
    with pytest.raises(CloseError, match="2024-07"):
        MonthClose(warehouse, datetime(2024, 9, 1, 9)).run()
    with pytest.raises(SheetError, match="2024-07"):
        purge_ghost_rows(spark, warehouse.root, warehouse.root)


def test_stock_carries_over_three_closes(spark, warehouse):
    for month in (8, 9, 10):
        close_month(spark, warehouse.root, warehouse.root, datetime(2024, month, 1, 9))
        line = (
            f"M{month}",
            "V1",
            "P1",
            "2.5",
            None,
            "8",
            "10",
            datetime(2024, month, 9),
        )
        append_lines(warehouse, line)
    assert get_stock(warehouse, "P1") == 43 - 3 - 3 * 2.5
    assert Shop(spark, warehouse).raw(LINES).count() == 1


def test_first_close_creates_archives_and_preserves_extra_columns(
    spark, tmp_path, before
):
    sales = shops.table("ventas", before["ventas"]).append_column(
        "caja no.", pa.array(["2"] * 5)
    )
    sheets = {
        name: content for name, content in before.items() if "historicas" not in name
    }
    shop = shops.write(tmp_path, sheets | {"ventas": sales})
    close_month(spark, shop, shop)
    archived_df = Warehouse(spark, shop).table("ventas_historicas").read()
    assert_same(archived_df, [(*sale, "2") for sale in before["ventas"]])


def test_close_adds_no_snapshots_if_month_already_has_any(spark, tmp_path, before):
    before["snapshots_inventario"].append(("P2", " 2024-07", "9"))
    assert rows(close_month(spark, shops.write(tmp_path, before))) == [
        ("P2", "2024-07", 9)
    ]


@pytest.mark.parametrize(
    ("products", "lines_left"),
    [(["P4"], 8), ([" "], 1), (["P1", "P2", "P3", "P4"], 8)],
    ids=["stray", "ghost", "full"],
)
def test_close_with_existing_snapshots_preserves_sales_deductions(
    spark, tmp_path, before, products, lines_left
):
    before["snapshots_inventario"] += [
        (product, "2024-07", "0") for product in products
    ]
    shop = shops.write(tmp_path, before)
    stock_columns = ["id_producto", "stock_actual", "estado_inventario"]
    expected = rows(build_shop_inventory(Shop(spark, shop)).select(stock_columns))
    assert_same(month_end_cycle(spark, shop, shop).select(stock_columns), expected)
    assert Shop(spark, shop).raw(LINES).count() == lines_left


def test_close_compacts_expense_batches(spark, warehouse, before, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_PARTS", 3)
    expenses = warehouse.table("gastos")
    for index, expense in enumerate(before["gastos"]):
        expenses.append(
            spark.createDataFrame([expense], expenses.read().schema), f"batch-{index}"
        )
    MonthClose(warehouse, DEFAULT_CLOSE_TIME).run()
    assert len(expenses.parts()) == 2
    assert_same(expenses.read(), before["gastos"] * 2)


def test_empty_directory_is_read_as_empty_sheet(spark, tmp_path, before):
    del before["ventas"]
    (tmp_path / "ventas.parquet").mkdir()
    assert close_month(spark, shops.write(tmp_path, before)).count() == 4
