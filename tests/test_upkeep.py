"""Tests for the tables written by the cleanup, repair, merge and incremental jobs."""

import os
from datetime import datetime

import pytest

from tests import shops
from tests.compare import assert_same, rows
from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.jobs import cleanup, incremental, merges, repairs
from tillbook.jobs.frozen_prices import freeze_prices
from tillbook.jobs.incremental import ProfitTotals, incremental_finance_refresh
from tillbook.jobs.month_close import close_month
from tillbook.plans.finance.model import monthly_finance
from tillbook.sources import tables
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.schemas import EXPENSES, LINES, LINES_ARCHIVE, PRODUCTS, SALES
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Table, Warehouse


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def fail(*_, **__):
    raise OSError("storage is gone")


@pytest.mark.parametrize(
    ("job", "sheet"), [(cleanup.clean_sales, SALES), (cleanup.clean_lines, LINES)]
)
def test_cleanup_splits_input_into_clean_and_quarantined(
    spark, small_shop, output, job, sheet
):
    job(spark, small_shop, output)
    clean_df = job(spark, small_shop, output)
    raw_df = Shop(spark, small_shop).raw_tiers(sheet)
    quarantined_df = (
        Warehouse(spark, output).table(cleanup.get_quarantine_table_name(sheet)).read()
    )
    assert 0 < quarantined_df.count() == raw_df.count() - clean_df.count()
    assert quarantined_df.exceptAll(raw_df).isEmpty()


def test_freeze_prices_is_idempotent(spark, messy_shop, output):
    first_run_rows = rows(freeze_prices(spark, messy_shop, output).drop("sellada"))
    second_run_df = freeze_prices(spark, messy_shop, output)
    assert_same(second_run_df.drop("sellada"), first_run_rows)
    assert second_run_df.filter("sellada").isEmpty()


def test_purge_quarantines_rows_once_despite_crashes(
    spark, messy_shop, output, despite_crashes
):
    despite_crashes(lambda: repairs.purge_ghost_rows(spark, messy_shop, output))
    quarantined_df = (
        Warehouse(spark, output).table(repairs.MISSING_ID_QUARANTINE).read()
    )
    missing_id_df = repairs.purge_ghost_rows(spark, messy_shop).filter(
        "size(columnas_llenas) > 0"
    )
    assert_same(quarantined_df.drop("celdas"), missing_id_df)


def test_quarantines_duplicates_once_despite_crashes(
    spark, messy_shop, output, despite_crashes
):
    despite_crashes(lambda: repairs.repair_repeated_lines(spark, messy_shop, output))
    repaired_shop = Shop.writable(spark, messy_shop, output)
    removed_df = repaired_shop.warehouse.table(repairs.DUPLICATES_QUARANTINE).read()
    original_df = Shop(spark, messy_shop).raw_tiers(LINES)
    assert_same(repaired_shop.raw_tiers(LINES).unionByName(removed_df), original_df)


def test_purge_removes_only_rows_with_missing_id(spark, messy_shop, output):
    missing_id_rows = rows(repairs.purge_ghost_rows(spark, messy_shop, output))
    purged_shop = Shop.writable(spark, messy_shop, output)
    for sheet in repairs.HAND_EDITED_SHEETS:
        input_rows = shops.messy_shop(seed=1)[sheet.name]
        assert_same(
            purged_shop.raw(sheet),
            [row for row in input_rows if (row[0] or "").strip()],
        )
    assert repairs.purge_ghost_rows(spark, messy_shop, output).isEmpty()
    quarantined_df = purged_shop.warehouse.table(repairs.MISSING_ID_QUARANTINE).read()
    assert_same(
        quarantined_df.drop("celdas"), [row for row in missing_id_rows if row[2]]
    )


def test_deduplication_splits_input_into_kept_and_removed(
    spark, messy_shop, output, like_a_cluster
):
    report = repairs.repair_repeated_lines(spark, messy_shop, output).collect()
    repaired_shop = Shop.writable(spark, messy_shop, output)
    removed_df = repaired_shop.warehouse.table(repairs.DUPLICATES_QUARANTINE).read()
    assert removed_df.count() == sum(row.copias - 1 for row in report)
    original_df = Shop(spark, messy_shop).raw_tiers(LINES)
    assert_same(repaired_shop.raw_tiers(LINES).unionByName(removed_df), original_df)
    assert repairs.repair_repeated_lines(spark, messy_shop, output).isEmpty()


def test_deduplication_prefers_archived_line(spark, tmp_path):
    line = ("L1", "V1", "P1", "2", "4", "1", "2", shops.JULY)
    sheets = shops.make_empty_shop(
        detalle_ventas=[line], detalle_ventas_historicas=[line, line]
    )
    shop = shops.write(tmp_path, sheets)
    assert rows(repairs.repair_repeated_lines(spark, shop, shop)) == [
        ("L1", 3, True, 4, 8)
    ]
    assert [rows(Shop(spark, shop).raw(sheet)) for sheet in (LINES, LINES_ARCHIVE)] == [
        [],
        [line],
    ]


@pytest.mark.parametrize("job", [merges.catalog_upsert, merges.merge_sales_by_key])
def test_merge_is_idempotent(spark, messy_shop, output, job):
    assert_same(rows(job(spark, messy_shop, output)), job(spark, messy_shop, output))


def test_failed_upsert_leaves_catalog_unchanged(spark, messy_shop, output, monkeypatch):
    monkeypatch.setattr(Table, "commit", fail)
    with pytest.raises(OSError):
        merges.catalog_upsert(spark, messy_shop, output)
    stored_df = Shop.writable(spark, messy_shop, output).raw(PRODUCTS)
    assert_same(stored_df, shops.messy_shop(seed=1)["productos"])


def test_incremental_loads_match_full_refresh_after_failure(
    spark, messy_shop, output, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_PARTS", 2)
    totals = ProfitTotals(
        Warehouse(spark, output), incremental.MONTHLY_TOTALS_TABLE, "mes"
    )

    def load_increment(*cutoff):
        shop = Shop(spark, messy_shop, DEFAULT_RUN_TIME)
        incremental.load_finance_increment(shop, totals, datetime(*cutoff))

    load_increment(2023, 10, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", fail)
        load_increment(2024, 5, 10)
    for cutoff in [(2024, 6, 1, 9), (2024, 6, 1, 9), (2024, 1, 1), (2024, 7, 20)]:
        load_increment(*cutoff)
    refreshed_df = incremental_finance_refresh(spark, messy_shop, output)
    assert_same(
        refreshed_df.drop("utilidad_anterior"), monthly_finance(spark, messy_shop)
    )
    assert_same(incremental_finance_refresh(spark, messy_shop, output), refreshed_df)


def test_incremental_load_writes_only_affected_months(spark, tmp_path, output):
    shop = shops.write(tmp_path, shops.make_small_shop())
    incremental_finance_refresh(spark, shop, output)
    late_rows = [("G9", "2/6/2024", "Fijo", "Agua", "7", datetime(2024, 8, 1))]
    Warehouse(spark, shop).table("gastos").append(
        spark.createDataFrame(late_rows, EXPENSES.schema)
    )
    refreshed_df = incremental_finance_refresh(spark, shop, output)
    restated_df = refreshed_df.filter("utilidad_anterior != utilidad_neta_real")
    profit_df = restated_df.select("mes", "utilidad_anterior", "utilidad_neta_real")
    assert rows(profit_df) == [("2024-06", 27, 20)]
    table = Warehouse(spark, output).table(incremental.MONTHLY_TOTALS_TABLE)
    assert rows(table.read(parts=table.parts()[-1:]).select("mes")) == [("2024-06",)]


@pytest.mark.parametrize(
    ("received", "profit_before"), [(shops.JUNE, -7), (shops.JULY, None)]
)
def test_handles_empty_initial_or_incremental_load(
    spark, tmp_path, received, profit_before
):
    sheets = shops.make_empty_shop(
        gastos=[("G1", "2/6/2024", "Fijo", "Agua", "7", received)]
    )
    refreshed_df = incremental_finance_refresh(spark, shops.write(tmp_path, sheets))
    assert rows(refreshed_df) == [("2024-06", 0, 0, 7, -7, 0, profit_before)]


def test_totals_are_rebuilt_when_loaded_rows_change(spark, tmp_path, output):
    shop = shops.write(tmp_path, shops.messy_shop(seed=1))
    expenses = Warehouse(spark, shop).table("gastos")
    backdated_rows = [("G9", "2/6/2019", "Fijo", "Agua", "7", datetime(2019, 6, 2))]
    mutations = [
        lambda: None,
        lambda: expenses.append(spark.createDataFrame(backdated_rows, EXPENSES.schema)),
        lambda: expenses.replace(expenses.read().filter("recibido > '2020-01-01'")),
        lambda: repairs.repair_repeated_lines(spark, shop, shop),
    ]
    for mutate in mutations:
        mutate()
        refreshed_df = incremental_finance_refresh(spark, shop, output)
        assert_same(
            refreshed_df.drop("utilidad_anterior"), monthly_finance(spark, shop)
        )


def assert_up_to_date(spark, shop, output, run_time=DEFAULT_RUN_TIME):
    actual_df = incremental_finance_refresh(spark, shop, output, run_time)
    assert_same(
        actual_df.drop("utilidad_anterior"),
        monthly_finance(spark, shop, None, run_time),
    )


def test_totals_reflect_corrected_values_and_changed_run_time(spark, tmp_path, output):
    shop = shops.write(tmp_path, shops.make_small_shop())
    assert_up_to_date(spark, shop, output)
    first_row, *other_rows = shops.make_small_shop()["gastos"]
    shops.write(
        tmp_path, {"gastos": [(*first_row[:4], "90.00", first_row[5]), *other_rows]}
    )
    assert_up_to_date(spark, shop, output)
    expenses = Warehouse(spark, shop).table("gastos")
    expenses.replace(expenses.read().replace("90.00", "300"))
    assert_up_to_date(spark, shop, output)
    for month in (7, 10):
        assert_up_to_date(spark, shop, output, datetime(2024, month, 25))


def test_small_incremental_load_skips_old_rows_and_unrelated_digests(
    spark, tmp_path, output
):
    def make_sale(sale_id):
        return str(sale_id), "3/6/2024", "QR", None, shops.JUNE

    def make_line(sale_id):
        return None, str(sale_id), "P1", "1", None, "1", "3", shops.JULY

    old_ids = range(100_000, 105_000)
    history = {
        "ventas_historicas": list(map(make_sale, old_ids)),
        LINES_ARCHIVE.name: list(map(make_line, old_ids)),
    }
    shop = shops.write(tmp_path, shops.make_small_shop() | history)
    incremental_finance_refresh(spark, shop, output)
    late_df = spark.createDataFrame(
        [make_line(100_007), make_line(104_990)], LINES.schema
    )
    Warehouse(spark, shop).table(LINES.name).append(late_df)
    close_month(spark, shop, shop)

    # Zero out the archive files, keeping their size and mtime, so that reading them would fail.
    for path in tmp_path.glob("*_historicas.parquet"):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    june_df = incremental_finance_refresh(spark, shop, output).filter("mes = '2024-06'")
    assert rows(june_df["utilidad_anterior", "utilidad_neta_real"]) == [
        (10_000, 10_004)
    ]
    totals = ProfitTotals(
        Warehouse(spark, output), incremental.MONTHLY_TOTALS_TABLE, "mes"
    )
    assert totals.digests_near(late_df).count() == 6
