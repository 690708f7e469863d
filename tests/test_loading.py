"""Tests for sheet ingestion, export sync, archive partitioning and the relational model."""

from datetime import datetime

import pyarrow.csv
import pytest

from tests import shops
from tests.compare import assert_same, rows, sql
from tests.shops import AFTER_CLOSE, JULY, JUNE
from tillbook.clock import DEFAULT_LOAD_TIME
from tillbook.jobs import relational
from tillbook.jobs.archives import archive_by_month
from tillbook.jobs.loading import (
    SYNC_LOG,
    load_and_close,
    load_new_sheets,
    sync_exports,
)
from tillbook.jobs.month_close import close_month
from tillbook.sources.schemas import (
    ARCHIVES,
    CATEGORIES,
    EXPENSES,
    LINES,
    LINES_ARCHIVE,
    PRODUCTS,
    SALES,
    SheetError,
)
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Table, Warehouse

AMOUNT_COLUMNS = ("precio_venta", "subtotal", "monto")
NEW_SHEETS = {
    "ventas_nuevas": [("N1", "5/8/2024", "QR", None), (" ", "?", None, None)],
    "detalle_ventas_nuevas": [
        *[("M1", "N1", "P1", "2", None, "8", "10")] * 2,
        ("M2", "V1", "P2", "1.5", None, "8", "10"),
    ],
}


def test_new_sheets_are_timestamped_archived_and_deducted_once(
    spark, tmp_path, despite_crashes
):
    shop = shops.write(tmp_path, shops.make_small_shop() | NEW_SHEETS)
    expected = [("P1", 43, 39, 2, 1), ("P2", 5, 3.5, 1, 0)]
    expected += [("P3", -1, -1, 0, 0), ("P4", 0, 0, 0, 0)]
    assert_same(
        despite_crashes(lambda: load_and_close(spark, shop, output=shop)), expected
    )
    retry_df = load_new_sheets(spark, shop, output=shop, load_time=datetime(2024, 9, 2))
    assert_same(retry_df, [("ventas", 0), ("detalle_ventas", 0)])
    assert Shop(spark, shop).raw(LINES).isEmpty()


def test_load_accepts_csv_and_preserves_existing_timestamps(spark, tmp_path):
    sales = [("N1", None, "QR", None, JULY), ("N2", None, "QR", None, None)]
    inbox = shops.write(
        tmp_path / "inbox", {"ventas_nuevas": shops.table("ventas", sales)}
    )
    lines = NEW_SHEETS["detalle_ventas_nuevas"]
    export = shops.table("detalle_ventas_nuevas", lines)
    pyarrow.csv.write_csv(export, f"{inbox}/detalle_ventas_nuevas.csv")
    shop = shops.write(tmp_path / "shop", shops.make_empty_shop())
    load_new_sheets(spark, shop, inbox, shop)
    assert_same(
        Shop(spark, shop).raw(SALES)[["recibido"]], [(JULY,), (DEFAULT_LOAD_TIME,)]
    )
    assert_same(
        Shop(spark, shop).raw(LINES), [(*line, DEFAULT_LOAD_TIME) for line in lines]
    )


def test_nothing_is_loaded_if_a_new_sheet_lacks_a_column(spark, tmp_path):
    lines = shops.table("detalle_ventas_nuevas", []).drop_columns("cantidad")
    shop = shops.write(
        tmp_path, shops.make_empty_shop(**NEW_SHEETS) | {"detalle_ventas_nuevas": lines}
    )
    with pytest.raises(SheetError, match="cantidad"):
        load_new_sheets(spark, shop, output=shop)
    assert Shop(spark, shop).raw(SALES).isEmpty()


def test_sync_keeps_earliest_duplicates_and_logs_changes_once(
    spark, tmp_path, despite_crashes
):
    deduped = ("V1", None, "QR", None)
    duplicated = (None,) * 4
    edited = ("V2", None, "QR", None)
    stored = [(*deduped, JULY), (*deduped, JUNE), (*duplicated, JULY), (*edited, JULY)]
    shop = shops.write(tmp_path / "shop", shops.make_empty_shop(ventas=stored))
    exported = {
        "ventas": shops.table(
            "ventas_nuevas", [deduped, duplicated, duplicated, (*edited[:3], "")]
        ),
        "detalle_ventas": shops.table("detalle_ventas_nuevas", []),
    }
    exports_path = shops.write(tmp_path / "exports", exported)
    despite_crashes(lambda: sync_exports(spark, shop, exports_path, shop, AFTER_CLOSE))

    inserted = [(*duplicated, AFTER_CLOSE), (*edited[:3], "", AFTER_CLOSE)]
    assert (
        rows(sync_exports(spark, shop, exports_path, shop).select("cambio"))
        == [("igual",)] * 4
    )
    assert_same(Shop(spark, shop).raw(SALES), [stored[1], stored[2], *inserted])
    expected_log = [("ventas", *row, "alta") for row in inserted]
    expected_log += [("ventas", *row, "baja") for row in (stored[0], stored[3])]
    assert_same(Warehouse(spark, shop).table(SYNC_LOG).read(), expected_log)


def test_incomplete_staged_copy_does_not_replace_archive(
    spark, corner_shop, tmp_path, monkeypatch
):
    stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda self, df, **kwargs: stage(self, df.limit(1), **kwargs)
    )
    with pytest.raises(SheetError, match="differs"):
        archive_by_month(spark, corner_shop, str(tmp_path))
    archive_df = Shop.writable(spark, corner_shop, str(tmp_path)).raw(LINES_ARCHIVE)
    assert_same(archive_df, shops.make_small_shop()[LINES_ARCHIVE.name])


def test_relational_load_cascades_rejections_to_child_rows(spark, tmp_path):
    sheets = shops.make_small_shop()
    sheets["categorias"] = [("1", "Abarrotes"), (" 1", "Víveres"), ("2", None)]
    sheets["productos"].append(("P5", None, "Suelto", "1", "2.5", None, None))
    sheets["ventas_historicas"].append(("V1", "03/07/2024", "Tarjeta", None, JUNE))
    sheets["detalle_ventas"].append(
        ("L10", "V1", "P5", "0.5", "1.25", "1", "2.5", JULY)
    )
    shop = shops.write(tmp_path, sheets)
    outcomes = {
        "categorias": [(1, 0), (1, 0), (0, 0), (1, 0)],
        "productos": [(2, 2), (0, 0), (1, 5), (3, 28.5)],
        "ventas": [(2, 0), (1, 0), (0, 0), (5, 0)],
        "detalle_ventas": [(2, 4), (0, 0), (2, 57), (6, 1185.75)],
        "gastos": [(2, 7), (0, 0), (0, 0), (2, 130)],
    }
    expected = [
        (table, outcome, *metrics)
        for table, table_metrics in outcomes.items()
        for outcome, metrics in zip(relational.OUTCOMES, table_metrics)
    ]
    assert_same(relational.load_relational_model(spark, shop, shop), expected)
    assert rows(spark.read.parquet(f"{shop}/modelo_categorias")) == [("1", "Víveres")]
    quarantine_df = spark.read.parquet(f"{shop}/{relational.MODEL_QUARANTINE}")
    duplicates_df = quarantine_df.filter("tabla = 'ventas' AND resultado = 'repetida'")
    assert rows(duplicates_df["origen", "celdas.metodo_pago"]) == [
        ("ventas_historicas", "Tarjeta")
    ]


def violates_constraints(sheet, texts, values):
    nullable = {"cliente_nota", "stock_inicial", "stock_minimo"}
    nullable |= {"id_categoria"} if sheet is PRODUCTS else set()
    max_lengths = {
        "nombre_categoria": 50,
        "id_producto": 50,
        "nombre": 100,
        "descripcion": 150,
    }
    method = texts.get("metodo_pago") or "QR"
    return (
        any(
            values[n] is None and (text or n not in nullable)
            for n, text in texts.items()
        )
        or any(
            len(texts.get(name) or "") > length for name, length in max_lengths.items()
        )
        or (method not in ("Efectivo", "Tarjeta", "QR") and method.lower() != "fiado")
        or texts.get("tipo_gasto", "Fijo") not in ("Fijo", "Variable")
    )


@pytest.mark.parametrize("shop", ["messy_shop", "small_shop"])
def test_load_outcomes_match_row_by_row_reference(spark, request, like_a_cluster, shop):
    location = request.getfixturevalue(shop)
    loaded = {}
    expected = []
    for sheet in (CATEGORIES, PRODUCTS, SALES, LINES, EXPENSES):
        records, seen_keys, valid_keys = [], set(), set()
        for tier in (sheet, ARCHIVES[sheet]) if sheet in ARCHIVES else (sheet,):
            raw_and_typed = (
                sql(location, f"FROM {prefix}{tier.name}") for prefix in ("", "typed_")
            )
            for raw, typed in zip(*raw_and_typed):
                texts = {
                    name: (cell or "").strip() for name, cell in zip(sheet.cells, raw)
                }
                records.append((texts, dict(zip(sheet.columns, typed))))
        records.sort(
            key=lambda row: (row[1].get("recibido", 0), *row[0].values()), reverse=True
        )
        amounts = {outcome: [] for outcome in relational.OUTCOMES}
        for texts, values in records:
            if violates_constraints(sheet, texts, values):
                outcome = "invalida"
            elif texts[sheet.key] in seen_keys:
                outcome = "repetida"
            else:
                seen_keys.add(texts[sheet.key])
                is_orphan = any(
                    texts.get(key) and texts[key] not in loaded[key] for key in loaded
                )
                outcome = "huerfana" if is_orphan else "cargada"
            if outcome == "cargada":
                valid_keys.add(texts[sheet.key])
            amounts[outcome].append(sum(values.get(n) or 0 for n in AMOUNT_COLUMNS))
        loaded[sheet.key] = valid_keys
        expected += [
            (sheet.name, name, len(a), float(sum(a))) for name, a in amounts.items()
        ]
    assert_same(relational.load_relational_model(spark, location), expected)


def test_primary_and_foreign_key_violations_raise(spark, messy_shop):
    tables = {
        sheet: Shop(spark, messy_shop).parsed(sheet) for sheet in (CATEGORIES, PRODUCTS)
    }
    with pytest.raises(
        SheetError, match="categorias repeats a key; productos refers to missing"
    ):
        relational.validate_key_constraints(tables)
