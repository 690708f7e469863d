"""Test report boundary conditions against manually calculated results."""

from datetime import date, datetime

import pytest

from tests import shops
from tests.compare import assert_same, rows
from tests.shops import JULY, JUNE
from tillbook.cli import JOBS
from tillbook.sources.schemas import SheetError


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on `make_small_shop` data with optional sheet overrides."""

    def run_with_overrides(job, **overrides):
        return JOBS[job](
            spark, shops.write(tmp_path, shops.make_small_shop() | overrides)
        )

    return run_with_overrides


def make_credit_sale_sheets(*sales):
    """Build sheets with a credit sale per (id, time, customer, amount), and a line if amount is set."""
    return {
        "ventas": [
            (sale_id, time, "Fiado", customer, JULY)
            for sale_id, time, customer, _ in sales
        ],
        "detalle_ventas": [
            (None, sale_id, "P1", "1", None, "0", amount, JULY)
            for sale_id, *_, amount in sales
            if amount
        ],
        "ventas_historicas": [],
    }


def make_sale_line_sheets(*lines):
    """Build sale line sheets containing only the given (sale_id, product_id, quantity) lines."""
    current_lines = [(None, *line, None, None, None, JULY) for line in lines]
    return {"detalle_ventas": current_lines, "detalle_ventas_historicas": []}


def test_month_breaks_even_when_profit_equals_expenses(run):
    result = run("break_even_day", gastos=[("G1", "31/7/2024", None, None, "20", JULY)])
    assert rows(result) == [("2024-07", 20, date(2024, 7, 3), 20)]


def test_price_refresh_backfills_lines_for_product_inserted_via_change_log(run):
    insert_event = ("P9", "1", "Pan", "1", "9", "0", "0", "alta", 1, JULY)
    result = rows(run("frozen_price_refresh", cambios_productos=[insert_event]))
    assert len(result) == 5 and ("2024-08", 4, 3, 3, 4, 4) in result


def test_sale_id_gaps_ignore_leading_zeros_and_count_orphan_lines(run):
    sales = [
        (sale_id, None, None, None, JULY)
        for sale_id in ("1", "002", "5", "x", "9000000000")
    ]
    result = run(
        "sale_id_gaps",
        ventas=sales,
        **make_sale_line_sheets(("03", "P1", "1"), ("4", "P1", "1")),
    )
    assert_same(result, [(3, 4, 2, 2), (6, 8_999_999_999, 8_999_999_994, 0)])


def test_duplicate_products_match_transitively_on_name_and_code(run):
    names = {"07": "Té  verde", "7": "Sal", "8": "SAL", "9": "te verde", "10": "Sol"}
    products = [(code, None, name, *[None] * 4) for code, name in names.items()]
    expected = [(code, "07", 4) for code in ("07", "7", "8", "9")]
    assert_same(run("duplicate_products", productos=products), expected)


def test_duplicate_expenses_are_at_most_three_days_apart(run):
    payments = [("9", 1, "Luz", "5"), ("10", 4, "LUZ", "5.0"), ("11", 8, "luz", "5")]
    expenses = [
        (key, f"{day}/7/2024", None, description, amount, JULY)
        for key, day, description, amount in payments
    ]
    assert rows(run("duplicate_expenses", gastos=expenses * 2)) == [("10", "9", 3, 5)]


def test_missing_fixed_expenses_require_six_months_of_history(run):
    months_by_bill = {"Luz enero": (1, 2, 3, 4, 5, 7), "Agua": (1, 2, 3, 4, 5)}
    expenses = [
        (None, f"1/{month}/2024", "fijo", bill, str(month), JULY)
        for bill, months in months_by_bill.items()
        for month in months
    ]
    missing_df = run("missing_fixed_expenses", gastos=expenses)
    assert rows(missing_df) == [("luz", "2024-06", "2024-05", 5)]


def test_basket_pairs_require_min_support_of_three(run):
    baskets = {"1": "AAB", "2": "ABC", "3": "ABC", "4": "A", "5": "D", "6": "D"}
    lines = [
        (sale_id, product, "1")
        for sale_id, products in baskets.items()
        for product in products
    ]
    assert rows(run("basket_pairs", **make_sale_line_sheets(*lines))) == [
        ("A", "B", 3, 4, 3, 0.75, 1.5)
    ]


def test_unusual_quantities_require_over_ten_deviations_and_at_least_ten_lines(run):
    quantities = {"A": [1] * 8 + [11, 12], "B": [1] * 8 + [500]}
    lines = [
        ("1", product, str(units))
        for product, values in quantities.items()
        for units in values
    ]
    assert rows(run("unusual_quantities", **make_sale_line_sheets(*lines))) == [
        (None, "A", 12, 1, 0)
    ]


def test_net_profit_kpi_rounds_per_month_and_uses_inclusive_range(run):
    amounts_by_date = {
        "31/12/2023": "1",
        "1/1/2024": "0.005",
        "1/2/2024": "0.004",
        "31/7/2024": "0.005",
    }
    expenses = [
        (None, day, None, None, amount, JULY) for day, amount in amounts_by_date.items()
    ]
    expenses.append((None, "1/8/2024", None, None, "-10", JULY))
    result = run("net_profit_kpi", gastos=expenses, ventas=[], ventas_historicas=[])
    assert_same(result, [("todo", 8.98, 3), ("rango", -0.02, 2)])


def test_reconcile_stock(run):
    counts = [
        ("P1", "40"),
        (" P1", "3"),
        ("P2", "4.5"),
        ("P3", "0"),
        ("P4", "?"),
        ("P7", None),
    ]
    assert_same(
        run("reconcile_stock", conteo_fisico=[*counts, (None, "9")]),
        [
            ("P1", 43, 43, 0, "cuadra"),
            ("P2", 5, 4.5, -0.5, "faltante"),
            ("P3", -1, 0, 1, "sobrante"),
            ("P4", 0, None, None, "sin_conteo"),
            ("P7", None, None, None, "sin_catalogo"),
        ],
    )


def test_find_orphans(run):
    orphan_line = ("L0", None, "p1", *[None] * 4, JUNE)
    null_id_line = (None, "V9", "P9", *[None] * 4, JUNE)
    categories = [("1", "Abarrotes")] * 2
    assert_same(
        run(
            "find_orphans",
            detalle_ventas_historicas=[orphan_line, orphan_line, null_id_line],
            categorias=categories,
        ),
        [
            ("linea_sin_venta", "detalle_ventas", "L6", "V9"),
            ("linea_sin_producto", "detalle_ventas", "L5", "P9"),
            *[("linea_sin_venta", "detalle_ventas_historicas", "L0", None)] * 2,
            *[("linea_sin_producto", "detalle_ventas_historicas", "L0", "p1")] * 2,
            ("producto_sin_categoria", "productos", "P3", "2"),
            ("producto_sin_categoria", "productos", "P4", "2"),
        ],
    )


def test_verify_archive(run):
    duplicate_sale = ("V1", None, "QR", None, JULY)
    blank_sale = (None, None, None, None, JUNE)
    current = [
        duplicate_sale,
        duplicate_sale,
        ("V2", None, "QR", None, JULY),
        blank_sale,
    ]
    archive = [duplicate_sale, ("V2", None, "QR", "", JULY), blank_sale, blank_sale]
    assert_same(
        run(
            "verify_archive",
            ventas=current,
            ventas_historicas=archive,
            detalle_ventas=[],
        ),
        [
            ("ventas", JULY.date(), 3, 1, 2, 1, False),
            ("ventas", JUNE.date(), 1, 1, 0, 1, True),
        ],
    )


def test_sales_cube_counts_distinct_sales_per_group(run):
    assert_same(
        run("sales_cube").filter("nivel IN (3, 5, 7)"),
        [
            (7, None, None, None, 5, 22, 225.5, 62.5),
            (5, None, "1", None, 4, 18, 206.5, 52.5),
            (5, None, "2", None, 2, 3, 15, 6),
            (5, None, None, None, 1, 1, 4, 4),
            (3, "2024-06", None, None, 2, 10, 100, 30),
            (3, "2024-07", None, None, 2, 11, 121.5, 28.5),
            (3, "2024-08", None, None, 1, 1, 4, 4),
        ],
    )


def test_credit_aging_bucket_upper_bounds_are_inclusive(run):
    days = [
        "2/8/2024",
        "2/7/2024",
        "1/7/2024",
        "2/6/2024",
        "1/6/2024",
        "3/5/2024",
        "2/5/2024",
    ]
    sales = [(str(n), day, "Ana", str(2**n)) for n, day in enumerate(days)]
    result = run(
        "credit_aging",
        **make_credit_sale_sheets(*sales, ("9", "1/7/2024", "Luis", None)),
    )
    assert rows(result) == [("Ana", 3, 12, 48, 64, 127, date(2024, 8, 2))]


def test_credit_statement_breaks_ties_by_id_lexicographically(run):
    sales = [("9", "1/7/2024 23:00", None, "5"), ("10", "1/7/2024 23:00", None, "2")]
    assert_same(
        run(
            "credit_statement",
            **make_credit_sale_sheets(*sales, ("1", "2/7/2024 1:00", None, None)),
        ),
        [
            ("Sin Nombre", 1, datetime(2024, 7, 1, 23), "10", 2, 2, None),
            ("Sin Nombre", 2, datetime(2024, 7, 1, 23), "9", 5, 7, 0),
            ("Sin Nombre", 3, datetime(2024, 7, 2, 1), "1", 0, 7, 1),
        ],
    )


def test_credit_cohorts_exclude_sales_without_customer_or_date(run):
    sales = [("1", "31/12/2023", "Ana", "5"), ("2", "1/12/2023", "Luis", None)]
    sales += [
        ("3", "1/2/2024", "Ana", "7"),
        ("4", "?", "Luis", "9"),
        ("5", "1/1/2024", None, "9"),
    ]
    expected = [("2023-12", 0, 2, 1, 5), ("2023-12", 2, 1, 0.5, 7)]
    assert_same(run("credit_cohorts", **make_credit_sale_sheets(*sales)), expected)


def test_rebuild_snapshots_starts_at_first_month_regardless_of_run_time(
    spark, corner_shop
):
    snapshots_df = JOBS["rebuild_snapshots"](
        spark, corner_shop, run_time=datetime(2024, 11, 1, 22)
    )
    p1_rows = sorted(rows(snapshots_df.filter("id_producto = 'P1'")))
    assert (len(p1_rows), p1_rows[0], p1_rows[-1]) == (
        21,
        ("P1", "2023-01", 100),
        ("P1", "2024-09", 90),
    )


def test_merge_product_codes(spark, tmp_path):
    products = [
        ("0123", "1", "Sal", "1", "2", "10", "0"),
        ("555", "1", "SAL", "1", "2", "5", "0"),
    ]
    codes = [" 123", "555", "556", "0123 ", "zzzz", None]
    lines = [(None, None, code, "1", None, None, None, JULY) for code in codes]
    line_sheets = {"detalle_ventas": lines, "detalle_ventas_historicas": lines[:1]}
    location = shops.write(
        tmp_path, shops.make_empty_shop(productos=products, **line_sheets)
    )
    merged_df = JOBS["merge_product_codes"](spark, location, location)
    assert rows(merged_df) == [("0123", ["123", "555", "556"], 4, 15, 11)]
    rewritten_df = spark.read.parquet(f"{location}/detalle_ventas_unificado").select(
        "id_producto"
    )
    assert_same(rewritten_df, [(code,) for code in ["0123"] * 3 + codes[3:]])


@pytest.mark.parametrize(
    ("job", "sheet", "column"),
    [
        ("net_profit_kpi", "gastos", "monto"),
        ("simple_stock", "detalle_ventas", "cantidad"),
        ("stock_alerts", "productos", "stock_minimo"),
        ("credit_aging", "ventas_historicas", "metodo_pago"),
        ("incremental_finance_refresh", "gastos", "monto"),
    ],
)
def test_report_raises_on_missing_column(run, job, sheet, column):
    with pytest.raises(SheetError) as exc_info:
        run(
            job,
            **{
                sheet: shops.table(sheet, shops.make_small_shop()[sheet]).drop_columns(
                    column
                )
            },
        )
    assert exc_info.value.missing == [f"{sheet}.{column}"]
