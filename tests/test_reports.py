"""Test reports with no SQL equivalent against brute-force results or their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, replace

from tests import brute_force, shops
from tests.compare import assert_same, rows, sql
from tests.shops import JULY, JUNE
from tillbook import crosscheck
from tillbook.cli import JOBS
from tillbook.plans.quality import constraints
from tillbook.plans.quality.duplicates import customer_name_groups
from tillbook.plans.quality.ids import barcode_repair
from tillbook.plans.quality.profile import column_profile
from tillbook.plans.sales import traffic
from tillbook.plans.sales.baskets import frequent_baskets
from tillbook.plans.sales.prices import margin_erosion
from tillbook.plans.stock.audit import stock_count_sample
from tillbook.plans.stock.levels import probable_stockouts
from tillbook.sources.tables import Warehouse

JOBS_WITHOUT_SQL = sorted(
    set(JOBS) - {*crosscheck.names(), "import_exports", "sync_exports"}
)
SMALL_SHOP_ROW_COUNTS = {
    "approx_monthly_reach": 5,
    "approx_ticket_quantiles": 5,
    "category_suggestions": 4,
    "cells_to_fix": 15,
    "column_profile": 34,
    "credit_lapse_risk": 0,
    "customer_name_groups": 2,
    "customer_segments": 1,
    "demand_forecast": 4,
    "expense_type_suggestions": 2,
    "frequent_baskets": 0,
    "load_relational_model": 20,
    "stock_count_sample": 2,
    "suspicious_sales": 6,
    "traffic_forecast": 672,
}


@pytest.fixture(params=["messy_shop", "medium_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_customer_name_groups_match_brute_force(spark, shop):
    sales = sql(
        shop, "SELECT cliente, id_venta, fiado FROM sales WHERE cliente_nota NOTNULL"
    )
    normalized = {name: brute_force.normalize_text(name) for name, _, _ in sales}

    def is_match(a, b):
        return a == b or (
            min(len(a), len(b)) >= 8 and brute_force.differs_by_first_char_edit(a, b)
        )

    def get_credit_sale_ids(group):
        return {
            sale_id for name, sale_id, is_credit in sales if is_credit and name in group
        }

    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if is_match(normalized[a], normalized[b])
    ]
    expected = [
        (name, min(group), len(group), len(get_credit_sale_ids(group)))
        for name, group in brute_force.groups(normalized, edges).items()
    ]
    assert_same(customer_name_groups(spark, shop), expected)


def test_short_names_skip_fuzzy_matching_and_long_notes_are_not_truncated(
    spark, tmp_path
):
    # The names and the note are synthetic test data.
    note = "paga el sábado, " * 400
    names = [
        "Ana Paz",
        "Ana Pax",
        "ANA\tPÁZ",
        "Ana Paza",
        note + "a",
        note + "b",
        note + "cd",
    ]
    sales = [
        (str(sale_id), None, "fiado", name, JULY) for sale_id, name in enumerate(names)
    ]
    groups_df = customer_name_groups(
        spark, shops.write(tmp_path, shops.make_empty_shop(ventas=sales))
    )
    assert_same(
        groups_df.select("cliente", "variantes"), zip(names, [2, 1, 2, 1, 2, 2, 1])
    )


def test_barcode_edit_distance_counts_code_points(spark, tmp_path):
    products = [(code, *[None] * 6) for code in ("PIÑA-1", "AB", "AC")]
    lines = [("1", "1", code, *[None] * 4, JULY) for code in ("PINA-1", "A", "BA")]
    shop = shops.write(
        tmp_path, shops.make_empty_shop(productos=products, detalle_ventas=lines)
    )
    assert_same(
        barcode_repair(spark, shop),
        [
            ("PINA-1", 1, "un_caracter", 1, "PIÑA-1"),
            ("A", 1, "un_caracter", 2, None),
            ("BA", 1, "ninguna", 0, None),
        ],
    )


def test_frequent_baskets(spark, medium_shop):
    query = "SELECT id_producto, list(id_venta) FROM basket_items GROUP BY 1"
    sales_by_item = dict(sql(medium_shop, query))
    basket_count = len({sale for sales in sales_by_item.values() for sale in sales})
    min_support_count = max(5, basket_count / 2000)
    expected = []

    def extend_itemset(prefix, candidates):
        frequent = [
            (item, sales)
            for item, sales in candidates
            if len(sales) >= min_support_count
        ]
        for index, (item, sales) in enumerate(frequent):
            itemset = [*prefix, item]
            if prefix:
                expected.append(
                    (itemset, len(itemset), len(sales), len(sales) / basket_count)
                )
            extend_itemset(
                itemset, [(other, sales & ids) for other, ids in frequent[index + 1 :]]
            )

    extend_itemset(
        [], [(item, set(sales_by_item[item])) for item in sorted(sales_by_item)]
    )
    assert_same(frequent_baskets(spark, medium_shop), expected)


def test_cells_to_fix_matches_violation_counts(spark, messy_shop):
    checks = (constraints.check_sales_constraints, constraints.check_master_constraints)
    expected = [
        row[:4] for check in checks for row in rows(check(spark, messy_shop)) if row[3]
    ]
    violations_df = constraints.cells_to_fix(spark, messy_shop)
    sheet = replace("tabla", lit("_historicas"))
    assert_same(violations_df.groupBy(sheet, "columna", "regla").count(), expected)


def test_cells_to_fix_reports_sheet_row_and_value(spark, tmp_path):
    sheets = shops.make_small_shop()
    sheets["ventas_historicas"].append((" ", "1/6/2024", "QR", None, JUNE))
    violations = rows(constraints.cells_to_fix(spark, shops.write(tmp_path, sheets)))
    assert ("gastos", "G3", "fecha", "tipo", "31/02/2024", JUNE, None) in violations
    assert (
        "ventas_historicas",
        None,
        "id_venta",
        "nulo",
        None,
        JUNE,
        "|1/6/2024|QR|",
    ) in violations


def write_daily_sales(folder, lines_by_day):
    """Write a shop with one sale of product A per given July day, from (units, cost, price)."""
    sales = [(str(day), f"{day}/7/2024", "QR", None, JULY) for day in lines_by_day]
    lines = [
        (str(day), str(day), "A", units, None, cost, price, JULY)
        for day, (units, cost, price) in lines_by_day.items()
    ]
    return shops.write(folder, {"ventas": sales, "detalle_ventas": lines})


def test_stockouts_flag_week_long_sales_gap_but_not_single_day(spark, tmp_path):
    days = [day for day in range(1, 32) if day != 3 and not 10 <= day <= 16]
    shop = write_daily_sales(tmp_path, dict.fromkeys(days, ("31", "1", "2")))
    expected = [("A", date(2024, 7, 10), date(2024, 7, 16), 7, 7 * len(days), False)]
    assert rows(probable_stockouts(spark, shop)) == expected


@pytest.mark.parametrize(
    ("days", "listed"),
    [
        (range(1, 19), [("A", date(2024, 7, 19), date(2024, 8, 1), 14, 28, True)]),
        ([1], []),
    ],
)
def test_ongoing_stockout_is_reported_only_if_product_sold_regularly(
    spark, tmp_path, days, listed
):
    shop = write_daily_sales(tmp_path, dict.fromkeys(days, ("2", "1", "2")))
    assert rows(probable_stockouts(spark, shop)) == listed


def test_margin_erosion_ignores_promotions_and_sub_cent_cost_increases(spark, tmp_path):
    restored_margin = dict.fromkeys(range(2, 20), ("1", "10", "12.5"))
    promotion = {1: ("1", "8", "10"), **restored_margin, 20: ("1", "10", "9")}
    assert (
        rows(margin_erosion(spark, write_daily_sales(tmp_path / "offer", promotion)))
        == []
    )
    sub_cent_rise = {1: ("1", "8", "10"), 2: ("1", "8.001", "10")}
    assert (
        rows(margin_erosion(spark, write_daily_sales(tmp_path / "tiny", sub_cent_rise)))
        == []
    )


@pytest.mark.parametrize(
    ("price", "listed"), [("11", [("A", 8, 10, 10, 11, 12.5)]), ("12.5", [])]
)
def test_margin_erosion_is_reported_until_price_restores_margin(
    spark, tmp_path, price, listed
):
    shop = write_daily_sales(
        tmp_path, {1: ("1", "8", "10"), 2: ("1", "10", "10"), 3: ("1", "10", price)}
    )
    assert rows(margin_erosion(spark, shop)) == listed


def test_column_profile(spark, shop):
    profile = rows(column_profile(spark, shop))
    assert len(profile) == 34
    for sheet, column, *metrics, distinct_count in profile:
        cells = [cell or "" for (cell,) in sql(shop, f"SELECT {column} FROM {sheet}")]
        texts = [cell.strip() for cell in cells if cell.strip()]
        padded_count = sum(cell.strip() not in ("", cell) for cell in cells)
        assert metrics == [
            len(cells),
            len(cells) - len(texts),
            padded_count,
            max(map(len, texts)),
        ]
        assert is_near(distinct_count, len(set(texts)))


def test_reach_estimates_are_within_tolerance_and_reproducible_from_sketches(
    spark, shop, tmp_path
):
    exact = sql(
        shop,
        """SELECT period, count(DISTINCT id_venta), count(DISTINCT id_producto),
                  count(DISTINCT cliente_nota)
           FROM (SELECT *, unnest([mes, mes[:4], 'total']) AS period FROM pairs) GROUP BY 1""",
    )
    estimates = sorted(rows(traffic.approx_monthly_reach(spark, shop, str(tmp_path))))
    for (period, *estimated), (exact_period, *counts) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert period == exact_period and all(map(is_near, estimated, counts))
    sketches_df = (
        Warehouse(spark, str(tmp_path)).table(traffic.REACH_SKETCHES_TABLE).read()
    )
    assert_same(traffic.estimate_reach_by_period(sketches_df), estimates)


def test_ticket_quantiles_are_observed_values_within_rank_error(spark, shop):
    groups = sql(
        shop,
        """SELECT mes, fiado, list(ticket ORDER BY ticket)
           FROM (SELECT mes, fiado, id_venta, sum(revenue)::DOUBLE AS ticket
                 FROM pairs GROUP BY ALL)
           GROUP BY ALL""",
    )
    estimates = sorted(rows(traffic.approx_ticket_quantiles(spark, shop)))
    for estimate, (*key, tickets) in zip(estimates, sorted(groups), strict=True):
        assert estimate[:3] == (*key, len(tickets))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in tickets
            assert bisect_left(tickets, value) <= (quantile + 0.005) * len(tickets)
            assert bisect_right(tickets, value) >= (quantile - 0.005) * len(tickets)


def test_stratified_sample_takes_ten_percent_of_each_category(
    spark, shop, like_a_cluster
):
    category_by_product = dict(sql(shop, "FROM product_category"))
    sizes = Counter(category_by_product.values())
    sample = rows(stock_count_sample(spark, shop))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1] for row in sample) == {
        c: math.ceil(n / 10) for c, n in sizes.items()
    }
    for code, category, population, _ in sample:
        assert (category, population) == (category_by_product[code], sizes[category])
    assert sum(row[3] for row in sample) == pytest.approx(len(category_by_product))


def test_sample_depends_on_seed_not_row_order(spark, medium_shop, tmp_path):
    products = sql(medium_shop, "FROM productos")
    reordered_shop = shops.write(
        tmp_path, {"productos": products[::-1] + products[:300]}
    )
    sample = rows(stock_count_sample(spark, medium_shop))
    assert_same(stock_count_sample(spark, reordered_shop), sample)
    reseeded_sample = rows(stock_count_sample(spark, medium_shop, seed=1))
    assert len(set(sample) & set(reseeded_sample)) < len(sample) / 3
