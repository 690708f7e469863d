"""Test ML jobs for accuracy on held-out data and for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests import shops
from tests.compare import assert_close, assert_same, rows, sql
from tests.shops import JULY, JUNE
from tillbook.learning.anomalies import suspicious_sales
from tillbook.learning.customers import credit_lapse_risk, customer_segments
from tillbook.learning.forecasts import demand_forecast, traffic_forecast
from tillbook.learning.suggestions import category_suggestions, expense_type_suggestions
from tillbook.sources.schemas import SHEETS


def write_shop_with_extra_rows(location, output_dir, **extra_rows):
    sheets = {
        name: sql(location, f"FROM {name}") + extra_rows.get(name, [])
        for name in SHEETS
    }
    return shops.write(output_dir, sheets | {"cambios_productos": []})


@pytest.mark.parametrize("shop", ["messy_shop", "medium_shop"])
def test_demand_forecast_reports_actual_units_sold(spark, request, shop):
    location = request.getfixturevalue(shop)
    expected = sql(
        location,
        """SELECT id_producto, week,
                  coalesce(sum(units) FILTER (dia - week BETWEEN 0 AND 6), 0)::DOUBLE
           FROM (SELECT *, DATE '2024-07-01' + unnest([0, 7, 14, 21]) AS week
                 FROM pairs WHERE dated)
           SEMI JOIN products USING (id_producto)
           GROUP BY ALL HAVING min(dia) < DATE '2024-07-01'""",
    )
    forecast = rows(demand_forecast(spark, location))
    assert_same([row[:3] for row in forecast], expected)
    assert all(0 <= row[3] < float("inf") for row in forecast)


def test_demand_forecast_beats_naive_baseline(spark, medium_shop):
    last_week_units = dict(
        sql(
            medium_shop,
            """SELECT id_producto, sum(units)::DOUBLE FROM pairs
               WHERE dated AND dia BETWEEN '2024-06-24' AND '2024-06-30' GROUP BY 1""",
        )
    )
    products, _, actual, forecast = map(
        np.array, zip(*rows(demand_forecast(spark, medium_shop)))
    )
    baseline = np.array([last_week_units.get(product, 0) for product in products])
    assert abs(forecast - actual).sum() < 0.9 * abs(baseline - actual).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_traffic_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    query = """SELECT date_trunc('hour', momento), count(DISTINCT id_venta)
               FROM sales WHERE dated GROUP BY 1"""
    sales_by_hour = dict(sql(medium_shop, query))
    hours = [datetime(2024, 6, 24) + timedelta(hours=hour) for hour in range(5 * 168)]
    actual = np.array([sales_by_hour.get(hour, 0) for hour in hours])
    forecast_hours, sales, forecast = zip(
        *sorted(rows(traffic_forecast(spark, medium_shop)))
    )
    assert (list(forecast_hours), list(sales)) == (hours[168:], list(actual[168:]))
    baseline = np.tile(actual[:168], 4)
    assert ((forecast - actual[168:]) ** 2).sum() < 0.7 * (
        (baseline - actual[168:]) ** 2
    ).sum()


def test_forecast_start_must_be_monday(spark, small_shop):
    with pytest.raises(ValueError, match="Monday"):
        traffic_forecast(spark, small_shop, start=date(2024, 7, 2))


@pytest.mark.parametrize(
    ("job", "outcome", "first_day"),
    [
        (demand_forecast, "unidades", "1/7/2024"),
        (traffic_forecast, "ventas", "1/7/2024"),
        (credit_lapse_risk, "ausente", "1/6/2024"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, small_shop, tmp_path, job, outcome, first_day
):
    holdout_sales_query = (
        f"SELECT * REPLACE ('{first_day}' AS fecha_hora) FROM ventas_historicas"
    )
    augmented_shop = write_shop_with_extra_rows(
        small_shop, tmp_path, ventas=sql(small_shop, holdout_sales_query)
    )
    before_df = job(spark, small_shop)
    after_df = job(spark, augmented_shop)
    assert sorted(rows(after_df.select(outcome))) != sorted(
        rows(before_df.select(outcome))
    )
    assert_close(after_df.drop(outcome), rows(before_df.drop(outcome)))


def test_category_suggestions_meet_accuracy_threshold(spark, medium_shop):
    expected = sql(
        medium_shop,
        """SELECT id_producto, min(nombre), min(category_name.id_categoria)
           FROM products LEFT JOIN category_name USING (id_categoria) GROUP BY 1""",
    )
    suggestions = rows(category_suggestions(spark, medium_shop))
    named_products = [(product, label) for product, name, label in expected if name]
    assert_same([row[:2] for row in suggestions], named_products)
    assert (
        np.mean([label == suggested for _, label, suggested, _ in suggestions if label])
        > 0.8
    )
    assert all(
        suggested and 0 <= confidence <= 1 for *_, suggested, confidence in suggestions
    )


def test_product_label_does_not_leak_into_its_own_suggestion(spark, tmp_path):
    other_products = [
        ("A", "1", "Arroz fino"),
        ("B", "2", "Jabón fino"),
        ("C", "2", "ARROZ"),
    ]
    other_products += [("D", None, "?")]

    def get_suggestion(label, other_products):
        products = [
            (*product, *[None] * 4)
            for product in [*other_products, ("X", label, "arroz FINO")]
        ]
        sheets = {
            "productos": products,
            "categorias": [(str(n), "c") for n in (1, 2, 3)],
        }
        location = shops.write(tmp_path / f"{label}-{len(other_products)}", sheets)
        return rows(category_suggestions(spark, location).filter("id_producto = 'X'"))[
            0
        ][2:]

    assert (
        len({get_suggestion(label, other_products) for label in ("1", "2", "3", None)})
        == 1
    )
    assert get_suggestion("1", []) == (None, 0)
    assert get_suggestion("1", [("A", "3", "Vela")])[0] == "3"


def test_expense_type_suggestions_meet_accuracy_threshold(spark, medium_shop):
    expected = sql(
        medium_shop,
        """SELECT id_gasto, recibido,
                  MAP {'fijo': 'Fijo', 'variable': 'Variable'}[lower(tipo_gasto)] AS t
           FROM expenses WHERE id_gasto NOTNULL AND descripcion NOTNULL
            AND (t ISNULL OR recibido > '2024-07-01 09:00:00')""",
    )
    suggestions = rows(expense_type_suggestions(spark, medium_shop))
    assert_same([row[:3] for row in suggestions], expected)
    assert (
        np.mean(
            [label == suggested for _, _, label, suggested, _ in suggestions if label]
        )
        > 0.85
    )
    assert all(
        (probability >= 0.5) == (suggested == "Fijo")
        for *_, suggested, probability in suggestions
    )


def test_single_class_training_data_predicts_that_expense_type(spark, tmp_path):
    expenses = [
        ("1", None, "variable", "Hielo", "5", JUNE),
        ("2", None, "Fijo", "Luz", "9", JULY),
    ]
    suggestions_df = expense_type_suggestions(
        spark, shops.write(tmp_path, {"gastos": expenses})
    )
    assert rows(suggestions_df.select("id_gasto", "tipo_sugerido")) == [
        ("2", "Variable")
    ]


def test_customer_segments_are_compact_and_ordered_by_rfm_score(spark, medium_shop):
    expected = sql(
        medium_shop,
        """SELECT cliente, DATE '2024-08-01' - max(dia), count(DISTINCT id_venta),
                  sum(revenue)::DOUBLE
           FROM pairs WHERE dated AND cliente_nota NOTNULL GROUP BY 1""",
    )
    customers = rows(customer_segments(spark, medium_shop))
    assert_same([row[:4] for row in customers], expected)
    features = np.log1p(np.maximum([row[1:4] for row in customers], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in customers])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((features - centroids[segments]) ** 2).sum() < 0.35 * (features**2).sum()
    assert (nearest_centroid == segments).mean() > 0.97
    assert (np.diff(centroids @ [-1, 1, 1]) > 0).all()


@pytest.mark.parametrize("shop", ["messy_shop", "medium_shop"])
def test_lapse_risk_lists_recent_credit_customers(spark, request, shop):
    location = request.getfixturevalue(shop)
    expected = sql(
        location,
        """SELECT cliente,
                  count(DISTINCT id_venta)
                      FILTER (fiado AND dia BETWEEN '2024-03-03' AND '2024-05-31') AS n,
                  NOT bool_or(dia BETWEEN '2024-06-01' AND '2024-07-30')
           FROM sales WHERE dated AND cliente_nota NOTNULL GROUP BY 1 HAVING n > 0""",
    )
    assert_same(credit_lapse_risk(spark, location).drop("riesgo"), expected)


def test_lapse_risk_meets_auc_threshold(spark, large_shop):
    customers = rows(credit_lapse_risk(spark, large_shop).select("ausente", "riesgo"))
    lapsed, risk = map(np.array, zip(*customers))
    roc_auc = (np.sign(risk[lapsed][:, None] - risk[~lapsed]).mean() + 1) / 2
    assert roc_auc > 0.8
    assert 0 <= risk.min() and risk.max() <= 1


def test_injected_anomalies_rank_in_daily_top_three(spark, medium_shop, tmp_path):
    # One synthetic sale per anomaly type, as (time, quantity, price). The list price is 20.
    anomalies = {
        "importe": ("8/7/2024 12:00", "90000", "20"),
        "descuento": ("9/7/2024 12:00", "50", "0.4"),
        "devolucion": ("10/7/2024 12:00", "-9", "20"),
        "hora": ("11/7/2024 3:30", "4", "18"),
    }
    location = write_shop_with_extra_rows(
        medium_shop,
        tmp_path,
        productos=[("X", "1", "Prueba", "15", "20", "0", "0")],
        ventas=[
            (reason, sale_time, "Efectivo", None, JULY)
            for reason, (sale_time, _, _) in anomalies.items()
        ],
        detalle_ventas=[
            (reason, reason, "X", units, None, "15", price, JULY)
            for reason, (_, units, price) in anomalies.items()
        ],
    )
    scored_sales = suspicious_sales(spark, location).collect()
    assert (
        len(scored_sales)
        == sql(location, "SELECT count(DISTINCT id_venta) FROM sales")[0][0]
    )
    injected_sales = [sale for sale in scored_sales if sale.id_venta in anomalies]
    assert len(injected_sales) == len(anomalies)
    assert all(
        sale.motivo == sale.id_venta and sale.puesto <= 3 for sale in injected_sales
    )


def test_training_periods_affect_only_risk_scores(spark, medium_shop):
    one_period_df, eight_periods_df = (
        credit_lapse_risk(spark, medium_shop, training_periods=n) for n in (1, 8)
    )
    assert_same(one_period_df.drop("riesgo"), eight_periods_df.drop("riesgo"))
    assert sorted(rows(one_period_df)) != sorted(rows(eight_periods_df))
