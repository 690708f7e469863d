"""Net profit reports: scorecard, trend, break-even day, category breakdown and profit bridge."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME, month_key
from tillbook.functions import periods
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_ratio,
    sum_amount,
    zero_if_negligible,
)
from tillbook.operators.catalog import with_category, with_category_name
from tillbook.operators.cleaning import filter_paid_sales
from tillbook.operators.pairing import sold_lines
from tillbook.plans.finance.model import (
    aggregate_expenses,
    aggregate_income,
    compute_monthly_totals,
    net_profit,
)
from tillbook.sources.schemas import CATEGORIES
from tillbook.sources.shop import Shop

ROUNDING_TOLERANCE = 1e-6

_MEASURES = ("unidades", "ingresos", "costo")


def compute_monthly_net_profit(shop: Shop) -> DataFrame:
    """``utilidad_neta_real`` per month, in exact cents."""
    totals = compute_monthly_totals(shop.sales(), shop.lines(), shop.expenses())
    return totals.select("mes", net_profit().alias("utilidad_neta_real"))


def build_profit_scorecard(
    monthly_profit: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Sum net profit and count loss months overall (``todo``) and in the inclusive ``rango``."""
    profit = col("utilidad_neta_real")
    scopes = {"todo": lit(True), "rango": col("mes").between(first_month, last_month)}
    scope_metrics = [
        struct(
            lit(scope).alias("alcance"),
            sum_amount(profit, in_scope).cast("double").alias("utilidad_neta_real"),
            count_if(in_scope & (profit < 0)).alias("meses_con_perdida"),
        )
        for scope, in_scope in scopes.items()
    ]
    return monthly_profit.agg(array(*scope_metrics).alias("cards")).select(
        inline("cards")
    )


def net_profit_kpi(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Build the dashboard scorecard of net profit for all time and for a range of months.

    By default, the range ends with the last complete month and starts in January of its year.
    """
    last_month = last_month or month_key(run_time, -1)
    monthly_profit = compute_monthly_net_profit(Shop(spark, location, run_time))
    return build_profit_scorecard(
        monthly_profit, first_month or f"{last_month[:4]}-01", last_month
    )


def profit_trend(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return monthly net profit with month-over-month, year-over-year and year-to-date metrics."""
    profit = col("utilidad_neta_real")
    # These windows process one row per month, regardless of input size.
    month_window = Window.orderBy(periods.parse_month("mes"))
    ytd_window = Window.partitionBy(substring("mes", 1, 4)).orderBy("mes")

    def compute_change(lag_months: int) -> Column:
        return profit - F.max(profit).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    monthly_profit = compute_monthly_net_profit(Shop(spark, location, run_time)).filter(
        isnotnull("mes")
    )
    return cast_decimals_to_double(
        monthly_profit.select(
            "mes",
            profit,
            compute_change(1).alias("cambio_mensual"),
            compute_change(12).alias("cambio_anual"),
            F.sum(profit).over(ytd_window).alias("acumulado_anual"),
        )
    )


def break_even_day(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find the first day in each month when cumulative paid gross profit covered its expenses."""
    shop = Shop(spark, location, run_time)
    mtd_profit = F.sum("ganancia_bruta").over(Window.partitionBy("mes").orderBy("dia"))
    daily_income = (
        aggregate_income("dia", shop.sales(), shop.lines(), how="inner")
        .withColumn("mes", periods.month("dia"))
        .withColumn("acumulada", mtd_profit)
    )
    break_even_date = when(col("acumulada") >= col("gastos"), col("dia"))
    return cast_decimals_to_double(
        aggregate_expenses("mes", shop.expenses())
        .filter(isnotnull("mes"))
        .join(daily_income, "mes", "left")
        .groupBy("mes", col("gastos").alias("gastos_totales"))
        .agg(
            F.min(break_even_date).alias("dia_equilibrio"),
            min_by("acumulada", break_even_date).alias("ganancia_acumulada"),
        )
    )


def category_net_profit(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute net profit per month and category, allocating monthly expenses by revenue share."""
    shop = Shop(spark, location, run_time)
    category_totals = (
        with_category(
            _aggregate_by_product_month(filter_paid_sales(shop.sales()), shop.lines()),
            shop.products(),
        )
        .groupBy("mes", "id_categoria")
        .agg(
            sum_amount("ingresos").alias("ingresos"), sum_amount("costo").alias("costo")
        )
        .join(aggregate_expenses("mes", shop.expenses()), "mes", "left")
    )
    gross_profit = col("ingresos") - col("costo")
    revenue_share = safe_ratio(
        "ingresos", F.sum("ingresos").over(Window.partitionBy("mes"))
    )
    allocated_expenses = zero_if_null(col("gastos") * revenue_share)
    return cast_decimals_to_double(
        with_category_name(category_totals, shop.parsed(CATEGORIES)).select(
            "mes",
            "id_categoria",
            "nombre_categoria",
            "ingresos",
            gross_profit.alias("ganancia_bruta"),
            allocated_expenses.alias("gastos_asignados"),
            (gross_profit - allocated_expenses).alias("utilidad_neta"),
        )
    )


def profit_bridge(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Decompose the monthly change in gross profit into price, cost, volume and assortment effects.

    The first three cover products with positive net units in both months. The change for all other
    products is the assortment effect, so the four sum to the total. Credit sales are included.
    """
    shop = Shop(spark, location, run_time)
    month_pairs = _with_previous_month(
        _aggregate_by_product_month(shop.sales(), shop.lines())
    )
    units_0, revenue_0, cost_0 = (col(f"{measure}_0") for measure in _MEASURES)
    units_1, revenue_1, cost_1 = (col(f"{measure}_1") for measure in _MEASURES)
    is_comparable = (units_0 > 0) & (units_1 > 0)
    volume_ratio = safe_ratio(units_1, units_0)
    profit_0 = revenue_0 - cost_0
    profit_change = revenue_1 - cost_1 - profit_0
    effects = {
        "efecto_precio": when(is_comparable, revenue_1 - volume_ratio * revenue_0),
        "efecto_costo": when(is_comparable, volume_ratio * cost_0 - cost_1),
        "efecto_volumen": when(
            is_comparable, safe_ratio(units_1 - units_0, units_0) * profit_0
        ),
        "efecto_surtido": when(~is_comparable, profit_change),
        "cambio_ganancia": profit_change,
    }
    return (
        month_pairs.groupBy("month")
        .agg(
            *(
                zero_if_negligible(F.sum(e), ROUNDING_TOLERANCE).alias(name)
                for name, e in effects.items()
            ),
            (bool_or("sold_0") & bool_or("sold_1")).alias("both_months_sold"),
        )
        .filter("both_months_sold")
        .select(periods.month_name(col("month")).alias("mes"), *effects)
    )


def _aggregate_by_product_month(sales: DataFrame, lines: DataFrame) -> DataFrame:
    sums = [sum_amount(name).alias(name) for name in _MEASURES]
    return sold_lines(sales, lines, "mes").groupBy("mes", "id_producto").agg(*sums)


def _with_previous_month(product_months: DataFrame) -> DataFrame:
    """Return product measures for each ``month`` (suffix 1) and the previous month (suffix 0).

    Exploding each row into its own month and the next replaces a full self-join with a single pass.
    """
    is_current = col("months_later") == 0
    return (
        product_months.withColumn("months_later", explode(lit([0, 1])))
        .groupBy(
            (periods.parse_month("mes") + col("months_later")).alias("month"),
            "id_producto",
        )
        .agg(
            *(
                sum_amount(measure, is_current).alias(f"{measure}_1")
                for measure in _MEASURES
            ),
            *(
                sum_amount(measure, ~is_current).alias(f"{measure}_0")
                for measure in _MEASURES
            ),
            bool_or(is_current).alias("sold_1"),
            bool_or(~is_current).alias("sold_0"),
        )
    )
