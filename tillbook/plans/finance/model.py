"""Finance model: monthly net profit after expenses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    rounded_ratio,
    sum_amount,
)
from tillbook.operators.cleaning import filter_paid_sales
from tillbook.operators.joins import union_all
from tillbook.operators.pairing import with_line_amounts, aggregate_sale_totals
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

FINANCE_TABLE = "bi_finanzas_resumen"
PERIOD_AMOUNTS = ("ingresos", "ganancia_bruta", "gastos")


def aggregate_income(
    period_col: str, sales: DataFrame, lines: DataFrame, how: str = "left"
) -> DataFrame:
    """Sum exact ``ingresos`` and ``ganancia_bruta`` of paid sales per ``mes`` or ``dia``.

    Credit sales bring in no cash, so both their revenue and their cost are excluded. With
    ``how="inner"``, periods in which no sale has lines are omitted.
    """
    return (
        aggregate_sale_totals(filter_paid_sales(sales), lines, period_col, how=how)
        .groupBy(period_col)
        .agg(
            sum_amount("ingresos").alias("ingresos"),
            sum_amount("ganancia_bruta").alias("ganancia_bruta"),
        )
    )


def aggregate_expenses(period_col: str, expenses: DataFrame) -> DataFrame:
    """Sum exact ``gastos`` per ``mes`` or ``dia``, grouping undated expenses under a null period."""
    return expenses.groupBy(period_col).agg(sum_amount("monto").alias("gastos"))


def combine_period_totals(period_col: str, *dfs: DataFrame) -> DataFrame:
    """Combine income and expenses for every period in any input; missing amounts default to 0."""
    amounts = [sum_amount(name).alias(name) for name in PERIOD_AMOUNTS]
    return union_all(dfs).groupBy(period_col).agg(*amounts)


def compute_monthly_totals(
    sales: DataFrame, lines: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Compute exact ``ingresos``, ``ganancia_bruta`` and ``gastos`` per month."""
    return combine_period_totals(
        "mes",
        aggregate_income("mes", sales, lines),
        aggregate_expenses("mes", expenses),
    )


def net_profit() -> Column:
    """Return gross profit minus expenses, rounded to cents only after the subtraction."""
    return F.round(col("ganancia_bruta") - col("gastos"), 2)


def profit_metrics() -> list[Column]:
    """Return the dashboard metric columns, derived from exact monthly totals.

    The margin is gross (not net) profit as a fraction of revenue, or 0 if there was no revenue.
    """
    return [
        F.round("ingresos", 2).alias("ingresos_totales"),
        F.round("ganancia_bruta", 2).alias("ganancia_bruta"),
        F.round("gastos", 2).alias("gastos_totales"),
        net_profit().alias("utilidad_neta_real"),
        zero_if_null(rounded_ratio("ganancia_bruta", "ingresos", 4)).alias(
            "margen_porcentaje"
        ),
    ]


def build_finance_model(
    sales: DataFrame, lines: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Compute revenue, gross profit, expenses, net profit and margin per month, unsorted."""
    return cast_decimals_to_double(
        compute_monthly_totals(sales, lines, expenses).select("mes", *profit_metrics())
    )


def build_finance_model_from_joined(
    sale_lines: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Like :func:`build_finance_model`, for sales that are already joined to their lines."""
    totals = combine_period_totals(
        "mes",
        with_line_amounts(filter_paid_sales(sale_lines)),
        aggregate_expenses("mes", expenses),
    )
    return cast_decimals_to_double(totals.select("mes", *profit_metrics()))


def build_shop_finance(shop: Shop) -> DataFrame:
    """Build the finance model from a shop's source sheets."""
    return build_finance_model(shop.sales(), shop.lines(), shop.expenses())


def sort_by_month_desc(df: DataFrame) -> DataFrame:
    """Sort by month descending for the dashboard, with undated expenses last."""
    return df.orderBy(desc_nulls_last("mes"))


def monthly_finance(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish monthly revenue, gross and net profit, expenses and margin, excluding credit sales."""
    model = build_shop_finance(Shop(spark, location, run_time))
    return sort_by_month_desc(
        Warehouse(spark, output).published(FINANCE_TABLE).replace(model)
    )
