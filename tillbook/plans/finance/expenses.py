"""Expense reports: breakdown by type, missing recurring expenses and duplicate entries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    regexp_replace,
    sequence,
)

from tillbook.clock import DEFAULT_RUN_TIME, month_index
from tillbook.functions import periods
from tillbook.functions.money import cast_decimals_to_double, safe_ratio, sum_amount
from tillbook.functions.names import normalize_case_and_whitespace
from tillbook.operators.joins import lookup, tiled_join
from tillbook.plans.finance.model import aggregate_income
from tillbook.session import materialize
from tillbook.sources.shop import Shop

# Month names that can appear as a description suffix, e.g. "Luz marzo".
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)


def expense_breakdown(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return fixed, variable and other expenses as shares of monthly spending and gross profit."""
    shop = Shop(spark, location, run_time)
    expenses_by_type = (
        shop.expenses()
        .groupBy("mes", coalesce("tipo", lit("Otro")).alias("tipo"))
        .agg(count("*").alias("pagos"), sum_amount("monto").alias("monto"))
    )
    return cast_decimals_to_double(
        expenses_by_type.join(
            aggregate_income("mes", shop.sales(), shop.lines()), "mes", "left"
        ).select(
            *expenses_by_type.columns,
            safe_ratio("monto", F.sum("monto").over(Window.partitionBy("mes"))).alias(
                "parte_del_gasto"
            ),
            safe_ratio("monto", "ganancia_bruta").alias("parte_de_ganancia"),
        )
    )


def normalize_expense_description(description: Column | str) -> Column:
    """Normalize case and whitespace and strip any trailing month name, to match across months."""
    return regexp_replace(
        normalize_case_and_whitespace(description),
        rf" (?:{'|'.join(MONTH_NAMES)})\z",
        "",
    )


def missing_fixed_expenses(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    min_months: int = 6,
) -> DataFrame:
    """Find complete months that are missing a recurring fixed expense, overstating net profit.

    An expense is recurring if it was recorded as fixed in at least ``min_months`` months. The
    expected amount is its total in the last month recorded before the gap.
    """
    month = col("month")
    expense_window = Window.partitionBy("concepto")
    next_recorded_month = lead(month).over(expense_window.orderBy(month))
    gaps = (
        Shop(spark, location)
        .expenses()
        .dropna(subset=["fecha", "descripcion"])
        .groupBy(
            normalize_expense_description("descripcion").alias("concepto"),
            periods.month_number("fecha").alias("month"),
        )
        .agg(
            sum_amount("monto").alias("monto"),
            bool_or(col("tipo") == "Fijo").alias("fixed"),
        )
        .withColumns(
            {
                "fixed_months": count_if("fixed").over(expense_window),
                "gap_end": least(next_recorded_month, lit(month_index(run_time))) - 1,
            }
        )
        .filter((col("fixed_months") >= min_months) & (col("gap_end") > month))
    )
    return gaps.withColumn("missed", explode(sequence(month + 1, "gap_end"))).select(
        "concepto",
        periods.month_name(col("missed")).alias("mes"),
        periods.month_name(month).alias("ultimo_mes"),
        col("monto").cast("double").alias("monto_esperado"),
    )


def duplicate_expenses(
    spark: SparkSession, location: str, max_days: int = 3
) -> DataFrame:
    """Find pairs of likely duplicate expenses: same description and amount within ``max_days``.

    Each payment is exploded over its own date and the preceding ``max_days`` days, so an equi-join
    finds exactly the matching pairs without comparing any others.
    """
    payments = (
        Shop(spark, location)
        .expenses()
        .dropna(subset=["id_gasto", "descripcion", "fecha"])
        .filter(col("monto") > 0)
        .select(
            "id_gasto",
            normalize_case_and_whitespace("descripcion").alias("texto"),
            "monto",
            "fecha",
        )
        .distinct()
        .withColumn("dias", explode(sequence(lit(0), lit(max_days))))
        .withColumn("fecha", date_sub("fecha", "dias"))
    )
    join_keys = ["texto", "monto", "fecha"]
    group_sizes = (
        payments.groupBy(join_keys)
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    candidates = materialize(lookup(payments, group_sizes, join_keys, "inner"))
    earlier_payments = candidates.filter(col("dias") == 0).selectExpr(
        *join_keys, "size", "id_gasto AS otro"
    )
    return cast_decimals_to_double(
        tiled_join(earlier_payments, candidates, join_keys, "size")
        .filter(col("id_gasto") != col("otro"))
        .groupBy(
            least("id_gasto", "otro").alias("id_gasto_a"),
            greatest("id_gasto", "otro").alias("id_gasto_b"),
        )
        .agg(F.min("dias").alias("dias"), F.max("monto").alias("monto"))
    )
