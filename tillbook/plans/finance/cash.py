"""Cash flow reports: monthly income and expenses, daily cash close and revenue reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions import periods
from tillbook.functions.money import (
    cast_decimals_to_double,
    multiply_amount,
    sum_amount,
)
from tillbook.operators.joins import union_all
from tillbook.operators.pairing import with_line_amounts, line_totals
from tillbook.plans.finance.model import aggregate_expenses, aggregate_income
from tillbook.sources.shop import Shop

# Payment methods reported separately in the daily cash close.
TILL_METHODS = ("efectivo", "tarjeta", "qr", "fiado")


def monthly_income(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return unrounded monthly revenue and gross profit from paid sales, for accounting."""
    shop = Shop(spark, location, run_time)
    return cast_decimals_to_double(aggregate_income("mes", shop.sales(), shop.lines()))


def monthly_expenses(spark: SparkSession, location: str) -> DataFrame:
    """Return unrounded monthly expenses for accounting; undated payments have a null month."""
    return cast_decimals_to_double(
        aggregate_expenses("mes", Shop(spark, location).expenses())
    )


def daily_cash_close(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return daily sales totals by payment method, expenses and the running cash balance."""
    shop = Shop(spark, location, run_time)
    methods = (*TILL_METHODS, "otros")
    method = when(col("metodo").isin(*TILL_METHODS), col("metodo")).otherwise("otros")
    sale_totals = (
        shop.sales()
        .select("id_venta", "dia", method.alias("metodo"))
        .groupBy("id_venta", "dia")
        .agg(*(count_if(col("metodo") == name).alias(name) for name in methods))
        .join(line_totals(shop.lines()), "id_venta")
    )
    daily_expenses = aggregate_expenses("dia", shop.expenses()).filter(isnotnull("dia"))
    daily_totals = (
        union_all([sale_totals, daily_expenses])
        .groupBy("dia")
        .agg(
            count("id_venta").alias("ventas"),
            *(
                sum_amount(multiply_amount("ingresos", name), col(name) > 0).alias(name)
                for name in methods
            ),
            sum_amount("gastos").alias("gastos"),
        )
        .withColumn("caja", col("efectivo") - col("gastos"))
    )
    # The unpartitioned window is safe: it has one row per day regardless of input size.
    return cast_decimals_to_double(
        daily_totals.withColumn(
            "caja_acumulada", F.sum("caja").over(Window.orderBy("dia"))
        )
    )


def revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile ingested line amounts with published revenue, by month received.

    ``importe_lineas - sin_venta + por_repeticion = pagado + fiado``: orphan lines add no revenue,
    lines of a duplicated sale count once per sale row, and credit sales are not revenue.
    """
    shop = Shop(spark, location)
    ingested_totals = (
        with_line_amounts(shop.lines())
        .groupBy("id_venta", periods.month_number("recibido").alias("month"))
        .agg(count("*").alias("lineas"), sum_amount("ingresos").alias("importe"))
    )
    sales = (
        shop.sales()
        .groupBy("id_venta")
        .agg(count("*").alias("copias"), count_if("fiado").alias("fiadas"))
    )
    sale_count = col("copias")
    credit_count = col("fiadas")
    multipliers = {
        "por_repeticion": sale_count - 1,
        "fiado": credit_count,
        "pagado": sale_count - credit_count,
    }
    return cast_decimals_to_double(
        ingested_totals.join(sales, "id_venta", "left")
        .groupBy("month")
        .agg(
            F.sum("lineas").alias("lineas"),
            sum_amount("importe").alias("importe_lineas"),
            sum_amount("importe", sale_count.isNull()).alias("sin_venta"),
            *(
                sum_amount(multiply_amount("importe", n), n > 0).alias(name)
                for name, n in multipliers.items()
            ),
        )
        .select(periods.month_name(col("month")).alias("mes"), "*")
        .drop("month")
    )
