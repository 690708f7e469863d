"""Customer credit reports: aging, account statements and cohort retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions import periods
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_ratio,
    sum_amount,
)
from tillbook.operators.cleaning import (
    filter_credit_sales,
    filter_dated_sales,
    filter_sales_with_customer,
)
from tillbook.operators.pairing import aggregate_customer_sale_totals
from tillbook.operators.running import with_running_columns
from tillbook.sources.shop import Shop


def credit_aging(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Bucket the credit granted to each customer by age in days, for debt collection."""
    shop = Shop(spark, location, run_time)
    age_days = datediff(lit(run_time.date()), "dia")
    return cast_decimals_to_double(
        aggregate_customer_sale_totals(
            filter_credit_sales(shop.sales()), shop.lines(), "cliente", "dia"
        )
        .groupBy("cliente")
        .agg(
            sum_amount("ingresos", age_days <= 30).alias("hasta_30"),
            sum_amount("ingresos", age_days.between(31, 60)).alias("de_31_a_60"),
            sum_amount("ingresos", age_days.between(61, 90)).alias("de_61_a_90"),
            sum_amount("ingresos", age_days > 90).alias("mas_de_90"),
            sum_amount("ingresos").alias("total"),
            F.max("dia").alias("ultima_compra"),
        )
    )


def credit_statement(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each customer's credit sales, numbered chronologically, with a running total."""
    shop = Shop(spark, location, run_time)
    entries = aggregate_customer_sale_totals(
        filter_credit_sales(shop.sales()),
        shop.lines(),
        "cliente",
        "fecha_hora",
        how="left",
    ).select(
        "cliente", "fecha_hora", "id_venta", zero_if_null("ingresos").alias("importe")
    )
    statement = with_running_columns(
        entries,
        by=["cliente"],
        order=["fecha_hora", "id_venta"],
        sums={"numero": lit(1), "acumulado": col("importe")},
        previous={"anterior": col("fecha_hora")},
    )
    return cast_decimals_to_double(
        statement.select(
            "cliente",
            "numero",
            "fecha_hora",
            "id_venta",
            "importe",
            "acumulado",
            datediff("fecha_hora", "anterior").alias("dias_desde_anterior"),
        )
    )


def credit_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention of named credit customers, by month of their first credit sale."""
    shop = Shop(spark, location)
    sales = filter_dated_sales(
        filter_sales_with_customer(filter_credit_sales(shop.sales()))
    )
    month, cohort = col("month"), col("cohort")
    cohort_activity = (
        aggregate_customer_sale_totals(
            sales.withColumn("month", periods.month_number("dia")),
            shop.lines(),
            "cliente",
            "month",
            how="left",
        )
        .groupBy("cliente", "month")
        .agg(sum_amount("ingresos").alias("importe"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("cliente")))
        .groupBy(cohort, month)
        .agg(count("*").alias("clientes"), sum_amount("importe").alias("importe"))
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("clientes").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        periods.month_name(cohort).alias("cohorte"),
        (month - cohort).alias("meses"),
        "clientes",
        safe_ratio("clientes", cohort_size).alias("retencion"),
        col("importe").cast("double"),
    )
