"""Sales traffic reports: hourly volume, ticket value percentiles and approximate reach."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    hour,
    lit,
    percentile_approx,
    substring,
    weekday,
)

from tillbook.clock import DEFAULT_RUN_TIME, HOURS_PER_WEEK
from tillbook.functions.money import cast_decimals_to_double, safe_ratio, sum_amount
from tillbook.operators.cleaning import filter_dated_sales
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.pairing import sold_lines, aggregate_sale_totals
from tillbook.operators.sketches import distinct_estimate, distinct_sketch
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

REACH_SKETCHES_TABLE = "alcance_mensual"

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_REACH_COLUMNS = {
    "ventas": "id_venta",
    "productos": "id_producto",
    "clientes": "cliente_nota",
}


def hourly_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Return sale count, revenue and mean ticket by weekday (1 is Monday) and hour for staffing."""
    shop = Shop(spark, location)
    hour_of_week = weekday("dia") * 24 + hour("fecha_hora")
    sales = filter_dated_sales(shop.sales()).withColumn("slot", hour_of_week)
    all_slots = spark.range(HOURS_PER_WEEK, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return cast_decimals_to_double(
        union_all(
            [aggregate_sale_totals(sales, shop.lines(), "slot", how="left"), all_slots]
        )
        .groupBy("slot")
        .agg(
            count("id_venta").alias("ventas"), sum_amount("ingresos").alias("ingresos")
        )
        .select(
            (floor(col("slot") / 24) + 1).cast("int").alias("dia_semana"),
            (col("slot") % 24).alias("hora"),
            "ventas",
            "ingresos",
            safe_ratio("ingresos", "ventas").alias("ticket_medio"),
        )
    )


def approx_ticket_quantiles(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate the median and upper percentiles of ticket value by month and credit status."""
    shop = Shop(spark, location, run_time)
    revenue = col("ingresos").cast("double")
    quantiles = percentile_approx(
        revenue, list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        aggregate_sale_totals(shop.sales(), shop.lines(), "mes", "fiado")
        .groupBy("mes", "fiado")
        .agg(
            count("*").alias("tickets"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TICKET_QUANTILES)
            ),
        )
    )


def build_monthly_reach_sketches(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Build monthly sketches of distinct sale IDs, products and customers for sales with lines."""
    sales_with_lines = lookup(
        sales, lines.select("id_venta").distinct(), "id_venta", "left_semi"
    )
    ids = union_all(
        [
            sales_with_lines.select("mes", "id_venta", "cliente_nota"),
            sold_lines(sales, lines, "mes").select("mes", "id_producto"),
        ]
    )
    return ids.groupBy("mes").agg(
        *(distinct_sketch(c).alias(name) for name, c in _REACH_COLUMNS.items())
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct-count estimates by month, by year and in ``total``."""
    period = explode(array("mes", substring("mes", 1, 4), lit("total")))
    return (
        sketches.withColumn("periodo", period)
        .groupBy("periodo")
        .agg(*(distinct_estimate(name).alias(name) for name in _REACH_COLUMNS))
    )


def approx_monthly_reach(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the monthly sketches and estimate distinct sales, products and customers."""
    shop = Shop(spark, location, run_time)
    table = Warehouse(spark, output).published(REACH_SKETCHES_TABLE)
    return estimate_reach_by_period(
        table.replace(build_monthly_reach_sketches(shop.sales(), shop.lines()))
    )
