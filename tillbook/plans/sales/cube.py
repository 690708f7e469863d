"""Sales totals for every combination of the dashboard's filters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    grouping_id,
    lit,
    row_number,
)

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions.money import (
    cast_decimals_to_double,
    multiply_amount,
    sum_amount,
)
from tillbook.operators.catalog import with_category
from tillbook.operators.pairing import with_line_amounts, count_sale_rows
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

CUBE_TABLE = "bi_ventas_cubo"

_DIMENSIONS = ("mes", "id_categoria", "metodo")
_MEASURES = ("unidades", "ingresos", "ganancia_bruta")
# Bits of the grouping id (``nivel``) that indicate which dimensions are rolled up.
_ALL_MONTHS = 4
_ALL_CATEGORIES = 2
_ALL_METHODS = 1
_GROUPING_IDS = range(8)


def compute_cube_totals(
    sales: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute exact distinct sales, units, revenue and gross profit for all eight grouping sets.

    A distinct count under ``cube`` would shuffle every line eight times. Instead, one row per sale
    is flagged as its representative in each group. The flags are additive like any other measure,
    so the cube only has to expand the finest-grain aggregates.
    """
    sale_category_totals = (
        with_line_amounts(with_category(lines, products))
        .withColumnRenamed("cantidad", "unidades")
        .groupBy("id_venta", "id_categoria")
        .agg(*(sum_amount(measure).alias(measure) for measure in _MEASURES))
        .withColumn("first_category", _is_first_by("id_categoria"))
    )
    headers = (
        count_sale_rows(sales, "mes", "metodo")
        .withColumn("first_header", _is_first_by("mes", "metodo"))
        .withColumn("first_method", _is_first_by("metodo", within=("mes",)))
        .withColumn("first_month", _is_first_by("mes", within=("metodo",)))
    )
    base_totals = (
        headers.join(sale_category_totals, "id_venta")
        .groupBy(*_DIMENSIONS)
        .agg(
            *(
                count_if(_is_representative_sale_row(level)).alias(f"ventas_{level}")
                for level in _GROUPING_IDS
            ),
            *(
                sum_amount(multiply_amount(measure, "copias")).alias(measure)
                for measure in _MEASURES
            ),
        )
    )
    cube = base_totals.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("nivel"),
        array(*(F.sum(f"ventas_{level}") for level in _GROUPING_IDS)).alias("ventas"),
        *(sum_amount(measure).alias(measure) for measure in _MEASURES),
    )
    sales_at_level = get("ventas", "nivel").alias("ventas")
    return cast_decimals_to_double(
        cube.select("nivel", *_DIMENSIONS, sales_at_level, *_MEASURES)
    )


def build_shop_cube(shop: Shop) -> DataFrame:
    """Build the sales cube from a shop's sheets."""
    return compute_cube_totals(shop.sales(), shop.lines(), shop.products())


def sales_cube(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish sales totals for every combination of month, category and payment method."""
    cube = build_shop_cube(Shop(spark, location, run_time))
    return Warehouse(spark, output).published(CUBE_TABLE).replace(cube)


def _is_first_by(*order_by: str, within: tuple[str, ...] = ()) -> Column:
    """Flag the first row per sale and ``within`` columns, ordered by ``order_by``.

    The input is pre-aggregated, so even a very large sale has only one row per dimension value.
    """
    return (
        row_number().over(Window.partitionBy("id_venta", *within).orderBy(*order_by))
        == 1
    )


def _is_representative_sale_row(level: int) -> Column:
    header_flag = {
        0: lit(True),
        _ALL_METHODS: col("first_method"),
        _ALL_MONTHS: col("first_month"),
        _ALL_MONTHS | _ALL_METHODS: col("first_header"),
    }[level & ~_ALL_CATEGORIES]
    return (
        header_flag & col("first_category") if level & _ALL_CATEGORIES else header_flag
    )
