"""Merge duplicate product codes across the sales history and consolidate their stock."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array

from tillbook.functions import cells
from tillbook.functions.money import cast_decimals_to_double, zero_if_null, sum_units
from tillbook.operators.cleaning import prepare_lines
from tillbook.operators.joins import lookup
from tillbook.plans.quality.duplicates import duplicate_products
from tillbook.plans.quality.ids import barcode_repair
from tillbook.plans.stock.model import (
    compute_conservative_opening_stock,
    compute_units_sold,
)
from tillbook.session import run_concurrently
from tillbook.sources.schemas import LINES, LINES_ARCHIVE, SNAPSHOTS, Sheet
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

CODE_MAP_TABLE = "codigos_unificados"
MERGED_STOCK_TABLE = "stock_unificado"


def get_merged_table_name(sheet: Sheet) -> str:
    """Return the output table name for a tier of sale lines with merged product ids."""
    return f"{sheet.name}_unificado"


def build_code_map(repairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Map each changed ``codigo`` to ``id_final``: repair it, then resolve its canonical id."""
    suggested = repairs.select(
        "codigo", col("id_sugerido").alias("id_producto")
    ).dropna()
    repaired = lookup(suggested, duplicates, "id_producto").select(
        "codigo", coalesce("id_principal", "id_producto").alias("id_final")
    )
    mappings = repaired.union(duplicates.select("id_producto", "id_principal"))
    return mappings.filter(col("codigo") != col("id_final"))


def apply_code_map(df: DataFrame, code_map: DataFrame) -> DataFrame:
    """Remap each ``id_producto`` found in ``code_map``, leaving all other values unchanged."""
    mappings = code_map.select("codigo", "id_final").toDF("_code", "_final")
    return (
        lookup(df.withColumn("_code", cells.text("id_producto")), mappings, "_code")
        .withColumn("id_producto", coalesce("_final", "id_producto"))
        .drop("_code", "_final")
    )


def merge_product_codes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply the barcode repairs and duplicate groups to copies of all lines, and merge the stock.

    The source sheets are not modified, since the repairs are only suggestions. Returns one row per
    product, with its merged codes, the number of remapped lines and its stock.
    """
    shop = Shop(spark, location)
    warehouse = Warehouse(spark, output)
    report_tasks = (
        partial(report, spark, location)
        for report in (barcode_repair, duplicate_products)
    )
    code_map = warehouse.published(CODE_MAP_TABLE).replace(
        build_code_map(*run_concurrently(spark, *report_tasks))
    )

    def publish_remapped_lines(sheet: Sheet) -> DataFrame:
        lines = apply_code_map(shop.verbatim(sheet), code_map)
        return warehouse.published(get_merged_table_name(sheet)).replace(lines)

    current_lines, _ = run_concurrently(
        spark,
        partial(publish_remapped_lines, LINES),
        partial(publish_remapped_lines, LINES_ARCHIVE),
    )
    line_counts = shop.lines().groupBy(col("id_producto").alias("codigo")).count()
    merged_codes = (
        code_map.join(line_counts, "codigo", "left")
        .groupBy(col("id_final").alias("id_producto"))
        .agg(
            sort_array(collect_list("codigo")).alias("codes"),
            F.sum("count").alias("lines"),
        )
    )
    stock = (
        apply_code_map(
            compute_conservative_opening_stock(shop.products(), shop.parsed(SNAPSHOTS)),
            code_map,
        )
        .groupBy("id_producto")
        .agg(sum_units("stock_inicial").alias("stock_base"))
        .join(merged_codes, "id_producto", "left")
        .join(compute_units_sold(prepare_lines(current_lines)), "id_producto", "left")
        .select(
            "id_producto",
            coalesce("codes", array()).alias("codigos"),
            zero_if_null("lines").alias("lineas_cambiadas"),
            "stock_base",
            (col("stock_base") - zero_if_null("total_vendido")).alias("stock_actual"),
        )
    )
    return warehouse.published(MERGED_STOCK_TABLE).replace(
        cast_decimals_to_double(stock)
    )
