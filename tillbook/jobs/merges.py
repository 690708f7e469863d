"""Upserts by key: catalog edits into the catalog, and current sales into their archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.cleanup import write_with_quarantine
from tillbook.operators.catalog import is_deletion
from tillbook.operators.cleaning import (
    find_blank_key_rows,
    parse_sheet,
    drop_blank_key_rows,
    trim_strings,
)
from tillbook.operators.copies import top_ranked_row
from tillbook.operators.joins import union_all, find_unmatched_rows
from tillbook.sources.schemas import PRODUCT_EDITS, PRODUCTS, SALES
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

MERGED_SALES_TABLE = "ventas_historicas_unicas"


def apply_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each product's latest edit to the raw catalog, recording its ``id_cambio`` on the row.

    Each edit contains the full row, so only the latest matters, regardless of arrival order.
    Products without edits keep all their rows.
    """
    key = PRODUCTS.key
    catalog = trim_strings(drop_blank_key_rows(catalog, key), [key])
    edits = trim_strings(drop_blank_key_rows(edits, key), [key, "accion"])
    latest_edit = top_ranked_row(PRODUCT_EDITS.columns, ["editado", "id_cambio"]).alias(
        "edit"
    )
    upserts = (
        edits.groupBy(key).agg(latest_edit).select("edit.*").filter(~is_deletion())
    )
    return union_all(
        [find_unmatched_rows(catalog, edits, key), upserts.drop("accion", "editado")]
    )


def catalog_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the product catalog, and return the typed result.

    The stored catalog keeps its raw string columns so that all other jobs can read it.
    """
    shop = Shop.writable(spark, location, output)
    stored_df = shop.rewrite(
        PRODUCTS, apply_edits(shop.verbatim(PRODUCTS), shop.raw(PRODUCT_EDITS))
    )
    return cast_decimals_to_double(
        parse_sheet(stored_df, PRODUCTS).select(*PRODUCTS.columns, "id_cambio")
    )


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the latest received row per ``id_venta``, trimmed, preferring current rows on ties.

    ``resultado`` is the merge outcome for the archive: insertada, actualizada or conservada.
    """
    value_cols = [name for name in SALES.cells if name != SALES.key]
    latest_row = top_ranked_row(
        [*value_cols, "recibido", "archivada"],
        ["recibido", ~col("archivada"), *value_cols],
    )
    merged_df = (
        trim_strings(drop_blank_key_rows(sales, SALES.key), SALES.cells)
        .groupBy(SALES.key)
        .agg(latest_row.alias("sale"), F.max("archivada").alias("was_archived"))
    )
    outcome = (
        when(col("sale.archivada"), "conservada")
        .when(col("was_archived"), "actualizada")
        .otherwise("insertada")
    )
    return merged_df.select(SALES.key, "sale.*", outcome.alias("resultado")).drop(
        "archivada"
    )


def merge_sales_by_key(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the archive with the current sales upserted by id, one row per sale.

    The archive itself is not modified, since that would double-count the current rows.
    """
    sales = Shop(spark, location).raw_tiers(SALES)
    warehouse = Warehouse(spark, output)
    merged_df = get_latest_sales(sales)
    rejected_df = find_blank_key_rows(sales, SALES.key)
    return write_with_quarantine(
        warehouse, MERGED_SALES_TABLE, merged_df, SALES, rejected_df
    )
