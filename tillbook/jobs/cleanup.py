"""Publish cleaned, typed copies of the sheets for ad hoc queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions.money import zero_if_null
from tillbook.operators import cleaning
from tillbook.operators.cleaning import (
    LINE_IDS,
    LINE_NUMBERS,
    PRODUCT_NUMBERS,
    find_blank_key_rows,
    drop_blank_key_rows,
)
from tillbook.session import run_concurrently
from tillbook.sources.schemas import EXPENSES, LINES, PRODUCTS, SALES, Sheet
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

CLEAN_SALES_TABLE = "ventas_limpias"
CLEAN_LINES_TABLE = "detalle_ventas_limpio"
CLEAN_PRODUCTS_TABLE = "productos_limpios"
CLEAN_EXPENSES_TABLE = "gastos_limpios"


def write_with_quarantine(
    warehouse: Warehouse,
    table_name: str,
    valid_df: DataFrame,
    sheet: Sheet,
    rejected_df: DataFrame,
) -> DataFrame:
    """Overwrite a table and its source sheet's quarantine table, and return the stored valid rows."""
    stored_df, _ = run_concurrently(
        warehouse.spark,
        partial(warehouse.published(table_name).replace, valid_df),
        partial(
            warehouse.published(get_quarantine_table_name(sheet)).replace, rejected_df
        ),
    )
    return stored_df


def get_quarantine_table_name(sheet: Sheet) -> str:
    """Return the name of the table that holds a sheet's raw rows with a missing id."""
    return f"cuarentena_{sheet.name}"


def clean_sales(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write current and archived sales to one typed table, quarantining rows without an id."""
    raw_df = Shop(spark, location).raw_tiers(SALES)
    typed_df = cleaning.prepare_sales(raw_df, run_time).select(
        "id_venta",
        "fecha_hora",
        "mes",
        "metodo_pago",
        col("cliente").alias("cliente_nota"),
        "fecha_imputada",
        "archivada",
        "recibido",
    )
    rejected_df = find_blank_key_rows(raw_df, SALES.key)
    return write_with_quarantine(
        Warehouse(spark, output), CLEAN_SALES_TABLE, typed_df, SALES, rejected_df
    )


def clean_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write current and archived lines to one typed table, counting values defaulted to 0."""
    raw_df = Shop(spark, location).raw_tiers(LINES)
    typed_df = cleaning.parse_sheet(
        drop_blank_key_rows(raw_df, *LINE_IDS), LINES
    ).select(
        *LINE_IDS,
        *(zero_if_null(name).alias(name) for name in LINE_NUMBERS),
        _count_nulls(*LINE_NUMBERS).alias("celdas_ilegibles"),
        "archivada",
        "recibido",
    )
    rejected_df = find_blank_key_rows(raw_df, *LINE_IDS)
    return write_with_quarantine(
        Warehouse(spark, output), CLEAN_LINES_TABLE, typed_df, LINES, rejected_df
    )


def clean_products(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the catalog to a typed table, counting values defaulted to 0."""
    raw_df = Shop(spark, location).raw(PRODUCTS)
    typed_df = cleaning.parse_sheet(
        drop_blank_key_rows(raw_df, PRODUCTS.key), PRODUCTS
    ).withColumns(
        {
            **{name: zero_if_null(name) for name in PRODUCT_NUMBERS},
            "celdas_ilegibles": _count_nulls(*PRODUCT_NUMBERS),
        }
    )
    warehouse = Warehouse(spark, output)
    rejected_df = find_blank_key_rows(raw_df, PRODUCTS.key)
    return write_with_quarantine(
        warehouse, CLEAN_PRODUCTS_TABLE, typed_df, PRODUCTS, rejected_df
    )


def clean_expenses(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all expenses to a typed table, including those without an id or a date."""
    typed_df = (
        Shop(spark, location)
        .parsed(EXPENSES)
        .withColumns(
            {
                "monto": zero_if_null("monto"),
                "celdas_ilegibles": _count_nulls("fecha", "monto"),
            }
        )
    )
    return Warehouse(spark, output).published(CLEAN_EXPENSES_TABLE).replace(typed_df)


def _count_nulls(*columns: str) -> Column:
    return sum(isnull(name).cast("int") for name in columns)
