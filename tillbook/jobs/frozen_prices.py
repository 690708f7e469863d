"""Backfill missing line prices from the catalog, so later catalog edits do not affect them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions import cells
from tillbook.functions.money import AMOUNT_TYPE, cast_decimals_to_double, sum_amount
from tillbook.jobs.merges import catalog_upsert
from tillbook.jobs.nightly import refresh_dashboard
from tillbook.operators.catalog import get_list_prices
from tillbook.operators.cleaning import LINE_IDS, LINE_NUMBERS, parse_sheet
from tillbook.operators.joins import lookup, union_all
from tillbook.plans.finance.model import FINANCE_TABLE, build_shop_finance
from tillbook.plans.sales.model import SALES_TABLE
from tillbook.session import materialize
from tillbook.sources.schemas import LINES, PRODUCTS
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

BACKFILLED_LINES_TABLE = "detalle_ventas_sellado"

_LIST_PRICES = {
    "precio_compra_aplicado": "precio_compra",
    "precio_venta_aplicado": "precio_venta",
}


def backfill_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fill missing or unparseable costs and prices on raw lines from the parsed catalog.

    Backfilled lines are flagged ``sellada`` and get a recomputed subtotal. Other values are unchanged.
    """
    catalog = get_list_prices(products).select(
        col("id_producto").alias("_product"),
        struct(*_LIST_PRICES.values()).alias("_listed"),
    )
    fill_values = {
        line_col: when(
            cells.number(line_col).isNull(),
            cells.format_decimal(col("_listed")[catalog_col]),
        )
        for line_col, catalog_col in _LIST_PRICES.items()
    }
    amount = F.round(
        cells.number("cantidad") * cells.number("precio_venta_aplicado"), 2
    )
    subtotal = when(col("sellada"), cells.format_decimal(amount)).otherwise(
        col("subtotal")
    )
    return (
        lookup(
            lines.withColumn("_product", cells.text("id_producto")), catalog, "_product"
        )
        .withColumn("sellada", coalesce(*fill_values.values()).isNotNull())
        .withColumns(
            {name: coalesce(value, name) for name, value in fill_values.items()}
        )
        .withColumn("subtotal", subtotal)
        .drop("_product", "_listed")
    )


def freeze_prices(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Backfill missing prices on the current lines from the catalog, updating the sheet in place.

    All models and the month close then use these prices. Archived lines are never backfilled, as
    today's prices may not apply to them. Returns all current lines, typed, with recomputed subtotals.
    """
    shop = Shop.writable(spark, location, output)
    backfilled_df = materialize(
        backfill_prices(shop.verbatim(LINES), shop.parsed(PRODUCTS))
    )
    if not backfilled_df.filter("sellada").isEmpty():
        shop.rewrite(LINES, backfilled_df.drop("sellada"))
    subtotal = F.round(col("cantidad") * col("precio_venta_aplicado"), 2).alias(
        "subtotal"
    )
    typed_df = parse_sheet(backfilled_df, LINES).select(
        *LINE_IDS, *LINE_NUMBERS, subtotal, "sellada"
    )
    return shop.warehouse.published(BACKFILLED_LINES_TABLE).replace(
        cast_decimals_to_double(typed_df)
    )


def frozen_price_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill prices before and after merging catalog edits, then refresh the dashboard.

    The first pass preserves the prices that the edits are about to change, and the second covers
    the products they add. Returns each month's metrics alongside its net profit before the backfill.
    """
    warehouse = Warehouse(spark, output, seed=location)
    baseline_df = build_shop_finance(Shop(spark, location, run_time))
    for step in (freeze_prices, catalog_upsert, freeze_prices):
        step(spark, location, warehouse.root)
    refresh_dashboard(Shop(spark, warehouse, run_time), warehouse)

    metric_cols = ["ingresos_totales", "ganancia_bruta", "utilidad_neta_real"]
    metric_dfs = [
        warehouse.published(FINANCE_TABLE).read().select("mes", *metric_cols),
        warehouse.published(SALES_TABLE).read().select("mes", "subtotal"),
        baseline_df.select("mes", col("utilidad_neta_real").alias("unstamped")),
    ]
    return cast_decimals_to_double(
        union_all(metric_dfs)
        .groupBy("mes")
        .agg(
            *(F.max(name).alias(name) for name in metric_cols),
            sum_amount(col("subtotal").cast(AMOUNT_TYPE)).alias("subtotal_detalle"),
            F.max("unstamped").alias("utilidad_sin_sellar"),
        )
        .dropna(subset=metric_cols)
    )
