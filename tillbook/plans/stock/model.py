"""The inventory model: stock at the last month-end close minus units sold since then."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, struct, when

from tillbook.functions import cells
from tillbook.functions.money import (
    UNITS_TYPE,
    cast_decimals_to_double,
    zero_if_null,
    sum_units,
)
from tillbook.operators.cleaning import prepare_products, drop_blank_key_rows
from tillbook.operators.joins import lookup
from tillbook.operators.pairing import filter_lines_with_product
from tillbook.session import run_concurrently
from tillbook.sources.schemas import PRODUCTS, SNAPSHOTS
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

log = logging.getLogger(__name__)

INVENTORY_TABLE = "bi_inventario"
SIMPLE_STOCK_TABLE = "bi_inventario_simple"
UNREADABLE_SNAPSHOTS_TABLE = "snapshots_ilegibles"

# Alert statuses. The values must match the dashboard's colour rules.
NEGATIVE_STOCK = "REVISAR: Stock Negativo"
LOW_STOCK = "ALERTA: Stock Bajo"
ENOUGH_STOCK = "OK"


def compute_units_sold(lines: DataFrame) -> DataFrame:
    """Compute ``total_vendido`` per product, regardless of a line's date, payment or sale."""
    units_sold = sum_units("cantidad").alias("total_vendido")
    return filter_lines_with_product(lines).groupBy("id_producto").agg(units_sold)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest ``mes`` and its ``stock_cierre`` for that month.

    Retried closes leave multiple values; the lowest parseable one is used, or null if none parses.
    """
    latest = F.max(struct("mes", (-col("stock_cierre")).alias("negated")))
    return snapshots.groupBy("id_producto").agg(
        latest["mes"].alias("mes"), (-latest["negated"]).alias("stock_cierre")
    )


def compute_opening_stock(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the catalogue with ``stock_inicial`` from the latest snapshot, where available."""
    return (
        lookup(products, get_latest_snapshots(snapshots), "id_producto")
        .withColumn("stock_inicial", coalesce("stock_cierre", "stock_inicial"))
        .drop("mes", "stock_cierre")
    )


def compute_conservative_opening_stock(
    products: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each product's lowest stock and highest minimum from :func:`compute_opening_stock`."""
    return (
        compute_opening_stock(products, snapshots)
        .groupBy("id_producto")
        .agg(
            F.min("stock_inicial").alias("stock_inicial"),
            F.max("stock_minimo").alias("stock_minimo"),
        )
    )


def with_stock_balance(df: DataFrame) -> DataFrame:
    """Fill null ``total_vendido`` with 0 and add ``stock_actual`` as ``stock_inicial`` minus it."""
    units_sold = zero_if_null("total_vendido")
    return df.withColumns(
        {
            "total_vendido": units_sold,
            "stock_actual": (col("stock_inicial") - units_sold).cast(UNITS_TYPE),
        }
    )


def stock_status() -> Column:
    """Return the alert status expression, based on ``stock_actual`` and ``stock_minimo``."""
    stock = col("stock_actual")
    return (
        when(stock < 0, NEGATIVE_STOCK)
        .when(stock <= col("stock_minimo"), LOW_STOCK)
        .otherwise(ENOUGH_STOCK)
    )


def compute_stock_levels(
    products: DataFrame, snapshots: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the catalogue with each row's exact stock and alert status.

    ``lines`` must hold only current lines. The snapshots already account for the archive, so it
    is never read.
    """
    joined = lookup(
        compute_opening_stock(products, snapshots),
        compute_units_sold(lines),
        "id_producto",
    )
    return with_stock_balance(joined).withColumn("estado_inventario", stock_status())


def compute_shop_stock(shop: Shop) -> DataFrame:
    """Compute stock levels for a shop's catalogue, as input to the stock reports."""
    return compute_stock_levels(
        shop.products(), shop.parsed(SNAPSHOTS), shop.current_lines()
    )


def build_inventory_model(levels: DataFrame) -> DataFrame:
    """Select the dashboard columns from the output of :func:`compute_stock_levels`."""
    return cast_decimals_to_double(
        levels.select(
            "id_producto",
            "nombre",
            "stock_inicial",
            "stock_minimo",
            "total_vendido",
            "stock_actual",
            "estado_inventario",
        )
    )


def build_shop_inventory(shop: Shop) -> DataFrame:
    """Build the inventory model from a shop's sheets."""
    return build_inventory_model(compute_shop_stock(shop))


def report_unreadable_snapshots(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Publish and warn about unparseable snapshots, since they can reset a product's stock."""
    unparseable = shop.raw(SNAPSHOTS).filter(cells.number("stock_cierre").isNull())
    table = warehouse.published(UNREADABLE_SNAPSHOTS_TABLE)
    published = table.replace(drop_blank_key_rows(unparseable, SNAPSHOTS.key))
    if count := published.count():
        log.warning(
            "%d snapshots have an unreadable stock_cierre; see %s", count, table.path
        )
    return published


def inventory_status(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish each product's current stock and alert status."""
    shop = Shop(spark, location)
    warehouse = Warehouse(spark, output)
    model = build_shop_inventory(shop)
    inventory, _ = run_concurrently(
        spark,
        lambda: warehouse.published(INVENTORY_TABLE).replace(model),
        lambda: report_unreadable_snapshots(shop, warehouse),
    )
    return inventory


def build_simple_stock_model(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute initial stock minus units sold per distinct ID, name and initial stock.

    Each catalogue row matches all of the product's lines, so a duplicate row doubles units sold.
    """
    product_counts = products.groupBy("id_producto", "nombre", "stock_inicial").agg(
        F.count("*").alias("n")
    )
    joined = lookup(
        product_counts, compute_units_sold(lines), "id_producto"
    ).withColumn("total_vendido", (col("total_vendido") * col("n")).cast(UNITS_TYPE))
    return cast_decimals_to_double(with_stock_balance(joined).drop("n"))


def preview(df: DataFrame, sort_key: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows ordered by ``sort_key``."""
    return df.orderBy(asc_nulls_last(sort_key), *df.columns).limit(size)


def simple_stock(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish initial stock minus units sold, for a shop without snapshots."""
    shop = Shop(spark, location)
    model = build_simple_stock_model(
        prepare_products(shop.raw(PRODUCTS)), shop.current_lines()
    )
    published = Warehouse(spark, output).published(SIMPLE_STOCK_TABLE).replace(model)
    log.info(
        "%s begins with %s",
        SIMPLE_STOCK_TABLE,
        preview(published, "id_producto").collect(),
    )
    return published
