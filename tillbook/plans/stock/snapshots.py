"""Month-end stock snapshots: closing stock, roll-forward, turnover and rebuilds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnotnull, lit, sequence

from tillbook.clock import (
    DEFAULT_FIRST_MONTH,
    DEFAULT_RUN_TIME,
    month_index,
    month_start,
)
from tillbook.functions import periods
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_ratio,
    sum_amount,
    sum_units,
)
from tillbook.plans.stock.model import get_latest_snapshots, compute_units_sold
from tillbook.sources.schemas import SNAPSHOTS
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

REBUILT_SNAPSHOTS_TABLE = "snapshots_reconstruidos"

_PRODUCT_MONTH_KEY = ["id_producto", "month"]


def last_closing_stock(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's latest snapshot, to help identify stale or unparseable ones."""
    snapshots = Shop(spark, location).parsed(SNAPSHOTS).dropna(subset="id_producto")
    return cast_decimals_to_double(get_latest_snapshots(snapshots))


def units_sold_since_close(spark: SparkSession, location: str) -> DataFrame:
    """Return units the next close will deduct per product ID, including uncatalogued IDs."""
    return cast_decimals_to_double(
        compute_units_sold(Shop(spark, location).current_lines())
    )


def aggregate_units_by_close(lines: DataFrame, first_month: int = 0) -> DataFrame:
    """Sum units sold (``vendido``) by product and closing ``month``, clamping earlier months to
    ``first_month``."""
    month = greatest(periods.closing_month("recibido"), lit(first_month)).alias("month")
    return lines.groupBy("id_producto", month).agg(
        sum_units("cantidad").alias("vendido")
    )


def roll_forward(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's stock at consecutive closes and the units archived between them."""
    previous_month_window = (
        Window.partitionBy("id_producto").orderBy("month").rangeBetween(-1, -1)
    )
    closes = (
        snapshots.groupBy("id_producto", periods.parse_month("mes").alias("month"))
        .agg(F.min("stock_cierre").alias("stock_cierre"))
        .dropna()
        .withColumn("stock_anterior", F.min("stock_cierre").over(previous_month_window))
        .filter(isnotnull("stock_anterior"))
    )
    return closes.join(
        aggregate_units_by_close(lines), _PRODUCT_MONTH_KEY, "left"
    ).select(
        "id_producto",
        periods.month_name(col("month")).alias("mes"),
        "stock_anterior",
        zero_if_null("vendido").alias("vendido"),
        "stock_cierre",
    )


def snapshot_rollforward(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each close with the previous close and the units archived between them.

    No sheet records deliveries or shrinkage; a positive ``movimiento`` implies deliveries and a
    negative one implies shrinkage.
    """
    shop = Shop(spark, location)
    monthly_stock = roll_forward(shop.parsed(SNAPSHOTS), shop.archived_lines())
    implied_movement = col("stock_cierre") - col("stock_anterior") + col("vendido")
    return cast_decimals_to_double(
        monthly_stock.withColumn("movimiento", implied_movement)
    )


def stock_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Compute inventory turnover by category and closed month to identify slow-moving stock.

    Units sold and the mean of opening and closing stock are both valued at list cost. Negative
    stock is treated as zero.
    """
    shop = Shop(spark, location)
    catalog = (
        shop.products()
        .groupBy("id_producto")
        .agg(
            F.min("id_categoria").alias("id_categoria"),
            F.max("precio_compra").alias("cost"),
        )
    )
    cost = col("cost")
    opening, closing = (
        greatest(name, lit(0)) for name in ("stock_anterior", "stock_cierre")
    )
    return cast_decimals_to_double(
        roll_forward(shop.parsed(SNAPSHOTS), shop.archived_lines())
        .join(catalog, "id_producto")
        .groupBy("mes", "id_categoria")
        .agg(
            sum_amount(col("vendido") * cost).alias("costo_vendido"),
            (sum_amount((opening + closing) * cost).cast("double") / 2).alias(
                "inventario_medio"
            ),
        )
        .withColumn("rotacion", safe_ratio("costo_vendido", "inventario_medio"))
    )


def replay_closes(
    products: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute initial stock minus cumulative units sold per product for each close in the range."""
    months = sequence(lit(month_index(start)), lit(month_index(end)))
    cumulative_sold = F.sum("vendido").over(
        Window.partitionBy("id_producto").orderBy("month")
    )
    return (
        products.groupBy("id_producto")
        .agg(F.min("stock_inicial").alias("stock_inicial"))
        .withColumn("month", explode(months))
        .join(
            aggregate_units_by_close(lines, month_index(start)),
            _PRODUCT_MONTH_KEY,
            "left",
        )
        .select(
            "id_producto",
            periods.month_name(col("month")).alias("mes"),
            (col("stock_inicial") - zero_if_null(cumulative_sold))
            .cast("double")
            .alias("stock_cierre"),
        )
    )


def rebuild_snapshots(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_month: str = DEFAULT_FIRST_MONTH,
) -> DataFrame:
    """Backfill snapshots into a separate table, for when the originals were lost or never taken.

    Covers every close from ``first_month`` (the shop's first) through the one run last month.
    """
    shop = Shop(spark, location)
    start = date.fromisoformat(f"{first_month}-01")
    end = month_start(run_time, -2)
    rebuilt = replay_closes(shop.products(), shop.archived_lines(), start, end)
    return Warehouse(spark, output).published(REBUILT_SNAPSHOTS_TABLE).replace(rebuilt)
