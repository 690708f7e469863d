"""Stock level reports: alerts, valuation, reorder quantities, dead stock and stockouts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions.money import (
    cast_decimals_to_double,
    safe_ratio,
    sum_amount,
    sum_units,
)
from tillbook.operators.catalog import with_category_name
from tillbook.operators.cleaning import filter_dated_sales
from tillbook.operators.joins import lookup
from tillbook.operators.pairing import filter_lines_with_product, sold_lines
from tillbook.plans.stock.model import ENOUGH_STOCK, NEGATIVE_STOCK, compute_shop_stock
from tillbook.sources.schemas import CATEGORIES
from tillbook.sources.shop import Shop


def stock_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return the dashboard's alerts: negative stock in red, followed by low stock in yellow."""
    status = col("estado_inventario")
    colour = when(status == NEGATIVE_STOCK, "rojo").otherwise("amarillo")
    alerts = (
        compute_shop_stock(Shop(spark, location))
        .filter(status != ENOUGH_STOCK)
        .select("id_producto", "nombre", "stock_actual", "stock_minimo", status)
        .withColumn("color", colour)
    )
    return cast_decimals_to_double(alerts).orderBy("stock_actual", "id_producto")


def inventory_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Return positive stock on hand per category, valued at list cost and at list price."""
    shop = Shop(spark, location)
    stock = col("stock_actual")
    category_totals = (
        compute_shop_stock(shop)
        .groupBy("id_categoria")
        .agg(
            count("*").alias("productos"),
            count_if(stock < 0).alias("negativos"),
            sum_amount(stock, stock > 0).alias("unidades"),
            sum_amount(stock * col("precio_compra"), stock > 0).alias("valor_costo"),
            sum_amount(stock * col("precio_venta"), stock > 0).alias("valor_venta"),
        )
    )
    valuation = with_category_name(category_totals, shop.parsed(CATEGORIES))
    return cast_decimals_to_double(
        valuation.select(
            "id_categoria", "nombre_categoria", *category_totals.columns[1:]
        )
    )


def reorder_list(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each product's reorder quantity to cover two weeks of demand plus its minimum stock.

    Demand is based on units sold in the 28 days up to the run date, including credit sales.
    """
    shop, lookback_days = Shop(spark, location), 28
    # The Shop is created without a run time, so undated sales have a null day and are filtered out.
    recent_sales = shop.sales().filter(
        datediff(lit(run_time.date()), "dia").isin(*range(lookback_days))
    )
    stock = col("stock_actual")
    units_sold = col("vendido_28d")
    demand = (
        sold_lines(recent_sales, shop.lines())
        .groupBy("id_producto")
        .agg(sum_units("unidades").alias("vendido_28d"))
        .filter(units_sold > 0)
    )
    orders = lookup(compute_shop_stock(shop), demand, "id_producto", "inner").select(
        "id_producto",
        stock,
        units_sold,
        safe_ratio(greatest(stock, lit(0)) * lookback_days, units_sold).alias(
            "dias_cobertura"
        ),
        ceil(col("stock_minimo") + units_sold / 2 - stock)
        .cast("bigint")
        .alias("pedido"),
    )
    return cast_decimals_to_double(orders.filter(col("pedido") > 0))


def dead_stock(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    idle_days: int = 90,
) -> DataFrame:
    """Return in-stock products with no sales in the last ``idle_days``, and their value at cost."""
    shop = Shop(spark, location)
    sale_dates = (
        filter_dated_sales(shop.sales())
        .groupBy("id_venta")
        .agg(F.max("dia").alias("dia"))
    )
    last_sale_dates = (
        lookup(
            shop.lines().filter(col("cantidad") > 0), sale_dates, "id_venta", "inner"
        )
        .groupBy("id_producto")
        .agg(F.max("dia").alias("ultima_venta"))
    )
    stock = col("stock_actual")
    last_sale = col("ultima_venta")
    is_idle = last_sale.isNull() | (last_sale <= run_time.date() - timedelta(idle_days))
    return cast_decimals_to_double(
        lookup(compute_shop_stock(shop), last_sale_dates, "id_producto")
        .filter((stock > 0) & is_idle)
        .withColumn("capital", stock * col("precio_compra"))
        .select("id_producto", "nombre", last_sale, stock, "capital")
    )


def probable_stockouts(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    chance: float = 0.05,
) -> DataFrame:
    """Return gaps in each product's sales that are long enough to suggest a stockout.

    A gap is reported if the probability of any gap that long, given the product's share of days
    with sales, is below ``chance``. An ongoing gap (``en_curso``) ends on the run date. Lost units
    are estimated from the mean daily units between the product's first and last sale.
    """
    shop = Shop(spark, location)
    run_date = lit(run_time.date())
    lines = filter_lines_with_product(shop.lines()).filter(col("cantidad") > 0)
    # Each window partition has at most one row per day, so best sellers do not cause skew.
    product_window = Window.partitionBy("id_producto")
    next_sale = lead("dia").over(product_window.orderBy("dia"))
    gaps = (
        sold_lines(
            filter_dated_sales(shop.sales()).filter(col("dia") <= run_date),
            lines,
            "dia",
        )
        .groupBy("id_producto", "dia")
        .agg(sum_units("unidades").alias("units"))
        .select(
            "id_producto",
            date_add("dia", 1).alias("desde"),
            coalesce(date_sub(next_sale, 1), run_date).alias("hasta"),
            next_sale.isNull().alias("en_curso"),
            count("*").over(product_window).alias("selling_days"),
            F.sum("units").over(product_window).alias("units"),
            F.min("dia").over(product_window).alias("first_sale"),
            F.max("dia").over(product_window).alias("last_sale"),
        )
        .withColumn("dias", datediff("hasta", "desde") + 1)
    )
    observed_days = datediff(greatest("last_sale", "hasta"), "first_sale") + 1
    gap_probability = col("selling_days") * F.pow(
        1 - safe_ratio("selling_days", observed_days), "dias"
    )
    lost_units = safe_ratio("units", datediff("last_sale", "first_sale") + 1) * col(
        "dias"
    )
    return gaps.filter(gap_probability < chance).select(
        "id_producto",
        "desde",
        "hasta",
        "dias",
        lost_units.alias("unidades_perdidas"),
        "en_curso",
    )
