"""Price history, margin erosion and price elasticity, from the prices recorded on sale lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    ln,
    max_by,
    row_number,
    struct,
    var_pop,
    when,
)

from tillbook.functions import periods
from tillbook.functions.money import (
    cast_decimals_to_double,
    rounded_ratio,
    safe_ratio,
    sum_amount,
    zero_if_negligible,
)
from tillbook.operators.cleaning import filter_dated_sales
from tillbook.operators.pairing import filter_lines_with_product, sold_lines
from tillbook.operators.sizing import task_count
from tillbook.sources.schemas import LINES
from tillbook.sources.shop import Shop

# Estimating elasticity requires enough weeks of data, a price range of more than 1%, and prices
# that are not collinear with time.
MIN_WEEKS = 8
MIN_PRICE_RANGE = 1.01
MAX_PRICE_TIME_R2 = 0.99

_RATIO_TOLERANCE = 1e-13
_COEFFICIENT_TOLERANCE = 1e-9


def compute_price_intervals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's date intervals of constant cost and price from parsed lines."""
    cost = col("precio_compra_aplicado")
    price = col("precio_venta_aplicado")
    # Exclude unpriced lines in the aggregate: a filter would be pushed down into every scan and
    # re-parse the cells.
    is_priced = isnotnull("id_producto") & cost.isNotNull() & price.isNotNull()
    num_partitions = task_count(lines.sparkSession, lines.count())
    daily_prices = (
        sold_lines(filter_dated_sales(sales), lines, "dia")
        .repartition(num_partitions, "id_producto", "dia")
        .groupBy("id_producto", "dia", price, cost)
        .agg(F.sum(when(is_priced, col("copias"))).alias("votes"))
        .filter(isnotnull("votes"))
        .groupBy("id_producto", "dia")
        .agg(F.max(struct("votes", price, cost)).dropFields("votes").alias("prices"))
        .repartition(num_partitions, "id_producto")
    )
    # Each product now has at most one row per day, so best sellers do not skew these windows.
    day_window = Window.partitionBy("id_producto").orderBy("dia")
    product_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.select(
        "*",
        row_number().over(day_window).alias("day_number"),
        count("*").over(product_window).alias("selling_days"),
        lag("prices").over(day_window).alias("prices_before"),
    ).filter(~col("prices").eqNullSafe(col("prices_before")))
    next_change = coalesce(lead("day_number").over(day_window), col("selling_days") + 1)
    return price_changes.select(
        "id_producto",
        col("dia").alias("desde"),
        lead("dia").over(day_window).alias("hasta"),
        col("prices.precio_compra_aplicado").alias("precio_compra"),
        col("prices.precio_venta_aplicado").alias("precio_venta"),
        (next_change - col("day_number")).alias("dias_con_venta"),
    )


def price_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's cost and price history, valid from ``desde`` to ``hasta`` (exclusive).

    Each day uses its most frequent cost and price, so a one-off discount starts no new interval.
    """
    shop = Shop(spark, location)
    return cast_decimals_to_double(
        compute_price_intervals(shop.sales(), shop.parsed_tiers(LINES))
    )


def margin_erosion(spark: SparkSession, location: str) -> DataFrame:
    """Suggest margin-restoring prices for products whose last cost increase was not passed on.

    Compares the price at the current cost with the price at the previous cost. Each is the price
    charged on the most days, to ignore promotions; the latest price takes precedence for the
    current cost if it is higher.
    """
    shop = Shop(spark, location)
    cost = col("precio_compra")
    price = col("precio_venta")
    product_window = Window.partitionBy("id_producto")
    recency_window = product_window.orderBy(desc("desde"))
    modal_price = F.max(struct("days", "desde", price))["precio_venta"]
    prices_by_cost = (
        compute_price_intervals(shop.sales(), shop.parsed_tiers(LINES))
        .withColumn("cost_changes", lag(cost).over(recency_window) != cost)
        .withColumn("costs_ago", count_if("cost_changes").over(recency_window))
        .filter(col("costs_ago") <= 1)
        .groupBy("id_producto", "costs_ago", cost, price)
        .agg(F.sum("dias_con_venta").alias("days"), F.max("desde").alias("desde"))
        .groupBy("id_producto", "costs_ago", cost)
        .agg(modal_price.alias("usual"), max_by(price, "desde").alias("latest"))
    )
    cost_window = product_window.orderBy("costs_ago")
    old_cost = col("costo_anterior")
    old_price = col("precio_anterior")
    return cast_decimals_to_double(
        prices_by_cost.select(
            "id_producto",
            lead(cost).over(cost_window).alias("costo_anterior"),
            lead("usual").over(cost_window).alias("precio_anterior"),
            cost,
            greatest("usual", "latest").alias("precio_venta"),
        )
        .withColumn("precio_sugerido", rounded_ratio(old_price * cost, old_cost, 2))
        .filter((cost > old_cost) & (col("precio_sugerido") > price))
    )


def price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each product's price elasticity of weekly demand, controlling for trend.

    Returns the least-squares coefficients of ``ln(units) ~ ln(price) + week``, solved from
    covariances so that one aggregation fits all products.
    """
    shop = Shop(spark, location)
    sales = filter_dated_sales(shop.sales()).withColumn(
        "week", periods.week_index("dia")
    )
    lines = filter_lines_with_product(shop.lines()).filter(
        (col("cantidad") > 0) & (col("precio_venta_aplicado") > 0)
    )
    weekly_sales = (
        sold_lines(sales, lines, "week")
        .groupBy("id_producto", "week")
        .agg(
            sum_amount("unidades").alias("units"),
            sum_amount("ingresos").alias("revenue"),
        )
        .withColumn("price", safe_ratio("revenue", "units"))
    )
    log_price = ln("price")
    week = col("week")
    log_units = ln("units")
    moments = weekly_sales.groupBy("id_producto").agg(
        count("*").alias("semanas"),
        (F.max("price") / F.min("price")).alias("price_range"),
        var_pop(log_price).alias("pp"),
        var_pop(week).alias("tt"),
        covar_pop(log_price, week).alias("pt"),
        covar_pop(log_price, log_units).alias("pu"),
        covar_pop(week, log_units).alias("tu"),
    )
    var_p, var_t, cov_pt, cov_pu, cov_tu = map(col, ("pp", "tt", "pt", "pu", "tu"))
    determinant = var_p * var_t - cov_pt * cov_pt
    return moments.filter(
        (col("semanas") >= MIN_WEEKS)
        & (col("price_range") > MIN_PRICE_RANGE + _RATIO_TOLERANCE)
        & (cov_pt * cov_pt < MAX_PRICE_TIME_R2 * var_p * var_t)
    ).select(
        "id_producto",
        "semanas",
        zero_if_negligible(
            (cov_pu * var_t - cov_tu * cov_pt) / determinant, _COEFFICIENT_TOLERANCE
        ).alias("elasticidad"),
        zero_if_negligible(
            (cov_tu * var_p - cov_pu * cov_pt) / determinant, _COEFFICIENT_TOLERANCE
        ).alias("tendencia"),
    )
