"""Four-week demand and traffic forecasts, reported alongside actuals.

A forecast starts on the Monday ``start`` and is fitted only on sales dated before it. By default,
``start`` is the latest Monday followed by four complete weeks, so the forecast can be backtested.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    median,
    pmod,
    struct,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME, HOURS_PER_WEEK
from tillbook.functions import periods
from tillbook.functions.money import zero_if_null, safe_ratio, sum_amount
from tillbook.operators.cleaning import filter_dated_sales
from tillbook.operators.pairing import sold_lines
from tillbook.session import materialize
from tillbook.sources.shop import Shop

HORIZON_WEEKS = 4

# Candidate smoothing factors (alpha): the weight of the latest week in the smoothed level.
DEMAND_SMOOTHING = (0.05, 0.1, 0.2, 0.4)
TRAFFIC_SMOOTHING = 0.2
# An average line quantity above this multiple of the product's median is a data entry error.
OUTLIER_FACTOR = 3


def resolve_forecast_start(start: date | None, run_time: datetime) -> date:
    """Return ``start``, which must be a Monday, or the latest Monday with a complete horizon."""
    start = start or run_time.date() - timedelta(
        run_time.weekday(), weeks=HORIZON_WEEKS
    )
    if start.weekday():
        raise ValueError(f"a forecast starts on a Monday, not on {start:%A %Y-%m-%d}")
    return start


def smoothed_level(value: Column, week: Column, alpha: float, until: int = 0) -> Column:
    """Aggregate the weeks before ``until`` into an exponentially smoothed level.

    Uses a weighted sum, which avoids a sort and treats missing weeks as 0. Short series are
    bias-corrected, assuming a length of at least one forecast horizon.
    """
    lag = when(week < until, until - 1 - week)
    weighted_sum = F.sum(value * alpha * F.pow(1 - alpha, lag))
    num_weeks = greatest(F.max(lag) + 1, lit(HORIZON_WEEKS))
    return greatest(weighted_sum / (1 - F.pow(1 - alpha, num_weeks)), lit(0.0))


def compute_weekly_demand(sales: DataFrame, lines: DataFrame, start: date) -> DataFrame:
    """Sum ``unidades`` per product and ``week`` relative to ``start``; ``demand`` caps outliers."""
    week = col("week")
    units = col("unidades")
    line_count = col("lines")
    sales_with_week = filter_dated_sales(sales).withColumn(
        "week", periods.week_index("dia", start)
    )
    median_quantity = median(when(week < 0, units / line_count)).over(
        Window.partitionBy("id_producto")
    )
    return (
        sold_lines(sales_with_week, lines, "week")
        .groupBy("id_producto", "week")
        .agg(
            sum_amount(units).cast("double").alias("unidades"),
            F.sum("copias").alias("lines"),
        )
        .withColumn(
            "demand",
            least(
                units, line_count * OUTLIER_FACTOR * greatest(median_quantity, lit(1))
            ),
        )
    )


def select_best_smoothing(history: DataFrame) -> float:
    """Return the smoothing factor with the lowest absolute error on a four-week holdout."""
    week, units = col("week"), col("demand")
    holdout_weeks = range(-HORIZON_WEEKS, 0)
    actuals = [
        zero_if_null(F.sum(when(week == offset, units))) for offset in holdout_weeks
    ]

    def compute_holdout_error(alpha: float) -> Column:
        forecast = smoothed_level(units, week, alpha, until=holdout_weeks.start)
        return sum(F.abs(forecast - actual) for actual in actuals)

    errors = array(*map(compute_holdout_error, DEMAND_SMOOTHING)).alias("errors")
    error_aggs = [
        zero_if_null(F.sum(col("errors")[i])) for i in range(len(DEMAND_SMOOTHING))
    ]
    total_errors = history.groupBy("id_producto").agg(errors).agg(*error_aggs).first()
    return min(zip(total_errors, DEMAND_SMOOTHING))[1]


def demand_forecast(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: date | None = None,
) -> DataFrame:
    """Forecast weekly units per catalogue product over four weeks for restocking, with actuals."""
    shop, start = Shop(spark, location), resolve_forecast_start(start, run_time)
    weekly_demand = compute_weekly_demand(shop.sales(), shop.lines(), start)
    catalog_ids = shop.products().select("id_producto").distinct()
    catalog_demand = materialize(weekly_demand.join(catalog_ids, "id_producto"))
    week, units = col("week"), col("unidades")
    level = smoothed_level(
        col("demand"), week, select_best_smoothing(catalog_demand.filter(week < 0))
    )
    horizon_actuals = [
        struct(
            lit(start + timedelta(weeks=offset)).alias("semana"),
            zero_if_null(F.sum(when(week == offset, units))).alias("unidades"),
        )
        for offset in range(HORIZON_WEEKS)
    ]
    return (
        catalog_demand.groupBy("id_producto")
        .agg(
            F.min(week).alias("since"),
            array(*horizon_actuals).alias("weeks"),
            level.alias("level"),
        )
        .filter(col("since") < 0)
        .select("id_producto", inline("weeks"), F.round("level", 4).alias("pronostico"))
    )


def traffic_forecast(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: date | None = None,
) -> DataFrame:
    """Forecast hourly sale counts over four weeks for staffing, with actuals.

    The smoothed weekly total is distributed using an hour-of-week profile from the full history:
    the level shifts within months, while seasonality is stable and too sparse in just a few weeks.
    """
    start = resolve_forecast_start(start, run_time)
    hour, sale_count = col("hour"), col("ventas")
    hourly_sales = materialize(
        filter_dated_sales(Shop(spark, location).sales())
        .groupBy(
            (datediff("dia", lit(start)) * 24 + F.hour("fecha_hora")).alias("hour")
        )
        .agg(count_distinct("id_venta").alias("ventas"))
    )
    history = hourly_sales.filter(hour < 0)
    hour_of_week = pmod(hour, HOURS_PER_WEEK).alias("slot")
    weekly_level = smoothed_level(
        sale_count, floor(hour / HOURS_PER_WEEK), TRAFFIC_SMOOTHING
    )
    level, total_sales = history.agg(
        weekly_level, zero_if_null(F.sum(sale_count))
    ).first()
    seasonality = history.groupBy(hour_of_week).agg(
        safe_ratio(F.sum(sale_count), lit(total_sales)).alias("share")
    )
    return (
        spark.range(HORIZON_WEEKS * HOURS_PER_WEEK, numPartitions=1)
        .select(col("id").cast("int").alias("hour"))
        .select(hour, hour_of_week)
        .join(hourly_sales, "hour", "left")
        .join(seasonality, "slot", "left")
        .select(
            (lit(start).cast("timestamp_ntz") + make_dt_interval(hours=hour)).alias(
                "hora"
            ),
            zero_if_null(sale_count).alias("ventas"),
            F.round(zero_if_null("share") * level, 4).alias("pronostico"),
        )
    )
