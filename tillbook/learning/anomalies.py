"""Rank each day's sales by anomaly score to prioritise the till audit."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    map_from_arrays,
    struct,
    to_date,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions import periods
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_ratio,
    sum_amount,
)
from tillbook.operators.catalog import get_list_prices
from tillbook.operators.joins import lookup
from tillbook.operators.pairing import with_line_amounts
from tillbook.operators.running import with_running_columns
from tillbook.session import materialize
from tillbook.sources.schemas import PRODUCTS
from tillbook.sources.shop import Shop

# Amount bins grow geometrically by this factor; discount bins have equal width.
AMOUNT_BIN_GROWTH = 1.15
DISCOUNT_BINS = 50


def build_sale_features(
    sales: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per sale id with its time, amount, maximum discount and refunded amount.

    ``descuento`` is a fraction of the list price; ``hora`` is -1 if the time could not be parsed.
    """
    price = col("precio_venta_aplicado")
    discount = when(price > 0, 1 - safe_ratio(price, "precio_venta"))
    sale_metrics = (
        with_line_amounts(lookup(lines, get_list_prices(products), "id_producto"))
        .groupBy("id_venta")
        .agg(
            sum_amount("ingresos").alias("importe"),
            greatest(F.max(discount), lit(0)).alias("descuento"),
            sum_amount(-col("ingresos"), col("cantidad") < 0).alias("devuelto"),
        )
    )
    sale_times = (
        sales.groupBy("id_venta")
        .agg(F.min(struct("fecha_imputada", "fecha_hora")).alias("first"))
        .select("id_venta", "first.*")
    )
    return cast_decimals_to_double(
        sale_times.join(sale_metrics, "id_venta", "left").select(
            "id_venta",
            "fecha_hora",
            periods.month("fecha_hora").alias("mes"),
            to_date("fecha_hora").alias("dia"),
            when(col("fecha_imputada"), -1).otherwise(hour("fecha_hora")).alias("hora"),
            *(
                zero_if_null(name).alias(name)
                for name in ("importe", "descuento", "devuelto")
            ),
        )
    )


def _signal_bins() -> dict[str, Column]:
    """Return the bin expression for each anomaly signal. Each has at most a few hundred bins."""

    def to_log_bin(amount_col: str) -> Column:
        return ceil(log1p(F.abs(amount_col)) / math.log(AMOUNT_BIN_GROWTH))

    return {
        "importe": to_log_bin("importe"),
        "descuento": floor(col("descuento") * DISCOUNT_BINS),
        "devolucion": to_log_bin("devuelto"),
        "hora": col("hora").cast("bigint"),
    }


def fit_surprisal_model(features: DataFrame) -> DataFrame:
    """Compute the surprisal (negative log probability) per month, signal and bin.

    Hours use the bin's own share of sales; other signals use the upper tail, including the bin.
    Fitting per month prevents price drift from being mistaken for discounts.
    """
    bins = map_from_arrays(lit(list(_signal_bins())), array(*_signal_bins().values()))
    signal_window = Window.partitionBy("mes", "signal")
    event_count = when(col("signal") == "hora", col("count")).otherwise(
        F.sum("count").over(signal_window.orderBy(desc("bin")))
    )
    return (
        features.select("mes", explode(bins).alias("signal", "bin"))
        .groupBy("mes", "signal", "bin")
        .count()
        .withColumn("surprise", ln(F.sum("count").over(signal_window) / event_count))
    )


def score_sales(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``puntaje``, the total surprisal, and ``motivo``, the signal that contributes most."""
    signal_scores = []
    for name, bin_expr in _signal_bins().items():
        surprisal_col = f"by_{name}"
        bins = model.filter(col("signal") == name).withColumnRenamed(
            "surprise", surprisal_col
        )
        # Safe to broadcast: the model size is bounded by the number of months and bins.
        bins = broadcast(bins.select("mes", "bin", surprisal_col))
        features = features.withColumn("bin", bin_expr).join(bins, ["mes", "bin"])
        signal_scores.append(
            struct(col(surprisal_col).alias("surprise"), lit(name).alias("name"))
        )
    return features.withColumns(
        {
            "puntaje": F.round(sum(score["surprise"] for score in signal_scores), 4),
            "motivo": greatest(*signal_scores)["name"],
        }
    )


def suspicious_sales(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank sales within each day by anomalies in amount, discount, refunds and hour."""
    shop = Shop(spark, location, run_time)
    features = materialize(
        build_sale_features(shop.sales(), shop.lines(), shop.parsed(PRODUCTS))
    )
    scored = score_sales(features, materialize(fit_surprisal_model(features))).select(
        "dia",
        "id_venta",
        "fecha_hora",
        "importe",
        "descuento",
        "devuelto",
        "puntaje",
        "motivo",
    )
    return with_running_columns(
        scored, ["dia"], [desc("puntaje"), "id_venta"], sums={"puesto": lit(1)}
    )
