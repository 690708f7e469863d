"""Reconcile computed stock with physical counts and trace discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tillbook.functions.money import cast_decimals_to_double, safe_ratio, sum_units
from tillbook.operators.catalog import get_product_categories
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.medians import weighted_median
from tillbook.operators.pairing import filter_lines_with_product
from tillbook.operators.running import with_running_columns
from tillbook.plans.stock.model import (
    compute_conservative_opening_stock,
    compute_shop_stock,
)
from tillbook.session import materialize
from tillbook.sources.schemas import SNAPSHOTS, STOCK_COUNTS
from tillbook.sources.shop import Shop


def reconcile_stock_counts(levels: DataFrame, counts: DataFrame) -> DataFrame:
    """Return physical minus computed stock per product, summing counts from multiple locations."""
    computed = col("stock_sistema")
    counted = col("stock_fisico")
    status = (
        when(computed.isNull(), "sin_catalogo")
        .when(counted.isNull(), "sin_conteo")
        .when(counted < computed, "faltante")
        .when(counted > computed, "sobrante")
        .otherwise("cuadra")
    )
    return cast_decimals_to_double(
        union_all([levels.select("id_producto", "stock_actual"), counts])
        .filter(isnotnull("id_producto"))
        .groupBy("id_producto")
        .agg(
            F.min("stock_actual").alias("stock_sistema"),
            F.sum(counted).alias("stock_fisico"),
        )
        .withColumns({"diferencia": counted - computed, "estado": status})
    )


def reconcile_stock(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each product's month-end physical count with its computed stock."""
    shop = Shop(spark, location)
    return reconcile_stock_counts(compute_shop_stock(shop), shop.parsed(STOCK_COUNTS))


def stock_count_sample(
    spark: SparkSession, location: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of products to count: one in ``one_in`` per category.

    Products are ranked by a hash of the seed and their ID, so the sample is independent of row
    order. ``peso`` is the sampling weight: the category size divided by its sample size.
    """
    # IDs are never blank, so an empty string is a safe join key for a null category.
    products = get_product_categories(Shop(spark, location).products()).withColumns(
        {
            "stratum": coalesce("id_categoria", lit("")),
            "lot": xxhash64(lit(seed), "id_producto"),
        }
    )
    strata = products.groupBy("stratum").agg(count("*").alias("poblacion"))
    ranked = with_running_columns(
        products, ["stratum"], ["lot", "id_producto"], sums={"place": lit(1)}
    )
    sample_size = ceil(col("poblacion") / one_in)
    return (
        lookup(ranked, strata, "stratum")
        .filter(col("place") <= sample_size)
        .select(
            "id_producto",
            "id_categoria",
            "poblacion",
            safe_ratio("poblacion", sample_size).alias("peso"),
        )
    )


def stock_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's running stock balance by arrival time, flagging drops below zero."""
    shop = Shop(spark, location)
    units = col("unidades")
    movements = (
        filter_lines_with_product(shop.current_lines())
        .groupBy("id_producto", "recibido")
        .agg(sum_units("cantidad").alias("unidades"))
    )
    ledger = with_running_columns(
        movements, ["id_producto"], ["recibido"], sums={"sold": units}
    )
    opening_stock = compute_conservative_opening_stock(
        shop.products(), shop.parsed(SNAPSHOTS)
    )
    balance = col("stock_inicial") - col("sold")
    return cast_decimals_to_double(
        lookup(ledger, opening_stock, "id_producto", "inner").select(
            *movements.columns,
            balance.alias("stock_despues"),
            ((balance < 0) & (balance + units >= 0)).alias("quiebre"),
        )
    )


def unusual_quantities(
    spark: SparkSession, location: str, min_lines: int = 10, deviations: int = 10
) -> DataFrame:
    """Return lines with unusually high quantities: likely entry errors that drive stock negative.

    The threshold is the product's median plus ``deviations`` times its median absolute deviation
    (MAD), floored at one unit. Using medians keeps outliers from inflating the threshold.
    """
    quantity = col("cantidad")
    median = col("mediana")
    lines = filter_lines_with_product(Shop(spark, location).lines()).filter(
        quantity > 0
    )
    counts = materialize(
        lines.groupBy("id_producto", "cantidad").agg(count("*").alias("weight"))
    )
    # Skip products whose quantity range is too narrow to hold an outlier even at the minimum MAD.
    quantity_range = F.max(quantity) - F.min(quantity)
    candidates = (
        counts.groupBy("id_producto")
        .agg(F.sum("weight").alias("observations"), quantity_range.alias("span"))
        .filter((col("observations") >= min_lines) & (col("span") > deviations))
    )
    histogram = lookup(counts, candidates.drop("span"), "id_producto", "inner")
    medians = materialize(
        weighted_median(histogram, "id_producto", "cantidad", into="mediana")
    )
    abs_deviation = F.abs(quantity - median)
    deviation_counts = counts.join(medians, "id_producto").withColumn(
        "distance", abs_deviation
    )
    mad_by_product = weighted_median(
        deviation_counts, "id_producto", "distance", into="desviacion"
    )
    return cast_decimals_to_double(
        lookup(
            lines, medians.join(mad_by_product, "id_producto"), "id_producto", "inner"
        )
        .filter(quantity - median > greatest("desviacion", lit(1)) * deviations)
        .select("id_detalle", "id_producto", quantity, median, "desviacion")
    )
