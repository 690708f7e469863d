"""Market basket analysis for shelf placement and bundles.

A basket is the set of products on the lines of one ``id_venta``. Quantities are ignored, and lines
do not need a matching sale or product record.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tillbook.functions.money import safe_ratio
from tillbook.operators.itemsets import Baskets
from tillbook.operators.joins import lookup
from tillbook.sources.shop import Shop


def basket_pairs(spark: SparkSession, location: str, min_baskets: int = 3) -> DataFrame:
    """Return co-occurring product pairs with the confidence and lift of the rule ``a -> b``."""
    baskets = Baskets(Shop(spark, location).lines())
    pairs = baskets.pairs(min_baskets)
    product_counts = baskets.products(min_baskets)
    for side in "ab":
        pairs = lookup(
            pairs,
            product_counts.toDF(f"producto_{side}", f"cestas_{side}"),
            f"producto_{side}",
        )
    count_ab, count_a, count_b = (
        col(n).cast("double") for n in ("cestas", "cestas_a", "cestas_b")
    )
    return pairs.select(
        "producto_a",
        "producto_b",
        "cestas",
        "cestas_a",
        "cestas_b",
        safe_ratio(count_ab, count_a).alias("confianza"),
        safe_ratio(count_ab * baskets.count, count_a * count_b).alias("lift"),
    )


def frequent_baskets(
    spark: SparkSession, location: str, one_in: int = 2000, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset needs a minimum support of ``1 / one_in`` and at least ``min_baskets`` baskets.
    """
    baskets = Baskets(Shop(spark, location).lines())
    return baskets.sets(max(min_baskets, math.ceil(baskets.count / one_in))).select(
        "productos",
        size("productos").alias("tamano"),
        "cestas",
        safe_ratio("cestas", lit(baskets.count)).alias("soporte"),
    )
