"""Exact frequent itemset mining for baskets of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
)

from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import TILE_ROWS, lookup, tiled_join, union_all
from tillbook.session import materialize

_ITEM_KEY = ["id_venta", "id_producto"]
_PAIR_KEY = ["producto_a", "producto_b"]


class Baskets:
    """Baskets of distinct products, one per ``id_venta``. ``count`` is the number of baskets."""

    def __init__(self, lines: DataFrame):
        self._items = materialize(lines.select(_ITEM_KEY).distinct().dropna())
        self._sizes = self._items.groupBy("id_venta").agg(count("*").alias("size"))
        self.count, self._largest = self._sizes.agg(
            count("*"), zero_if_null(F.max("size"))
        ).first()

    def products(self, min_baskets: int) -> DataFrame:
        """Return the products whose support count (``cestas``) is at least ``min_baskets``."""
        counts = self._items.groupBy("id_producto").agg(count("*").alias("cestas"))
        return counts.filter(col("cestas") >= min_baskets)

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs (``producto_a`` < ``producto_b``) found in at least ``min_baskets`` baskets.

        A very large basket generates a quadratic number of pairs, nearly all of them infrequent.
        A frequent pair must also occur in a basket outside the ``min_baskets - 1`` largest of
        either product. Candidate generation therefore excludes that many large baskets per
        product, and the excluded baskets are then checked only for the candidate pairs.
        """
        if self._largest <= TILE_ROWS:
            return _aggregate_support(
                _generate_small_basket_pairs(self._items), _PAIR_KEY, min_baskets
            )

        large_sizes = materialize(self._sizes.filter(col("size") > TILE_ROWS))
        small_baskets = self._items.join(large_sizes, "id_venta", "left_anti")
        large_baskets = materialize(
            self._frequent_items(min_baskets).join(large_sizes, "id_venta")
        )
        size_window = Window.partitionBy("id_producto").orderBy(
            desc("size"), "id_venta"
        )
        ranked = large_baskets.withColumn("rank", row_number().over(size_window))
        excluded_items = materialize(
            ranked.filter(col("rank") < min_baskets).select(_ITEM_KEY)
        )

        pair_dfs = [
            _generate_small_basket_pairs(small_baskets),
            _generate_large_basket_pairs(
                large_baskets.join(excluded_items, _ITEM_KEY, "left_anti")
            ),
        ]
        candidates = materialize(_aggregate_support(union_all(pair_dfs), _PAIR_KEY))
        cooccurrences = candidates.unionByName(
            _find_excluded_cooccurrences(candidates, excluded_items, large_baskets)
        )
        return _aggregate_support(cooccurrences, _PAIR_KEY, min_baskets)

    def sets(self, min_baskets: int) -> DataFrame:
        """Return itemsets of two or more ``productos`` found in at least ``min_baskets`` baskets.

        Itemsets grow by one product per pass (pattern growth; Han, Pei and Yin, 2000). Each row
        holds an itemset, a basket suffix that could extend it (``rest``) and the number of matching
        baskets (``cestas``). Suffixes keep only products that are frequent with their itemset, so
        their length does not grow with the data when ``min_baskets`` is a fraction of all baskets.
        """
        projections = (
            self._frequent_items(min_baskets)
            .transform(_collect_sorted_items)
            .withColumns({"productos": array().cast("array<string>"), "cestas": lit(1)})
        )
        levels, extension_keys = [], ["productos", "next"]
        while not levels or levels[-1].count() > 1:
            exploded = _explode_suffixes(projections).withColumn(
                "productos", _extend_itemset()
            )
            aggregated = _aggregate_support(exploded, ["productos", "rest"])
            extended = materialize(
                aggregated.withColumn("row", monotonically_increasing_id())
            )
            candidates = extended.select(
                "row", "productos", "cestas", explode("rest").alias("next")
            )
            levels.append(
                materialize(_aggregate_support(candidates, extension_keys, min_baskets))
            )
            projections = (
                candidates.join(levels[-1], extension_keys, "left_semi")
                .groupBy("row", "productos", "cestas")
                .agg(sort_array(collect_list("next")).alias("rest"))
            )
        return union_all(levels).select(_extend_itemset().alias("productos"), "cestas")

    def _frequent_items(self, min_baskets: int) -> DataFrame:
        return lookup(
            self._items, self.products(min_baskets), "id_producto", "left_semi"
        )


def _aggregate_support(
    df: DataFrame, keys: list[str], min_baskets: int = 1
) -> DataFrame:
    counts = df.groupBy(keys).agg(F.sum("cestas").alias("cestas"))
    return counts.filter(col("cestas") >= min_baskets)


def _collect_sorted_items(items: DataFrame) -> DataFrame:
    sorted_products = sort_array(collect_list("id_producto")).alias("rest")
    return items.groupBy("id_venta").agg(sorted_products).select("rest")


def _explode_suffixes(df: DataFrame) -> DataFrame:
    """Explode all but the last product of ``rest`` into ``next``, leaving its suffix in ``rest``."""
    position, size = col("place"), F.size("rest")
    return (
        df.select("*", posexplode("rest").alias("place", "next"))
        .filter(position + 1 < size)
        .withColumn("rest", F.slice("rest", position + 2, size))
    )


def _extend_itemset() -> Column:
    return array_append("productos", col("next"))


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    return _explode_suffixes(_collect_sorted_items(items)).selectExpr(
        "next AS producto_a", "explode(rest) AS producto_b", "1 AS cestas"
    )


def _generate_large_basket_pairs(items: DataFrame) -> DataFrame:
    left, right = (
        items.withColumnRenamed("id_producto", product_col) for product_col in _PAIR_KEY
    )
    pairs = tiled_join(left, right, ["id_venta"], "size").filter(
        "producto_a < producto_b"
    )
    return pairs.select(*_PAIR_KEY, lit(1).alias("cestas"))


def _find_excluded_cooccurrences(
    pairs: DataFrame, excluded_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per pair and basket where both products occur and at least one was excluded."""

    def select_product_as(items: DataFrame, product_col: str) -> DataFrame:
        return items.select("id_venta", col("id_producto").alias(product_col))

    cooccurrences = union_all(
        pairs.select(_PAIR_KEY)
        .join(select_product_as(excluded_items, product_col), product_col)
        .join(
            select_product_as(large_baskets, other_col),
            ["id_venta", other_col],
            "left_semi",
        )
        for product_col, other_col in (_PAIR_KEY, _PAIR_KEY[::-1])
    )
    return cooccurrences.distinct().select(*_PAIR_KEY, lit(1).alias("cestas"))
