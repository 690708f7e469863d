"""Test the distributed operators against brute-force implementations on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lag, last, lit, row_number

from tests import brute_force
from tests.compare import assert_same, rows
from tillbook.operators import itemsets, joins
from tillbook.operators.components import connected_components
from tillbook.operators.medians import weighted_median
from tillbook.operators.running import with_running_columns
from tillbook.operators.slips import generate_typo_keys

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("by", [["key"], []])
def test_running_columns_match_window_functions(spark, by):
    df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id < 900 THEN 'hot' WHEN id >= 1400 THEN string(hash(id) & 31) END AS key",
        "CAST(hash(id) / 1e8 AS decimal(32,8)) AS amount",
        "CASE WHEN hash(id) & 255 = 0 THEN id END AS rare",
    )
    actual = with_running_columns(
        df,
        by,
        [desc("amount"), "id"],
        sums={"number": lit(1), "so_far": col("amount")},
        previous={"before": col("id"), "last_rare": col("rare")},
    )
    window = Window.partitionBy(*by).orderBy(desc("amount"), "id")
    expected = df.select(
        "*",
        row_number().over(window),
        F.sum("amount").over(window),
        lag("id").over(window),
        last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same(actual, expected)


def test_weighted_medians_are_exact(spark):
    rng = random.Random(0)
    samples = {
        key: [Decimal(rng.randrange(spread)).scaleb(-4) for _ in range(size)]
        for key, (size, spread) in enumerate(
            product([1, 2, 3, 10, 11, 1000], [2, 5, 10**9])
        )
    }
    histogram_df = spark.createDataFrame(
        [
            (k, value, n, len(vs))
            for k, vs in samples.items()
            for value, n in Counter(vs).items()
        ],
        "key int, value decimal(14,4), weight bigint, observations bigint",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in samples.items()
    ]
    assert_same(weighted_median(histogram_df, "key", "value", into="median"), expected)


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    df = spark.range(60).selectExpr(
        "id", "CASE WHEN id < 40 THEN 0 ELSE id div 3 END AS key"
    )
    left = df.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    right = left.withColumnRenamed("id", "other")
    expected = left.drop("size").join(right.drop("size"), "key")
    assert_same(joins.tiled_join(left, right, ["key"], "size"), expected)


def test_strings_share_typo_key_iff_one_edit_apart(spark):
    rng = random.Random(0)
    texts = {
        "".join(letters) for n in range(6) for letters in product("añ🙂", repeat=n)
    }
    for length in (8, 9, 15, 16, 17, 3000):
        text = "".join(rng.choices("ab🙂", k=length))
        for pos in {0, 3, 4, length // 2, length - 1, length}:
            head, tail = text[:pos], text[pos:]
            texts |= {
                head + insert + tail[skip:]
                for insert in ("", "x", "yz")
                for skip in (0, 1)
            }
    df = spark.createDataFrame(
        list(enumerate(sorted(texts))), "number int, text string"
    )
    ids_by_key = defaultdict(set)
    for text_id, *key in rows(generate_typo_keys(df, "text", keep="number")):
        ids_by_key[tuple(key)].add(text_id)
    actual = {
        pair for group in ids_by_key.values() for pair in combinations(sorted(group), 2)
    }
    pairs = combinations(enumerate(sorted(texts)), 2)
    assert actual == {
        (i, j)
        for (i, a), (j, b) in pairs
        if brute_force.differs_by_first_char_edit(a, b)
    }


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [*pairwise(rng.sample(range(300), 300)), *pairwise(range(300, 500))]
    edges += [(999, leaf) for leaf in range(500, 800)]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(160)]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    edges_df = spark.createDataFrame(directed_edges, "node int, parent int")
    components = brute_force.groups({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same(connected_components(edges_df), expected)


def make_baskets(spark, baskets):
    items = [
        (str(sale_id), item)
        for sale_id, basket in enumerate(baskets)
        for item in basket
    ]
    return itemsets.Baskets(
        spark.createDataFrame(items, "id_venta string, id_producto string")
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_with_large_baskets(spark, monkeypatch, min_baskets):
    for module in (joins, itemsets):
        monkeypatch.setattr(module, "TILE_ROWS", 8)
    rng = random.Random(0)
    sizes = [60, 50, 40, 40, 20, 9, 8, *rng.choices(range(1, 6), k=80)]
    baskets = [set(rng.sample([str(n) for n in range(60)], size)) for size in sizes]
    counts = brute_force.count_itemsets(baskets, [2])
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same(make_baskets(spark, baskets).pairs(min_baskets), expected)


def test_full_catalog_baskets_do_not_cause_pair_explosion(spark):
    products_df = spark.range(60_000).selectExpr(
        "string(id) AS id_producto", "id div 2 AS couple"
    )
    basket = explode(array(lit("all"), lit("again"), col("couple").cast("string")))
    pairs_df = itemsets.Baskets(
        products_df.select(basket.alias("id_venta"), "id_producto")
    ).pairs(3)
    assert rows(pairs_df.groupBy("cestas").count()) == [(3, 30_000)]


def test_frequent_itemsets_of_every_size_match_brute_force(spark):
    rng = random.Random(0)
    catalog = ["10", "9", "007", "7", "é", "🙂", *"abcdef"]
    baskets = [set(rng.sample(catalog, rng.randint(1, 8))) for _ in range(70)]
    baskets += [set(catalog[:7])] * 4 + [set(catalog)]
    counts = brute_force.count_itemsets(baskets, range(2, len(catalog) + 1))
    expected = [(list(items), count) for items, count in counts.items() if count >= 5]
    assert_same(make_baskets(spark, baskets).sets(5), expected)
