import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.corpora import with_conflicting_columns
from tillbook.llm import kd_search
from tillbook.llm.collision_search import (
    CollisionIndex,
    approximate_neighbours,
    nearest_embeddings,
)
from tillbook.llm.kd_search import KdTree, exact_neighbours, top_embeddings

INVALID_VECTORS = {
    1000: None,
    1100: [1.0, None],
    1200: [math.nan, 1.0],
    1300: [-math.inf, 1.0],
}


def create_vectors_df(spark, vectors, element_type="double"):
    return spark.createDataFrame(
        list(vectors), f"vec_id long, embedding array<{element_type}>"
    )


def dot(a, b):
    total = 0
    for x, y in zip(a, b):
        total += x * y
    return total


def brute_force_top_k(vectors, query_stride, k):
    expected = []
    for query_id in (n for n in vectors if n % query_stride == 0):
        ranked = sorted(
            (-dot(vectors[query_id], v), n) for n, v in vectors.items() if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return expected


def assert_high_recall(actual, vectors, query_stride, k):
    expected = brute_force_top_k(vectors, query_stride, k)
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(actual):
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id]) and score == dot(
            vectors[query_id], vectors[vec_id]
        )
    assert all(hits == sorted(set(hits)) for hits in hits_by_query.values())
    true_positives = {(row[0], row[2]) for row in actual} & {
        (row[0], row[2]) for row in expected
    }
    assert len(actual) == len(expected) and len(true_positives) >= 0.95 * len(expected)


def test_recall_on_sample_embeddings(spark, large_shop):
    vectors = dict(enumerate(corpora.column(large_shop, "embeddings", "embedding")))
    assert_high_recall(rows(nearest_embeddings(spark, large_shop)), vectors, 20, 20)


@pytest.mark.parametrize("width", [1, 3, 48, 200])
def test_recall_over_many_shards_with_unequal_norms(spark, width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(900, width)) * rng.lognormal(0, 0.5, (900, 1))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    neighbours_df = approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id % 15 = 0"), 10, shard_rows=50
    )
    assert_high_recall(rows(neighbours_df), vectors, 15, 10)


def test_approximate_search_is_exact_on_small_input_with_edge_cases_and_ties(
    spark, tmp_path
):
    valid_vectors = {
        0: [1.0, 2.0],
        20: [-1.0, -2.0],
        3: [0.5],
        40: [2.0**100, 0.0, 1.0],
    }
    valid_vectors |= {n: [1.0, 1.0] for n in range(5, 12)}
    location = corpora.write_embeddings(
        tmp_path, valid_vectors | INVALID_VECTORS | {60: [0.0, -0.0], 80: []}
    )
    assert_same(
        nearest_embeddings(spark, location), brute_force_top_k(valid_vectors, 20, 20)
    )


def test_collision_counts_match_brute_force_and_prune_most_candidates():
    points = np.random.default_rng(0).normal(size=(2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(2000), points, 128, 0.05, seed=0)
    projected = index._directions[:, :-1] @ points.T
    counts = index.collisions(projected[:, :5], np.ones(5))
    expected = (np.abs(projected[:, :5, None] - projected[:, None, :]) <= 1.3).sum(
        axis=0
    )
    assert (counts == expected).all() and (counts >= index._threshold).mean() < 0.02


def test_exact_search_matches_brute_force(spark, sample_corpus, tmp_path):
    vectors = dict(enumerate(corpora.column(sample_corpus, "embeddings", "embedding")))
    vectors |= {
        600: [0.0] * 64,
        650: [],
        700: [-0.5, 1000.0],
        701: vectors[0],
        702: vectors[0],
    }
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    location = corpora.write_embeddings(tmp_path, vectors | INVALID_VECTORS)
    assert_same(top_embeddings(spark, location), brute_force_top_k(quantized, 50, 5))


@pytest.mark.parametrize("search", [exact_neighbours, approximate_neighbours])
def test_tie_breaking_across_shards_blocks_and_duplicate_rows(
    spark, like_a_cluster, search
):
    vectors = {n: [[1, 2], [2, 1], [-1, 1]][n % 3] for n in range(300)}
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*vectors.items()] * 2 + [(None, [9, 9])], "long")
    )
    neighbours_df = search(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), 4, shard_rows=16, block_rows=10
    )
    assert_same(neighbours_df, brute_force_top_k(vectors, 7, 4))


def test_scores_are_exact_up_to_64_bits_and_saturate_on_overflow(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**62]), (3, [-(2**62)])], "long"
    )
    neighbours_df = exact_neighbours(vectors_df, vectors_df.filter("vec_id = 0"), 5)
    assert_same(
        neighbours_df, [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**62 + 1), (0, 3, 3, -(2**63))]
    )


def test_kd_tree_visits_few_leaves_and_prunes_below_score_floor(monkeypatch):
    points = np.random.default_rng(0).integers(-50, 50, (4000, 3))
    tree = KdTree(np.arange(4000), points, 8)
    query = np.array([3, -2, 1])
    calls = []
    monkeypatch.setattr(kd_search, "_products", lambda a, b: calls.append(a) or a @ b)
    ranked = sorted(zip((-points @ query).tolist(), range(4000)))
    assert tree.search(query, 5, None) == [(-score, n) for score, n in ranked[:5]]
    assert len(calls) < 25
    calls.clear()
    assert tree.search(query, 5, None, floor=(1000, 0)) == [] and len(calls) == 1


@pytest.mark.parametrize("query", [nearest_embeddings, top_embeddings])
def test_empty_or_single_vector_input_has_no_neighbours(
    spark, empty_corpus, tmp_path, query
):
    assert rows(query(spark, empty_corpus)) == []
    assert rows(query(spark, corpora.write_embeddings(tmp_path, {0: [1.0]}))) == []
