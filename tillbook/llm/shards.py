"""Top-k search over hash-sharded vectors, independent of the index used within a shard.

Each query starts at a shard chosen by its hash and probes more shards in each successive round.
Its current k-th best result is passed to the next round as a threshold, so later shards can stop
early and return only better results. A task holds one shard and one query block at a time.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tillbook.llm.corpus import hash_bucket, get_bucket_count
from tillbook.operators.joins import spread
from tillbook.session import materialize

SHARD_ROWS = 4096
BLOCK_ROWS = 8192
_WAVE_GROWTH = 16


class QueryBlock(NamedTuple):
    """A block of queries. ``floors`` holds each query's current k-th best (score, id), or None."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: list[tuple[float, int] | None]


# Takes a shard's ascending ids, its vectors and the queries; returns (score, id) pairs per query.
ShardSearch = Callable[
    [np.ndarray, np.ndarray, QueryBlock], Iterable[list[tuple[float, int]]]
]


def get_valid_vectors(rows: DataFrame, component_type: str) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and only finite, non-null components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = forall(
        "embedding", lambda x: isnotnull(x) & (F.abs(x * 1.0) < float("inf"))
    )
    return (
        rows.filter(isnotnull("vec_id") & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").cast(f"array<{component_type}>").alias("embedding"))
    )


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: ShardSearch,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` scores.

    Both inputs must come from :func:`get_valid_vectors`, and scores have the same type as the
    vector components. Ties are broken by ascending ``vec_id``. Shorter vectors are zero-padded to
    the largest dimension.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = materialize(vectors)
    queries = materialize(queries.withColumnRenamed("vec_id", "query_id"))
    (num_vectors, dim), (num_queries, query_dim) = map(
        _get_count_and_dimension, (vectors, queries)
    )
    num_shards, dim = get_bucket_count(num_vectors, shard_rows), max(dim, query_dim)
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    output_schema = f"query_id long, vec_id long, score {score_type}"

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard_block(shard, block, dim, search_fn)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = queries.select(
        "query_id",
        col("query_id").alias("vec_id"),
        lit(0).cast(score_type).alias("score"),
        lit(0).alias("rank"),
    ).limit(0)
    probe_start = 0
    while probe_start < num_shards:
        probe_end = min(num_shards, max(1, probe_start * _WAVE_GROWTH))
        num_blocks = get_bucket_count(
            num_queries * (probe_end - probe_start) // num_shards, block_rows
        )
        probes = (
            queries.join(top_k.filter(col("rank") == k), "query_id", "left")
            .withColumn("step", explode(sequence(lit(probe_start), lit(probe_end - 1))))
            .withColumn(
                "shard",
                (hash_bucket(num_vectors, shard_rows, "query_id") + col("step"))
                % num_shards,
            )
            .withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))
        )
        shards = vectors.withColumn(
            "shard", hash_bucket(num_vectors, shard_rows, "vec_id")
        ).withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        shards, probes = (
            spread(df, "shard", "block").groupBy("shard", "block")
            for df in (shards, probes)
        )
        hits = shards.cogroup(probes).applyInArrow(search_cogroup, output_schema)
        ranked = hits.union(top_k.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k = materialize(ranked.filter(col("rank") <= k))
        probe_start = probe_end
    return top_k.select("query_id", "rank", "vec_id", "score")


def _get_count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    count, dim = rows.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dim or 1


def _search_shard_block(
    shard: pa.Table, block: pa.Table, dim: int, search_fn: ShardSearch
) -> pa.Table:
    hits = []
    if len(shard) and len(block):
        shard = shard.sort_by("vec_id")
        kth_results = zip(block["score"].to_pylist(), block["vec_id"].to_pylist())
        thresholds = [
            None if vec_id is None else (score, vec_id) for score, vec_id in kth_results
        ]
        queries = QueryBlock(
            block["query_id"].to_numpy(), _to_matrix(block, dim), thresholds
        )
        results = search_fn(shard["vec_id"].to_numpy(), _to_matrix(shard, dim), queries)
        hits = [
            (qid, *hit)
            for qid, matches in zip(queries.ids.tolist(), results)
            for hit in matches
        ]
    query_ids, scores, vec_ids = zip(*hits) if hits else ((), (), ())
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": pa.array(vec_ids, pa.int64()),
            "score": pa.array(scores, block.schema.field("score").type),
        }
    )


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    embeddings = rows["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), dim), values.dtype)
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return matrix
