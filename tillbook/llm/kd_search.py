"""Exact maximum inner product search over integer vectors, with one KD-tree per shard.

A node's tight bounding box gives an upper bound on its vectors' scores. Nodes are visited best
bound first until none can beat the k-th result, which may come from a previously searched shard.
"""

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from tillbook.llm.corpus import read_table
from tillbook.llm.shards import QueryBlock, search_shards, get_valid_vectors

LEAF_ROWS = 128
_LONG = np.iinfo(np.int64)


def quantize(df: DataFrame, scale: int = 256) -> DataFrame:
    """Map each component ``x`` of ``embedding`` to ``floor(scale * x)``, or null if not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return df.withColumn("embedding", transform("embedding", quantize_component))


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    leaf_rows: int = LEAF_ROWS,
    **layout: int
) -> DataFrame:
    """Return the exact top ``k`` neighbours of each query by inner product.

    Both inputs need ``vec_id`` and an integer ``embedding``. The output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, and excludes each query's own id. Ties go to the smaller ``vec_id``,
    and scores are clamped to the int64 range. Rows are skipped if the id, the vector or a component
    is null; an empty vector scores 0.
    ``layout`` is passed to :func:`~tillbook.llm.shards.search_shards`.
    """

    def search_shard(
        ids: np.ndarray, points: np.ndarray, block: QueryBlock
    ) -> Iterator[list]:
        score_bound = (
            np.abs(points * 1.0).max() * np.abs(block.vectors * 1.0).sum(axis=1).max()
        )
        dtype = np.int64 if score_bound < _LONG.max / 2 else object
        tree = KdTree(ids, points.astype(dtype), leaf_rows)
        for query_id, query, floor in zip(
            block.ids.tolist(), block.vectors, block.floors
        ):
            yield tree.search(query.astype(dtype), k, query_id, floor)

    valid_inputs = (get_valid_vectors(df, "long") for df in (vectors, queries))
    return search_shards(*valid_inputs, k, search_shard, **layout)


def top_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 5 neighbours of each quantized embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, location, "embeddings"))
    return exact_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), 5)


class KdTree:
    """A KD-tree with median splits on the widest dimension and up to ``leaf_rows`` per leaf."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        node_rows, boxes = [np.arange(len(ids))], []
        self._least_ids: list[int] = []
        self._children: dict[int, range] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for node, rows in enumerate(node_rows):
            node_points = points[rows]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append(np.concatenate([low, high]))
            self._least_ids.append(int(ids[rows].min()))
            if len(rows) <= leaf_rows:
                self._leaves[node] = ids[rows], node_points
            else:
                order = np.argsort(
                    node_points[:, np.argmax(high * 1.0 - low)], kind="stable"
                )
                self._children[node] = range(len(node_rows), len(node_rows) + 2)
                node_rows.extend(np.array_split(rows[order], 2))
        self._boxes = np.array(boxes)

    def search(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None,
        floor: tuple[int, int] | None = None,
    ) -> list[tuple[int, int]]:
        """Return up to ``k`` (score, id) pairs that rank above the ``floor`` pair, best first."""
        bound_weights = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        bounds = _products(self._boxes, bound_weights).tolist()
        # Results and nodes are both ranked by (-score, id): smaller is better.
        cutoff = (-floor[0], floor[1]) if floor else (-_LONG.min, _LONG.max + 1)
        top_k, frontier = [], [((-bounds[0], self._least_ids[0]), 0)]
        while frontier and frontier[0][0] < cutoff:
            _, node = heapq.heappop(frontier)
            if node in self._children:
                for child in self._children[node]:
                    heapq.heappush(
                        frontier, ((-bounds[child], self._least_ids[child]), child)
                    )
                continue
            ids, points = self._leaves[node]
            scores = _products(points, query)
            (indices,) = (scores >= -cutoff[0]).nonzero()
            if len(indices):
                hits = zip(
                    (-score for score in scores[indices].tolist()),
                    ids[indices].tolist(),
                )
                top_k = sorted(
                    top_k
                    + [hit for hit in hits if hit < cutoff and hit[1] != exclude_id]
                )[:k]
                cutoff = top_k[-1] if len(top_k) == k else cutoff
        return [(-neg_score, vec_id) for neg_score, vec_id in top_k]


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    products = rows @ query
    return products.clip(_LONG.min, _LONG.max) if products.dtype == object else products
