"""Approximate maximum inner product search by query-aware collision counting (Huang et al., 2015).

Each shard keeps one sorted array per random projection. A vector collides with a query if its
projection lies in a window centred on the query's, and it is scored exactly once its collision
count reaches a threshold. Windows widen without rebuilding the index ("virtual rehashing") until
the k-th best vector is within the search radius. An extra coordinate maps all vectors onto a
sphere, where the largest inner product is the smallest distance (Neyshabur and Srebro, 2015).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists

from tillbook.llm.corpus import read_table
from tillbook.llm.shards import QueryBlock, search_shards, get_valid_vectors

PROJECTIONS = 128
MISS_RATE = 0.05

_FIRST_RADIUS = 0.5
_RADIUS_GROWTH = 1.25
_DIAMETER = 2.0
# Window half-width per unit of radius: roughly where collision counts best separate distances.
_HALF_WINDOW = 1.3
_QUERY_BATCH_SIZE = 64


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    projections: int = PROJECTIONS,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
    **layout: int,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Both inputs need ``vec_id`` and ``embedding``. The output has ``query_id``, ``rank``, ``vec_id``
    and ``score``, and excludes each query's own id. Scores are exact, in double precision, and ties
    go to the smaller ``vec_id``. The collision threshold limits the probability of missing a true
    neighbour to about ``miss_rate``. A query gets fewer than ``k`` rows only if there are not
    enough vectors.

    Rows are skipped if the id is null or the vector is null, empty or zero or has a null or
    non-finite component. ``layout`` is passed to :func:`~tillbook.llm.shards.search_shards`.
    """

    def search_shard(
        ids: np.ndarray, points: np.ndarray, block: QueryBlock
    ) -> Iterator[list]:
        index = CollisionIndex(ids, points, projections, miss_rate, seed)
        for start in range(0, len(block.ids), _QUERY_BATCH_SIZE):
            batch = QueryBlock(
                *(field[start : start + _QUERY_BATCH_SIZE] for field in block)
            )
            yield from index.search(batch, k)

    def filter_valid(df: DataFrame) -> DataFrame:
        return get_valid_vectors(
            df.filter(exists("embedding", lambda x: x != 0)), "double"
        )

    return search_shards(
        filter_valid(vectors), filter_valid(queries), k, search_shard, **layout
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate top 20 neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, location, "embeddings")
    return approximate_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), 20)


class CollisionIndex:
    """Sorted random projections of one shard's vectors. Input must be sorted by ascending id."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        miss_rate: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        rng = np.random.default_rng(seed)
        self._directions = _directions(rng, projections, augmented.shape[1])
        self._threshold = _threshold(rng, self._directions, miss_rate)
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def search(self, queries: QueryBlock, k: int) -> list[list[tuple[float, int]]]:
        """Return up to ``k`` (score, id) pairs per query, best first, at or above its floor."""
        norms = np.linalg.norm(queries.vectors, axis=1)
        centres = self._directions[:, :-1] @ (queries.vectors.T / norms)
        kth_scores = np.array(
            [floor[0] if floor else -np.inf for floor in queries.floors]
        )

        def to_distance(score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 - 2 * score / norms / self._scale, 1e-12))

        scores = np.full((len(norms), len(self._ids)), -np.inf)
        unscored = self._ids != queries.ids[:, None]
        radius = np.where(
            np.isfinite(kth_scores), to_distance(kth_scores), _FIRST_RADIUS
        )
        active = np.arange(len(norms))
        while len(active):
            radius[radius >= _DIAMETER] = np.inf
            is_candidate = (
                self.collisions(centres[:, active], radius[active]) >= self._threshold
            )
            for query, mask in zip(active, is_candidate & unscored[active]):
                # Sum sequentially so that identical vectors get identical scores in every shard.
                scores[query, mask] = (
                    self._vectors[mask] * queries.vectors[query]
                ).cumsum(1)[:, -1]
            unscored[active] &= ~is_candidate
            if len(self._ids) >= k:
                kth_scores[active] = np.maximum(
                    kth_scores[active], np.partition(scores[active], -k)[:, -k]
                )
            active = active[to_distance(kth_scores)[active] > radius[active]]
            radius = np.minimum(radius * _RADIUS_GROWTH, to_distance(kth_scores))
        return [self._best(row, floor, k) for row, floor in zip(scores, kth_scores)]

    def collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector lies within each query's window."""
        counts = np.zeros(
            (len(radius), len(self._ids)), np.min_scalar_type(len(centres))
        )
        half_width = _HALF_WINDOW * radius
        for values, ranks, centre in zip(self._sorted, self._places, centres):
            start = values.searchsorted(centre - half_width, "left").astype(
                ranks.dtype
            )[:, None]
            end = values.searchsorted(centre + half_width, "right").astype(ranks.dtype)[
                :, None
            ]
            # Ranks are unsigned, so any rank below start wraps around and fails the range check.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def _best(
        self, scores: np.ndarray, min_score: float, k: int
    ) -> list[tuple[float, int]]:
        indices = np.flatnonzero((scores >= min_score) & (scores > -np.inf))
        indices = indices[np.argsort(-scores[indices], kind="stable")[:k]]
        return list(zip(scores[indices].tolist(), self._ids[indices].tolist()))


def _directions(rng: np.random.Generator, count: int, dim: int) -> np.ndarray:
    """Generate random directions in orthogonal groups to reduce collision count variance."""
    size = min(count, dim)
    bases = [
        np.linalg.qr(rng.normal(size=(dim, size)))[0].T for _ in range(0, count, size)
    ]
    return np.vstack(bases)[:count] * np.sqrt(dim)


def _threshold(
    rng: np.random.Generator, directions: np.ndarray, miss_rate: float
) -> int:
    """Estimate the ``miss_rate`` quantile of collision counts for points at the search radius."""
    offsets = rng.normal(size=(directions.shape[1], 2000))
    projected = directions @ (offsets / np.linalg.norm(offsets, axis=0))
    return int(np.quantile((np.abs(projected) <= _HALF_WINDOW).sum(axis=0), miss_rate))
