"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillbook.session import materialize

TILE_ROWS = 256
HEAVY_KEY_PAIRS = TILE_ROWS**2
HEAVY_KEY_SAMPLE = 1 / 16

HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE = 0.005

MAX_KEY_RANGES = 64


def lookup(
    rows: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to an aggregate with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small at runtime, and otherwise
    splits skewed partitions, but only when both sides come directly from the join's own shuffles.
    An aggregate is already partitioned by its keys, so it would skip that shuffle. ``coalesce`` to
    the same partition count moves no rows, but hides the existing partitioning from the planner.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(summary.coalesce(get_shuffle_partitions(summary)), keys, how)


def find_unmatched_rows(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or has no match in ``parents``."""
    return lookup(rows, parents.select(key).distinct(), key, "left_anti")


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering every string key in ``keys_df``, for Parquet data skipping.

    Keys that differ only in their last three characters, such as recent serial numbers, share a
    range. With more than ``MAX_KEY_RANGES`` ranges, a single min-to-max range is used instead.
    """
    value, length = col(key), F.length(key)
    stats = {
        "low": F.min(value),
        "high": F.max(value),
        "has_null": bool_or(value.isNull()),
    }
    rollup_rows = (
        keys_df.rollup(struct(length, F.left(value, length - 3)))
        .agg(
            grouping_id().alias("overall"),
            *(expr.alias(name) for name, expr in stats.items()),
        )
        .orderBy(desc("overall"))
        .take(MAX_KEY_RANGES + 2)
    )
    ranges = (
        rollup_rows[1:] if len(rollup_rows) <= MAX_KEY_RANGES + 1 else rollup_rows[:1]
    )
    predicates = [
        value.between(bounds.low, bounds.high)
        for bounds in ranges
        if bounds.low is not None
    ]
    predicates += [value.isNull() for bounds in ranges if bounds.has_null]
    return reduce(lambda a, b: a | b, predicates, lit(False))


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the keys with at least ``HOT_KEY_ROWS`` rows, as estimated from a sample.

    The result is approximate, so use it only to choose between strategies with identical output.
    """
    sample = rows.select(key).sample(HOT_KEY_SAMPLE, seed=0)
    counts = sample.groupBy(key).agg((count(key) / HOT_KEY_SAMPLE).alias("rows"))
    return materialize(counts.filter(col("rows") >= HOT_KEY_ROWS).select(key))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: str,
    right_size: str | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split large groups across tasks.

    Such groups have a small input and a large output, so AQE does not detect the skew. Both sides
    must carry the group's row count in ``size``, and the right-side count in ``right_size`` if it
    differs. Matches are split into tiles of about ``TILE_ROWS`` rows per side, or larger ones once
    every task has several. Smaller groups fit in one tile, and their rows are not replicated.
    """
    size_cols = (size, right_size or size)
    tile_keys = [*keys, "_row", "_column"]
    max_salts = lit(4 * get_shuffle_partitions(left))
    salt_counts = {
        name: least(ceil(col(size_col) / TILE_ROWS), max_salts)
        for name, size_col in zip(tile_keys[-2:], size_cols)
    }

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.withColumn(salt_col, pmod(xxhash64(*df.columns), salt_counts[salt_col]))
            .withColumn(
                replica_col, explode(sequence(lit(0), salt_counts[replica_col] - 1))
            )
            .drop(*size_cols)
            .transform(spread, *tile_keys)
        )

    salted_left = assign_tiles(left, "_row", "_column")
    salted_right = assign_tiles(right, "_column", "_row")
    return join_without_broadcast(salted_left, salted_right, tile_keys).drop(
        "_row", "_column"
    )


def skew_aware_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a left join that splits keys skewed on the right or on both sides across tasks.

    AQE handles neither case. Skewed keys are detected by sampling the key columns, with no limit on
    their number, and go through :func:`tiled_join`. All other keys use one regular join. Sampling
    only selects the join strategy and does not affect the result.
    """
    tagged_keys = [
        rows.select(key, lit(side).alias("side"))
        for side, rows in enumerate((left, right))
    ]
    estimated_counts = [
        count_if(col("side") == side) / HEAVY_KEY_SAMPLE for side in (0, 1)
    ]
    skewed_keys = materialize(
        union_all(tagged_keys)
        .sample(HEAVY_KEY_SAMPLE, seed=0)
        .groupBy(key)
        .agg(
            greatest(estimated_counts[0], lit(1)).alias("_left"),
            estimated_counts[1].alias("_right"),
        )
        .filter(isnotnull(key) & (col("_left") * col("_right") > HEAVY_KEY_PAIRS))
    )
    if skewed_keys.isEmpty():
        return left.join(right, key, "left")

    def select_skewed_rows(rows: DataFrame) -> DataFrame:
        # Row ids spread duplicate rows across tiles; materializing keeps them stable on task retry.
        return materialize(
            rows.join(skewed_keys, key).withColumn("_n", monotonically_increasing_id())
        )

    regular_left, regular_right = (
        rows.join(skewed_keys, key, "left_anti") for rows in (left, right)
    )
    skewed_matches = tiled_join(
        select_skewed_rows(left), select_skewed_rows(right), [key], "_left", "_right"
    )
    return regular_left.join(regular_right, key, "left").unionByName(
        skewed_matches.drop("_n")
    )


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Force a sort-merge inner join, since Spark estimates exploded data at its pre-explode size."""
    return left.join(right.hint("merge"), keys)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive for its input size.

    The explicit partition count prevents AQE from coalescing the small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
