"""Running totals, row numbers and previous values over groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    isnotnull,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillbook.operators.joins import union_all
from tillbook.session import materialize


def with_running_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and previous values within each ``by`` group, sorted by ``order``.

    ``sums`` are cumulative sums including the current row; summing ``lit(1)`` gives a row number.
    ``previous`` are the last non-null values in preceding rows. ``order`` should have no ties, and
    ``by`` may be empty.

    A regular window would sort each group in a single task. Instead, rows are range-partitioned
    into blocks of similar size and the window runs within each block. A group that continues from
    an earlier block is seeded with one offset row holding its accumulated state.
    """
    sum_exprs = {f"_sum_{name}": expr for name, expr in (sums or {}).items()}
    last_exprs = {f"_last_{name}": expr for name, expr in (previous or {}).items()}
    blocks = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    ).withColumns({**sum_exprs, **last_exprs})

    running_window, preceding_window = _build_window_frames(
        Window.partitionBy("_block", *by).orderBy(asc_nulls_first("_place"))
    )
    return (
        union_all([blocks, _compute_block_offsets(blocks, by, sum_exprs, last_exprs)])
        .select(
            *(f"`{name}`" for name in df.columns),
            "_place",
            *(
                F.sum(f"_sum_{name}").over(running_window).alias(name)
                for name in sums or ()
            ),
            *(
                last(f"_last_{name}", True).over(preceding_window).alias(name)
                for name in previous or ()
            ),
        )
        .filter(isnotnull("_place"))
        .drop("_place")
    )


def _compute_block_offsets(
    blocks: DataFrame,
    by: Sequence[str],
    sum_cols: Iterable[str],
    last_cols: Iterable[str],
) -> DataFrame:
    """Compute the sums and last values carried into each block of a group after its first."""
    position = col("_place")
    block_aggregates = blocks.groupBy("_block", *by).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(
            max_by(name, when(isnotnull(name), position)).alias(name)
            for name in last_cols
        ),
    )
    # Each window partition has at most one row per block.
    _, preceding_window = _build_window_frames(
        Window.partitionBy(*by).orderBy("_block")
    )
    return block_aggregates.select(
        "_block",
        *by,
        count("*").over(preceding_window).alias("_earlier_blocks"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(last(name, True).over(preceding_window).alias(name) for name in last_cols),
    ).filter(col("_earlier_blocks") > 0)


def _build_window_frames(window: WindowSpec) -> tuple[WindowSpec, WindowSpec]:
    """Return two cumulative window frames, one including and one excluding the current row."""
    start = Window.unboundedPreceding
    return window.rowsBetween(start, Window.currentRow), window.rowsBetween(start, -1)
