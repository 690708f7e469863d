"""Count, rank and flag duplicate rows and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from tillbook.operators.joins import lookup
from tillbook.operators.sizing import aggregate_in_tasks
from tillbook.session import materialize


def compare_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each distinct row in ``source`` (``en_origen``) and ``target`` (``en_copia``).

    A single aggregation compares the tables in both directions. Nulls match other nulls, but not
    empty strings.
    """
    combined = source.withColumn("_copy", lit(False)).unionByName(
        target.withColumn("_copy", lit(True))
    )
    columns = [f"`{name}`" for name in source.columns]
    counts = count_if(~col("_copy")).alias("en_origen"), count_if("_copy").alias(
        "en_copia"
    )
    return aggregate_in_tasks(
        combined, columns, lambda df: df.groupBy(columns).agg(*counts)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return non-null keys that occur more than once, with their row count as ``copias``."""
    counts = df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("copias"))
    return counts.filter(col("copias") > 1)


def top_ranked_row(columns: Sequence[str], rank_by: Sequence[Column | str]) -> Column:
    """Aggregate a group to the ``columns`` of its row with the highest ``rank_by`` (nulls lowest).

    Unlike a ranking window, this reduces to one row per key in each task before the shuffle.
    """
    return max_by(struct(*columns), struct(*rank_by))


def flag_duplicates(
    df: DataFrame, key: str, rank_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a null or unique key and those with a duplicate key.

    Among duplicates, ``sobrante`` is false for exactly one row per key: one with the highest
    ``rank_by``. Only duplicates are materialized and given row ids to distinguish identical rows.
    """
    duplicate_keys = materialize(find_duplicate_keys(df, key).select(key))
    duplicates = materialize(
        df.join(duplicate_keys, key, "left_semi").withColumn(
            "_row", monotonically_increasing_id()
        )
    )
    top_ids = duplicates.groupBy(key).agg(
        max_by("_row", struct(*rank_by, "_row")).alias("_winner")
    )
    flagged = lookup(duplicates, top_ids, key).withColumn(
        "sobrante", expr("_row != _winner")
    )
    return df.join(duplicate_keys, key, "left_anti"), flagged.drop("_row", "_winner")
