"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillbook.operators.running import with_running_columns


def weighted_median(
    histogram: DataFrame, key: str, value_col: str, into: str
) -> DataFrame:
    """Return each key's ``observations`` and median, averaging the two middle values if needed.

    Each histogram row represents ``weight`` observations and carries its key's total in
    ``observations``. Spark's built-in median would collect a key's values in one task, as doubles.
    """
    cumulative_df = with_running_columns(
        histogram, [key], [value_col], sums={"_through": col("weight")}
    )
    cumulative_weight = col("_through")
    total_weight = col("observations")
    is_median_row = (2 * cumulative_weight >= total_weight) & (
        2 * (cumulative_weight - col("weight")) <= total_weight
    )
    median = (F.min(value_col) + F.max(value_col)) * expr("0.5")
    return (
        cumulative_df.filter(is_median_row)
        .groupBy(key, "observations")
        .agg(median.alias(into))
    )
