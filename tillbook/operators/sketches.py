"""Fixed-size, mergeable sketches for approximate counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
)

MERGE_SALT_BUCKETS = 256

# 2^14 registers take 8 kB and give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def merge_salt() -> Column:
    """Return a salt column that distributes per-task sketches across several reducers.

    Merging by salt first prevents a single reducer from receiving a sketch from every task.
    """
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, DISTINCT_SKETCH_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Aggregate a group's sketches into an approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
