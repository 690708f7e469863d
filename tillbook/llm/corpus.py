"""Corpus table loading and shared helpers for document transformations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from the corpus directory ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, for rows that changed."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        is_unchanged = col(temp_col).eqNullSafe(col("text"))
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_bucket(count: int, bucket_size: int, *keys: Column | str) -> Column:
    """Return a bucket id that hashes ``count`` rows into buckets of up to about ``bucket_size``.

    The id depends only on the keys, so a retried task assigns its rows to the same buckets.
    """
    return pmod(xxhash64(*keys), lit(get_bucket_count(count, bucket_size)))


def get_bucket_count(count: int, bucket_size: int) -> int:
    """Return the number of buckets of ``bucket_size`` needed for ``count`` items, at least one."""
    return max(1, -(-count // bucket_size))


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_documents(docs: DataFrame, count: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for a deterministic sample of up to ``count`` documents."""
    fraction = 2 * count / max(docs.count(), 1)
    sampled_docs = docs.select("doc_id", "text").filter(
        uniform_hash("doc_id") < fraction
    )
    return sampled_docs.orderBy(uniform_hash("doc_id"), "text").limit(count)
