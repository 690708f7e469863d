"""Find strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from tillbook.operators.joins import spread

TYPO_KEY = ["slip_high", "slip_low"]


def generate_typo_keys(df: DataFrame, text_col: str, keep: str) -> DataFrame:
    """Return ``keep`` with the ``TYPO_KEY`` values of ``text_col``, about two per code point.

    Two different strings share a key if and only if they differ by one inserted, deleted or
    substituted code point. Each key represents the string with one wildcard, either replacing a
    code point or inserted, so the alphabet size bounds the number of strings sharing a key.

    Keys are 128-bit hashes. To keep long strings cheap, each is split into chunks of about the
    square root of its length, and a chunk's prefix and suffix are hashed once for all its wildcards.
    """
    text = col(text_col)
    masked_length = col("blanked")
    start = col("start")
    remaining = col("remaining")
    width = col("width")
    chunk_context = [
        substr(text, lit(1), start),
        substr(text, start + width + masked_length + 1),
    ]
    chunks = (
        spread(df, keep)
        .withColumn("blanked", explode(lit([0, 1])))
        .withColumn("remaining", length(text) - masked_length)
        .filter(remaining >= 0)
        .withColumn("width", ceil(sqrt(remaining + 1)).cast("int"))
        .withColumn("start", explode(sequence(lit(0), remaining, width)))
        .select(
            keep,
            masked_length,
            least(width - 1, remaining - start).alias("last_hole"),
            substr(text, start + 1, width + masked_length).alias("piece"),
            *(
                xxhash64(lit(hash_col), *chunk_context).alias(hash_col)
                for hash_col in TYPO_KEY
            ),
        )
    )
    wildcard_pos = col("hole")
    wildcard_context = [
        substr("piece", lit(1), wildcard_pos),
        substr("piece", wildcard_pos + masked_length + 1),
    ]
    return chunks.withColumn("hole", explode(sequence(lit(0), "last_hole"))).select(
        keep,
        *(
            xxhash64(col(hash_col), *wildcard_context).alias(hash_col)
            for hash_col in TYPO_KEY
        ),
    )
