"""Deduplicate lines across documents using only DataFrame functions.

Only line hashes are sorted and only bitmaps are returned, so the result can be stored at a small
fraction of the corpus size and applied later.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    getbit,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    octet_length,
    pmod,
    posexplode,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.corpus import (
    uniform_hash,
    read_table,
    unique_column_name,
    text_or_empty,
    with_text,
)
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.session import materialize

MIN_KEY_LENGTH = 10

# Sample size per partition, and the sampled count that marks a hot key (1/8 of a partition).
_SAMPLED_LINES_PER_PARTITION = 400
_HOT_KEY_THRESHOLD = 50

LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    The dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    ``min_length`` characters is kept only in the smallest ``doc_id`` that contains it, including
    any repeats within that document. ``keep`` maps word index ``n`` to the bits for lines ``64 n``
    to ``64 n + 63``; words with no dropped lines are omitted. ``text_hash`` identifies the text
    that the bitmap was built from.

    Rows with a null ``doc_id`` are ignored, and rows that share a ``doc_id`` are not deduplicated
    against each other.
    """
    lines = materialize(_hash_lines(docs, min_length))
    num_partitions = get_shuffle_partitions(lines)
    # Salt hot keys to spread them across range partitions; their first doc_id is precomputed.
    num_salts = when(isnull("hot_owner"), 1).otherwise(num_partitions)
    line_window = (
        Window.partitionBy("line_hash", "slice")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    duplicate_lines = (
        lines.join(
            broadcast(_find_hot_key_first_docs(lines, num_partitions)),
            "line_hash",
            "left",
        )
        .withColumn("slice", pmod(xxhash64("doc_id"), num_salts))
        .repartitionByRange("line_hash", "slice")
        .withColumn("owner", coalesce("hot_owner", first("doc_id").over(line_window)))
        .filter(col("doc_id") != col("owner"))
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("position") % 64)
    return (
        duplicate_lines.groupBy(
            "doc_id", "text_hash", shiftright("position", 6).alias("word")
        )
        .agg(bitwise_not(bit_or(bit_mask)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("keep"))
    )


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Remove the duplicate lines found by :func:`build_keep_bitmaps`, keeping all rows and columns.

    Null text stays null, and a text whose lines are all dropped becomes an empty string.
    """
    bitmap_col = unique_column_name(docs, "keep")
    docs_with_bitmaps = _join_bitmaps(
        docs, build_keep_bitmaps(docs, min_length), bitmap_col
    )
    return with_text(docs_with_bitmaps, _apply_keep_bitmap(col(bitmap_col))).drop(
        bitmap_col
    )


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its deduplicated text.

    Null or empty text counts as one empty line.
    """
    docs = read_table(spark, location, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    num_dropped = aggregate(
        map_values("keep"), lit(0), lambda acc, bits: acc + 64 - bit_count(bits)
    )
    return _join_bitmaps(docs, build_keep_bitmaps(docs), "keep").select(
        "doc_id",
        size(_split_lines()).cast("long").alias("n_lines"),
        coalesce(num_dropped, lit(0)).cast("long").alias("n_dropped"),
        sha2(_apply_keep_bitmap(col("keep")), 256).alias("kept_sha256"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document, position and 128-bit key hash of each line that meets ``min_length``."""
    trimmed = btrim("line", lit(" \t\n\x0b\x0c\r"))
    # For ASCII input, lower() is equivalent to translate() and many times faster.
    dedup_key = when(
        octet_length(trimmed) == length(trimmed), lower(trimmed)
    ).otherwise(translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    return (
        docs.filter(isnotnull("doc_id"))
        .select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(
            "doc_id", "text_hash", posexplode(_split_lines()).alias("position", "line")
        )
        .filter(length(trimmed) >= min_length)
        .withColumn("line_hash", unhex(substring(sha2(dedup_key, 256), 1, 32)))
        .drop("line")
    )


def _find_hot_key_first_docs(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Return the smallest ``doc_id`` of each hot key, for at most ``16 * num_partitions`` keys.

    Sampling is used only to detect hot keys; the smallest ``doc_id`` is computed over all rows.
    """
    sample_fraction = (
        _SAMPLED_LINES_PER_PARTITION * num_partitions / max(lines.count(), 1)
    )
    hot_keys = (
        lines.filter(uniform_hash("doc_id", "position") < sample_fraction)
        .groupBy("line_hash")
        .count()
        .filter(col("count") >= _HOT_KEY_THRESHOLD)
        .orderBy(desc("count"), "line_hash")
        .limit(16 * num_partitions)
    )
    return (
        lines.join(broadcast(hot_keys), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.min("doc_id").alias("hot_owner"))
    )


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Left-join each document's bitmap as ``output_col``. A hash join avoids sorting the texts."""
    lookup = bitmaps.select(struct("doc_id", "text_hash", "keep").alias(output_col))
    bitmap = col(output_col)
    cond = (col("doc_id") == bitmap["doc_id"]) & (
        xxhash64("text") == bitmap["text_hash"]
    )
    return docs.join(lookup.hint("shuffle_hash"), cond, "left").withColumn(
        output_col, bitmap["keep"]
    )


def _apply_keep_bitmap(bitmap: Column) -> Column:
    def should_keep(_: Column, position: Column) -> Column:
        bits = try_element_at(bitmap, shiftright(position, 6))
        return isnull(bits) | (getbit(bits, position % 64) == 1)

    deduped_text = array_join(F.filter(_split_lines(), should_keep), "\n")
    return when(isnull(bitmap), col("text")).otherwise(deduped_text)
