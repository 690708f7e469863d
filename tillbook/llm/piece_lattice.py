"""Segment words into vocabulary pieces using only DataFrame functions.

Every substring of a word that is in the vocabulary is an edge of the word's lattice. Edges are
found with an equi-join, grouped by word, and reduced to the minimum-cost path by a higher-order
aggregate.

The cost depends on the model. A unigram model sums negative log probabilities. Byte-pair encoding
always applies the earliest available merge, so its path has the lexicographically smallest sorted
merge list. With that list as the cost, the same Viterbi fold returns a BPE model's ids.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

# Merges are encoded as ``rank * MAX_WORD_LENGTH + position`` to sort by rank, then left to right.
MAX_WORD_LENGTH = 1024

_AFTER_ALL_MERGES = 2**31 - 1
_TAIL = 4


def viterbi(
    edges: Column, initial_cost: Column, cost_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the ids on the minimum-cost path, preferring the longer last piece on ties.

    ``edges`` are sorted structs of ``end``, ``start``, ``cost`` and ``ids``. ``initial_cost`` is
    the cost of the empty path, and ``cost_fn`` returns a path's cost after appending an edge.
    """

    def relax(best: Column, edge: Column) -> Column:
        prefix = get(best, edge["start"])
        cost = cost_fn(prefix["cost"], edge)
        path = struct(
            cost.alias("cost"), _concat_arrays(prefix["ids"], edge["ids"]).alias("ids")
        )
        updated = array_insert(F.slice(best, 1, edge["end"]), edge["end"] + 1, path)
        skip_edge = isnull(prefix) | (get(best, edge["end"])["cost"] <= cost)
        return when(skip_edge, best).otherwise(updated)

    # Element n of the accumulator is the best path over the first n characters, if one exists.
    empty_path = struct(
        initial_cost.alias("cost"), array().cast("array<int>").alias("ids")
    )
    return aggregate(
        edges, array(empty_path), relax, lambda best: element_at(best, -1)["ids"]
    )


def likeliest_path(edges: Column) -> Column:
    """Return a unigram model's ids, where a piece's cost is its negative log probability."""
    return viterbi(edges, lit(0.0), lambda cost, edge: cost + edge["cost"])


def earliest_merges(edges: Column) -> Column:
    """Return a BPE model's ids, where a piece's cost lists the merges that build it at offset 0."""

    def add_merges(merges: Column, edge: Column) -> Column:
        shifted = transform(edge["cost"], lambda merge: merge + edge["start"])
        is_character = size(edge["cost"]) == 0
        return when(is_character, merges).otherwise(
            sort_array(_concat_arrays(shifted, merges))
        )

    # The trailing sentinel makes a list sort after one that extends it with another merge.
    return viterbi(edges, array(lit(_AFTER_ALL_MERGES)), add_merges)


def segment_words(
    words: DataFrame,
    pieces: DataFrame,
    spell_out: Callable[[Column], Column],
    unknown_cost: float | list[int],
) -> DataFrame:
    """Add ``ids`` to distinct rows that have a ``word`` of 1 to ``MAX_WORD_LENGTH`` characters.

    ``pieces`` is a vocabulary of ``piece``, ``id`` and ``cost``, small enough to broadcast. Costs
    are numbers for :func:`likeliest_path` or lists for :func:`earliest_merges`. An
    out-of-vocabulary character costs ``unknown_cost`` and gets fallback ids from ``spell_out``. If
    ``words`` is partitioned by word, its edges are never shuffled.
    """
    start, end = col("start"), col("end")
    # Bound substring length by the longest piece with the same suffix, pruning most candidates.
    max_length_by_suffix = (
        pieces.filter(length("piece") >= _TAIL)
        .withColumn("tail", right("piece", lit(_TAIL)))
        .groupBy("tail")
        .agg(F.max(length("piece")).alias("longest"))
    )
    max_length = coalesce("longest", lit(_TAIL - 1))
    ids = when(isnull("id"), spell_out(col("piece"))).otherwise(array("id"))
    cost_type = pieces.schema["cost"].dataType
    cost = coalesce("cost", lit(unknown_cost).cast(cost_type))
    ends = words.withColumn("end", explode(sequence(lit(1), length("word"))))
    find_best_path = likeliest_path
    if isinstance(cost_type, ArrayType):
        ends = _prune_merged_boundaries(ends, pieces)
        find_best_path = earliest_merges
    return (
        ends.withColumn(
            "tail", substring("word", greatest(end - _TAIL + 1, lit(1)), _TAIL)
        )
        .join(broadcast(max_length_by_suffix), "tail", "left")
        .withColumn(
            "start", explode(sequence(greatest(end - max_length, lit(0)), end - 1))
        )
        .withColumn("piece", substring("word", start + 1, end - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(isnotnull("id") | (end - start == 1))
        .withColumns({"cost": cost, "ids": ids})
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(struct(end, start, "cost", "ids"))).alias("edges"))
        .select(*words.columns, find_best_path(col("edges")).alias("ids"))
    )


def _prune_merged_boundaries(ends: DataFrame, pieces: DataFrame) -> DataFrame:
    """Drop each ``end`` between two characters that merge before either can join another piece.

    No piece on the best path ends there. In prose, this prunes about a third of all end positions.
    """
    rank = floor(array_max("cost") / MAX_WORD_LENGTH)
    pairs = (
        pieces.withColumn(
            "pair", explode(regexp_extract_all("piece", lit("(?s)(?=(..))")))
        )
        .groupBy("pair")
        .agg(
            F.min(rank).alias("first"),
            F.min(when(length("piece") == 2, rank)).alias("own"),
        )
    )
    joined = ends
    for side, offset in {"left": -1, "middle": 0, "right": 1}.items():
        pair_start = col("end") + offset
        cond = (
            when(pair_start > 0, substring("word", pair_start, 2)) == col(side)["pair"]
        )
        joined = joined.join(
            broadcast(pairs.select(struct("*").alias(side))), cond, "left"
        )
    adjacent_rank = least("left.first", "right.first", lit(_AFTER_ALL_MERGES))
    return joined.filter(
        coalesce(col("middle.own") >= adjacent_rank, lit(True))
    ).select(ends.columns)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays; much faster than ``concat`` inside a higher-order function."""
    return flatten(array(*arrays))
