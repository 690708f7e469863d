import random
import statistics
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.test_tokens import get_reference_ids
from tillbook.llm import packing


def create_pieces_df(spark, lengths):
    pieces = [(n, 0, length) for n, length in enumerate(lengths)]
    return spark.createDataFrame(pieces, "doc_id long, start long, length long")


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus", "empty_corpus"])
def test_packs_each_token_exactly_once_without_gaps(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    ids = [
        get_reference_ids(text, 1)
        for text in corpora.column(corpus_dir, "documents", "text")
    ]
    pieces = packing.packed_pieces(spark, corpus_dir).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.length > 0 and piece.ids_crc32 == zlib.crc32(token_ids.tobytes())
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == dict(enumerate(map(len, ids)))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert all(size <= 2048 for size in tokens_per_sequence.values())
    assert (
        len(tokens_per_sequence) <= 1.01 * sum(tokens_per_sequence.values()) / 2048 + 1
    )


def test_sequence_assignment_matches_brute_force(spark):
    lengths = sorted(random.Random(0).choices(range(1, 101), k=400), reverse=True)
    sequences, expected = [], []
    for doc_id, length in enumerate(lengths):
        if all(sum(sequence) + length > 100 for sequence in sequences):
            sequences.append([])
        candidate_ids = [
            n for n, sequence in enumerate(sequences) if sum(sequence) + length <= 100
        ]
        min_cost_id = min(
            candidate_ids,
            key=lambda n: sum(size + size**2 / 4 for size in sequences[n]),
        )
        expected.append((doc_id, min_cost_id, sum(sequences[min_cost_id])))
        sequences[min_cost_id].append(length)
    assigned_df = packing.assign_pieces_to_sequences(
        create_pieces_df(spark, lengths), 100, quadratic_cost=0.25
    )
    assert_same(assigned_df.select("doc_id", "sequence_id", "offset"), expected)


def test_preallocating_sequences_balances_costs(spark):
    pieces_df = create_pieces_df(spark, random.Random(0).choices(range(1, 50), k=2000))

    def compute_cost_stddev(open_all):
        assigned_df = packing.assign_pieces_to_sequences(
            pieces_df, 100, quadratic_cost=1.0, open_all=open_all
        )
        return statistics.pstdev(
            dict(rows(assigned_df.groupBy("sequence_id").sum("cost"))).values()
        )

    assert compute_cost_stddev(True) < compute_cost_stddev(False) / 2


def test_pools_are_disjoint_and_independent_of_partitioning(spark):
    pieces_df = create_pieces_df(spark, [60] * 200)
    assigned_df = packing.assign_pieces_to_sequences(pieces_df, 100, pool_pieces=20)
    assert assigned_df.select("sequence_id").distinct().count() == 200
    assert_same(
        packing.assign_pieces_to_sequences(
            pieces_df.repartition(5), 100, pool_pieces=20
        ),
        assigned_df,
    )


def test_assembles_sequences_with_duplicate_rows_and_null_doc_ids(spark):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    encoded = [
        (1, serialize_ids(1, 2, 3, 4, 5, 6)),
        *[(None, serialize_ids(9))] * 3,
        (2, b""),
        (3, None),
    ]
    pieces_df = packing.split_into_pieces(
        spark.createDataFrame(encoded, "doc_id long, ids binary"), 4
    )
    assigned_df = packing.assign_pieces_to_sequences(
        pieces_df.selectExpr("*", "'x' pool", "'x' offset"), 4
    )
    assert rows(assigned_df.select("pool").distinct()) == [("x",)]
    assert_same(
        packing.assemble_sequences(assigned_df, 4, pad_id=77).drop("cost"),
        [
            (0, serialize_ids(1, 2, 3, 4), [4]),
            (1, serialize_ids(5, 6, 9, 9), [2, 1, 1]),
            (2, serialize_ids(9, 77, 77, 77), [1]),
        ],
    )
