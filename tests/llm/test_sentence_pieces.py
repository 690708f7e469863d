import hashlib
import random
import re
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.corpora import (
    ALL_TEXTS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    with_conflicting_columns,
)
from tillbook.llm import sentence_pieces
from tillbook.llm.piece_lattice import segment_words
from tillbook.llm.sentence_pieces import (
    PIECE_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tillbook.llm.tokens import get_tokenizer_path

SHORT_TEXTS = [text for text in ALL_TEXTS if len(text or "") < 600]


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    )


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus", "empty_corpus"])
def test_ids_round_trip_in_spark_and_sentencepiece(spark, request, library, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    texts = [text or "" for text in corpora.column(corpus_dir, "documents", "text")]
    actual = sorted(rows(sentence_pieces.piece_round_trip(spark, corpus_dir)))
    for text, (_, ids, count, digest, round_trip) in zip(texts, actual, strict=True):
        assert round_trip and library.decode(ids) == text and count == len(ids)
        assert digest == hashlib.sha256(text.encode()).hexdigest()


def test_segment_words_finds_minimum_cost_segmentation(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(300)} | {
        *"abé"
    }
    pieces = {
        text: (piece_id, rng.uniform(1, 9))
        for piece_id, text in enumerate(sorted(texts))
    }
    words = {
        "".join(rng.choices("abé?", [5, 5, 5, 1], k=rng.randint(1, 10)))
        for _ in range(200)
    }

    @cache
    def list_segmentations(word):
        return [
            (cost + suffix_cost, [piece_id, *ids])
            for text, (piece_id, cost) in (pieces | {"?": (-1, 20.0)}).items()
            if word.startswith(text)
            for suffix_cost, ids in list_segmentations(word[len(text) :])
        ] or [(0.0, [])]

    vocab_rows = [(text, *entry) for text, entry in pieces.items()]
    segmented_df = segment_words(
        spark.createDataFrame([(word,) for word in words], "word string"),
        spark.createDataFrame(vocab_rows, "piece string, id int, cost double"),
        spell_out=lambda _: array(lit(-1)),
        unknown_cost=20.0,
    )
    actual = dict(rows(segmented_df))
    for word in words:
        min_cost = min(list_segmentations(word))[0]
        assert actual[word] in [
            ids for cost, ids in list_segmentations(word) if cost < min_cost + 1e-9
        ]


def test_vocabulary_encoding_matches_sentencepiece(spark, model, library):
    texts = [piece.removeprefix(" ") for piece in model.pieces["piece"].to_pylist()]
    encoded_df = encode_pieces(create_documents_df(spark, texts), model)
    assert [ids for _, ids in sorted(rows(encoded_df))] == library.encode(texts)


def test_sample_corpus_encoding_matches_sentencepiece(spark, library, sample_corpus):
    texts = corpora.column(sample_corpus, "documents", "text")
    encoded_df = sentence_pieces.piece_round_trip(spark, sample_corpus).select(
        "doc_id", "ids"
    )
    assert [ids for _, ids in sorted(rows(encoded_df))] == library.encode(
        [t or "" for t in texts]
    )


def test_overlapping_merges_match_sentencepiece(spark, model, library):
    rng = random.Random(0)
    pieces = model.pieces["piece"].to_pylist()
    texts = [
        *SHORT_TEXTS,
        *(unit * n for unit in (" ", "a", "-", "ab", "= ") for n in range(70)),
    ]
    for alphabet in (pieces, "ab", "e ", "-=*. ", "etaoinsr", "éñ中🙂a \n"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(200)
        ]
    texts += ["".join(rng.choices("aeint", k=1000)), " " * 1000]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts), model, block_bytes=20_000
    )
    assert_same(encoded_df, enumerate(library.encode(text or "") for text in texts))


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a b", "a b", None], [1, 1, None])
    )
    encoded_df = encode_pieces(docs.withColumn("ids", lit(0)), model)
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = [
        (1, *extra_values, "a b"),
        (1, *extra_values, "a b"),
        (None, *extra_values, ""),
    ]
    assert_same(decode_pieces(encoded_df, model).drop("ids"), expected)


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, None, -5, 10**6],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    expected = [None, "", "the", "the�", library.decode([word_id, 0, 0, 0])]
    assert [text for _, text in rows(decode_pieces(df, model))] == expected


def test_plan_shuffles_texts_once_and_does_not_shuffle_edges(
    spark, sample_corpus, capsys
):
    encoded_df = sentence_pieces.piece_round_trip(spark, sample_corpus).select(
        "round_trip"
    )
    encoded_df.collect()
    encoded_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    shuffle_keys = re.findall(r"(?m)- Exchange hashpartitioning\((\w+)", plan)
    corpus_shuffle_keys = sorted(
        key for key in shuffle_keys if key not in ("pair", "tail")
    )
    assert (
        corpus_shuffle_keys == ["block", "block", "word"] and "ReusedExchange" in plan
    )
