import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, prose, with_conflicting_columns
from tests.llm.test_tokens import get_reference_ids
from tillbook.llm import token_store
from tillbook.llm.tokens import BYTE_BPE, TextEncoder, get_tokenizer_path

SHORT_TEXTS = [prose(seed, 20) for seed in range(1500)]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(BYTE_BPE), 2)


@pytest.fixture
def store(spark, encoder, tmp_path):
    docs = create_documents_df(spark, SHORT_TEXTS, range(-300, 4200, 3))
    store_dir = tmp_path / "a store 100%"
    token_store.write_token_store(docs, str(store_dir), encoder, shard_bytes=5000)
    return store_dir


def serialised(text, end_id=2):
    return np.array(get_reference_ids(text, end_id), "<u4").tobytes()


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus", "empty_corpus"])
def test_round_trip_preserves_token_ids_and_order(
    spark, request, like_a_cluster, corpus
):
    corpus_dir = request.getfixturevalue(corpus)
    arrays = list(map(serialised, corpora.column(corpus_dir, "documents", "text")))
    sizes = [len(array) // 4 for array in arrays]
    expected = zip(
        range(len(sizes)), accumulate(sizes, initial=0), sizes, map(zlib.crc32, arrays)
    )
    assert_same(
        token_store.summarize_token_store_round_trip(spark, corpus_dir), expected
    )


def test_reads_single_document_without_spark(store):
    assert len(list(store.glob("*.shard"))) > 10
    for index in (0, 100, 777, 1499):
        ids = token_store.read_document(str(store), 3 * index - 300)
        assert ids.tolist() == get_reference_ids(SHORT_TEXTS[index], 2)
    with pytest.raises(KeyError):
        token_store.read_document(str(store), 1)


def test_dictionary_improves_compression_of_short_documents(spark, encoder):
    texts = [f"{prose(seed % 40, 20)} {prose(seed, 3)}" for seed in range(1200)]
    dict_bytes = token_store.train_dictionary(
        create_documents_df(spark, texts[:1000]), encoder
    )
    held_out = [
        np.array(get_reference_ids(text, 2), "<u2").tobytes() for text in texts[1000:]
    ]
    sizes = [
        sum(
            len(zstandard.ZstdCompressor(3, dictionary).compress(array))
            for array in held_out
        )
        for dictionary in (zstandard.ZstdCompressionDict(dict_bytes), None)
    ]
    assert (
        zstandard.ZstdCompressionDict(dict_bytes).dict_id()
        and sizes[0] < 0.7 * sizes[1]
    )


def test_ignores_partial_shard_from_failed_task(spark, store):
    # Simulate a partially written shard.
    (store / "lost.shard").write_bytes(token_store.MAGIC)
    assert token_store.read_token_store(spark, str(store)).count() == len(SHORT_TEXTS)


def test_rejects_overwrite_and_mismatched_dictionary(spark, encoder, store):
    with pytest.raises(FileExistsError):
        token_store.write_token_store(
            create_documents_df(spark, ["a"]), str(store), encoder
        )
    # Simulate a corrupted dictionary file.
    next(store.glob("*.dictionary")).write_bytes(b"something else")
    with pytest.raises(ValueError, match="dictionary"):
        token_store.read_document(str(store), 0)


def test_handles_null_and_duplicate_doc_ids_and_token_ids_above_uint16(spark, tmp_path):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["b", "a", "a", None], [0, 0, 0, None])
    )
    large_id_encoder = TextEncoder(get_tokenizer_path(BYTE_BPE), 70_000)
    token_store.write_token_store(docs, str(tmp_path), large_id_encoder)
    actual = rows(token_store.read_token_store(spark, str(tmp_path)).orderBy("start"))
    expected = [(None, 0, None), (0, 1, "a"), (0, 3, "a"), (0, 5, "b")]
    assert actual == [
        (doc_id, start, serialised(text, 70_000)) for doc_id, start, text in expected
    ]
