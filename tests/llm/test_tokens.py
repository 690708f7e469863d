from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import ALL_TEXTS
from tillbook.llm import tokens
from tillbook.llm.tokens import BYTE_BPE, TextEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t\r'.<|1aSé中\xa0\x85 ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    " \xa0 \xa0",
]


@cache
def library(name=BYTE_BPE):
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_reference_ids(text, end_id, name=BYTE_BPE):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_to_id_lists(texts, name=BYTE_BPE):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    batches = TextEncoder(get_tokenizer_path(name), 7).batches([batch[:3], batch[3:]])
    return [
        np.frombuffer(ids, "<u4").tolist()
        for out in batches
        for ids in out["ids"].to_pylist()
    ]


@settings(max_examples=3, deadline=None)
@given(st.randoms(use_true_random=True))
def test_word_splitting_preserves_token_ids(rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    assert encode_to_id_lists(texts) == [get_reference_ids(text, 7) for text in texts]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_encodes_edge_cases_with_small_slices_and_full_word_cache(monkeypatch, name):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 120)
    assert encode_to_id_lists(ALL_TEXTS, name) == [
        get_reference_ids(text, 7, name) for text in ALL_TEXTS
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path(BYTE_BPE)
