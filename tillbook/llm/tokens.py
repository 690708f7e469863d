"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.batches import (
    SLICE_BYTES,
    concat_lists,
    split_words,
    sizes_to_offsets,
    iter_batch_bounds,
    get_utf8_buffers,
)
from tillbook.llm.corpus import text_or_empty

BYTE_BPE = "byte_bpe_50k.json"
ID_DTYPE = np.dtype("<u4")

_MAX_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 64


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id``. Null text is treated as empty.

    The tokenizer file is read only on the machine that creates the encoder. Ids are serialised as
    little-endian unsigned 32-bit integers, which Spark transfers and slices much faster than
    arrays. ``id_bytes`` is 2 if every id fits in two bytes, otherwise 4.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text("utf-8")
        self._can_cut = _get_word_boundaries(json.loads(self._definition))
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and serialised ``ids`` for each full ``text``, preserving row order."""
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        return texts.mapInArrow(self.batches, "doc_id long, ids binary")

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the per-task step of :meth:`encode`, for jobs that process the ids in Python."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_cache = (
            None if self._can_cut is None else _WordCache(tokenizer, self._can_cut)
        )
        for batch in batches:
            texts = batch["text"].fill_null("")
            for start, end in iter_batch_bounds(
                pc.binary_length(texts).to_numpy(), 2 * SLICE_BYTES
            ):
                chunk = texts[start:end]
                ids = (
                    word_cache.encode(chunk)
                    if word_cache
                    else _encode_batch(tokenizer, chunk)
                )
                doc_ids = batch["doc_id"][start:end].cast(pa.int64())
                yield pa.record_batch({"doc_id": doc_ids, "ids": self._serialised(ids)})

    def _serialised(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().to_numpy()
        values = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), self._end_id)
        return serialise_ids(values, sizes_to_offsets(lengths + 1))


def serialise_ids(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the ids between each pair of consecutive offsets into one binary value."""
    buffers = (offsets * ID_DTYPE.itemsize).astype(np.int32), values.astype(
        ID_DTYPE, copy=False
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


class _WordCache:
    """Caches a byte-level tokenizer's output per distinct word, since most words are repeats."""

    def __init__(self, tokenizer: Tokenizer, is_boundary: np.ndarray):
        self._tokenizer = tokenizer
        self._can_cut = is_boundary
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts, self._can_cut)
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        known_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if (
            len(known_ids) <= _MAX_REMEMBERED_WORDS
            and known_ids.nbytes <= 16 * SLICE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                known_ids,
            )
        return concat_lists(
            known_ids.take(cache_indices).take(dict_encoded.indices), offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches, using token byte lengths to find where each word's ids end."""
        word_list, flat_ids = words.to_pylist(), []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            flat_ids += encoding.ids
        ids = np.array(flat_ids, np.uint32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), get_utf8_buffers(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _get_word_boundaries(config: dict) -> np.ndarray | None:
    """Return a lookup table of byte pairs where text can be split without changing its token ids.

    Only plain byte-level BPE is supported, which always splits where ASCII letters end and where
    whitespace begins. Returns ``None`` for other tokenizers.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        config.get("normalizer")
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not set(ByteLevel.alphabet()) <= set(model["vocab"])
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
        or any(
            t["content"][0] not in "<[" or not t["content"].isascii()
            for t in added_tokens
        )
    ):
        return None
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(letters, np.setdiff1d(range(128), letters))] = True
    is_boundary[np.ix_(range(ord("!"), ord("~") + 1), list(b" \n"))] = True
    # A non-ASCII byte may end a whitespace character, which BPE may merge with a following space.
    alphabet = _build_byte_alphabet()
    space = alphabet[ord(" ")]
    merged_with_space = {
        a for token in model["vocab"] for a, b in zip(token, token[1:]) if b == space
    }
    is_boundary[128:, ord(" ")] = [
        character not in merged_with_space for character in alphabet[128:]
    ]
    for token in added_tokens:
        content = list(token["content"].encode())
        is_boundary[content[:-1], content[1:]] = False
    return is_boundary


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself, or the next unused one from U+0100."""
    characters = sorted(ByteLevel.alphabet())
    substitutes = (character for character in characters if ord(character) > 255)
    return [
        chr(byte) if chr(byte) in characters else next(substitutes)
        for byte in range(256)
    ]
