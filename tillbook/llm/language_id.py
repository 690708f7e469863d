"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text, which a
suffix automaton finds in one step per byte. ``phrases * log2(reference length)`` estimates the
text's encoding cost in bits for that language, and the language with the lowest cost is predicted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    crc32,
    desc,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from tillbook.llm.batches import sizes_to_offsets, iter_text_batches, get_utf8_buffers
from tillbook.llm.corpus import uniform_hash, read_table

UNDETERMINED = "und"

# Parsing is vectorized over fixed-size lanes. The lane and warm-up sizes do not affect results.
_LANE_BYTES = 256
_WARMUP_BYTES = 64
_PADDING = 0
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).islower() else _SPACE for byte in range(256)
)


class Automaton(NamedTuple):
    """The suffix automaton of one language's reference text; state 0 is the initial state."""

    lang: str
    reference_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 256,
    reference_chars: int = 65_536,
    max_languages: int = 200,
) -> list[Automaton]:
    """Train one automaton per ``lang`` from labelled rows whose ``text`` contains a letter.

    The parameters bound the model size: for each of the ``max_languages`` most common languages,
    a deterministic sample of up to ``sample_rows`` distinct texts provides equal-length excerpts
    totalling about ``reference_chars``. Null and ``und`` labels are ignored.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    language_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text").alias("texts"))
        .orderBy(desc("texts"), "lang")
        .limit(max_languages)
    )
    length = ceil(reference_chars / least("texts", lit(sample_rows)))
    start = 1 + pmod(xxhash64("text"), greatest(F.length("text") - length + 1, lit(1)))
    excerpts = (
        valid_docs.join(broadcast(language_counts), "lang")
        .withColumn("draw", uniform_hash("text"))
        .filter(col("draw") * col("texts") < 2 * sample_rows)
        .select("lang", "draw", substring("text", start, length).alias("text"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_rows)
    )
    automata = excerpts.groupBy("lang").applyInArrow(
        _build_reference_automaton,
        "lang string, size long, sources array<int>, symbols array<short>, targets array<int>",
    )
    table = automata.toArrow().sort_by("lang")
    return [
        Automaton(
            lang.as_py(), size.as_py(), *(field.values.to_numpy() for field in edges)
        )
        for lang, size, *edges in zip(*table.columns)
    ]


def predict_language(text: Column, model: list[Automaton]) -> Column:
    """Predict the language of each full text, returning a struct of ``lang`` and ``score``.

    ``score`` is the fraction of bits saved relative to the runner-up, from 0 for a tie towards 1.
    Ties go to the first language. A single-language model is compared with a no-match baseline.
    Case, digits and ASCII punctuation are ignored. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model is empty.
    """
    labels = pa.array([automaton.lang for automaton in model] + [UNDETERMINED])

    @arrow_udf("lang string, score double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(model))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if model and len(valid_rows):
            lanes = [_Lanes(batch) for batch in iter_text_batches(texts)]
            bits = np.array([_bits_per_byte(lanes, automaton) for automaton in model])[
                :, valid_rows
            ]
            baseline = max(_phrase_bits(automaton) for automaton in model)
            best, runner_up = np.sort(
                np.vstack([bits, np.full(len(valid_rows), baseline)]), axis=0
            )[:2]
            label_ids[valid_rows], scores[valid_rows] = (
                bits.argmin(axis=0),
                1 - best / runner_up,
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores)], ["lang", "score"]
        )

    return cross_parse(text)


def filter_by_language_score(
    docs: DataFrame, model: list[Automaton], min_score: float = 0.0
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, preserving all columns.

    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = predict_language(col("text"), model)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, location, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    prediction = predict_language(
        col("text"), train_language_model(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 and text sizes, collapsing runs of ASCII non-letters to one space."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    is_space = data == _SPACE
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    removed_before = np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return data[~is_extra_space[:-1]], np.diff(offsets - removed_before)


def _build_reference_automaton(excerpts: pa.Table) -> pa.Table:
    joined = " ".join(excerpts.sort_by("place")["text"].to_pylist())
    reference = _normalize_letters(pa.array([joined]))[0].tobytes()
    sources, symbols, targets = zip(*_iter_suffix_edges(reference))
    return pa.table(
        {
            "lang": excerpts["lang"][:1],
            "size": [len(reference)],
            "sources": pa.array([sources], pa.list_(pa.int32())),
            "symbols": pa.array([symbols], pa.list_(pa.int16())),
            "targets": pa.array([targets], pa.list_(pa.int32())),
        }
    )


def _iter_suffix_edges(reference: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield (source, byte, target) for each edge of the suffix automaton (Blumer et al., 1985)."""
    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in reference:
        state, new_state = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[last] + 1)
        last = new_state
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = new_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[new_state] = edges[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[new_state] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return (
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    )


class _Lanes:
    """Texts split into padded lanes; row ``i`` of ``steps`` holds byte ``i`` of every lane."""

    def __init__(self, texts: pa.Array):
        data, self.sizes = _normalize_letters(texts)
        self.offsets = sizes_to_offsets(-(-self.sizes // _LANE_BYTES))
        self.padding = -self.sizes % _LANE_BYTES
        self.continues_text = np.ones(self.offsets[-1] + 1, bool)
        self.continues_text[self.offsets] = False
        run_lengths = np.column_stack([self.sizes, self.padding]).ravel()
        padded = np.full(self.offsets[-1] * _LANE_BYTES, _PADDING, np.uint8)
        padded[np.repeat(np.tile([True, False], len(texts)), run_lengths)] = data
        self.steps = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)


def _phrase_bits(automaton: Automaton) -> float:
    return np.log2(max(automaton.reference_bytes, 256))


def _bits_per_byte(batches: list[_Lanes], automaton: Automaton) -> np.ndarray:
    """Estimate each text's cost in one language as phrases per byte times bits per phrase."""
    parser = _Parser(automaton)
    rates = [parser.phrases(lanes) / np.maximum(lanes.sizes, 1) for lanes in batches]
    return np.concatenate(rates) * _phrase_bits(automaton)


class _Parser:
    """An automaton stored as a flat transition table that restarts on a mismatch.

    Each cell holds the offset of the next row. The first ``width`` rows mark the start of a new
    phrase with the corresponding column's byte, and the automaton's states follow. Column 0 covers
    bytes missing from the reference, including padding, each of which counts as its own phrase.
    """

    def __init__(self, automaton: Automaton):
        alphabet = np.flatnonzero(np.bincount(automaton.symbols))
        width = len(alphabet) + 1
        self._column = np.zeros(256, np.int32)
        self._column[alphabet] = np.arange(1, width)
        restart = np.arange(width, dtype=np.int32) * width
        table = np.tile(restart, (width + automaton.targets.max() + 1, 1))
        edges = width + automaton.sources, self._column[automaton.symbols]
        table[edges] = (width + automaton.targets) * width
        table[1:width] = table[table[width, 1:] // width]
        self._table = table.ravel()
        self._first_state = width * width

    def phrases(self, lanes: _Lanes) -> np.ndarray:
        """Count the phrases in each text, with the same result as a single sequential pass.

        Greedy parses converge quickly, so a short warm-up almost always predicts the previous
        lane's final state. Lanes with a mispredicted start state are reparsed sequentially.
        """
        is_continuation = lanes.continues_text
        predicted_ends, _ = self._in_step(
            lanes.steps[-_WARMUP_BYTES:], np.zeros(1, np.int32)
        )
        starts = np.roll(predicted_ends, 1) * is_continuation[:-1]
        ends, phrase_counts = self._in_step(lanes.steps, starts)
        for lane in np.flatnonzero(
            starts != np.roll(ends, 1) * is_continuation[:-1]
        ).tolist():
            while is_continuation[lane] and starts[lane] != ends[lane - 1]:
                starts[lane] = ends[lane - 1]
                ends[lane], phrase_counts[lane] = self._alone(
                    lanes.steps[:, lane], int(starts[lane])
                )
                lane += 1
        return np.diff(sizes_to_offsets(phrase_counts)[lanes.offsets]) - lanes.padding

    def _in_step(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(steps.shape[1], np.int16)
        for step in steps:
            states = self._table.take(states + self._column.take(step))
            phrase_counts += states < self._first_state
        return states, phrase_counts

    def _alone(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for column in self._column.take(lane).tolist():
            state = table[state + column]
            phrase_count += state < self._first_state
        return state, phrase_count
