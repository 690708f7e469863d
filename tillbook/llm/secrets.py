"""Detect credentials in text: known formats by regex, and other random strings by likelihood.

Two character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary words and identifiers. A long token is a secret if it is much more likely under the first.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    explode,
    get,
    initcap,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tillbook.llm.batches import iter_text_batches, get_utf8_buffers
from tillbook.llm.corpus import read_table, sample_documents, with_text

RANDOM_KIND = "random"
ALPHABET = string.ascii_letters + string.digits + "_-+/"

# Character classes that the models generalise over. The last one marks the start of a token.
_CHAR_CLASSES = (
    ALPHABET[:6],
    ALPHABET[6:26],
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+",
    " ",
)
_SYMBOLS = ALPHABET + " "
_BYTE_TO_SYMBOL = np.array(
    [_SYMBOLS.find(chr(byte)) % len(_SYMBOLS) for byte in range(256)]
)
_SYMBOL_TO_CLASS = np.array(
    [next(i for i, chars in enumerate(_CHAR_CLASSES) if c in chars) for c in _SYMBOLS]
)


class Rule(NamedTuple):
    """A regex rule that requires capture ``group`` to have at least ``min_length`` characters."""

    pattern: str
    group: int
    min_length: int


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
RULES = {
    "assign": Rule(_ASSIGNMENT_PATTERN, 2, 6),
    "access": Rule(r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": Rule(r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*RULES, RANDOM_KIND)
_CANDIDATE_RULE = Rule(r"[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16)


class SecretModel(NamedTuple):
    """A likelihood-ratio classifier for random strings.

    ``log_ratio[a, b, c]`` is the log2 ratio of ``P(c | a, b)`` in random versus ordinary tokens.
    """

    log_ratio: np.ndarray
    min_bits: float = 12.0
    min_bits_per_char: float = 0.5
    min_distinct_chars: int = 7

    def bits(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio; positive values favour a random string."""
        data, offsets = get_utf8_buffers(
            pa.array([f"  {token}" for token in tokens], pa.string())
        )
        symbols = _BYTE_TO_SYMBOL[data]
        cumsum = np.zeros(len(data) + 1)
        cumsum[3:] = np.cumsum(
            self.log_ratio[symbols[:-2], symbols[1:-1], symbols[2:]], dtype=float
        )
        return np.diff(cumsum[offsets])

    def is_random(self, tokens: list[str]) -> np.ndarray:
        """Return whether each token meets the score and distinct-character thresholds.

        The latter excludes strings that are unusual but not random, such as a line of dashes.
        """
        thresholds = [
            max(self.min_bits, self.min_bits_per_char * len(token)) for token in tokens
        ]
        is_diverse = (
            np.array([len(set(token)) for token in tokens]) >= self.min_distinct_chars
        )
        return is_diverse & (self.bits(tokens) >= thresholds)


def build_training_samples(
    docs: DataFrame,
    max_docs: int = 200,
    words_per_doc: int = 100,
    num_digests: int = 2000,
) -> DataFrame:
    """Build ``token`` and ``is_secret`` training rows for a corpus without hand-labelled data.

    Negative samples are up to ``words_per_doc`` words from each of up to ``max_docs`` documents,
    identifiers built from them in common naming styles, numbers and dates. Positive samples are
    ``num_digests`` digests, each in hex, base36, and standard and URL-safe base64.
    """
    sample = sample_documents(docs, max_docs)
    words = regexp_extract_all(
        "text", lit(r"(?<![\w+/])[A-Za-z][a-z]{0,39}(?![\w+/])"), 0
    )
    words = F.slice(words, 1, words_per_doc)
    bigrams = arrays_zip(words.alias("a"), F.slice(words, 2, words_per_doc).alias("b"))
    identifiers = sample.select(inline(bigrams)).select(
        explode(_synthesize_identifiers(lower("a"), lower("b"))).alias("token")
    )
    seeds = docs.sparkSession.range(num_digests, numPartitions=1)
    numbers = seeds.select(explode(_synthesize_numbers(col("id"))).alias("token"))
    digests = seeds.select(explode(_digests(col("id"))).alias("token"))
    return (
        identifiers.union(numbers)
        .withColumn("is_secret", lit(False))
        .union(digests.withColumn("is_secret", lit(True)))
    )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models to rows of ``token`` and ``is_secret``, skipping rows with nulls.

    Character trigrams are counted in Spark, so the collected result is bounded by the alphabet
    size regardless of the number of samples.
    """
    padded = concat(lit("  "), regexp_replace("token", r"[^A-Za-z0-9+/_-]+", "  "))
    trigrams = regexp_extract_all(padded, lit("(?=(..[^ ]))"))
    freqs = (
        samples.filter(isnotnull("is_secret"))
        .select("is_secret", explode(trigrams).alias("trigram"))
        .groupBy("is_secret", "trigram")
        .count()
        .toArrow()
    )
    symbols = _BYTE_TO_SYMBOL[
        get_utf8_buffers(freqs["trigram"].combine_chunks())[0]
    ].reshape(-1, 3)
    counts = np.zeros((2, *[len(_SYMBOLS)] * 3))
    counts[(freqs["is_secret"].to_numpy().astype(int), *symbols.T)] = freqs[
        "count"
    ].to_numpy()
    log_ratio = np.log2(
        _estimate_transition_probs(counts[1]) / _estimate_transition_probs(counts[0])
    )
    log_ratio[:, :, -1] = 0
    # Quantise to 1/256 bit so that sums are exact and a token's score cannot depend on its batch.
    return SecretModel((np.round(log_ratio * 256) / 256).astype(np.float32))


def find_secrets(text: Column, model: SecretModel) -> Column:
    """Return each text's secrets as structs of ``kind``, ``start`` and ``end``; empty if null.

    Offsets are zero-based code point positions, with ``end`` exclusive. Spans are sorted by start,
    then in ``KINDS`` order. Spans of different kinds may overlap, but a ``random`` span is never
    contained in another. An ``assign`` span runs from the keyword to the end of the value.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        results = (
            _find_spans(batch, model, whole_matches=True)
            for batch in iter_text_batches(texts)
        )
        spans_by_row = [spans for batch_spans in results for spans in batch_spans]
        return pa.array(spans_by_row, pa.list_(span_type))

    return scan(text)


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each run of overlapping secrets with ``mask``, keeping all rows and columns.

    Only the value of an assignment is masked. Null text and text without secrets are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _mask_spans(batch[row_idx].as_py(), spans, mask) if spans else None
            for batch in iter_text_batches(texts)
            for row_idx, spans in enumerate(_find_spans(batch, model))
        ]
        return pa.array(redacted_texts, texts.type)

    return with_text(docs, coalesce(redact("text"), "text"))


def secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts by kind.

    ``base_sha256`` is a digest of only the regex-based spans, so it is independent of training.
    """
    docs = read_table(spark, location, "documents")
    model = train_secret_model(build_training_samples(docs))
    scanned = docs.select("doc_id", find_secrets(col("text"), model).alias("found"))

    def count_spans(kind: str) -> Column:
        spans = F.filter("found", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    rule_spans = F.filter("found", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *map(count_spans, RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def _synthesize_identifiers(a: Column, b: Column) -> Column:
    """Return word ``a`` and one identifier-, path- or URL-style combination of ``a`` and ``b``."""
    number = pmod(xxhash64(b, a), lit(3000)).cast("string")
    styles = [
        concat(a, initcap(b)),
        concat(initcap(a), initcap(b), initcap(a)),
        concat(upper(left(a, lit(4))), initcap(b)),
        concat(a, right(number, lit(2)), initcap(b)),
        concat_ws("_", a, b, a),
        upper(concat_ws("_", a, b)),
        concat_ws("-", a, b, number),
        concat_ws("-", initcap(a), initcap(b)),
        concat_ws("/", a, number, b),
    ]
    return array(a, get(array(*styles), pmod(F.hash(a, b), lit(len(styles)))))


def _synthesize_numbers(seed: Column) -> Column:
    date = date_add(lit("2000-01-01").cast("date"), pmod(F.hash(seed), lit(10_000)))
    return array(pmod(xxhash64(seed), lit(10**16)).cast("string"), date.cast("string"))


def _digests(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 512)
    base64 = F.base64(unhex(substring(digest, 1, 96)))
    base36 = [conv(substring(digest, start, 15), 16, 36) for start in (1, 16)]
    return array(
        substring(digest, 97, 32),
        substring(base64, 1, 32),
        translate(substring(base64, 33, 32), "+/", "-_"),
        concat(*base36),
    )


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate ``P(c | a, b)`` by averaging character bigram and character-class trigram models.

    The class model prevents a word from scoring as random merely because it was unseen in training.
    """
    bigrams = counts.sum(axis=0) + 0.1
    char_probs = bigrams / bigrams.sum(axis=1, keepdims=True)
    class_indices = np.ix_(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)
    trigrams = np.full([len(_CHAR_CLASSES)] * 3, 0.5)
    np.add.at(trigrams, class_indices, counts)
    class_probs = (
        trigrams / trigrams.sum(axis=2, keepdims=True) / np.bincount(_SYMBOL_TO_CLASS)
    )
    return (char_probs + class_probs[class_indices]) / 2


def _iter_matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    """Yield each leftmost match with its row index, prefiltering rows with Arrow's faster regex."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, rule.pattern))
    pattern = re.compile(rule.pattern, re.ASCII)
    for row_idx, text in zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist()
    ):
        for match in pattern.finditer(text):
            if len(match[rule.group]) >= rule.min_length:
                yield row_idx, match


def _find_spans(
    texts: pa.Array, model: SecretModel, whole_matches: bool = False
) -> list[list[tuple[str, int, int]]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, rule in RULES.items():
        for row_idx, match in _iter_matches(texts, rule):
            spans_by_row[row_idx].append(
                (kind, *match.span(0 if whole_matches else rule.group))
            )
    candidates = list(_iter_matches(texts, _CANDIDATE_RULE))
    is_random = model.is_random([match[0] for _, match in candidates])
    for row_idx, match in (candidates[i] for i in np.flatnonzero(is_random)):
        spans_by_row[row_idx].append((RANDOM_KIND, *match.span()))
    return [list(_sort_and_dedup_spans(spans)) for spans in spans_by_row]


def _sort_and_dedup_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Sort spans (given in ``KINDS`` order) by start, dropping random ones covered by a rule."""
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
