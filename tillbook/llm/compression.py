"""Shared zstandard dictionaries for efficient per-document compression, even of short texts."""

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit

from tillbook.llm.corpus import sample_documents, text_or_empty

DICTIONARY_BYTES = 112_640
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 2000


def sample_for_dictionary(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS
) -> DataFrame:
    """Sample excerpts for dictionary training. The limits affect only the compression ratio."""
    excerpt = left(text_or_empty(), lit(sample_chars)).alias("text")
    return sample_documents(docs.select("doc_id", excerpt), sample_docs)


def train_compression_dictionary(
    samples: list[bytes], max_bytes: int = DICTIONARY_BYTES
) -> bytes:
    """Train a dictionary of up to ``max_bytes``, or use the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(samples))[:max_bytes]
