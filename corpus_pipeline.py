"""Pipeline from raw documents to packed training sequences, materializing each stage's output.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input columns, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import language_id, line_dedup, packing, secrets, simhash
from tillbook.llm.corpus import read_table
from tillbook.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop those of undetermined language.

    Only null texts and texts with no letters are dropped; a missing label does not exclude a row.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in an earlier document. Documents left empty are retained."""
    return line_dedup.drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Empty texts form a single group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random-looking strings. Documents without any are unchanged."""
    return secrets.redact_secrets(
        docs, secrets.train_secret_model(secrets.build_training_samples(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences, returning one row per document piece."""
    return packing.build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
