"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORDS = """the of and to in is that it was for on are with they be at one have this from or had by
word but what some we can out other were all there when up use your how said each she which do their
time if will way about many then them write would like these long make thing see him two has look
more day could come did number sound most people over know water than call first down side been
find any new work part take place made live where after back little only round year came show every
good give under name very through just form sentence great think help line differ turn cause much
mean before move right same tell does three want well also play small home read hand large spell
account balance request response handler manager connection factory internal service
value""".split()


def prose(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORDS) + rng.choice([""] * 9 + [",", ".\n"])
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "12345 67890 !!!",
    "  padded \t with\r\nall\x0bkinds\x0c of\xa0\xa0 space　 \x85 ",
    "İstanbul ÀÉÎ Straße ǅ K ſ",
    "emoji 🙂🙂 and 中文字符 and \x00 a null, � too",
    "it's they'll I'M 'tis <|endoftext|> x<|endoftext|>y  <|endoftext|>",
    "a" * 3000,
    "é" * 700,
    prose(999, 40_000),
]
ALL_TEXTS = [*(prose(seed) for seed in range(40)), prose(3), *EDGE_CASE_TEXTS]

# Intermediate and output column names that could collide with a caller's input columns.
CONFLICTING_COLUMNS = """keep line line_hash position slice owner text_hash new_text fingerprint group row_key
kept_key node parent draw score found block word pool host paths shard rank start a.b""".split()


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_documents(corpus_dir: Path, texts: list, langs: list | None = None) -> str:
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
        "source": pa.array([None] * len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    return _write(corpus_dir, "documents", columns)


def write_embeddings(corpus_dir: Path, vectors: dict) -> str:
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    columns = {"vec_id": pa.array(vectors.keys(), pa.int64()), "embedding": embeddings}
    return _write(corpus_dir, "embeddings", columns)


def write_pages(corpus_dir: Path, pages: list[tuple]) -> str:
    columns = {
        "page_id": pa.array(range(len(pages)), pa.int64()),
        "url": pa.array([url for url, _ in pages], pa.string()),
        "html": pa.array([html for _, html in pages], pa.string()),
    }
    return _write(corpus_dir, "pages", columns)


def column(corpus_dir: str, table_name: str, column_name: str) -> list:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet")[column_name].to_pylist()


def _write(corpus_dir: Path, table_name: str, columns: dict) -> str:
    pq.write_table(pa.table(columns), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)
