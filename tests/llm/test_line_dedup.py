import hashlib
import re

import duckdb
import pytest

from tests.compare import assert_same, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    with_conflicting_columns,
    write_documents,
)
from tillbook.llm.line_dedup import (
    LINE_DEDUP_SQL,
    drop_duplicate_lines,
    build_keep_bitmaps,
    line_dedup,
)


def get_deduplicated_texts(spark, texts, ids=None):
    result = drop_duplicate_lines(create_documents_df(spark, texts, ids)).orderBy(
        "doc_id", "text"
    )
    return [text for _, text in rows(result)]


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus", "empty_corpus"])
def test_line_dedup_matches_reference_sql(spark, request, like_a_cluster, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
    assert_same(
        line_dedup(spark, corpus_dir), connection.sql(LINE_DEDUP_SQL).fetchall()
    )


def test_dedup_keys_ignore_only_ascii_case_and_ascii_padding(spark):
    first = "Shared línea\n123456789\néééééééééé\nShared línea"
    second = (
        "\t SHARED línea\r\nSHARED LÍNEA\n\xa0Shared línea\n123456789\néééééééééé\n"
    )
    assert get_deduplicated_texts(spark, [first, second, "shared línea", None, ""]) == [
        first,
        "SHARED LÍNEA\n\xa0Shared línea\n123456789\n",
        "",
        None,
        "",
    ]


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = [f"line number {n}" for n in range(300)]
    docs = create_documents_df(
        spark, ["\n".join(lines[n] for n in (0, 63, 200)), "\n".join(lines)]
    )
    ((doc_id, _, keep_bitmap),) = rows(build_keep_bitmaps(docs))
    assert (doc_id, dict(keep_bitmap)) == (1, {0: 2**63 - 2, 3: ~(1 << 8)})


def test_frequent_line_is_kept_only_in_first_document(spark, tmp_path, like_a_cluster):
    texts = [
        f"the own line of {n}" + "\nthe common footer" * (n >= 7) for n in range(3000)
    ]
    expected = [
        (n, 1 + (n >= 7), int(n > 7), hashlib.sha256(text.encode()).hexdigest())
        for n, original in enumerate(texts)
        for text in [original if n == 7 else original.partition("\n")[0]]
    ]
    assert_same(line_dedup(spark, write_documents(tmp_path, texts)), expected)


def test_handles_duplicate_and_null_doc_ids(spark):
    texts = [
        "the shared line",
        "the shared line\nb",
        "the shared line\nb",
        "c\nthe shared line",
    ]
    result = get_deduplicated_texts(spark, [texts[0], *texts], ids=[None, 1, 2, 2, 2])
    assert result == ["the shared line", "the shared line", "b", "b", "c"]


def test_preserves_extra_columns_and_updates_n_chars(spark):
    docs = create_documents_df(
        spark, ["the shared line", "é\nthe shared line"]
    ).selectExpr("*", "7 n_chars")
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = [(0, "the shared line", 7, *extra_values), (1, "é", 1, *extra_values)]
    assert_same(drop_duplicate_lines(with_conflicting_columns(docs)), expected)


def test_plan_range_partitions_hashes_and_has_no_python_udfs(
    spark, sample_corpus, capsys
):
    line_dedup(spark, sample_corpus).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert re.search(
        r"Window.*\n.*Sort \[line_hash.*doc_id.*position.*\n.*rangepartitioning", plan
    )
