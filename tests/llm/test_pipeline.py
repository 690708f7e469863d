import corpus_pipeline
from tests.compare import rows
from tests.llm import corpora
from tests.llm.corpora import prose, with_conflicting_columns
from tests.llm.test_tokens import get_reference_ids
from tillbook.llm.corpus import read_table
from tillbook.session import materialize


def make_line(seed, num_words=60):
    return " ".join(prose(seed, num_words).split())


# The password below is a dummy test value.
TEXTS = [
    f"{make_line(0)}\nall rights reserved",
    f"{make_line(1)}\nAll Rights Reserved",
    None,
    "12 34 56",
    make_line(4, 3000),
    f"{make_line(4, 3000)} more",
    f"{make_line(6)} password=abc123xyz",
    make_line(7),
]
EXPECTED_TEXTS = {
    0: TEXTS[0],
    1: make_line(1),
    4: TEXTS[4],
    6: f"{make_line(6)} password=[SECRET]",
    7: TEXTS[7],
}


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    corpus_dir = corpora.write_documents(tmp_path, TEXTS, ["en"] * 7 + [None])
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    after_lang_id = {n: text for n, text in enumerate(TEXTS) if n not in (2, 3)}
    after_line_dedup = after_lang_id | {1: make_line(1)}
    after_doc_dedup = {n: text for n, text in after_line_dedup.items() if n != 5}
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [after_lang_id, after_line_dedup, after_doc_dedup, EXPECTED_TEXTS],
    ):
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        actual = sorted(rows(output_df.select("doc_id", "text", "n_chars")))
        assert actual == [(n, text, len(text)) for n, text in expected.items()]
        docs = output_df


def test_run_packs_all_retained_documents(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, corpora.write_documents(tmp_path, TEXTS))
    expected = {
        n: len(get_reference_ids(text, 1)) for n, text in EXPECTED_TEXTS.items()
    }
    assert dict(rows(pieces_df.groupBy("doc_id").sum("length"))) == expected


def test_run_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    texts_with_letters = {
        text for text in corpora.ALL_TEXTS if any(map(str.isalpha, text or ""))
    }
    packed_df = corpus_pipeline.run(spark, odd_corpus).select("doc_id").distinct()
    assert {corpora.ALL_TEXTS[n] for (n,) in rows(packed_df)} == texts_with_letters
    assert rows(corpus_pipeline.run(spark, empty_corpus)) == []
