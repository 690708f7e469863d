import math
import re
import zlib

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.corpora import (
    ALL_TEXTS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import language_id
from tillbook.llm.language_id import (
    language_predictions,
    predict_language,
    train_language_model,
)

REFERENCES = {"en": prose(1, 300), "xx": prose(2, 500)[::-1].replace("e", "é")}


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        *REFERENCES.items(),
        (None, "no label"),
        ("und", "none"),
        ("yy", "1"),
        ("zz", None),
    ]
    return train_language_model(
        spark.createDataFrame(labelled * 2, "lang string, text string")
    )


def normalize_letters(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


def brute_force_bits(text, reference):
    """Compute the encoding cost in bits by greedy cross-parsing with substring search."""
    reference = normalize_letters(reference)
    phrase = None
    num_phrases = 0
    for byte in normalize_letters(text):
        if phrase is None or phrase + bytes([byte]) not in reference:
            phrase, num_phrases = b"", num_phrases + 1
        phrase += bytes([byte])
    return num_phrases * math.log2(len(reference))


def test_predictions_match_brute_force(spark, model):
    texts = [
        prose(5),
        prose(6, 900),
        prose(7)[::-1].replace("e", "É"),
        "Zq",
        "中文 the 中",
    ]
    texts += [*REFERENCES.values(), *(prose(n, n % 3 + 1) * 400 for n in range(40))]
    predictions_df = create_documents_df(spark, texts).select(
        "doc_id", predict_language(col("text"), model)
    )
    assert [automaton.lang for automaton in model] == ["en", "xx"]
    for doc_id, predicted in rows(predictions_df):
        bits = sorted(
            (brute_force_bits(texts[doc_id], text), lang)
            for lang, text in REFERENCES.items()
        )
        score = pytest.approx(1 - bits[0][0] / bits[1][0])
        assert predicted == {"lang": bits[0][1], "score": score}


def test_held_out_accuracy(spark, sample_corpus):
    langs = corpora.column(sample_corpus, "documents", "lang")
    predictions = rows(language_predictions(spark, sample_corpus))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, held_out, _, _ in predictions
    )
    correct = [lang == langs[n] for n, held_out, lang, _ in predictions if held_out]
    assert len(predictions) == len(langs) and sum(correct) >= 0.98 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [
        "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "en" for n in range(30)
    ]
    corpus_dir = corpora.write_documents(tmp_path, ALL_TEXTS[:30], langs)
    assert {
        lang for _, _, lang, _ in rows(language_predictions(spark, corpus_dir))
    } == {"en"}


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    predictions = sorted(rows(language_predictions(spark, odd_corpus)))
    for text, (_, _, lang, score) in zip(ALL_TEXTS, predictions, strict=True):
        assert lang == ("en" if any(map(str.isalpha, text or "")) else "und")
        assert 0 <= score <= 1


def test_prediction_uses_full_text(spark, model):
    text = prose(8, 3000) + prose(9, 9000)[::-1].replace("e", "é")
    predictions_df = create_documents_df(spark, [text]).select(
        predict_language(col("text"), model)["lang"]
    )
    assert rows(predictions_df) == [("xx",)]


@pytest.mark.parametrize("trained", [True, False])
def test_filter_drops_rejected_rows_and_preserves_columns(spark, model, trained):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["word", None, "1 2 3", "word"], [1, 2, 3, 1])
    )
    filtered_df = language_id.filter_by_language_score(docs, model if trained else [])
    assert_same(filtered_df, [(1, "word", *["mine"] * len(CONFLICTING_COLUMNS))] * 2)


def test_empty_input_returns_no_predictions(spark, empty_corpus):
    assert rows(language_predictions(spark, empty_corpus)) == []
