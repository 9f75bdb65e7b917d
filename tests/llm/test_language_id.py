"""Test that languages and their proportions in unseen documents are predicted from text alone."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerloom.llm import queries
from ledgerloom.llm.language_id import (
    identify_languages,
    infer_mixtures,
    train_language_model,
)
from tests.builders import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.documents().where("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def unseen_text(corpus) -> dict[str, str]:
    """Sample held-out words per language, shuffled to break up foreign-language quotations."""
    high_quality_df = corpus.labels().where("doc_id % 2 = 1 and quality = 1")
    rows = rows_of(corpus.documents().join(high_quality_df, "doc_id"), "lang", "text")
    words_by_lang = defaultdict(list)
    for lang, text in rows:
        words_by_lang[lang] += text.split()
    return {
        lang: " ".join(Random(1).sample(words, 2000))
        for lang, words in words_by_lang.items()
    }


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, archives, corpus, tmp_path
):
    result_df = queries.document_languages(spark, archives["medium"])
    rows = result_df.join(corpus.documents(), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabeled_df = corpus.documents().withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabeled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(queries.document_languages(spark, str(tmp_path))) == rows_of(
        result_df
    )


def test_estimates_language_proportions_in_mixed_documents(spark, model, unseen_text):
    mixtures = [{"de": 1.0}, {"en": 0.3, "fr": 0.7}, {"de": 0.2, "en": 0.3, "es": 0.5}]
    texts = [
        " ".join(unseen_text[n][: int(6000 * s)] for n, s in m.items())
        for m in mixtures
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected = mixtures[row.doc_id]
        large_shares = {lang: share for lang, share in row.mixture if share > 0.04}
        assert large_shares == pytest.approx(expected, abs=0.04)
        assert (row.lang_pred, row.score) == max(
            row.mixture, key=lambda entry: entry.share
        )


def test_language_is_added_to_mixture_only_if_gain_exceeds_penalty():
    segment_scores = np.array([[0.0, -20.0, -30.0]] * 3 + [[-20.0, 0.0, -1.0]])
    gain = 20 + 3 * np.log(0.75) + np.log(0.25)
    shares = infer_mixtures(
        np.vstack([segment_scores] * 2),
        np.array([0, 4, 8]),
        gain + np.array([-0.1, 0.1]),
    )
    assert np.allclose(shares, [[0.75, 0.25, 0], [1, 0, 0]], atol=1e-6)


def test_unknown_script_predicts_known_language_with_zero_score(spark, model):
    (row,) = identify_languages(
        documents(spark, [(1, "这是一个测试句子 Проверка письма " * 9)]), model
    ).collect()
    assert row.lang_pred in model.languages and (row.score, row.mixture) == (
        0,
        [("und", 1)],
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(11, "12 + 3² = ?")], []], ids=["odd", "empty"]
)
def test_only_texts_without_letters_are_undetermined(spark, model, rows):
    result_df = identify_languages(documents(spark, rows), model)
    checks_df = result_df.selectExpr(
        "doc_id", "lang_pred != 'und'", "score between 0 and 1"
    )
    assert rows_of(checks_df) == sort_rows(
        (n, any(map(str.isalpha, t or "")), True) for n, t in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "text", None), (2, None, "en"), (3, "123", "fr")]]
)
def test_model_without_usable_training_data_predicts_undetermined(spark, rows):
    model = train_language_model(documents(spark, rows, SCHEMA))
    result_df = identify_languages(documents(spark, [(1, "some text")]), model)
    assert rows_of(result_df) == [(1, "und", 0.0, [])]


def test_language_ties_are_broken_alphabetically(spark):
    df = documents(
        spark, [(1, "the same text", "b"), (2, "the same text", "a")], SCHEMA
    )
    result_df = identify_languages(df, train_language_model(df))
    assert rows_of(result_df, "lang_pred") == [("a",)] * 2
