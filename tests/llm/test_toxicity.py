"""Tests for toxicity grading with ordinal regression. All insults are invented words."""

from random import Random

import numpy as np
import pytest

from ledgerloom.llm.fitting import SparseRows
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.toxicity import (
    fit_cumulative_link,
    grade_toxicity,
    train_toxicity_model,
)
from tests.builders import make_df, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = {
    0: "",
    1: "grumpling",
    2: "grumpling snarfwit",
    5: "Snarfwit, vilegob grumpling vilegob!",
}


def generate_text_with_toxicity(seed: int, grade: int) -> str:
    return f"{generate_text(seed, Random(seed).randint(20, 80))} {INSULTS[grade]} {generate_text(-seed, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate([0, 0, 0, 1, 2, 5] * 60))
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text_with_toxicity(doc_id, grade))
            for doc_id, grade in grades
        ],
    )
    return train_toxicity_model(
        docs_df, make_df(spark, LABEL_SCHEMA, [*grades, (None, 1), (3, None)])
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    sparse_features = SparseRows(
        Ragged.from_lists([range(3)] * 20_000, int), features.ravel()
    )
    assert np.allclose(
        fit_cumulative_link(sparse_features, levels, 3),
        [weights, thresholds],
        atol=0.08,
    )


def test_predicts_grade_and_severity_for_unseen_text(spark, model):
    rows = [
        (grade, generate_text_with_toxicity(seed, grade))
        for grade in INSULTS
        for seed in range(1000, 1020)
    ]
    graded_rows = grade_toxicity(documents(spark, rows), model).collect()
    assert np.all(np.diff(model.thresholds) > 0)
    for row in graded_rows:
        assert (row.grade, row.kept) == (row.doc_id, row.doc_id == 0)
        assert row.severity == pytest.approx(np.dot(row.probabilities, list(INSULTS)))
        assert row.severity == pytest.approx(row.doc_id, abs=0.5)
        assert sum(row.probabilities) == pytest.approx(1)


def test_binary_labels_yield_grades_that_increase_with_insult_count(spark):
    def make_text(seed: int) -> str:
        return generate_text(seed, 80) + " snarfwit" * [0, 0, 0, 1, 4, 12][seed % 6]

    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n % 6 > 2)) for n in range(300)])
    docs_df = documents(spark, [(n, make_text(n)) for n in range(306)])
    graded_df = grade_toxicity(
        docs_df.where("doc_id >= 300"), train_toxicity_model(docs_df, labels_df)
    )
    assert [grade for _, grade in rows_of(graded_df, "doc_id", "grade")] == [
        0,
        0,
        0,
        1,
        2,
        3,
    ]


def test_detects_variants_of_known_insults_at_end_of_text(spark, model):
    docs_df = documents(
        spark, [(1, f"{generate_text(1, 200)} GRUMPLINGS... snarfwitted vilegobs " * 3)]
    )
    assert rows_of(grade_toxicity(docs_df, model), "kept") == [(False,)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_graded_non_toxic(spark, model, rows):
    graded_df = grade_toxicity(documents(spark, rows), model)
    assert rows_of(graded_df, "doc_id", "grade", "kept") == sort_rows(
        (doc_id, 0, True) for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    "labels, severity",
    [([], None), ([(4, 1)], None), ([(4, 1), (6, 0), (8, 0)], 1 / 3)],
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels, severity):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    graded_df = grade_toxicity(
        docs_df, train_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert rows_of(graded_df, "severity", "kept") == [
        (pytest.approx(severity), True)
    ] * len(EDGE_CASE_ROWS)


def test_rejects_toxic_and_keeps_clean_holdout_documents(large_corpus):
    docs_df = large_corpus.documents()
    labels_df = large_corpus.labels()
    model = train_toxicity_model(docs_df, labels_df.where("doc_id % 4 > 0"))
    holdout_df = labels_df.where("doc_id % 4 = 0 and quality = 1")
    graded_df = grade_toxicity(docs_df.join(holdout_df, "doc_id"), model).join(
        holdout_df, "doc_id"
    )
    toxic, kept = np.array(rows_of(graded_df, "toxic", "kept")).T
    assert kept[toxic == 0].mean() >= 0.99 and kept[toxic == 1].mean() <= 0.08
