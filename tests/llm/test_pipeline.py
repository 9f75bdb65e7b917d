"""Test that each pipeline stage drops only the synthetic documents injected for it."""

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from ledgerloom.storage.scratch import materialize
from tests.builders import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents

SCHEMA = "doc_id long, text string, lang string"


def test_each_stage_drops_only_its_target_documents(spark, archives, large_corpus):
    clean_labels_df = large_corpus.labels().where("quality = 1 and toxic = 0")
    long_docs_df = (
        large_corpus.documents()
        .join(clean_labels_df, "doc_id")
        .where("n_chars between 900 and 1500")
    )
    clean_rows = rows_of(long_docs_df.where("doc_id < 400"), "doc_id", "text", "lang")
    clean_rows = list(
        {text[-60:]: (n, text, lang) for n, text, lang in reversed(clean_rows)}.values()
    )
    text = clean_rows[0][1]
    injected_by_stage = {
        "toxicity": [
            (9001, f"{text} You stupid idiot, you worthless moron, you loser.", "en")
        ],
        "language_id": [
            (9002, "12345 !!!", "en"),
            (9003, None, None),
            (9004, "Совсем другой язык", None),
        ],
        "near_duplicates": [
            (9005, text, clean_rows[0][2]),
            (9006, f"{text} and more", None),
        ],
        "packing": [],
    }
    rows = clean_rows + [
        row for stage_rows in injected_by_stage.values() for row in stage_rows
    ]
    docs_df = documents(spark, rows, SCHEMA)
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, archives["large"]))
        expected_ids -= {row[0] for row in injected_by_stage[name]}
        assert {
            doc_id for (doc_id,) in rows_of(result_df, "doc_id")
        } == expected_ids, name
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df = result_df


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_only_removes_duplicates_when_labels_and_languages_are_missing(
    spark, corpus, tmp_path, rows
):
    docs_df = documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    corpus.labels().limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.where("start = 0").count() == len(
        {row for row in rows if row[0] != 5}
    )


def test_trained_filters_drop_blank_text_and_keep_long_text(spark, archives):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", when(col("doc_id") != 10, "xx")
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs_df = materialize(stage(spark, docs_df, archives["medium"]))
    actual = rows_of(docs_df, "doc_id", "text")
    assert all(text.strip() for _, text in actual) and EDGE_CASE_ROWS[-3] in actual
