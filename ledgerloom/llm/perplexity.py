"""Filter documents by perplexity under a language model trained on trusted text.

A model assigns artificially low perplexity to its own training data. To avoid this leakage, texts
are hashed into folds, and each fold is scored by a model trained on the other folds' trusted text.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64

from ledgerloom.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from ledgerloom.llm.selection import having_key
from ledgerloom.operators.quantiles import (
    contains_percentile,
    with_cumulative_frequency,
)
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize

KEEP_PERCENT = 90
FOLDS = 2


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one good quality label and no bad or toxic labels."""
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"),
        coalesce(F.max("toxic"), lit(0)).alias("toxic"),
    )
    trusted_df = doc_labels_df.where((col("quality") > 0) & (col("toxic") == 0))
    return having_key(documents, col("doc_id"), trusted_df.select("doc_id"))


def train_fold_models(
    trusted_df: DataFrame, num_folds: int = FOLDS
) -> list[KneserNeyModel]:
    """Train one model per fold, holding out that fold's texts and their exact duplicates."""
    return [
        train_kneser_ney(trusted_df.where(_fold_id(num_folds) != fold))
        for fold in range(num_folds)
    ]


def evaluate_perplexity(
    documents: DataFrame,
    models: Sequence[KneserNeyModel],
    keep_percent: int = KEEP_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each row.

    The threshold is the exact ``keep_percent`` percentile per language, and rows at or below it
    are kept. Rows with a null language form their own group. ``models`` must either come from
    ``train_fold_models`` or be a single model whose training data is disjoint from ``documents``.

    Texts that are null or have no words get a null perplexity and are not kept. Texts are not
    truncated. Duplicate rows each count towards the percentile and get the same result. Other
    columns are ignored, and empty input produces an empty result.
    """
    keyed_df = documents.select(
        "doc_id", "lang", "text", xxhash64("text").alias("text_key")
    )
    fold_scores = (
        model.perplexities(keyed_df.where(_fold_id(len(models)) == fold))
        for fold, model in enumerate(models)
    )
    scored_df = materialize(
        skew_join(
            keyed_df.drop("text"),
            reduce(DataFrame.union, fold_scores),
            "text_key",
            "left",
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    scored_df = scored_df.withColumn("language", struct("lang"))
    histogram_df = (
        scored_df.where(col("perplexity").isNotNull())
        .groupBy("language", "perplexity")
        .agg(count("*").alias("frequency"))
    )
    thresholds_df = (
        with_cumulative_frequency(histogram_df, ["language"], "perplexity")
        .where(contains_percentile(keep_percent))
        .select("language", col("perplexity").alias("threshold"))
    )
    within_threshold = coalesce(col("perplexity") <= col("threshold"), lit(False))
    return skew_join(scored_df, materialize(thresholds_df), "language", "left").select(
        "doc_id", "lang", "perplexity", "threshold", within_threshold.alias("kept")
    )


def _fold_id(num_folds: int) -> Column:
    return pmod(F.hash("text"), lit(num_folds))
