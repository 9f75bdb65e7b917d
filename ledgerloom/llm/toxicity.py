"""Grade toxicity with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps each text to a score, and ordered thresholds divide scores into grades:
P(grade <= k) = sigmoid(threshold[k] - weights . features). The features are the unigrams, word
stems and bigrams whose frequency differs between grades.

Binary labels carry no severity information. Their toxic examples are therefore graded by how much
offensive language they contain, as scored by an initial fit to those labels.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    lit,
    log,
    struct,
    when,
)

from ledgerloom.llm.fitting import (
    SparseRows,
    collect_examples,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from ledgerloom.llm.ngrams import WordSpans, hash_word_ngrams
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.tasks import (
    apply_batched_udf,
    map_batches,
    to_struct_array,
    sanitize_text,
)

MAX_SEVERITY = 0.5
MAX_GRADES = 32
# Mild, moderate and severe.
TOXIC_BANDS = 3
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 48 * 2**20
STEM_BYTES = (4, 6)
MAX_FEATURES = 2**16
# Feature selection cutoffs: the likelihood-ratio statistic at p = 0.001, and document frequency.
MIN_CHI_SQUARE = 10.83
MIN_DOC_FREQUENCY = 3
RIDGE_PENALTY = 0.03
ITERATIONS = 100
# Length normalization divides features by sqrt(word count + LENGTH_DAMPING).
LENGTH_DAMPING = 100

_COUNTING_BATCH_BYTES = 2**21
_GRADE_SCHEMA = "severity double, grade long, probabilities array<double>"


@dataclass(frozen=True)
class Lexicon:
    """The selected feature ``hashes`` and their log rate ratios between grades (``contrasts``)."""

    hashes: pd.Index
    contrasts: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Return damped counts, scaled by contrast so ridge shrinks discriminative features less."""
        hashes, word_counts = _feature_hashes(texts)
        columns = self.hashes.get_indexer(hashes.values)
        columns, counts = hashes.holding(columns).where(columns >= 0).counted()
        lengths = (word_counts + LENGTH_DAMPING).repeat(columns.lengths)
        return SparseRows(
            columns, self.contrasts[columns.values] * np.sqrt(counts / lengths)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model with ascending ``grades`` and the ``thresholds`` between them."""

    grades: np.ndarray
    lexicon: Lexicon | None = None
    weights: np.ndarray | None = None
    thresholds: np.ndarray | None = None

    def grade(self, text: Column | str = "text") -> Column:
        """Predict the expected ``severity``, most likely ``grade`` and per-grade ``probabilities``.

        Null text is treated as empty. Returns null if the model was fit on fewer than two grades.
        """
        if self.lexicon is None:
            return lit(None).cast(f"struct<{_GRADE_SCHEMA}>")
        return apply_batched_udf(self._grade_batch, sanitize_text(text), _GRADE_SCHEMA)

    def _grade_batch(self, texts: pa.Array) -> pa.Array:
        margins = self.lexicon.features(texts).times(self.weights)
        probabilities = np.diff(
            sigmoid(self.thresholds - margins[:, None]), prepend=0, append=1
        )
        probability_lists = pa.FixedSizeListArray.from_arrays(
            probabilities.ravel(), len(self.grades)
        )
        return to_struct_array(
            severity=(probabilities * self.grades).sum(axis=1),
            grade=self.grades[probabilities.argmax(axis=1)],
            probabilities=probability_lists.cast(pa.list_(pa.float64())),
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    toxic_bands: int = TOXIC_BANDS,
) -> ToxicityModel:
    """Fit on a sample of labelled documents, bounded by ``sample_rows`` and ``sample_bytes``.

    Labels are integers that increase with severity, with at most ``MAX_GRADES`` distinct values.
    For binary labels, the higher class is split into up to ``toxic_bands`` equally sized grades.
    """
    sample = sample_labelled_documents(
        documents, labels, label_column, sample_rows, sample_bytes
    )
    label_counts = dict(sample.groupBy("label").count().orderBy("label").collect())
    grades = np.array(list(label_counts), np.int64)
    if len(grades) > MAX_GRADES:
        raise ValueError(
            f"{label_column} has {len(grades)} grades; at most {MAX_GRADES} are supported"
        )
    if len(grades) < 2:
        return ToxicityModel(grades)
    lexicon = _select_features(sample, label_counts)
    features, targets = collect_examples(sample, lexicon.features)
    num_features = len(lexicon.hashes)
    if len(grades) == 2:
        targets = targets + _assign_severity_bands(
            features, targets == grades[1], num_features, toxic_bands
        )
    grades, levels = np.unique(targets, return_inverse=True)
    return ToxicityModel(
        grades, lexicon, *fit_cumulative_link(features, levels, num_features)
    )


def is_acceptable_severity(
    severity: Column, max_severity: float = MAX_SEVERITY
) -> Column:
    """Return whether the expected severity is below ``max_severity`` or null."""
    return coalesce(severity < max_severity, lit(True))


def grade_toxicity(
    documents: DataFrame, model: ToxicityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Return each row's ``doc_id``, the fields of ``ToxicityModel.grade`` and a ``kept`` flag.

    Texts are not truncated, duplicate rows get the same grade, and ties resolve to the lower
    grade. Other columns are ignored, and empty input returns an empty result.
    """
    graded = documents.select("doc_id", model.grade().alias("graded")).select(
        "doc_id", "graded.*"
    )
    return graded.withColumn(
        "kept", is_acceptable_severity(col("severity"), max_severity)
    )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by penalised maximum likelihood. Levels start at 0."""
    counts = np.bincount(levels)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        # Thresholds are parameterized as the first threshold and the log of each subsequent gap.
        return np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        margins = features.times(weights)
        upper = cutpoints[levels + 1] - margins
        lower = cutpoints[levels] - margins
        gaps = np.diff(cutpoints)[1:-1]
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(-gap))
        loss = np.logaddexp(0, -upper).sum() + np.logaddexp(0, lower).sum()
        gap_factors = -np.expm1(-gaps)
        loss += RIDGE_PENALTY * (weights @ weights) / 2 - counts[1:-1] @ np.log(
            gap_factors
        )
        p_above, p_below = sigmoid(-upper), sigmoid(lower)
        threshold_grad = (
            np.bincount(levels, p_below)[1:] - np.bincount(levels, p_above)[:-1]
        )
        shift_grad = threshold_grad[::-1].cumsum()[::-1]
        log_gap_grad = (
            shift_grad[1:] - counts[1:-1] * (1 - gap_factors) / gap_factors
        ) * gaps
        weight_grad = (
            features.transposed_times(p_above - p_below, num_features)
            + RIDGE_PENALTY * weights
        )
        return loss, np.concatenate([weight_grad, shift_grad[:1], log_gap_grad])

    cumulative_probs = counts.cumsum()[:-1] / len(levels)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(num_features), log_odds[:1], np.log(np.diff(log_odds))]
    )
    params = minimize(objective, initial_params, ITERATIONS)
    return params[:num_features], unpack_thresholds(params)


def _assign_severity_bands(
    features: SparseRows, is_toxic: np.ndarray, num_features: int, num_bands: int
) -> np.ndarray:
    """Bucket toxic examples into zero-based bands by score quantile. Other examples get 0."""
    weights, _ = fit_cumulative_link(features, is_toxic.astype(int), num_features)
    scores = features.times(weights)
    band_edges = np.quantile(scores[is_toxic], np.arange(1, num_bands) / num_bands)
    return is_toxic * np.searchsorted(band_edges, scores)


def _feature_hashes(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the feature hashes and word count of each text."""
    words = WordSpans(pc.utf8_lower(texts), string.punctuation.encode())
    unigrams = words.hashes()
    stems = [
        unigrams.holding(words.hashes(n).values + n).where(words.lengths > n)
        for n in STEM_BYTES
    ]
    families = [unigrams, hash_word_ngrams(unigrams, 2), *stems]
    text_order = (
        np.arange(len(families) * len(texts)).reshape(len(families), -1).T.ravel()
    )
    hashes = (
        Ragged.stack(families)
        .take(text_order)
        .joined(np.arange(len(texts) + 1) * len(families))
    )
    return hashes.holding(hashes.values.view(np.int64)), unigrams.lengths


def _count_doc_frequencies(texts: pa.Array, labels: pa.Array) -> pa.RecordBatch:
    hashes = _feature_hashes(texts)[0].distinct()
    pairs = pa.table(
        {"hash": hashes.values, "label": labels.to_numpy().repeat(hashes.lengths)}
    )
    counts = pairs.group_by(["hash", "label"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return pa.record_batch(
        {name: counts[name].combine_chunks() for name in counts.column_names}
    )


def _select_features(sample: DataFrame, label_counts: dict[int, int]) -> Lexicon:
    """Select features significantly more common above some grade threshold than below (G-test)."""
    schema = "hash long, label long, count_all long"
    counts = map_batches(
        sample["text", "label"], _count_doc_frequencies, schema, _COUNTING_BATCH_BYTES
    )

    def score_split(grade: int) -> Column:
        p_above = sum(
            count for label, count in label_counts.items() if label >= grade
        ) / sum(label_counts.values())
        doc_frequency = F.sum("count_all")
        docs_above = F.sum(when(col("label") >= grade, col("count_all")).otherwise(0))
        docs_below = doc_frequency - docs_above
        g_statistic = 2 * sum(
            when(
                observed > 0, observed * log(observed / (doc_frequency * prior))
            ).otherwise(0)
            for observed, prior in ((docs_above, p_above), (docs_below, 1 - p_above))
        )
        # Smooth rare features with a pseudocount of one above the threshold and its equivalent below.
        contrast = log((docs_above + 1) / (docs_below * p_above / (1 - p_above) + 1))
        is_significant = (
            (docs_above >= MIN_DOC_FREQUENCY)
            & (contrast > 0)
            & (g_statistic >= MIN_CHI_SQUARE)
        )
        return when(
            is_significant,
            struct(g_statistic.alias("evidence"), contrast.alias("contrast")),
        )

    best_split = array_max(array(*map(score_split, list(label_counts)[1:])))
    significant = (
        counts.groupBy("hash")
        .agg(best_split.alias("test"))
        .dropna()
        .select("hash", "test.*")
    )
    top_features = (
        significant.orderBy(desc("evidence"), "hash").limit(MAX_FEATURES).toArrow()
    )
    return Lexicon(
        pd.Index(top_features["hash"].to_numpy()), top_features["contrast"].to_numpy()
    )
