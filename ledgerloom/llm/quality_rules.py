"""Score document quality with two heuristic rules and a calibrated logistic regression.

The features are hashed word 1- and 2-grams and character 2- and 3-grams. Margins are converted to
probabilities by Platt scaling on held-out examples, so the fixed thresholds keep their meaning
when the model is retrained.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerloom.llm.fitting import (
    SparseRows,
    collect_examples,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from ledgerloom.llm.ngrams import (
    WordSpans,
    hash_character_ngrams,
    to_code_points,
    hash_spans,
    hash_word_ngrams,
)
from ledgerloom.llm.ragged import Ragged, expand_spans
from ledgerloom.llm.tasks import apply_batched_udf, to_struct_array, sanitize_text

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

SAMPLE_ROWS = 2_500
SAMPLE_BYTES = 6 * 2**20
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
BUCKET_BITS = 17
# Feature layout: character buckets, word buckets, then one repetition feature per word n-gram order.
NUM_FEATURES = (2 << BUCKET_BITS) + len(WORD_ORDERS)
L2_PENALTY = 1e-3
ITERATIONS = 30
# Hold out every fifth example of each class for calibration.
CALIBRATION_STRIDE = 5

TEXT_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for hashed n-gram features. ``weights`` is None for an untrained model."""

    weights: np.ndarray | None = None
    bias: float = 0.0

    def probabilities(self, texts: pa.Array, word_hashes: Ragged) -> pa.Array:
        """Predict each text's probability of being good quality, or nulls if untrained."""
        if self.weights is None:
            return pa.nulls(len(texts), pa.float64())
        margins = sum(
            buckets.holding(self.weights.take(buckets.values)).sums(float) * value
            for buckets, value in _iter_ngram_features(texts, word_hashes)
        )
        return pa.array(sigmoid(margins + self.bias))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit on a sample of labelled documents, bounded by ``sample_rows`` and ``sample_bytes``.

    Labels above 0 are positive (good quality). Returns an untrained model unless the sample
    contains both classes.
    """
    sample = sample_labelled_documents(
        documents, labels, label_col, sample_rows, sample_bytes
    )
    features, label_values = collect_examples(sample, _build_feature_matrix)
    is_positive = label_values > 0
    if is_positive.all() or not is_positive.any():
        return QualityModel()
    held_out = np.zeros(len(is_positive), bool)
    for class_mask in (is_positive, ~is_positive):
        held_out[np.flatnonzero(class_mask)[1::CALIBRATION_STRIDE]] = True
    weights, bias = _fit_logistic(features, is_positive, ~held_out)
    slope, intercept = _fit_platt_scaling(
        (features.times(weights) + bias)[held_out], is_positive[held_out]
    )
    return QualityModel((slope * weights).astype(np.float32), slope * bias + intercept)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Compute ``TEXT_STAT_COLUMNS`` and quality results for each row of ``doc_id`` and ``text``.

    ``base_failed`` flags too few words or too many repeated words. ``probability`` is the model's
    prediction, and ``tier`` buckets it into "high", "medium" or "low" by the fixed thresholds; both
    are null for an untrained model. ``kept`` is true if the base rules pass and the tier is not low.

    Null text is treated as empty and fails the base rules. Texts are not truncated, duplicate rows
    get the same result, other columns are ignored, and empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        word_hashes = words.hashes()
        probability = model.probabilities(texts, word_hashes)
        return to_struct_array(
            **_compute_text_stats(words, word_hashes), probability=probability
        )

    schema = (
        ", ".join(f"{name} long" for name in TEXT_STAT_COLUMNS) + ", probability double"
    )
    scored_df = documents.select(
        "doc_id",
        apply_batched_udf(score_batch, sanitize_text(), schema).alias("measured"),
    )
    num_words = col("n_words")
    probability = col("probability")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    tier = (
        when(probability >= HIGH_QUALITY_THRESHOLD, "high")
        .when(probability >= KEEP_THRESHOLD, "medium")
        .when(probability.isNotNull(), "low")
    )
    return scored_df.select("doc_id", "measured.*").select(
        "doc_id",
        *TEXT_STAT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~tier.eqNullSafe("low")).alias("kept"),
        "probability",
        tier.alias("tier"),
    )


def _compute_text_stats(words: WordSpans, word_hashes: Ragged) -> dict[str, np.ndarray]:
    text = words.text
    is_char_start = (text.values & 0xC0) != 0x80
    return {
        "n_words": word_hashes.lengths,
        "word_chars": text.holding(words.in_word & is_char_start).sums(np.int64),
        "n_symbols": text.holding(_IS_SYMBOL.take(text.values)).sums(np.int64),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(word_hashes),
    }


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    text = words.text
    newlines = np.flatnonzero(text.values == ord("\n"))
    starts = np.sort(np.concatenate([text.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([text.offsets[1:], newlines]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    hashes = hash_spans(text.values, starts, ends - starts)
    lines = Ragged(hashes, np.searchsorted(starts, text.offsets))
    return lines.lengths - lines.distinct().lengths


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngrams = hash_word_ngrams(word_hashes, REPEAT_WINDOW)
    ngram_ids = (
        pa.array(ngrams.values + ngrams.owners(np.uint64)).dictionary_encode().indices
    )
    is_repeated = np.bincount(ngram_ids).take(ngram_ids) > 1
    repeat_starts = expand_spans(word_hashes.offsets[:-1], ngrams.lengths)[is_repeated]
    is_covered = np.zeros(len(word_hashes.values), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return word_hashes.holding(is_covered).sums(np.int64)


def _iter_ngram_features(
    texts: pa.Array, word_hashes: Ragged
) -> Iterator[tuple[Ragged, np.ndarray]]:
    """For each feature group, yield every text's hash buckets and the value added per entry.

    Values are normalized by the text's n-gram count. Each word n-gram counts once in its own
    bucket. Repeats go to one shared bucket per order, so the model can detect repetitive text
    regardless of vocabulary.
    """
    code_points = to_code_points(texts, max(CHARACTER_ORDERS) - 1)
    for buckets in hash_character_ngrams(
        code_points.values, CHARACTER_ORDERS, BUCKET_BITS
    ):
        yield code_points.holding(buckets), 1 / code_points.lengths
    for order in WORD_ORDERS:
        ngrams = hash_word_ngrams(word_hashes, order)
        buckets = (ngrams.values >> (64 - BUCKET_BITS)).astype(np.int32) + (
            1 << BUCKET_BITS
        )
        distinct = ngrams.holding(buckets).distinct()
        scale = 1 / np.maximum(ngrams.lengths, 1)
        yield distinct, scale
        repeat_buckets = Ragged(
            np.full(len(texts), NUM_FEATURES - order), np.arange(len(texts) + 1)
        )
        yield repeat_buckets, (ngrams.lengths - distinct.lengths) * scale


def _build_feature_matrix(texts: pa.Array) -> SparseRows:
    groups = list(_iter_ngram_features(texts, WordSpans(texts).hashes()))
    flat_idx = np.concatenate(
        [buckets.owners() * NUM_FEATURES + buckets.values for buckets, _ in groups]
    )
    values = np.concatenate(
        [value.repeat(buckets.lengths) for buckets, value in groups]
    )
    flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
    offsets = np.searchsorted(flat_idx, np.arange(len(texts) + 1) * NUM_FEATURES)
    return SparseRows(
        Ragged(flat_idx % NUM_FEATURES, offsets), np.bincount(inverse, values)
    )


def _fit_logistic(
    features: SparseRows, labels: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, float]:
    # Feature values are small, so scale by the prior's standard deviation to improve conditioning.
    prior_std = L2_PENALTY**-0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = prior_std * features.times(weights) + bias
        errors = (sigmoid(margins) - labels) * train_mask
        loss = (
            np.logaddexp(0, margins) - labels * margins
        ) @ train_mask + weights @ weights / 2
        return loss, np.append(
            prior_std * features.transposed_times(errors, NUM_FEATURES) + weights,
            errors.sum(),
        )

    params = minimize(objective, np.zeros(NUM_FEATURES + 1), ITERATIONS)
    return prior_std * params[:-1], params[-1]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the calibration slope and intercept. With few examples they stay close to 1 and 0."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    prior_mean = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        delta = params - prior_mean
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + delta @ delta / 2
        return loss, (sigmoid(logits) - targets) @ inputs + delta

    return minimize(objective, prior_mean, ITERATIONS)
