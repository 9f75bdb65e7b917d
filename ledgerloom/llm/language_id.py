"""Language identification for documents that may be multilingual.

Each language is a distribution over hashed character n-grams. A document is split into short
segments, each drawn from one language according to the document's mixture weights, which are
estimated by expectation-maximisation. Languages are added greedily while the log-likelihood gain
exceeds a penalty, as in Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents" (2014). A uniform distribution models all unseen languages.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.llm.ngrams import hash_character_ngrams, to_code_points
from ledgerloom.llm.ragged import Ragged, lengths_to_offsets, expand_spans
from ledgerloom.llm.tasks import (
    apply_batched_udf,
    bounded_batches,
    to_struct_array,
    sanitize_text,
)

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
# Each language adds half a megabyte to the model, which is shipped to every task.
MAX_LANGUAGES = 256
SEGMENT_CHARACTERS = 64
# Weight of the uniform distribution mixed into each language, so no n-gram has zero probability.
SMOOTHING = 0.01
# Log-likelihood gain required to add a language, as a multiple of log(text length).
PENALTY = 3.0
EM_STEPS = 12

# Cap on a segment's log-likelihood ratio against a language, to prevent underflow to zero.
_MAX_LOG_RATIO = 60.0
_PADDING = max(ORDERS) - 1
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket log probabilities, relative to uniform, for each of the sorted ``languages``."""

    languages: list[str]
    log_ratios: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Predict a text's ``lang_pred``, its share as ``score``, and the full ``mixture``.

        ``lang_pred`` is the trained language with the largest share, with ties broken by likelihood
        and then by language order. The mixture may also give a share to "und" for text that matches
        no trained language. The prediction is "und", with score 0 and an empty mixture, if the text
        is null or has no letters, or if the model has no languages.
        """
        return apply_batched_udf(
            self._identify_batch, sanitize_text(text), _PREDICTION_SCHEMA, 2**19
        )

    def _identify_batch(self, texts: pa.Array) -> pa.Array:
        letters = _normalize_letters(texts)
        segment_offsets, log_likelihoods = self._segment_likelihoods(letters)
        shares = infer_mixtures(
            log_likelihoods, segment_offsets, PENALTY * np.log(letters.lengths)
        )
        scorable = (letters.lengths > _PADDING) & bool(self.languages)
        shares[~scorable] = 0

        totals = np.add.reduceat(log_likelihoods, segment_offsets[:-1])
        best_lang = np.full(len(texts), len(self.languages))
        if scorable.any():
            best_lang[scorable] = np.lexsort(
                (-totals[scorable, :-1], -shares[scorable, :-1])
            )[:, 0]
        labels = pa.array([*self.languages, UNDETERMINED])
        components = to_struct_array(
            lang=labels.take(shares.nonzero()[1]), share=shares[shares > 0]
        )
        return to_struct_array(
            lang_pred=labels.take(best_lang),
            score=shares[np.arange(len(texts)), best_lang],
            mixture=pa.ListArray.from_arrays(
                lengths_to_offsets((shares > 0).sum(axis=1)), components
            ),
        )

    def _segment_likelihoods(self, letters: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's segment offsets and one row of log likelihoods per segment."""
        counts = -(-letters.lengths // SEGMENT_CHARACTERS)
        segment_indices = expand_spans(np.zeros_like(counts), counts)
        starts = (
            segment_indices * letters.lengths.repeat(counts) // counts.repeat(counts)
        )
        starts += letters.offsets[:-1].repeat(counts)
        sums = np.zeros((len(starts), len(self.languages) + 1))
        for buckets in hash_character_ngrams(letters.values, ORDERS, BUCKET_BITS):
            for lang_index, log_ratios in enumerate(self.log_ratios):
                sums[:, lang_index] += np.add.reduceat(log_ratios.take(buckets), starts)
        # Average over the n-gram orders, since they all score the same characters.
        return lengths_to_offsets(counts), sums / len(ORDERS)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train on the n-grams of all rows with a non-null ``lang`` and a letter in ``text``."""
    labelled = documents.where(col("lang").isNotNull())
    languages = sorted(
        row.lang for row in labelled[["lang"]].distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages are supported")
    num_cells = len(languages) << BUCKET_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in bounded_batches(batches):
            letters = _normalize_letters(batch["text"])
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            row_starts = (lang_ids << BUCKET_BITS).repeat(letters.lengths)
            weights = (
                (letters.lengths > _PADDING).astype(np.int64).repeat(letters.lengths)
            )
            for buckets in hash_character_ngrams(letters.values, ORDERS, BUCKET_BITS):
                np.add.at(counts, row_starts + buckets, weights)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = labelled.select(sanitize_text().alias("text"), "lang").mapInArrow(
        count_ngrams, "cell long, count long"
    )
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(table["cell"].to_numpy(), table["count"].to_numpy(), num_cells)
    counts = counts.reshape(len(languages), 1 << BUCKET_BITS)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    ratios = counts[nonzero_rows] / counts[nonzero_rows].mean(axis=1, keepdims=True)
    log_ratios = np.log((1 - SMOOTHING) * ratios + SMOOTHING).astype(np.float32)
    return LanguageModel([languages[row] for row in nonzero_rows], log_ratios)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the prediction fields of ``LanguageModel.identify``.

    Predictions depend only on ``text``, which is not truncated. Duplicate rows get the same
    prediction, other columns are ignored, and empty input produces an empty result.
    """
    return documents.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.*"
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, segment_offsets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Estimate each text's language shares, adding only languages whose gain exceeds its penalty.

    ``log_likelihoods`` has one row per segment, and ``segment_offsets`` delimits each text's rows.
    """
    relative_ll = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    relative_ll = np.maximum(relative_ll, -_MAX_LOG_RATIO)
    initial_langs = np.add.reduceat(relative_ll, segment_offsets[:-1]).argmax(axis=1)
    shares = np.eye(relative_ll.shape[1])[initial_langs]
    active = np.arange(len(initial_langs))
    segment_counts = np.diff(segment_offsets)
    for _ in range(relative_ll.shape[1] - 1):
        # Try the language with the largest total gain on segments it fits better than the mixture.
        active_ll = relative_ll[
            expand_spans(segment_offsets[active], segment_counts[active])
        ]
        mixture_ll = _compute_mixture_log_likelihoods(
            active_ll, shares[active], segment_counts[active]
        )
        starts = lengths_to_offsets(segment_counts[active])[:-1]
        potential_gain = np.add.reduceat(
            np.maximum(active_ll - mixture_ll[:, None], 0), starts
        )
        potential_gain[shares[active] > 0] = 0
        can_improve = potential_gain.max(axis=1) > penalties[active]
        baseline_ll = np.add.reduceat(mixture_ll, starts)[can_improve]
        active_ll = active_ll[can_improve.repeat(segment_counts[active])]
        active = active[can_improve]

        candidate_mask = shares[active] > 0
        candidate_mask[
            np.arange(len(active)), potential_gain[can_improve].argmax(axis=1)
        ] = True
        trial_shares, trial_ll = _expectation_maximisation(
            active_ll, candidate_mask, segment_counts[active]
        )
        accepted = trial_ll - baseline_ll > penalties[active]
        active = active[accepted]
        shares[active] = trial_shares[accepted]
        if not len(active):
            break
    return shares


def _compute_mixture_log_likelihoods(
    log_likelihoods: np.ndarray, shares: np.ndarray, segment_counts: np.ndarray
) -> np.ndarray:
    """Compute each segment's log likelihood under its text's mixture."""
    return np.log(
        (np.exp(log_likelihoods) * shares.repeat(segment_counts, axis=0)).sum(axis=1)
    )


def _expectation_maximisation(
    log_likelihoods: np.ndarray, candidate_mask: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's shares over its candidate languages; return shares and log likelihoods."""
    likelihoods = np.exp(log_likelihoods)
    starts = lengths_to_offsets(segment_counts)[:-1]
    shares = candidate_mask / candidate_mask.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        joint = likelihoods * shares.repeat(segment_counts, axis=0)
        shares = (
            np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), starts)
            / segment_counts[:, None]
        )
    return shares, np.add.reduceat(
        _compute_mixture_log_likelihoods(log_likelihoods, shares, segment_counts),
        starts,
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, np.uint32(ord(" "))
    )


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Lowercase and pad each text, collapsing each run of non-letters into a single space."""
    code_points = to_code_points(pc.utf8_lower(texts), _PADDING)
    letters = _build_letter_table().take(code_points.values)
    keep_mask = letters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[code_points.offsets[:-1, None] + np.arange(_PADDING)] = True
    return code_points.holding(letters).where(keep_mask)
