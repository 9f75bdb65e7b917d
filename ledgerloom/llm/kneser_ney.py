"""A word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The counts grow with the training corpus, so they stay sharded across the cluster. A trigram
(u, v, w) is keyed in the order v, u, w and range-partitioned by key. Each shard therefore holds
complete contexts (u, v), along with the bigram counts for its words v. Scoring routes each trigram
to its shard, where a single join with those counts gives the fully interpolated probability.

To handle skew, a frequent v spans many shards, and a hot shard is served by several tasks.

The vocabulary is open. A frequent word maps to one id through a lookup table small enough for every
task. Any other word is encoded as two subword ids, a head and a tail derived from its hash, so it
keeps its own counts. This lets the model distinguish even low-resource languages from gibberish.
Perplexity is per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
)

from ledgerloom.llm import parcels
from ledgerloom.llm.ngrams import WordSpans
from ledgerloom.llm.ragged import Ragged, lengths_to_offsets, find_run_offsets
from ledgerloom.llm.tasks import group_by_shard, map_batches, sanitize_text
from ledgerloom.storage.scratch import Scratch, materialize

WORD_BITS = 18
# ANY is the placeholder for u in a bigram key.
ANY, START, END, FIRST_HEAD = range(4)
# Number of hash buckets for each of the head and tail subword ids.
SUBWORD_BUCKETS = 2**15
FIRST_TAIL_ID = FIRST_HEAD + SUBWORD_BUCKETS
FIRST_WORD_ID = FIRST_TAIL_ID + SUBWORD_BUCKETS
MAX_VOCABULARY_WORDS = 2**WORD_BITS - FIRST_WORD_ID
# Words seen once are encoded as subwords, so the model learns the out-of-vocabulary rate.
MIN_WORD_COUNT = 2
# Default discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])

# Partition sizing only; these do not affect perplexities.
SHARD_WORDS = 2**20
LOOKUPS_PER_TASK = 2**20
SCORING_PASSES = 2

_WORD_MASK = 2**WORD_BITS - 1
_U_BITS = _WORD_MASK << WORD_BITS
# Fixed-point unit for log probabilities, which makes their sum independent of order.
_LOG_UNIT = 2.0**-20
_COPIES_PER_TASK = 64
# A byte limit smaller than any row, which forces one row per batch.
_SINGLE_ROW_BATCH_LIMIT = 1


@dataclass(frozen=True)
class Vocabulary:
    """The ``hashes`` of in-vocabulary words and the approximate ``counts`` of each token id."""

    hashes: pd.Index
    counts: np.ndarray

    def spell(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids: one per in-vocabulary word, two for any other word."""
        words = _hash_words(texts)
        ids = self.hashes.get_indexer(words.values) + FIRST_WORD_ID
        oov_indices = np.flatnonzero(ids < FIRST_WORD_ID)
        heads, tails = np.divmod(
            words.values[oov_indices] % SUBWORD_BUCKETS**2, SUBWORD_BUCKETS
        )
        ids[oov_indices] = FIRST_TAIL_ID + tails
        offsets = words.offsets + oov_indices.searchsorted(words.offsets)
        return Ragged(np.insert(ids, oov_indices, FIRST_HEAD + heads), offsets)

    def trigrams(self, texts: pa.Array) -> Ragged:
        """Return each text's trigram keys, one per token including END. Blank texts have none."""
        ids = self.spell(texts)
        ids = ids.followed_by(END, (ids.lengths > 0).astype(int))
        w = ids.values
        v = np.where(np.roll(w, 1) == END, START, np.roll(w, 1))
        u = np.where(v == START, START, np.roll(v, 1))
        return ids.holding(v << 2 * WORD_BITS | u << WORD_BITS | w)

    def shard_limits(self, shard_words: int) -> np.ndarray:
        """Return key boundaries that evenly shard the corpus, assuming u and v are independent."""
        cum_counts = lengths_to_offsets(self.counts)
        num_shards = parcels.compute_shard_count(cum_counts[-1], shard_words)
        targets = np.arange(1, num_shards) * (cum_counts[-1] / num_shards)
        v = np.searchsorted(cum_counts, targets, "right") - 1
        u = np.searchsorted(
            cum_counts[1:-1],
            (targets - cum_counts[v]) / self.counts[v] * cum_counts[-1],
        )
        return np.unique(
            [0, *(v << 2 * WORD_BITS | u << WORD_BITS), 1 << 3 * WORD_BITS]
        )


class CountTable:
    """Discounted probabilities for one n-gram order. Requires sorted keys and complete contexts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        offsets = find_run_offsets(keys >> WORD_BITS)
        key_discounts = discounts[np.minimum(counts, 3)]
        totals = Ragged(counts, offsets).sums(float)
        self._keys = keys
        self._contexts = keys[offsets[:-1]] >> WORD_BITS
        self._discounted = (counts - key_discounts) / totals.repeat(np.diff(offsets))
        self._freed = Ragged(key_discounts, offsets).sums(float) / totals

    def interpolate(self, keys: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
        """Return the probability of each key's last word, interpolated with the ``lower`` order."""
        backoff_weights = _look_up(
            self._contexts, self._freed, keys >> WORD_BITS, missing=1.0
        )
        return (
            _look_up(self._keys, self._discounted, keys, missing=0.0)
            + backoff_weights * lower
        )


@dataclass(frozen=True)
class Smoothing:
    """Global model parameters shared by all shards. ``unigrams`` holds one probability per id."""

    unigrams: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray

    def answer(self, requests: pa.Table, counts: pa.Table) -> pa.Table:
        """Join one shard's requested trigrams to its counts and sum log probabilities per text."""
        keys, text_keys = parcels.deserialize_columns(
            requests["parcel"], "key", "text_key"
        )
        ngram_keys, totals = _sum_by_key(
            *parcels.deserialize_columns(counts["parcel"], "key", "count")
        )
        is_bigram = ngram_keys & _U_BITS == ANY
        bigrams = CountTable(
            ngram_keys[is_bigram], totals[is_bigram], self.bigram_discounts
        )
        trigrams = CountTable(
            ngram_keys[~is_bigram], totals[~is_bigram], self.trigram_discounts
        )
        ids = keys & _WORD_MASK
        bigram_probs = bigrams.interpolate(keys & ~_U_BITS, self.unigrams[ids])
        log_units = np.rint(
            np.log(trigrams.interpolate(keys, bigram_probs)) / _LOG_UNIT
        )
        text_indices, unique_text_keys = pd.factorize(text_keys)
        sums = np.bincount(text_indices, log_units).astype(np.int64)
        is_head = (FIRST_HEAD <= ids) & (ids < FIRST_TAIL_ID)
        word_counts = np.bincount(
            text_indices[~is_head], minlength=len(unique_text_keys)
        )
        return pa.table(
            {"text_key": unique_text_keys, "log_units": sums, "words": word_counts}
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``counts`` holds persisted payloads for the shards bounded by ``limits``."""

    vocabulary: Vocabulary
    limits: np.ndarray
    counts: DataFrame
    smoothing: Smoothing

    def perplexities(
        self,
        texts: DataFrame,
        passes: int = SCORING_PASSES,
        lookups_per_task: int = LOOKUPS_PER_TASK,
    ) -> DataFrame:
        """Compute the ``perplexity`` of each ``text_key`` whose ``text`` has at least one word.

        Duplicate texts share a key. Scoring runs in several ``passes``, so that only a fraction of
        the corpus's trigrams is on the executors' disks at any time.
        """
        spark, texts = texts.sparkSession, texts.select(sanitize_text(), "text_key")
        tasks = lengths_to_offsets(
            self._lookups(texts) // (passes * lookups_per_task) + 1
        )
        counts = self.counts.mapInArrow(
            partial(_replicate_to_tasks, tasks), parcels.SHARD_PAYLOAD_SCHEMA
        )
        request_fn = partial(_build_lookup_requests, self.vocabulary)
        partition_fn = partial(_partition_requests, tasks)
        smoothing = self.smoothing

        def score_pass(pass_index: int) -> DataFrame:
            pass_texts = texts.where(pmod("text_key", lit(passes)) == pass_index)
            requests = parcels.partition_records(
                pass_texts, request_fn, self.limits, partition_fn
            )
            cogrouped = group_by_shard(requests, tasks[-1]).cogroup(
                group_by_shard(counts, tasks[-1])
            )
            sums = cogrouped.applyInArrow(
                lambda task_requests, task_counts: smoothing.answer(
                    task_requests, task_counts
                ),
                "text_key long, log_units long, words long",
            )
            # Duplicates in other batches scale both sums equally, so the mean is unaffected.
            mean = F.sum("log_units") / F.sum("words") * _LOG_UNIT
            return materialize(
                sums.groupBy("text_key").agg(exp(-mean).alias("perplexity"))
            )

        with parcels.eager_shuffle_cleanup(spark):
            return reduce(DataFrame.union, map(score_pass, range(passes)))

    def _lookups(self, texts: DataFrame) -> np.ndarray:
        """Count the trigram lookups that ``texts`` sends to each shard."""
        vocabulary, bounds = self.vocabulary, self.limits

        def count_lookups(batch: pa.Array, _text_keys: pa.Array) -> pa.RecordBatch:
            keys = np.sort(vocabulary.trigrams(batch.unique()).values)
            shard_ids = np.searchsorted(bounds, keys, "right") - 1
            offsets = find_run_offsets(shard_ids)
            return pa.record_batch(
                {"index": shard_ids[offsets[:-1]], "count": np.diff(offsets)}
            )

        partial_counts = map_batches(texts, count_lookups, "index long, count long")
        return _sum_by_index(partial_counts, len(bounds) - 1)


def train_kneser_ney(
    corpus: DataFrame,
    table_words: int = MAX_VOCABULARY_WORDS,
    shard_words: int = SHARD_WORDS,
) -> KneserNeyModel:
    """Train on all trigrams of a reference ``corpus``, treating each ``text`` as one sequence.

    Text is split on ASCII whitespace and ASCII-lowercased. Up to ``table_words`` of the most
    frequent words get their own id, with ties included or excluded together; the rest are encoded
    as subwords. If the corpus is empty, every text gets the same perplexity.
    """
    spark = corpus.sparkSession
    texts = corpus.select(sanitize_text())
    with parcels.eager_shuffle_cleanup(spark), Scratch(spark) as scratch:
        vocabulary = _build_vocabulary(
            texts, min(table_words, MAX_VOCABULARY_WORDS), scratch
        )
        bounds = vocabulary.shard_limits(shard_words)

        def count_predecessors(payloads: pa.Array) -> pa.RecordBatch:
            (keys,) = parcels.deserialize_columns(payloads, "key")
            records = _counted(keys & ~_U_BITS)
            return parcels.to_payload_batch(
                parcels.split(records, bounds[:-1], bounds[1:])
            )

        partial_counts = parcels.partition_records(
            texts, lambda batch: _counted(vocabulary.trigrams(batch).values), bounds
        )
        trigrams = scratch.keep(
            scratch.store(_aggregate_counts_by_shard(partial_counts, len(bounds) - 1))
        )
        continuation_counts = map_batches(
            trigrams[["parcel"]],
            count_predecessors,
            parcels.SHARD_PAYLOAD_SCHEMA,
            _SINGLE_ROW_BATCH_LIMIT,
        )
        bigrams = scratch.keep(
            scratch.store(
                _aggregate_counts_by_shard(continuation_counts, len(bounds) - 1)
            )
        )
        replicas = scratch.keep(
            scratch.store(_replicate_boundary_bigrams(bigrams, bounds))
        )
        counts = trigrams.union(bigrams).drop("frequencies").union(replicas)
        smoothing = Smoothing(
            _compute_unigram_probabilities(bigrams, len(vocabulary.counts)),
            _estimate_discounts_from_totals(bigrams),
            _estimate_discounts_from_totals(trigrams),
        )
    return KneserNeyModel(vocabulary, bounds, counts, smoothing)


def estimate_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts-of-counts for 1 to 4."""
    if not frequencies.all():
        return FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    base = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = counts - (counts + 1) * base * frequencies[1:] / frequencies[:-1]
    return np.append(0.0, discounts) if (discounts > 0).all() else FALLBACK_DISCOUNTS


def _hash_words(texts: pa.Array) -> Ragged:
    hashes = WordSpans(pc.ascii_lower(texts)).hashes()
    return hashes.holding(hashes.values.view(np.int64))


def _build_vocabulary(
    texts: DataFrame, table_words: int, scratch: Scratch
) -> Vocabulary:
    def count_words(batch: pa.Array) -> pa.RecordBatch:
        hashes, counts = np.unique(_hash_words(batch).values, return_counts=True)
        return pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = map_batches(texts, count_words, "hash long, count long")
    word_counts, metrics = scratch.store_observing(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")),
        running=coalesce(F.sum("count"), lit(0)),
    )
    # Safe to collect: a corpus of N words has at most sqrt(2N) distinct counts.
    histogram = (
        word_counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by("count")
    )
    over_limit = histogram["words"].to_numpy()[::-1].cumsum()[::-1] > table_words
    min_count = max(
        int(histogram["count"].to_numpy()[over_limit].max(initial=0)) + 1,
        MIN_WORD_COUNT,
    )
    top_words = word_counts.where(col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("hash", "ascending")])
    counts = np.concatenate(
        [np.ones(FIRST_WORD_ID, np.int64), top_words["count"].to_numpy()]
    )
    counts[FIRST_HEAD:FIRST_WORD_ID] = (
        metrics["running"] - counts[FIRST_WORD_ID:].sum()
    ) // SUBWORD_BUCKETS
    return Vocabulary(pd.Index(top_words["hash"].to_numpy()), counts)


def _counted(keys: np.ndarray) -> pa.Table:
    return pa.table(np.unique(keys, return_counts=True), ["key", "count"])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], Ragged(counts[order], offsets).sums(np.int64)


def _count_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _aggregate_counts_by_shard(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Sum counts into one ``parcel`` per ``shard``, with the ``frequencies`` of totals 1 to 4."""

    def merge_counts(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for chunk in parcels.iter_payload_chunks(batches):
            chunk_keys, chunk_counts = parcels.deserialize_columns(
                chunk, "key", "count"
            )
            keys, counts = _sum_by_key(
                np.append(keys, chunk_keys), np.append(counts, chunk_counts)
            )
        row = parcels.to_payload_batch(
            [(group_key[0].as_py(), pa.table({"key": keys, "count": counts}))]
        )
        yield row.append_column("frequencies", pa.array([_count_frequencies(counts)]))

    schema = f"{parcels.SHARD_PAYLOAD_SCHEMA}, frequencies array<long>"
    return group_by_shard(partial_counts, num_shards).applyInArrow(merge_counts, schema)


def _replicate_boundary_bigrams(bigrams: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Replicate a word's bigrams from its first shard to the other shards that the word spans."""

    def extract_last_word_bigrams(
        payloads: pa.Array, shard_ids: pa.Array
    ) -> pa.RecordBatch:
        keys, counts = parcels.deserialize_columns(payloads, "key", "count")
        words = keys >> 2 * WORD_BITS
        records = pa.table({"key": keys, "count": counts}).filter(words == words[-1])
        last_shard = bounds.searchsorted((words[-1] + 1) << 2 * WORD_BITS) - 1
        row = parcels.to_payload_batch([(shard_ids[0].as_py() + 1, records)])
        return row.append_column("last", pa.array([last_shard]))

    shard, last_shard = col("shard"), col("last")
    schema = f"{parcels.SHARD_PAYLOAD_SCHEMA}, last long"
    block_end = least(shard + _COPIES_PER_TASK - 1, last_shard)
    return (
        map_batches(
            bigrams["parcel", "shard"],
            extract_last_word_bigrams,
            schema,
            _SINGLE_ROW_BATCH_LIMIT,
        )
        .where(shard <= last_shard)
        .withColumn(
            "shard", explode(sequence(shard, last_shard, lit(_COPIES_PER_TASK)))
        )
        .repartition("shard")
        .select(explode(sequence(shard, block_end)).alias("shard"), "parcel")
    )


def _sum_by_index(counts: DataFrame, size: int) -> np.ndarray:
    table = counts.groupBy("index").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[table["index"].to_numpy()] = table["count"].to_numpy()
    return totals


def _estimate_discounts_from_totals(totals: DataFrame) -> np.ndarray:
    frequencies = totals.select(posexplode("frequencies").alias("index", "count"))
    return estimate_discounts(_sum_by_index(frequencies, 4))


def _compute_unigram_probabilities(bigrams: DataFrame, vocab_size: int) -> np.ndarray:
    """Compute each id's continuation probability from its number of distinct predecessors."""

    def count_predecessors(payloads: pa.Array) -> pa.RecordBatch:
        (keys,) = parcels.deserialize_columns(payloads, "key")
        counts = np.bincount(keys & _WORD_MASK)
        return pa.record_batch(
            {"index": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        bigrams[["parcel"]], count_predecessors, "index long, count long"
    )
    counts = _sum_by_index(partial_counts, vocab_size)
    discounts = estimate_discounts(_count_frequencies(counts))
    table = CountTable(np.flatnonzero(counts), counts[counts > 0], discounts)
    # The prior is uniform, except that END is as unlikely as a word encoded with two ids.
    prior = np.full(vocab_size, 1 / (vocab_size - FIRST_HEAD))
    prior[[ANY, START, END]] = 0, 0, prior[END] ** 2
    return table.interpolate(np.arange(vocab_size), lower=prior / prior.sum())


def _replicate_to_tasks(
    tasks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate a shard's counts to each of its tasks, whose ids start at ``tasks[shard]``."""
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            for task in range(tasks[shard], tasks[shard + 1]):
                yield pa.record_batch(
                    {"shard": [task], "parcel": batch["parcel"][row : row + 1]}
                )


def _build_lookup_requests(
    vocabulary: Vocabulary, texts: pa.Array, text_keys: pa.Array
) -> pa.Table:
    """Return the trigrams of a batch's distinct texts, sorted by trigram key."""
    unique_text_keys, first_indices = np.unique(text_keys.to_numpy(), return_index=True)
    keys = vocabulary.trigrams(texts.take(first_indices))
    order = np.argsort(keys.values)
    return pa.table(
        {"key": keys.values, "text_key": unique_text_keys.repeat(keys.lengths)}
    ).take(order)


def _partition_requests(
    tasks: np.ndarray, requests: parcels.ShardBatches
) -> parcels.ShardBatches:
    for shard, batch in requests:
        task_ids = tasks[shard] + batch["text_key"].to_numpy() % (
            tasks[shard + 1] - tasks[shard]
        )
        for task in pd.unique(task_ids).tolist():
            yield task, batch.filter(task_ids == task)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys,
        np.append(values, 0)[indices],
        missing,
    )
