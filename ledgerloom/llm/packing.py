"""Pack lexically similar documents into training sequences.

A document's terms are its token ids, weighted by BM25 using corpus-wide statistics. The inverted
index is sharded by document, co-locating documents that have the same top-weighted term.
Within a shard, the first document in a context window is the seed: its terms form a query that
ranks the shard's unused documents, and the top matches fill the window. The last match is split to
fit, and its remainder seeds the next window, so only a shard's final window can need padding.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.bpe import ID_TYPE, BytePairCodec
from ledgerloom.llm.ragged import Ragged, lengths_to_offsets, expand_spans
from ledgerloom.llm.tasks import (
    LARGE_BATCH_BYTES,
    apply_batched_udf,
    group_by_shard,
    map_batches,
    sanitize_text,
)
from ledgerloom.operators.skew import find_hot_keys
from ledgerloom.storage.scratch import Scratch

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
SHARD_TOKENS = 2**22
# Each document counts as at least this many tokens, which also bounds the documents per shard.
MIN_DOCUMENT_WEIGHT = 256
# Rows with more duplicates than this are salted to spread them across shards.
DUPLICATES_PER_SHARD = 64
SEQUENCES_PER_SHARD = 2**32
# Terms in more than this fraction of a shard's documents use a dense row instead of a posting list.
DENSE_TERM_THRESHOLD = 1 / 8

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " score double, ids binary"
)


@dataclass(frozen=True)
class Bm25Statistics:
    """Corpus statistics for BM25 scoring. ``idf`` has one entry per token id."""

    idf: np.ndarray
    mean_length: float

    def weigh(self, documents: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each document's distinct terms and their BM25 weights."""
        terms, counts = documents.counted()
        length_norm = (K1 * (1 - B + B * documents.lengths / self.mean_length)).repeat(
            terms.lengths
        )
        return terms, self.idf.take(terms.values) * counts * (K1 + 1) / (
            counts + length_norm
        )

    def heaviest_terms(self, documents: Ragged) -> np.ndarray:
        """Return each non-empty document's top-weighted term, breaking ties by lowest token id."""
        terms, weights = self.weigh(documents)
        starts = terms.offsets[:-1]
        max_idx = np.flatnonzero(
            weights == np.maximum.reduceat(weights, starts).repeat(terms.lengths)
        )
        return terms.values[max_idx[np.searchsorted(max_idx, starts)]]


class InvertedIndex:
    """Per-shard index from each term to the documents containing it and its BM25 weight in each.

    A few common terms account for most of the postings a query scans. These are stored as dense
    rows with one weight per document, so they can be summed without indirection.
    """

    def __init__(self, documents: Ragged, bm25: Bm25Statistics):
        self._terms, weights = bm25.weigh(documents)
        terms = self._terms.values
        doc_idx = self._terms.owners()
        doc_freqs = np.bincount(terms)
        self._is_common = doc_freqs > DENSE_TERM_THRESHOLD * len(documents)
        is_common = self._is_common.take(terms)

        self._row_numbers = self._is_common.cumsum() - 1
        self._rows = np.zeros((self._is_common.sum(), len(documents)), np.float32)
        self._rows[self._row_numbers.take(terms[is_common]), doc_idx[is_common]] = (
            weights[is_common]
        )

        term_order = np.flatnonzero(~is_common)[
            np.argsort(terms[~is_common], kind="stable")
        ]
        self._posted_documents = doc_idx[term_order]
        self._posted_weights = weights[term_order]
        self._list_lengths = np.where(self._is_common, 0, doc_freqs)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def scores(self, seed_idx: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's terms as the query."""
        query = self._terms[seed_idx]
        postings = expand_spans(self._list_starts[query], self._list_lengths[query])
        sparse_scores = np.bincount(
            self._posted_documents[postings],
            self._posted_weights[postings],
            len(self._terms),
        )
        dense_rows = self._row_numbers[query[self._is_common[query]]]
        return self._rows[dense_rows].sum(axis=0).astype(float) + sparse_scores


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    window: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``text`` into sequences of at most ``window`` tokens.

    Each document is tokenized and terminated with ``eos_id``, and each token belongs to exactly
    one chunk. Returns one row per chunk: its ``ids``, its ``start`` in the document, its
    ``length``, the document's ``doc_tokens``, its ``offset`` in sequence ``sequence_id``, and its
    BM25 ``score`` against that sequence's seed (null for the seed itself). ``shard_tokens``
    controls per-task memory use.

    Null text is treated as empty and produces only the EOS token. Every row is packed, including
    duplicates and rows with a null id. Score ties are broken by lowest ``doc_id``. Other columns
    are ignored, and empty input produces no chunks.
    """
    stored_type = np.min_scalar_type(max(codec.size, eos_id))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode_batch(texts)
        return (
            ids.holding(ids.values.astype(stored_type)).followed_by(eos_id).to_binary()
        )

    with Scratch(documents.sparkSession) as scratch:
        encoded_df, metrics = scratch.store_observing(
            documents.select(
                col("doc_id").cast("long"),
                xxhash64("doc_id", "text").alias("row_key"),
                apply_batched_udf(
                    encode, sanitize_text(), "binary", LARGE_BATCH_BYTES
                ).alias("ids"),
            ).withColumn("serial", monotonically_increasing_id()),
            documents=count("*"),
            mean_length=avg(_token_count(stored_type)),
            load=F.sum(_load(stored_type)),
        )
        scratch.keep(encoded_df)
    bm25 = _compute_corpus_statistics(
        encoded_df, stored_type, metrics["documents"], metrics["mean_length"]
    )
    pack = partial(_pack_shard, bm25, stored_type, window)
    sharded_df = _assign_shards(encoded_df, bm25, stored_type, shard_tokens)
    num_shards = (metrics["load"] or 0) // shard_tokens + 1
    return group_by_shard(sharded_df, num_shards).applyInArrow(
        lambda shard: pack(shard), CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks_df: DataFrame, window: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ordered ``doc_ids``, ``length`` and ``ids``.

    Token ids are padded to ``window`` unless the sequence length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    pad_length = when(bit_count("length") > 1, window - col("length")).otherwise(0)
    padding = array_repeat(
        lit(np.array(pad_id, ID_TYPE).tobytes()), pad_length.cast("int")
    )
    ids = aggregate(
        concat("pieces.ids", padding), lit(b""), lambda acc, x: concat(acc, x)
    )
    return sequences_df.select(
        "sequence_id", col("pieces.doc_id").alias("doc_ids"), "length", ids.alias("ids")
    )


def _token_count(stored_type: np.dtype) -> Column:
    return (octet_length("ids") / stored_type.itemsize).cast("long")


def _load(stored_type: np.dtype) -> Column:
    return greatest(_token_count(stored_type), lit(MIN_DOCUMENT_WEIGHT))


def _compute_corpus_statistics(
    encoded_df: DataFrame,
    stored_type: np.dtype,
    documents: int,
    mean_length: float | None,
) -> Bm25Statistics:
    """Compute IDF from document frequencies, collecting at most one row per vocabulary term."""

    def count_doc_freqs(ids: pa.Array) -> pa.RecordBatch:
        doc_freqs = np.bincount(Ragged.from_arrow(ids, stored_type).distinct().values)
        return pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    batch_counts_df = map_batches(
        encoded_df.select("ids"), count_doc_freqs, "term long, holders long"
    )
    table = (
        batch_counts_df.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(table["term"].to_numpy(), table["holders"].to_numpy())
    return Bm25Statistics(
        np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5)), mean_length or 1.0
    )


def _assign_shards(
    encoded_df: DataFrame,
    bm25: Bm25Statistics,
    stored_type: np.dtype,
    shard_tokens: int,
) -> DataFrame:
    """Range-partition documents by top-weighted term into shards of roughly equal load.

    Each term's range is sized by its documents' total load, so a very common term spans many shards.
    """

    def get_top_terms(ids: pa.Array) -> pa.Array:
        return pa.array(
            bm25.heaviest_terms(Ragged.from_arrow(ids, stored_type)), pa.int64()
        )

    hot_keys_df = find_hot_keys(encoded_df, "row_key", DUPLICATES_PER_SHARD)
    with_term_df = encoded_df.withColumn(
        "term", apply_batched_udf(get_top_terms, "ids", "long")
    )
    # The unpartitioned window and the broadcast have one row per term, bounded by vocabulary size.
    term_ranges_df = (
        with_term_df.groupBy("term")
        .agg(F.sum(_load(stored_type)).alias("load"))
        .withColumn(
            "load_before", F.sum("load").over(Window.orderBy("term")) - col("load")
        )
    )
    salted_hash = xxhash64("row_key", when(col("row_count").isNotNull(), col("serial")))
    position = col("load_before") + pmod(salted_hash, col("load"))
    return (
        with_term_df.join(broadcast(term_ranges_df), "term", "left")
        .join(broadcast(hot_keys_df), "row_key", "left")
        .select(
            floor(position / shard_tokens).alias("shard"), "doc_id", "row_key", "ids"
        )
    )


def _compute_retrieval_order(
    index: InvertedIndex, lengths: list[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the greedy packing order of a shard's documents and their retrieval scores."""
    is_packed = np.zeros(len(lengths), bool)
    order, retrieval_scores, num_tokens = [], [], 0

    def add_document(doc_idx: int, score: float) -> int:
        is_packed[doc_idx] = True
        order.append(doc_idx)
        retrieval_scores.append(score)
        return lengths[doc_idx]

    while len(order) < len(lengths):
        num_tokens %= window
        if not num_tokens:
            num_tokens = add_document(int(is_packed.argmin()), np.nan)
            continue
        scores = index.scores(order[-1])
        scores[is_packed] = -1
        while num_tokens < window and len(order) < len(lengths):
            neighbour = int(scores.argmax())
            num_tokens += add_document(neighbour, scores[neighbour])
            scores[neighbour] = -1
    return np.array(order), np.array(retrieval_scores)


def _pack_shard(
    bm25: Bm25Statistics, stored_type: np.dtype, window: int, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
    documents = Ragged.from_arrow(shard["ids"], stored_type)
    order, scores = _compute_retrieval_order(
        InvertedIndex(documents, bm25), documents.lengths.tolist(), window
    )
    stream = Ragged.from_arrow(shard["ids"].take(order), stored_type)
    boundaries = np.union1d(stream.offsets, np.arange(0, len(stream.values), window))
    chunks = Ragged(stream.values.astype(ID_TYPE), boundaries)
    starts = boundaries[:-1]
    source_idx = np.searchsorted(stream.offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(order[source_idx]),
            "start": starts - stream.offsets[source_idx],
            "length": chunks.lengths,
            "doc_tokens": stream.lengths[source_idx],
            "sequence_id": shard["shard"][0].as_py() * SEQUENCES_PER_SHARD
            + starts // window,
            "offset": starts % window,
            "score": pa.array(scores[source_idx], mask=starts % window == 0),
            "ids": chunks.to_binary(),
        }
    )
