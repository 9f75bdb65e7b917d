"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

1. Deduplicate documents with identical shingle sets into a single ``node``.
2. Prune nodes that have too many unshared shingles to reach the similarity threshold.
3. Block the remaining nodes by their rarest shingles, so that any two similar nodes share a
   block (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
4. Split blocks into tiles, and find similar pairs within and across tiles with a signature tree.

Shingles and sets are identified by 64-bit hashes. Apart from hash collisions, there are no false
positives or false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm import parcels
from ledgerloom.llm.ngrams import WordSpans, hash_word_ngrams
from ledgerloom.llm.ragged import Ragged, find_run_offsets
from ledgerloom.llm.selection import having_key, lacking_key
from ledgerloom.llm.signature_tree import SignatureTree
from ledgerloom.llm.tasks import (
    apply_batched_udf,
    group_by_shard,
    to_struct_array,
    sanitize_text,
)
from ledgerloom.llm.tiles import (
    replicate_to_tile_pairs,
    with_component,
    with_component_id,
)
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import Scratch, materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75

# Partition sizing only; these do not affect which pairs match.
TILE_SHINGLES = 2**19
TILE_NODES = 2**11
SHARD_SHINGLES = 2**21
# Extra fingerprint bits beyond those needed to enumerate all shingles. A collision only makes two
# shingles look shared.
SPARE_BITS = 8

_SHARED_KEY_SENTINEL = 0
_PAIR_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "jaccard": pa.float64()}
)


class JaccardJoin:
    """Match (``doc_id``, ``text``) rows whose Jaccard similarity is at least ``threshold_percent``.

    Text is split on ASCII whitespace and ASCII-lowercased. Its shingle set contains its distinct
    n-grams of ``shingle_words`` words, or the whole word sequence if it is shorter. Null or blank
    text has an empty set and never matches.

    Text is not truncated. Every row is a document, so repeated rows count as duplicates. A group's
    id is null only if it has no non-null id. Other columns are ignored, and empty input produces
    empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold_percent: int = MIN_JACCARD_PERCENT,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if not 0 < threshold_percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self._documents = documents
        self._words = shingle_words
        self._percent = threshold_percent
        self._load = least(col("n_shingles") / tile_shingles + 1 / TILE_NODES, lit(1.0))
        with parcels.eager_shuffle_cleanup(documents.sparkSession):
            self._rows, total_shingles = self._describe()
            self._sets = self._candidate_sets(self._unshared_shingles(total_shingles))
            self._members = self._blocks()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        labelled = with_component_id(self._connected_rows(), "doc_id")
        return labelled.select("doc_id", "n_shingles", "component_id")

    def without_duplicates(self) -> DataFrame:
        """Deduplicate to one row per component, choosing the smallest id. Keeps all columns."""
        rows = self._connected_rows().withColumn(
            "component", coalesce("component", "row_key")
        )
        sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
        groups = rows.groupBy("component").agg(
            min_by("row_key", sort_key).alias("winner"), count("*").alias("rows")
        )
        duplicates = materialize(
            skew_join(rows, groups.where(col("rows") > 1), "component")
        )
        singletons = lacking_key(
            self._documents, _row_key(), duplicates[["row_key"]].distinct()
        )
        canonical = having_key(
            self._documents, _row_key(), duplicates[["winner"]].distinct()
        )
        keyed = canonical.select(struct("*").alias("row"), _row_key().alias("key"))
        return singletons.union(keyed.dropDuplicates(["key"]).select("row.*"))

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative`` (min id with the same shingles)."""
        labelled = with_component_id(
            self._rows.withColumn("component", col("node")), "doc_id"
        )
        return labelled.select("doc_id", col("component_id").alias("representative"))

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs as ``left_id``, ``right_id`` and ``jaccard``.

        The output is quadratic in the size of a near-duplicate group. ``components`` does not need
        to enumerate every pair.
        """
        tiles = replicate_to_tile_pairs(
            self._members, "block", self._load, settled=lit(False)
        )
        # Cross-tile comparisons skip within-tile pairs, which another task handles.
        group = when(col("low") == col("high"), col("node")).otherwise(col("tile"))
        edges = self._compare(
            tiles.withColumn("group", group), merge_groups=False
        ).distinct()
        representatives = self._rows.groupBy("node").agg(F.min("doc_id"))
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, representatives.toDF(endpoint, f"{endpoint}_id"), endpoint
            )
        ids = array_sort(array("src_id", "dst_id"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
        )

    def _describe(self) -> tuple[DataFrame, int]:
        """Return per-row ``node`` (null for an empty set) and ``n_shingles``, plus the total."""
        summarize = partial(_summarize_shingle_batch, self._words)
        summaries = self._documents.select(
            "doc_id",
            _row_key().alias("row_key"),
            apply_batched_udf(
                summarize, sanitize_text(), "n_shingles long, node long"
            ).alias("set"),
        )
        with Scratch(summaries.sparkSession) as scratch:
            rows, metrics = scratch.store_observing(
                summaries.select("doc_id", "row_key", "set.*"),
                shingles=F.sum("n_shingles"),
            )
            return scratch.keep(rows), metrics["shingles"] or 0

    def _unshared_shingles(self, total_shingles: int) -> DataFrame:
        """Return a lower bound, ``unshared``, on the number of shingles unique to each ``node``."""
        bits = min(total_shingles.bit_length() + SPARE_BITS, 62)
        num_shards = parcels.compute_shard_count(total_shingles, SHARD_SHINGLES)
        bounds = np.arange(num_shards + 1) * (2**bits // num_shards + 1)
        fingerprint_fn = partial(_build_shingle_fingerprints, self._words, bits)
        payloads = parcels.partition_records(
            self._documents.select(sanitize_text()), fingerprint_fn, bounds
        )
        counts = group_by_shard(payloads, num_shards).applyInArrow(
            _count_unshared, "node long, unshared long"
        )
        return counts.groupBy("node").agg(F.sum("unshared").alias("unshared"))

    def _candidate_sets(self, unshared_counts: DataFrame) -> DataFrame:
        """Return the ``shingles`` of each ``node`` that shares enough to reach the threshold."""
        nodes = self._rows.dropna(subset="node").groupBy("node", "n_shingles")
        shared_count = col("n_shingles") - coalesce("unshared", lit(0))
        candidates = (
            nodes.agg(F.min("row_key").alias("row_key"))
            .join(unshared_counts, "node", "left")
            .where(100 * shared_count >= self._percent * col("n_shingles"))
        )
        rows = having_key(
            self._documents["doc_id", "text"], _row_key(), candidates[["row_key"]]
        )
        shingle_fn = partial(_shingle_batch, self._words)
        sets = apply_batched_udf(
            shingle_fn, sanitize_text(), "node long, shingles array<long>"
        ).alias("set")
        return materialize(rows.select("text").distinct().select(sets).select("set.*"))

    def _blocks(self) -> DataFrame:
        """Return the members of each ``block``, with its number of ``tiles`` and its ``pivot``.

        Shingles are ordered by ascending frequency, and a shingle's blocking key is the smallest
        node that contains it. The many shingles shared by near-duplicates therefore map to few
        blocks. The pivot is the member with the most frequent shingles, which among near-duplicates
        is the original.

        The smaller of two similar sets needs a higher overlap ratio. A member whose overlap in this
        block is too low to be the smaller set is ``passive``, and two passive members never need to
        be compared.
        """
        set_size = size("shingles").cast("long").alias("n_shingles")
        postings = self._sets.select(
            "node", set_size, explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            floor(log2(count("*"))).alias("commonness"), F.min("node").alias("block")
        )
        shingle_counts = (
            skew_join(postings, shingle_stats.where(col("commonness") > 0), "shingle")
            .groupBy("node", "n_shingles", "commonness", "block")
            .count()
        )
        window = Window.partitionBy("node")
        # The overlap of two similar sets lies in the suffix starting at their rarest shared shingle.
        suffix_size = F.sum("count").over(
            window.orderBy(desc("commonness"), desc("block"))
        )
        mean_log_freq = F.sum(col("count") * col("commonness")).over(window) / col(
            "n_shingles"
        )
        scaled_min_overlap = self._percent * col("n_shingles")
        is_passive = (100 + self._percent) * F.max(
            "from_here_on"
        ) < 2 * scaled_min_overlap
        members = materialize(
            shingle_counts.withColumns(
                {"from_here_on": suffix_size, "typical": mean_log_freq}
            )
            .where(100 * col("from_here_on") >= scaled_min_overlap)
            .groupBy("block", "node", "n_shingles", "typical")
            .agg(is_passive.alias("passive"))
        )
        block_stats = members.groupBy("block").agg(
            ((count("*") > 1) & ~bool_and("passive")).alias("has_pairs"),
            ceil(F.sum(self._load)).alias("tiles"),
            max_by("node", struct("typical", "node")).alias("pivot"),
        )
        return materialize(skew_join(members, block_stats.where("has_pairs"), "block"))

    def _connected_rows(self) -> DataFrame:
        """Label rows with their ``component``, skipping comparisons of already connected nodes."""
        members = self._members
        # Pass 1: compare within tiles. Replicate the pivot to each to connect its near-duplicates.
        all_tiles = sequence(lit(0), col("tiles") - 1)
        hash_tile = array(pmod(xxhash64("node"), col("tiles")))
        tile = explode(
            when(col("node") == col("pivot"), all_tiles).otherwise(hash_tile)
        )
        within_tile = members.withColumn("low", tile).withColumn("high", col("low"))
        edges = self._compare(
            within_tile.withColumn("group", col("node")), merge_groups=True
        )
        rows = with_component(self._rows, "node", materialize(edges))
        multi_tile_members = members.where(col("tiles") > 1)
        if multi_tile_members.isEmpty():
            return rows

        # Pass 2: compare across tiles.
        node_groups = rows.select("node", col("component").alias("group")).distinct()
        flagged = _with_majority_flag(
            materialize(skew_join(multi_tile_members, node_groups, "node"))
        )
        cross_tile = replicate_to_tile_pairs(
            flagged, "block", self._load, settled=col("in_majority")
        )
        cross_edges = materialize(self._compare(cross_tile, merge_groups=True))
        return (
            rows
            if cross_edges.isEmpty()
            else with_component(rows, "component", cross_edges)
        )

    def _compare(self, tiles: DataFrame, merge_groups: bool) -> DataFrame:
        threshold_percent = self._percent
        with_sets = skew_join(
            tiles["block", "low", "high", "node", "group"], self._sets, "node"
        )
        return with_sets.groupBy("block", "low", "high").applyInArrow(
            lambda nodes: _compare_tile(nodes, threshold_percent, merge_groups),
            "src long, dst long, jaccard double",
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = WordSpans(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    shingles = hash_word_ngrams(words.followed_by(0, pad_lengths), shingle_words)
    return shingles.holding(shingles.values.view(np.int64)).distinct()


def _with_majority_flag(members: DataFrame) -> DataFrame:
    """Flag each block's largest ``group``, or its passive members if they outnumber that group."""
    group_stats = members.groupBy("block", "group").agg(
        count("*").alias("size"), count_if("passive").alias("passives")
    )
    block_stats = group_stats.groupBy("block").agg(
        max_by("group", struct("size", "group")).alias("largest"),
        (F.sum("passives") > F.max("size")).alias("mostly_passive"),
    )
    in_largest = col("group") == col("largest")
    in_majority = when(col("mostly_passive"), col("passive")).otherwise(in_largest)
    return skew_join(members, block_stats, "block").withColumn(
        "in_majority", in_majority
    )


def _row_key() -> Column:
    return xxhash64(isnull("doc_id"), "doc_id", "text")


def _compute_node_ids(sets: Ragged) -> np.ndarray:
    """Compute each set's node id as the sum of its shingle hashes."""
    return sets.sums(np.int64)


def _summarize_shingle_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, shingle_words)
    node_ids = pa.array(_compute_node_ids(sets), mask=sets.lengths == 0)
    return to_struct_array(n_shingles=sets.lengths, node=node_ids)


def _shingle_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, shingle_words)
    shingle_lists = pa.ListArray.from_arrays(sets.offsets, sets.values)
    return to_struct_array(node=_compute_node_ids(sets), shingles=shingle_lists)


def _find_exclusive_owners(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and each key's node, or ``_SHARED_KEY_SENTINEL`` if shared."""
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    run_starts = find_run_offsets(keys)[:-1]
    owners = nodes[run_starts]
    shared_indices = np.flatnonzero((keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1]))
    owners[np.searchsorted(run_starts, shared_indices, "right") - 1] = (
        _SHARED_KEY_SENTINEL
    )
    return keys[run_starts], owners


def _build_shingle_fingerprints(
    shingle_words: int, bits: int, texts: pa.Array
) -> pa.Table:
    """Build one record per shingle fingerprint, deduplicated across the batch's documents."""
    sets = build_shingle_sets(texts, shingle_words)
    keys, nodes = _find_exclusive_owners(
        sets.values & (2**bits - 1), _compute_node_ids(sets).repeat(sets.lengths)
    )
    return pa.table({"key": keys, "node": nodes})


def _count_unshared(shard: pa.Table) -> pa.Table:
    keys, nodes = parcels.deserialize_columns(shard["parcel"], "key", "node")
    # Sorting makes several copies of the records, so process a quarter at a time to limit memory.
    bucket_masks = (keys & 3 == bucket for bucket in range(4))
    owners = np.concatenate(
        [_find_exclusive_owners(keys[mask], nodes[mask])[1] for mask in bucket_masks]
    )
    nodes, counts = np.unique(
        owners[owners != _SHARED_KEY_SENTINEL], return_counts=True
    )
    return pa.table({"node": nodes, "unshared": counts})


def _compare_tile(
    nodes: pa.Table, threshold_percent: int, merge_groups: bool
) -> pa.Table:
    """Return all cross-group matches or, with ``merge_groups``, just enough to connect groups."""
    shingle_lists = nodes["shingles"].combine_chunks()
    offsets = shingle_lists.offsets.to_numpy().astype(np.int64)
    sets = Ragged(shingle_lists.flatten().to_numpy(), offsets - offsets[0])
    groups = nodes["group"].to_numpy().copy()
    vertex_ids = groups if merge_groups else nodes["node"].to_numpy()
    edges = []
    for a, b, overlap in SignatureTree(sets).similar_pairs(threshold_percent, groups):
        src, dst = sorted((vertex_ids[a], vertex_ids[b]))
        jaccard = overlap / (len(sets[a]) + len(sets[b]) - overlap)
        edges.append({"src": src, "dst": dst, "jaccard": jaccard})
        if merge_groups:
            groups[groups == dst] = src
    return pa.Table.from_pylist(edges, _PAIR_SCHEMA)
