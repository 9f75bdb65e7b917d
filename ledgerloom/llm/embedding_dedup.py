"""Near-duplicate detection for embeddings by cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated into one ``node``. Each node is assigned to its nearest cell (its
primary cell, flagged ``resident``) and probes as many of the next nearest as the target recall
requires. Within a cell, primary nodes are compared with each other and with probing nodes in double
precision, so no match is below the threshold. A node only probes cells with a higher id than its
primary cell, so no pair is counted twice.

Vectors are quantized to one byte per component for the shuffle. Exact vectors are joined back only
for candidate matches and for oversized cells that a single task cannot prefilter.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    first,
    forall,
    hypot,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.multi_index import MultiIndex, normalize_rows
from ledgerloom.llm.rounded_vectors import has_candidate_pair, round_vectors
from ledgerloom.llm.selection import having_key
from ledgerloom.llm.tiles import (
    replicate_to_tile_pairs,
    with_component,
    with_component_id,
)
from ledgerloom.operators.skew import semi_join, skew_join, not_among
from ledgerloom.storage.scratch import materialize

log = logging.getLogger(__name__)

THRESHOLD = 0.95
TARGET_RECALL = 0.98
# Maximum number of scalar values in the sample used to fit the codebooks.
SAMPLE_VALUES = 2**21
RECALL_QUERIES = 1024
CELL_ROWS = 512
MIN_CENTROIDS = 4
SAMPLE_ROWS_PER_CENTROID = 8
TILE_VALUES = 2**20

_ROWS_PER_CHUNK = 128
_MATCH_SCHEMA = "node long, links long, root long"


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    cell_rows: int = CELL_ROWS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its own).
    Every row is indexed; only the codebooks are fitted on a sample, of ``sample_values`` scalars.
    Above roughly ten billion rows, increase ``sample_values`` to keep the cells small.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match, and the threshold is inclusive. A duplicate row
    counts as another copy. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("a"), xxhash64(size(vector), vector).alias("b")
    )
    rows = embeddings.select(
        "vec_id", vector, when(_is_valid_vector(vector), digest).alias("digest")
    )
    nodes = materialize(
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(first("embedding").alias("vector"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    matches = embeddings.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    if n_nodes := nodes.count():
        sample = _sample_unit_vectors(nodes, sample_values)
        n_centroids = max(math.isqrt(n_nodes // cell_rows), MIN_CENTROIDS)
        index = MultiIndex.fit(
            sample, min(n_centroids, math.ceil(len(sample) / SAMPLE_ROWS_PER_CENTROID))
        )
        n_probes = _tune_probe_count(nodes, index, sample, threshold, target_recall)
        members = _assign_to_cells(nodes, index, n_probes)
        tile_rows = max(tile_values // index.dimension, 1)
        cell_sizes = members.groupBy("cell").count()
        hot_cells = materialize(
            cell_sizes.where(col("count") > tile_rows).select("cell")
        )
        candidates = _select_candidates(members, hot_cells, nodes, threshold)
        matches = _compare(candidates, hot_cells, threshold, tile_rows)
    matches = materialize(matches)

    edges = matches.where(col("node") != col("root"))["node", "root"].toDF("src", "dst")
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = nodes.drop("vector").join(link_counts, "node", "left")
    enriched = skew_join(rows.drop("embedding"), node_stats, "digest", "left").drop(
        "digest"
    )
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    return with_component_id(with_component(enriched, "node", edges), "vec_id").select(
        "vec_id",
        n_links.alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling rows by powers of two so squares can't overflow.

    The index has a fixed dimension, so vectors are truncated or zero-padded for cell assignment.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths > dimension).any():
        vectors = pc.list_slice(vectors, 0, dimension)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sample_unit_vectors(nodes: DataFrame, sample_values: int) -> np.ndarray:
    """Return a normalized sample of vectors of the most common dimension, ordered by hash."""
    dimension_counts = nodes.groupBy(size("vector").alias("dimension")).count()
    dimension, count = dimension_counts.orderBy(desc("count"), "dimension").first()
    max_rows = max(sample_values // dimension, 1)
    in_sample = (
        pmod("digest.b", lit(max(count // max(max_rows, RECALL_QUERIES), 1))) == 0
    )
    sample = (
        nodes.where(in_sample & (size("vector") == dimension))
        .orderBy("digest")
        .limit(max_rows)
    )
    return normalize_rows(
        _to_scaled_matrix(sample[["vector"]].toArrow()["vector"], dimension)
    )


def _tune_probe_count(
    nodes: DataFrame,
    index: MultiIndex,
    sample: np.ndarray,
    threshold: float,
    target_recall: float,
) -> int:
    """Return the smallest probe count that meets the target recall on real and synthetic pairs.

    Real pairs come from a brute-force search of all nodes for neighbours of sampled vectors. Since
    a sample may have none, vectors are also paired with synthetic ones exactly at the threshold.
    """
    queries = sample[-RECALL_QUERIES:]
    exact_neighbours = _find_exact_neighbour_cells(nodes, index, queries, threshold)
    measured = index.visits_for_recall(queries, exact_neighbours, target_recall)

    rng = np.random.default_rng(0)
    anchors, sample_a, sample_b = rng.choice(sample, (3, 4 * RECALL_QUERIES))
    # Differences of real vectors follow the data distribution. Noise handles the degenerate case
    # where all vectors are parallel.
    deltas = sample_a - sample_b + rng.normal(0, 1e-3, anchors.shape)
    orthogonal = normalize_rows(
        deltas - anchors * (deltas * anchors).sum(axis=1, keepdims=True)
    )
    cells = index.nearest_cells(
        threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal, 1
    )
    synthetic_neighbours = np.arange(len(anchors)), cells[:, 0], np.ones(len(anchors))
    worst_case = index.visits_for_recall(anchors, synthetic_neighbours, target_recall)
    log.info(
        "the target recall takes %d visits as measured, %d at worst",
        measured,
        worst_case,
    )
    return max(measured, worst_case)


def _find_exact_neighbour_cells(
    nodes: DataFrame, index: MultiIndex, queries: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, their exact neighbours' cells, and weights that sum to 1 per query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RECALL_QUERIES):
                block = batch["vector"][start : start + RECALL_QUERIES]
                vectors = normalize_rows(_to_scaled_matrix(block, index.dimension))
                cosines = queries @ vectors.T
                query_idx, match_idx = np.nonzero(
                    (cosines >= threshold) & (cosines < 1 - 1e-12)
                )
                pairs = (
                    query_idx * index.cells
                    + index.nearest_cells(vectors, 1)[match_idx, 0]
                )
                pairs, counts = np.unique(pairs, return_counts=True)
                yield pa.record_batch({"pair": pairs, "count": counts})

    counts = nodes[["vector"]].mapInArrow(search, "pair long, count long")
    table = (
        counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("pair")
    )
    query_idx, cells = np.divmod(table["pair"].to_numpy(), index.cells)
    neighbour_counts = table["count"].to_numpy()
    return (
        query_idx,
        cells,
        neighbour_counts / np.bincount(query_idx, neighbour_counts)[query_idx],
    )


def _assign_to_cells(nodes: DataFrame, index: MultiIndex, n_probes: int) -> DataFrame:
    """Explode each node into one row per primary or probed ``cell``.

    ``rounded`` holds the quantized vector, and ``resident`` flags the primary cell.
    """

    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(
            normalize_rows(_to_scaled_matrix(vectors, index.dimension)), n_probes
        )
        # Offset the cell ids so that vectors of different dimensions never share a cell.
        cells += (
            index.cells
            * pc.list_value_length(vectors).to_numpy().astype(np.int64)[:, None]
        )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), n_probes).cast(
            pa.list_(pa.int64())
        )

    cells = arrow_udf(find_nearest_cells, "array<long>")("vector")
    quantized = arrow_udf(round_vectors, "binary")("vector")
    assigned = materialize(
        nodes.select("node", quantized.alias("rounded"), cells.alias("cells"))
    )
    cell = col("cell")
    primary_cell = col("cells")[0]
    return (
        assigned.withColumn("cell", explode("cells"))
        .where(cell >= primary_cell)
        .select("cell", "node", "rounded", (cell == primary_cell).alias("resident"))
    )


def _select_candidates(
    members: DataFrame, hot_cells: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return members that may match within their cell, with ``copies`` and the exact ``vector``."""

    def prefilter(cell: pa.Table) -> pa.Table:
        is_candidate = has_candidate_pair(
            cell["rounded"], cell["resident"].to_numpy(), threshold
        )
        return cell.drop_columns("rounded").filter(is_candidate)

    hot_members = semi_join(members, "cell", hot_cells).drop("rounded")
    cells = not_among(members, "cell", hot_cells).groupBy("cell")
    candidates = materialize(
        cells.applyInArrow(prefilter, hot_members.schema).union(hot_members)
    )
    candidate_ids = candidates[["node"]].distinct()
    return candidates.join(
        having_key(nodes.drop("digest"), col("node"), candidate_ids), "node"
    )


def _compare(
    members: DataFrame, hot_cells: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return partial ``links`` counts per node, each with a ``root`` in the same component."""

    def verify(tiles: DataFrame) -> DataFrame:
        tile_pairs = tiles.groupBy("cell", "low", "high")
        return tile_pairs.applyInArrow(
            lambda rows: _verify_tile(rows, threshold), _MATCH_SCHEMA
        )

    single_tile_columns = dict.fromkeys(("tile", "low", "high"), lit(0))
    if hot_cells.isEmpty():
        return verify(members.withColumns(single_tile_columns))
    flagged = materialize(
        _with_core_flag(semi_join(members, "cell", hot_cells), threshold)
    )
    return (
        verify(not_among(members, "cell", hot_cells).withColumns(single_tile_columns))
        .union(
            verify(
                replicate_to_tile_pairs(
                    flagged, "cell", lit(1 / tile_rows), settled=col("core")
                )
            )
        )
        .union(_compute_core_links(flagged.where("core")))
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag vectors within half the threshold angle of their cell's median as ``core``.

    By the triangle inequality, any two core vectors in a cell match, so large groups of
    near-duplicates can be counted without pairwise comparison.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def l2_norm(vector: Column) -> Column:
        return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))

    vector = col("vector")
    normalized = members.withColumn("length", l2_norm(vector)).withColumn(
        "unit", transform(vector, lambda value: value / col("length"))
    )
    medians = (
        normalized.select("cell", posexplode("unit"))
        .groupBy("cell", "pos")
        .agg(percentile_approx("col", 0.5, 1000).alias("value"))
        .groupBy("cell")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"].alias("median"))
        .withColumn("median_length", l2_norm(col("median")))
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    is_core = dot(col("unit"), col("median")) > half_angle_cosine * col("median_length")
    return skew_join(normalized, medians, "cell").select(
        *members.columns, is_core.alias("core")
    )


def _compute_core_links(core_nodes: DataFrame) -> DataFrame:
    totals = core_nodes.groupBy("cell").agg(
        F.sum("copies").alias("everyone"),
        F.sum(when(col("resident"), col("copies"))).alias("residents"),
        F.min("node").alias("root"),
    )
    other_copies = col("everyone") - col("copies")
    links = (
        when(col("resident"), other_copies).otherwise(col("residents")).alias("links")
    )
    return skew_join(core_nodes.drop("vector"), totals.dropna(), "cell").select(
        "node", links, "root"
    )


def _verify_tile(rows: pa.Table, threshold: float) -> pa.Table:
    """Compare primary nodes with all rows in their tile, or in the other tile of a tile pair."""
    nodes, copies, tiles, is_primary = (
        rows[name].to_numpy() for name in ("node", "copies", "tile", "resident")
    )
    vectors = _to_scaled_matrix(rows["vector"], len(rows["vector"][0]))
    norms = np.linalg.norm(vectors, axis=1)
    is_cross_tile = rows["low"][0] != rows["high"][0]
    links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for block in np.array_split(
        np.flatnonzero(is_primary), is_primary.sum() // _ROWS_PER_CHUNK + 1
    ):
        is_match = (
            vectors[block] @ vectors.T / np.outer(norms[block], norms) >= threshold
        )
        is_match &= (
            tiles[block, None] != tiles
            if is_cross_tile
            else nodes[block, None] != nodes
        )
        for row in np.flatnonzero(is_match.any(axis=1)):
            node_idx = block[row]
            neighbours = np.flatnonzero(is_match[row])
            links[node_idx] += copies[neighbours].sum()
            # Skip primary neighbours, which count this link in their own iteration.
            links[neighbours[~is_primary[neighbours]]] += copies[node_idx]
            connected_roots = np.append(roots[neighbours], roots[node_idx])
            if connected_roots.min() < connected_roots.max():
                roots[np.isin(roots, connected_roots)] = connected_roots.min()
    return pa.table({"node": nodes, "links": links, "root": roots}).filter(links > 0)
