"""Test embedding deduplication for high recall, no false positives and no double counting."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.embedding_dedup import find_near_duplicates
from ledgerloom.llm.multi_index import MultiIndex, normalize_rows
from ledgerloom.llm.rounded_vectors import has_candidate_pair, round_vectors
from tests.builders import rows_of
from tests.llm.samples import documents
from tests.plans import measure_max_stage_shuffle_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_embeddings_df(spark, vectors: np.ndarray):
    return documents(spark, enumerate(vectors.tolist()), SCHEMA)


def find_components_brute_force(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's degree and the smallest index in its connected component."""
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels, previous = np.arange(len(vectors)), None
    while not np.array_equal(labels, previous):
        labels, previous = np.where(adjacency, labels, len(labels)).min(axis=1), labels
    return adjacency.sum(axis=1) - 1, labels


def test_nearest_cells_are_ordered_by_distance():
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, codes=5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.array_equal(index.nearest_cells(vectors, 25), distances.argsort(axis=1))


@pytest.mark.parametrize("dimension", [2, 3, 64, 1024])
@pytest.mark.parametrize("outlier", [1, 200])
def test_quantization_never_prunes_pairs_at_threshold(dimension, outlier):
    rng = np.random.default_rng(dimension)
    anchors, noise = rng.normal(size=(2, 300, dimension))
    anchors[:, 0] *= outlier
    anchors = normalize_rows(anchors)
    orthogonal = normalize_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    for cosine, expected in ((0.95, True), (0.7, False)):
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        for pair in zip(anchors * 1e300, neighbors * 1e-300):
            actual = has_candidate_pair(
                round_vectors(pa.array(pair)), np.array([True, False]), 0.95
            )
            assert actual.tolist() == [expected] * 2


def test_two_probe_only_vectors_are_not_a_candidate_pair():
    quantized = round_vectors(pa.array([[1.0, 0.0], [0.0, 1.0], [0.0, 2.0]]))
    assert not has_candidate_pair(quantized, np.array([True, False, False]), 0.95).any()
    assert not has_candidate_pair(quantized, np.zeros(3, bool), 0.95).any()


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1500, 64))
    noise = rng.normal(size=(1500, 64)) * rng.uniform(0.25, 0.36, (1500, 1))
    vectors = np.vstack([originals, 3 * (originals + noise)])
    actual = rows_of(
        find_near_duplicates(make_embeddings_df(spark, vectors), cell_rows=16)
    )
    ids, degrees, components, is_kept = np.array(actual).T
    true_degrees, true_components = find_components_brute_force(vectors)
    assert 1500 < true_degrees.sum() < 2700
    assert (
        np.all(degrees <= true_degrees) and degrees.sum() >= 0.95 * true_degrees.sum()
    )
    assert np.array_equal(components, np.where(degrees, true_components, ids))
    assert np.array_equal(is_kept, ids == components)


def test_skewed_cells_are_tiled_with_exact_counts(spark):
    rng = np.random.default_rng(3)
    noise_scales = np.repeat([0.0, 0.05, 0.2, 0.3, 5.0], 80)[:, None]
    vectors = rng.permutation(np.ones(16) + noise_scales * rng.normal(size=(400, 16)))
    result_df = find_near_duplicates(
        make_embeddings_df(spark, vectors), target_recall=1.0, tile_values=16 * 40
    )
    _, degrees, components, _ = np.array(rows_of(result_df)).T
    assert np.array_equal([degrees, components], find_components_brute_force(vectors))


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark):
    vectors = np.ones(8) + np.random.default_rng(4).normal(0, 0.02, (3000, 8))
    actual = []

    def run() -> None:
        result_df = find_near_duplicates(
            make_embeddings_df(spark, vectors), tile_values=8 * 20
        )
        actual.extend(rows_of(result_df, "n_links", "component_id"))

    assert measure_max_stage_shuffle_rows(spark, run) <= 16 * 3000
    assert actual == [(2999, 0)] * 3000


def test_handles_edge_case_vectors(spark):
    axis = [1, 0, 0, 0, 0]
    at_threshold = [19, 5, 3, 2, 1]
    below_threshold = [19, -5, -3, -2, -1.001]
    invalid = [
        None,
        [],
        [0] * 5,
        [1, None, 0, 0, 0],
        [math.nan] * 5,
        [math.inf, 0, 0, 0, 0],
    ]
    rows = [
        (1, axis),
        (2, at_threshold),
        (3, below_threshold),
        (4, [0, 1]),
        (4, [0, 1]),
        (5, [1, 0]),
    ]
    rows += [
        (6, [0, 0, 1e300, 0, 0]),
        (7, [0, 0, 1e-300, 0, 0]),
        (None, [0, 0, 1, 0, 0]),
    ]
    rows += enumerate(invalid * 2, 10)
    assert rows_of(find_near_duplicates(documents(spark, rows, SCHEMA))) == [
        (None, 2, 6, False),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        (5, 0, 5, True),
        (6, 2, 6, True),
        (7, 2, 6, False),
        *((n, 0, n, True) for n in range(10, 22)),
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_input(spark, count):
    result_df = find_near_duplicates(documents(spark, [(7, [2.0])] * count, SCHEMA))
    assert rows_of(result_df) == [(7, 0, 7, True)] * count


def test_query_matches_brute_force(spark, archives, corpus):
    result_df = queries.embedding_groups(spark, archives["medium"])
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    ids, vectors = zip(*rows_of(corpus.embeddings(), "vec_id", "embedding"))
    degrees, components = find_components_brute_force(np.array(vectors))
    expected = [
        (n, degree, ids[root], n == ids[root])
        for n, degree, root in zip(ids, degrees, components)
    ]
    assert rows_of(result_df) == expected
