"""Test that the Jaccard join finds the same pairs and components as a brute-force comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import definitions, queries
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.signature_tree import SignatureTree
from tests.builders import rows_of
from tests.crashes import simulate_executor_loss
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.plans import measure_max_stage_shuffle_rows


def get_shingles(text: str | None) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def find_pairs_brute_force(sets: list, threshold_pct: int = 75) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def find_groups_brute_force(rows: list[tuple]) -> list[tuple]:
    sets, groups = [get_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in find_pairs_brute_force(sets):
        old, new = groups[a], groups[b]
        groups = [new if group == old else group for group in groups]

    def get_component_id(group: int) -> int | None:
        ids = [
            n
            for (n, _), row_group in zip(rows, groups)
            if row_group == group and n is not None
        ]
        return min(ids, default=None)

    return sort_rows(
        (row[0], len(shingles), get_component_id(group))
        for row, shingles, group in zip(rows, sets, groups)
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_similar_documents() -> list[tuple[int, str]]:
    """Generate near duplicates around the threshold, a long chain, and texts sharing one passage."""
    texts = [
        apply_random_edits(generate_text(n % 6, 90 + 10 * (n % 6)), n, n % 5)
        for n in range(120)
    ]
    chain = generate_text(7, 700).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        f"{generate_text(8, 80)} {generate_text(100 + n, 8 + n % 14)}"
        for n in range(60)
    ]
    # Pairs that match only through the shared passage and do not match the block's pivot.
    texts += [
        f"{generate_text(9, 200)} {generate_text(200 + n, 30 + 4 * n)}"
        for n in range(8)
    ]
    texts += [" ".join(generate_text(9, 200).split()[:150])]
    return list(zip(Random(1).sample(range(1000), len(texts)), texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=40),
    st.sampled_from([1, 50, 75, 100]),
    st.sampled_from([1, 3, 64]),
)
def test_signature_tree_finds_all_pairs_despite_bit_collisions(
    sets, threshold_pct, max_bits
):
    tree = SignatureTree(
        Ragged.from_lists(list(map(sorted, sets)), np.int64), max_bits=max_bits
    )
    actual = [
        tuple(sorted(pair))
        for *pair, _ in tree.similar_pairs(threshold_pct, np.arange(len(sets)))
    ]
    assert sorted(actual) == sorted(find_pairs_brute_force(sets, threshold_pct))


def test_sets_sharing_only_boilerplate_are_pruned_at_root():
    sets = [[*range(60), *range(100 * n, 100 * n + 40)] for n in range(1, 200)]
    root = SignatureTree(Ragged.from_lists(sets, np.int64)).levels[-1]
    root_index = np.zeros(1, int)
    assert root.largest_overlaps(root_index, root_index) == 60


def test_query_matches_reference_sql(spark, archives):
    actual = rows_of(queries.shingle_groups(spark, archives["medium"]))
    assert actual == run_reference_sql(definitions.SHINGLE_GROUPS, archives["medium"])


@pytest.mark.parametrize("tile_shingles", [400, 10**6], ids=["many tiles", "one tile"])
def test_components_and_pairs_match_brute_force(spark, tile_shingles):
    rows = generate_similar_documents()
    join = JaccardJoin(documents(spark, rows), tile_shingles=tile_shingles)
    simulate_executor_loss(spark)
    assert rows_of(join.components()) == find_groups_brute_force(rows)

    min_id_by_set = {
        get_shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    sets = list(min_id_by_set)
    ids = list(min_id_by_set.values())
    assert rows_of(join.membership()) == sort_rows(
        (n, min_id_by_set[get_shingles(t)]) for n, t in rows
    )
    assert rows_of(join.pairs()) == sort_rows(
        (*sorted((ids[a], ids[b])), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in find_pairs_brute_force(sets)
    )


ROWS_AT_THRESHOLD = [
    (20, "a b c d e f g"),
    (21, "A b c d e f g h"),
    (22, "a b c d e f g x y"),
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + ROWS_AT_THRESHOLD, []], ids=["odd", "empty"]
)
def test_edge_case_rows_are_grouped_and_deduplicated(spark, rows):
    df = documents(spark, rows)
    join = JaccardJoin(df)
    assert rows_of(join.components()) == find_groups_brute_force(rows)
    deduped_df = join.without_duplicates()
    assert deduped_df.columns == df.columns
    assert rows_of(deduped_df, "doc_id", "text") == sort_rows(
        {r for r in rows if r[0] not in (5, 21)}
    )


LARGE_GROUPS = {
    "near copies": (
        [
            apply_random_edits(generate_text(1, 120), n, edits=min(n, 2))
            for n in range(1500)
        ],
        [0] * 1500,
    ),
    "boilerplate": (
        [
            f"{generate_text(1, 100)} {generate_text(max(n, 1) + 1, 25)} {n}"
            for n in range(1500)
        ],
        [0, 0, *range(2, 1500)],
    ),
}


@pytest.mark.parametrize("kind", LARGE_GROUPS)
def test_large_group_avoids_pairwise_comparison(spark, kind):
    texts, expected_components = LARGE_GROUPS[kind]
    join = JaccardJoin(documents(spark, enumerate(texts)), tile_shingles=4000)
    actual = []
    assert measure_max_stage_shuffle_rows(
        spark, lambda: actual.extend(rows_of(join.components()))
    ) < 4 * len(texts)
    assert [row[2] for row in actual] == expected_components
