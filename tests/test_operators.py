"""Compare operators with brute-force results, using data with one hot key and many partitions."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from ledgerloom.operators import skew
from ledgerloom.operators.quantiles import (
    contains_percentile,
    with_cumulative_frequency,
    with_group_median,
)
from ledgerloom.operators.ranking import top_n, arg_max
from ledgerloom.operators.running import with_position, with_running
from ledgerloom.operators.similarity import similar_pairs
from ledgerloom.operators.unions import union_sizes
from tests.builders import make_df, rows_of
from tests.plans import get_executed_plan

SCHEMA = "key string, serial int, amount bigint"
LIMITS = [(Fraction(1, 5), 2), (Fraction(1, 2), 1), (Fraction(1, 5), 20)]


def generate_skewed_rows() -> list[tuple]:
    rng = Random(5)
    keys = ["busy"] * 20 + [f"key{number}" for number in range(40)]
    return [(rng.choice(keys), serial, rng.randint(-5, 30)) for serial in range(400)]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, item in pairs:
        groups[key].append(item)
    return groups


@pytest.mark.usefixtures("many_tasks")
def test_running_aggregates_span_partition_boundaries(spark):
    rows = generate_skewed_rows()
    amount = col("amount")
    result_df = with_running(
        make_df(spark, SCHEMA, rows),
        ["key"],
        [desc("serial")],
        total=(F.sum, amount),
        loss=(F.min, when(amount < 0, amount)),
    )
    expected = []
    for key, serial, _ in rows:
        group = [(s, a) for k, s, a in rows if k == key]
        preceding = [a for s, a in group if s > serial]
        min_negative = min((a for a in preceding if a < 0), default=None)
        expected.append(
            (
                serial,
                sum(preceding) if preceding else None,
                sum(dict(group).values()),
                min_negative,
            )
        )
    assert (
        rows_of(result_df, "serial", "total_before", "total_overall", "loss_before")
        == expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_positions_are_global_without_partition_keys(spark):
    rows = generate_skewed_rows()
    result_df = with_position(make_df(spark, SCHEMA, rows), [], ["amount", "serial"])
    sorted_rows = sorted((amount, serial) for _, serial, amount in rows)
    expected = [
        (position, serial, len(rows))
        for position, (_, serial) in enumerate(sorted_rows, 1)
    ]
    assert rows_of(result_df, "position", "serial", "group_size") == expected


@pytest.mark.usefixtures("many_tasks")
def test_percentiles_are_not_interpolated(spark):
    histogram_df = make_df(
        spark, "amount int, frequency bigint", [(1, 10), (2, 40), (3, 49), (9, 1)]
    )
    cumulative_df = with_cumulative_frequency(histogram_df, [], "amount")
    percentiles = (1, 10, 11, 50, 99, 100)
    agg_exprs = (
        collect_list(when(contains_percentile(p), col("amount"))) for p in percentiles
    )
    assert list(cumulative_df.agg(*agg_exprs).first()) == [[1], [1], [2], [2], [3], [9]]


@pytest.mark.parametrize("rows_per_task", [7, 1000])
@pytest.mark.usefixtures("many_tasks")
def test_group_medians_for_hot_and_regular_keys(spark, rows_per_task):
    rows = generate_skewed_rows()
    result_df = with_group_median(
        make_df(spark, SCHEMA, rows), "key", "amount", rows_per_task
    )
    amounts = group_by_key((key, amount) for key, _, amount in rows)
    expected = [
        (serial, len(amounts[key]), median_low(amounts[key])) for key, serial, _ in rows
    ]
    assert rows_of(result_df, "serial", "group_size", "median") == expected


def test_exceeding_hot_key_limit_does_not_change_results(spark, monkeypatch):
    df = make_df(spark, SCHEMA, generate_skewed_rows())
    expected = rows_of(with_group_median(df, "key", "amount"))
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 1)
    assert rows_of(skew.find_hot_keys(df, "key", rows_per_task=2), "key") == [("busy",)]
    assert rows_of(with_group_median(df, "key", "amount", rows_per_task=2)) == expected


def test_ranking_breaks_ties_by_ascending_name(spark):
    df = make_df(spark, "name string, amount int", [("c", 2), ("b", 2), ("a", 1)])
    assert rows_of(top_n(df, desc("amount"), "name", size=2)) == [
        (1, "b", 2),
        (2, "c", 2),
    ]
    assert rows_of(df.agg(arg_max("name", "amount"))) == [("b",)]


@pytest.mark.parametrize(("threshold", "min_shared"), LIMITS)
@pytest.mark.usefixtures("many_tasks")
def test_similarity_join_matches_brute_force(spark, threshold, min_shared):
    rng = Random(3)
    sets = {
        set_id: {
            0,
            *(int(rng.paretovariate(0.4)) % 90 for _ in range(rng.randint(0, 25))),
        }
        for set_id in range(70)
    }
    # Large sets of consecutive members; many pairs have Jaccard similarity exactly at the threshold.
    spans = product(range(100, 200, 10), (20, 40, 59, 60, 61, 120, 200))
    sets |= {
        100 + n: set(range(start, start + size))
        for n, (start, size) in enumerate(spans)
    }
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    result_df = similar_pairs(
        make_df(spark, "set_id int, member int", memberships),
        threshold,
        min_shared,
        sets_per_tile=6,
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= min_shared
        and Fraction(intersection_size, union_size) >= threshold
    ]
    assert 0 < len(expected) < len(overlaps)
    assert rows_of(result_df) == expected


def test_members_shared_by_all_sets_do_not_cause_cartesian_product(spark):
    # All 5 billion pairs of these sets have two members in common, but only one pair is similar.
    set_id = col("id")
    rare_members = [greatest(set_id, lit(1)) * 10 + offset for offset in range(5)]
    members = explode(array(lit(-1), lit(-2), *rare_members))
    memberships_df = (
        spark.range(100_000).select(set_id, members).toDF("set_id", "member")
    )
    assert rows_of(similar_pairs(memberships_df, Fraction(1, 5), 2)) == [(0, 1, 7, 1.0)]


@pytest.mark.usefixtures("many_tasks")
def test_union_sizes_count_distinct_members(spark):
    rng = Random(8)
    members = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(60)) for _ in range(200)
    }
    union_sets = {(rng.randrange(40), rng.choice([0, *range(30)])) for _ in range(100)}
    result_df = union_sizes(
        make_df(spark, "a int, b int", union_sets),
        make_df(spark, "b int, c int", members),
    )
    unions = group_by_key(
        (union_id, m)
        for union_id, set_id in union_sets
        for s, m in members
        if s == set_id
    )
    assert rows_of(result_df) == sorted(
        (union_id, len(set(items))) for union_id, items in unions.items()
    )


def test_set_shared_by_all_unions_is_not_replicated(spark):
    # Replicating the common set for each union would produce ten billion rows.
    ids_df = spark.range(100_000)
    common_set_id = lit(-1)
    union_sets_df = ids_df.select("id", explode(array("id", common_set_id)))
    members_df = ids_df.select(common_set_id, "id").union(
        ids_df.select("id", col("id") * 2)
    )
    assert rows_of(union_sizes(union_sets_df, members_df).groupBy("size").count()) == [
        (100_000, 50_000),
        (100_001, 50_000),
    ]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = when(col("id") % 10 == 0, col("id")).otherwise(-1)
    df = spark.range(50_000, numPartitions=8).withColumn("key", key)
    joined_df = skew.skew_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.hash("id", "count")))
    )


def test_membership_joins_do_not_duplicate_rows(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",)])
    keys_df = make_df(spark, "other_name string", [("a",), ("a",), ("c",)])
    assert rows_of(skew.semi_join(df, "key", keys_df)) == [("a",), ("a",)]
    assert rows_of(skew.not_among(df, "key", keys_df)) == [("b",)]
    flagged_df = skew.with_membership(df, "key", keys_df.distinct(), "known")
    assert rows_of(flagged_df) == [("a", True), ("a", True), ("b", False)]
