"""Check that each approximate query is within its documented error bound of the exact result."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, lit, when

from ledgerloom.estimates import queries, sketches
from tests.builders import make_df, rows_of
from tests.comparing import select


@pytest.fixture(params=["large", "awkward", "empty"])
def archive(request, archives) -> str:
    return archives[request.param]


def approx_count(count: int, of: int | None = None):
    """Match ``count`` within 5% of ``of`` (default: ``count``), with a minimum tolerance of 2."""
    return pytest.approx(count, abs=max(2, 0.05 * (count if of is None else of)))


def test_active_addresses(spark, archive):
    line_counts = Counter()
    active_addresses = defaultdict(set)
    for day, *addresses in select(
        archive, "SELECT day, from_address, to_address FROM transactions"
    ):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            line_counts[period] += 1
            active_addresses[period].update(filter(None, addresses))
    expected = [
        (period, line_counts[period], approx_count(len(active_addresses[period])))
        for period in sorted(line_counts)
    ]
    assert rows_of(queries.approx_active_addresses(spark, archive)) == expected


def test_rolling_senders(spark, archive):
    senders = dict(
        select(archive, "SELECT day, list(from_address) FROM transactions GROUP BY day")
    )

    def count_distinct(end_date, window_days: int) -> int:
        return len(
            {
                s
                for offset in range(window_days)
                for s in senders.get(end_date - timedelta(offset), [])
            }
        )

    expected = [
        (
            day,
            approx_count(count_distinct(day, 1)),
            approx_count(count_distinct(day, 30)),
        )
        for day in sorted(senders)
    ]
    assert rows_of(queries.approx_rolling_senders(spark, archive)) == expected


def test_value_quantiles(spark, archive):
    values = defaultdict(list)
    for day, value in select(
        archive, "SELECT day, value FROM transactions WHERE value > 0"
    ):
        for period in (f"{day:%Y-%m}", "all"):
            values[period].append(float(value))
    actual = rows_of(queries.approx_value_quantiles(spark, archive))
    assert [row[:2] for row in actual] == [
        (name, len(values[name])) for name in sorted(values)
    ]
    for period, n, *estimates in actual:
        sorted_values = sorted(values[period])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * n), 1)
            max_rank = min(ceil((quantile + 0.005) * n), n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_heavy_recipients(spark, archive):
    recipients = select(
        archive, "SELECT to_address FROM transactions WHERE to_address <> ''"
    )
    counts = Counter(address for (address,) in recipients)
    n = len(recipients)
    estimates = dict(rows_of(queries.approx_heavy_recipients(spark, archive)))
    assert {address for address, count in counts.items() if count >= 0.005 * n} <= set(
        estimates
    )
    for address, estimate in estimates.items():
        assert counts[address] >= 0.004 * n
        assert abs(estimate - counts[address]) <= ceil(0.001 * n)


def test_heavy_hitter_is_not_evicted_by_later_recipients(spark):
    row_id = col("id")
    recipient = when(row_id < 1500, "heavy").when(row_id < 2699, "not quite")
    recipients_df = spark.range(300_000, numPartitions=3).select(
        recipient.otherwise(row_id.cast("string")).alias("to_address")
    )
    assert rows_of(sketches.estimate_frequent_recipients(recipients_df)) == [
        ("heavy", pytest.approx(1500, abs=300))
    ]


def test_victim_overlap(spark, archive):
    victims_sql = "SELECT category, from_address FROM payment_lines JOIN listings ON to_address = address"
    victims = defaultdict(set)
    for category, victim in select(archive, victims_sql):
        victims[category].add(victim)
    expected = []
    for a, b in combinations(sorted(victims), 2):
        union_size = len(victims[a] | victims[b])
        expected.append(
            (
                a,
                b,
                approx_count(union_size),
                approx_count(len(victims[a] & victims[b]), of=union_size),
            )
        )
    actual = rows_of(queries.approx_scam_victim_overlap(spark, archive))
    assert actual == expected
    assert all(
        0 <= intersection_size <= union_size
        for _, _, union_size, intersection_size in actual
    )


def test_victim_overlap_above_sketch_capacity(spark):
    def make_payments(start: int, end: int, address: str):
        return spark.range(start, end).select(col("id").cast("string"), lit(address))

    payments_df = make_payments(0, 200_000, "x").union(
        make_payments(150_000, 300_000, "y")
    )
    listings_df = make_df(
        spark, "address string, category string", [("x", ""), ("y", "Ponzi")]
    )
    result_df = sketches.estimate_victim_overlap(
        payments_df.toDF("from_address", "to_address"), listings_df
    )
    assert rows_of(result_df) == [
        ("", "Ponzi", approx_count(300_000), approx_count(50_000, of=300_000))
    ]
