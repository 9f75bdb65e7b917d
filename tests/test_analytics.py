"""Boundary and edge case tests for analytics, with synthetic data and hand-computed results."""

import pytest
from pyspark.sql.functions import array, col, explode, lit

from ledgerloom.analytics import mining, queries, scams
from ledgerloom.audits import queries as audits
from ledgerloom.sources.archive import Archive
from tests.builders import (
    SECONDS_PER_DAY,
    address,
    block,
    contract,
    day,
    payment,
    rows_of,
    scam,
    to_epoch_seconds,
    transaction,
    write_archive,
)
from tests.comparing import assert_equals_definition
from tests.plans import get_physical_plan


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given lines and collects the selected columns."""

    def run_query(
        query_fn, columns: str, transactions=(), blocks=(), contracts=(), listings=()
    ):
        archive = write_archive(
            tmp_path,
            transaction_lines=transactions,
            block_lines=blocks,
            contract_lines=contracts,
            scam_lines=listings,
        )
        return rows_of(query_fn(spark, archive), *columns.split())

    return run_query


def test_block_gaps_handles_huge_gap_without_enumerating_it(run):
    blocks = [block(block_number=number) for number in (1, 2, 10**14)]
    lines = [
        transaction(hash="a", block_number=number) for number in (2, 3, 10**14 - 1, 0)
    ]
    actual = run(
        audits.block_gaps, "gap_start gap_end orphan_transactions", lines, blocks
    )
    assert actual == [(3, 10**14 - 1, 1)]


def test_finds_missing_nonces_across_bitmap_boundaries(run):
    nonces = {
        "whole": range(60, 130),
        "at 64": [62, 63, 65],
        "at 63": [62, 64],
        "far": [5, 10**14],
    }
    lines = [
        transaction(from_address=sender, nonce=n)
        for sender in nonces
        for n in nonces[sender]
    ]
    actual = run(audits.nonce_audit, "from_address missing_count first_missing", lines)
    assert actual == [("at 63", 1, 63), ("at 64", 1, 64), ("far", 10**14 - 6, 6)]


def test_audience_overlap_threshold_is_inclusive(run):
    audiences = {101: range(6), 102: range(4, 10), 103: range(8, 15)}
    lines = [
        payment(sender, recipient)
        for recipient, senders in audiences.items()
        for sender in senders
    ]
    contracts = [contract(address(contract_id)) for contract_id in audiences]
    actual = run(
        queries.contract_audience_overlap, "address_b similarity", lines, (), contracts
    )
    assert actual == [(address(102), 0.2)]


def test_gas_price_spike_must_exceed_twice_the_30_day_baseline(run):
    prices = {0: 10, 30: 20, 60: 41, 91: 1000}
    lines = [
        transaction(block_timestamp=to_epoch_seconds(n), gas_price=p)
        for n, p in prices.items()
    ]
    assert run(queries.gas_price_spikes, "day baseline", lines) == [(day(60), 20.0)]


def test_round_trip_window_is_one_week_inclusive(run):
    def make_payment(timestamp: int, sender: int, recipient: int, value: int) -> str:
        return payment(
            sender, recipient, value, hash=f"{timestamp}", block_timestamp=timestamp
        )

    week = 7 * SECONDS_PER_DAY
    lines = [
        make_payment(1, 1, 2, 5),
        make_payment(2, 1, 2, 5),
        make_payment(3, 2, 1, 6),
        make_payment(week + 2, 2, 1, 5),
    ]
    actual = run(queries.round_trip_payments, "hash return_hash seconds_between", lines)
    assert actual == [("2", f"{week + 2}", week)]


def test_pass_through_matches_only_the_next_payment(run):
    transfers = [(1, 2, 100), (2, 3, 90), (3, 9, 1), (3, 4, 89), (4, 3, 89), (3, 5, 80)]
    lines = [
        payment(*transfer, block_timestamp=n) for n, transfer in enumerate(transfers, 1)
    ]
    actual = run(queries.pass_through_payments, "via_address value onward_value", lines)
    assert actual == [(address(2), 100, 90)]


def test_gini_and_top_share_for_equal_and_unequal_incomes(run):
    incomes = {0: [5, 5, 5, 5], 31: [1, 1, 1, 97]}
    lines = [
        payment(99, recipient, value, block_timestamp=to_epoch_seconds(day_number))
        for day_number, values in incomes.items()
        for recipient, value in enumerate(values)
    ]
    actual = run(queries.income_inequality_by_month, "gini top_share", lines)
    assert actual == [(0, 0.25), pytest.approx((0.72, 0.97))]


def test_fund_tracing_follows_earliest_path_even_if_not_shortest(run):
    transfers = [(1, 3, 50), (1, 2, 10), (2, 3, 10), (3, 4, 20), (4, 5, 19)]
    lines = [
        payment(sender, recipient, block_timestamp=timestamp)
        for sender, recipient, timestamp in transfers
    ]
    actual = run(queries.scam_fund_tracing, "", lines, listings=[scam(address(1))])
    assert actual == [(address(2), 1, 10), (address(3), 1, 10), (address(4), 3, 20)]


def test_internal_scam_payments_count_only_toward_other_scams(run):
    listings = [scam(address(1)), scam(address(2)), scam(address(2), scam_id=2)]
    transfers = [(1, 2, 100), (7, 1, 5), (7, 2, 6), (1, 2, 100)]
    lines = [
        payment(*transfer, block_timestamp=to_epoch_seconds(n))
        for n, transfer in enumerate(transfers)
    ]
    columns = "scam_id victim_count total_value first_paid_on last_paid_on"
    actual = run(queries.scam_profiles, columns, lines, listings=listings)
    assert actual == [("1", 1, 11, day(1), day(2)), ("2", 2, 206, day(0), day(3))]


def test_address_shared_by_all_scams_does_not_cause_join_explosion(spark):
    # A naive join of payments to scams would produce 2.5 billion rows.
    ids_df = spark.range(50_000)
    id_col = col("id").cast("string")
    placeholder_cols = {name: lit("") for name in ("landed_on", "line", "category")}
    listings_df = ids_df.withColumns(
        {"scam_id": id_col, **placeholder_cols}
    ).withColumn("address", explode(array(id_col, lit("shared"))))
    payments_df = ids_df.select(id_col, lit("shared"), lit(1), lit(1)).toDF(
        "from_address", "to_address", "value", "block_timestamp"
    )
    counts_df = (
        scams.build_scam_profiles(payments_df, listings_df)
        .groupBy("payment_count", "victim_count")
        .count()
    )
    assert rows_of(counts_df) == [(49_999, 49_999, 50_000)]


def test_resolves_forks_across_span_boundaries(spark, archives):
    blocks_df = Archive(spark, archives["awkward"]).current_blocks()
    resolved_df = mining.resolve_forks(blocks_df, numbers_per_span=3)
    assert (
        assert_equals_definition(resolved_df, archives["awkward"], "fork_resolution")
        > 0
    )


@pytest.mark.parametrize("query", ["transaction_mix_rollup", "scam_value_by_status"])
def test_matches_reference_sql_when_lookups_exceed_broadcast_limit(
    spark, archives, many_tasks, monkeypatch, query
):
    monkeypatch.setattr("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", 0)
    result_df = getattr(queries, query)(spark, archives["awkward"])
    assert "Broadcast" not in get_physical_plan(result_df)
    assert assert_equals_definition(result_df, archives["awkward"], query) > 0
