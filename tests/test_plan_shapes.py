"""Tests for the physical plan properties that let queries scale to a large ledger."""

from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerloom.analytics.addresses import find_forwarded_payments
from ledgerloom.plans import catalog
from ledgerloom.plans.shared_scan import compute_results
from ledgerloom.registry import QUERIES
from ledgerloom.sources.archive import TRANSACTION_LINES, Archive
from ledgerloom.sources.deliveries import Delivery
from ledgerloom.storage.scratch import Scratch
from tests.builders import (
    TABLES,
    address,
    block,
    day,
    payment,
    scam,
    transaction,
    write_archive,
)
from tests.comparing import assert_equals_definition
from tests.plans import (
    measure_shuffle_bytes,
    measure_max_stage_shuffle_rows,
    get_physical_plan,
    measure_rows_scanned,
)

# Maximum number of shuffles per query when no input is small enough to broadcast.
SHUFFLE_COUNTS = {
    "txn_count_by_month": 1,
    "avg_value_by_month": 1,
    "top_contracts_by_value": 2,
    "top_miners": 1,
    "avg_gas_price_by_month": 1,
    "avg_gas_by_month_for_contracts": 4,
    "top_contracts_single_txn": 2,
    "top_scams_by_value": 5,
    "scam_value_by_month": 5,
    "top_contracts_gas_totals": 2,
    "contract_gas_model": 2,
    "address_summary": 3,
    "nonce_audit": 3,
}


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("query", SHUFFLE_COUNTS)
def test_queries_avoid_python_udfs_and_aggregate_before_shuffle(spark, archives, query):
    df = QUERIES[query](spark, archives["small"])
    plan = get_physical_plan(df)
    assert plan.count("FileScan") == len(df.inputFiles())
    assert plan.count("Exchange") <= SHUFFLE_COUNTS[query]
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "Broadcast")
    )
    for plan_above_scan in plan.split("FileScan")[:-1]:
        assert "Aggregate" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        "approx_scam_victim_overlap",
        "pass_through_payments",
        "repeat_inflation_by_month",
    ],
)
def test_transactions_are_scanned_once(spark, tmp_path, query):
    lines = [payment(n % 50, n % 49, n) for n in range(1, 500)] + [None] * 10_000
    archive = write_archive(
        tmp_path, transaction_lines=lines * 2, scam_lines=[scam(address(2))]
    )
    rows_scanned = measure_rows_scanned(
        spark, lambda: QUERIES[query](spark, archive).collect()
    )
    assert sum(rows_scanned) // (2 * len(lines)) == 1


@pytest.mark.usefixtures("many_tasks")
def test_victim_overlap_shuffles_only_scam_payments(spark, archives):
    archive = Archive(spark, archives["medium"])
    query = QUERIES["approx_scam_victim_overlap"]
    shuffle_rows = measure_max_stage_shuffle_rows(
        spark, lambda: query(spark, archive.path).collect()
    )
    assert shuffle_rows <= archive.payments_to_scams().count()


@pytest.mark.usefixtures("many_tasks")
def test_forwarded_payments_shuffle_once_and_skew_handling_preserves_results(
    spark, archives
):
    payments_df = Archive(spark, archives["awkward"]).payments()
    assert (
        get_physical_plan(find_forwarded_payments(payments_df)).count("Exchange") == 1
    )
    skew_split_df = find_forwarded_payments(payments_df, rows_per_task=20)
    assert "Union" in get_physical_plan(skew_split_df)
    assert (
        assert_equals_definition(
            skew_split_df, archives["awkward"], "pass_through_payments"
        )
        > 0
    )


def test_deduplication_does_not_shuffle_large_fields(spark, tmp_path):
    payloads = [Random(seed).randbytes(2000).hex() for seed in range(200)]
    archive = write_archive(
        tmp_path,
        transaction_lines=[transaction(input=payload) for payload in payloads],
        block_lines=[block(log_filter=payload) for payload in payloads],
    )
    for query in (QUERIES["repeat_inflation_by_month"], QUERIES["miner_concentration"]):
        assert (
            measure_shuffle_bytes(
                spark, lambda run=query: run(spark, archive).collect()
            )
            < 200 * 200
        )


def test_line_is_split_only_once(spark, archives):
    df = (
        Archive(spark, archives["small"])
        .transactions()
        .where(col("gas") > col("nonce"))
    )
    assert get_physical_plan(df).count("split(") == 1


def test_all_results_share_one_transaction_scan(spark, archives):
    archive = Archive(spark, archives["small"])
    source_dfs = dict(
        zip(
            ("transactions", "blocks", "contracts", "scams"), map(archive.lines, TABLES)
        )
    )
    with Scratch(spark) as scratch:
        results = compute_results(list(catalog.RESULTS.values()), source_dfs, scratch)
        input_files = {file for df in results.values() for file in df.inputFiles()}
    assert not any(TRANSACTION_LINES in file for file in input_files)


def test_delivery_date_filter_is_pushed_down(spark, archives):
    lines_df = Archive(spark, archives["small"]).lines(TRANSACTION_LINES)
    pushed_filters = get_physical_plan(Delivery(day(0), day(1)).of(lines_df)).partition(
        "PushedFilters"
    )[2]
    assert "GreaterThanOrEqual(landed_on,2023-01-01)" in pushed_filters
