"""Tests for incremental merges, including replays and crash recovery. All input is synthetic."""

from functools import partial
from unittest.mock import patch

import pytest

from ledgerloom.incremental.monthly_totals import MonthlyTotals
from ledgerloom.incremental.scam_history import ScamHistory
from ledgerloom.incremental.scam_totals import ScamTotals
from ledgerloom.incremental.transactions import TransactionTable
from ledgerloom.sources.archive import SCAM_LINES, TRANSACTION_LINES, Archive
from ledgerloom.sources.deliveries import plan_deliveries
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage import files
from tests.builders import (
    address,
    day,
    make_landed_df,
    payment,
    rows_of,
    scam,
    to_epoch_seconds,
    transaction,
)
from tests.comparing import assert_equals_definition
from tests.crashes import run_with_injected_crashes

pytestmark = pytest.mark.usefixtures("crash_prone")


@pytest.fixture
def archive(spark, archives) -> Archive:
    return Archive(spark, archives["awkward"])


def test_out_of_order_merges_produce_current_transactions(spark, archive, tmp_path):
    lines_df = archive.lines(TRANSACTION_LINES)
    table = TransactionTable(spark, str(tmp_path))
    for predicate in (
        "file_id > 100",
        "file_id <= 50",
        "file_id between 40 and 110",
        "file_id > 100",
    ):
        table.merge(lines_df.where(predicate))
    expected = rows_of(archive.current_transactions(), *TRANSACTION.kinds, "landed_on")
    assert rows_of(table.read(), *TRANSACTION.kinds, "last_landed_on") == expected


def test_cross_partition_upsert_removes_old_row_and_preserves_unaffected_files(
    spark, tmp_path
):
    table = TransactionTable(spark, str(tmp_path))
    march_fields = {"block_timestamp": to_epoch_seconds(60)}
    march_lines = [
        (61, transaction(hash=txn_hash, **march_fields)) for txn_hash in "bc"
    ]
    table.merge(make_landed_df(spark, [transaction(hash="a"), *march_lines]))
    march_files = set(table.table.stored.read([day(59)]).inputFiles())

    table.merge(make_landed_df(spark, [(62, transaction(hash="a", **march_fields))]))
    assert rows_of(
        table.read(), "hash", "month_start", "first_landed_on", "last_landed_on"
    ) == [
        ("a", day(59), day(1), day(62)),
        ("b", day(59), day(61), day(61)),
        ("c", day(59), day(61), day(61)),
    ]
    assert march_files and march_files < set(table.read().inputFiles())


def test_replay_writes_no_new_data_files(spark, archive, tmp_path):
    lines_df = archive.lines(TRANSACTION_LINES)
    table = TransactionTable(spark, str(tmp_path))
    first_delivery, second_delivery = plan_deliveries([lines_df], count=2)
    table.merge(first_delivery.of(lines_df))
    table.merge(second_delivery.of(lines_df))
    files_before_replay = set(tmp_path.rglob("*.parquet"))
    table.merge(lines_df)
    assert (
        files_before_replay and set(tmp_path.rglob("*.parquet")) == files_before_replay
    )


def test_merge_breaks_ties_using_raw_text_of_stored_row(spark, tmp_path):
    table = TransactionTable(spark, str(tmp_path))
    for value in ("09", "5"):
        table.merge(make_landed_df(spark, [transaction(hash="a", value=value)]))
    assert rows_of(table.read(), "value") == [(5,)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = TransactionTable(spark, str(tmp_path))
    table.merge(make_landed_df(spark, [(1, transaction(hash="a", value=1))]), "first")
    merge_update = partial(
        table.merge,
        make_landed_df(spark, [(2, transaction(hash="a", value=2))]),
        "second",
    )
    with patch.object(files, "move", side_effect=OSError), pytest.raises(OSError):
        merge_update()
    assert rows_of(table.read(), "value") == [(1,)]
    merge_update()
    assert rows_of(table.read(), "value") == [(2,)]


def test_monthly_totals_include_late_data_and_ignore_replayed_batches(spark, tmp_path):
    batches = {
        "january": [(1, transaction(value=10**27)), (1, None)],
        "february": [(31, transaction(value=-(10**27))), (32, transaction(value=6))],
    }
    for batch_name in ("january", "february", "january"):
        totals = MonthlyTotals(spark, str(tmp_path))
        run_with_injected_crashes(
            partial(
                totals.merge, make_landed_df(spark, batches[batch_name]), batch_name
            ),
            str(tmp_path),
        )
    assert rows_of(totals.read()) == [(day(0), 3, 6, 2.0, 1, day(32))]


def test_scam_totals_recover_from_crash_after_each_table_commit(
    spark, archive, tmp_path
):
    source_dfs = [archive.lines(TRANSACTION_LINES), archive.lines(SCAM_LINES)]
    for delivery in plan_deliveries(source_dfs, count=2, whole_months=True):
        totals = ScamTotals(spark, str(tmp_path))
        merge = partial(totals.merge, *map(delivery.of, source_dfs), delivery.name)
        assert run_with_injected_crashes(merge, str(tmp_path)) == 3
    assert (
        assert_equals_definition(totals.read(), archive.path, "scam_totals_incremental")
        > 0
    )


def test_new_listing_adds_historical_income_and_closed_months_reject_late_data(
    spark, tmp_path
):
    totals = ScamTotals(spark, str(tmp_path))
    empty_df = make_landed_df(spark, [])
    totals.merge(make_landed_df(spark, [(1, payment(1, 2, 5))]), empty_df, "january")
    listing_df = make_landed_df(spark, [(40, scam(address(2)))])
    totals.merge(
        make_landed_df(spark, [(31, payment(1, 2, 7))]), listing_df, "february"
    )
    assert rows_of(totals.read()) == [(day(31), "Phishing", 7, 5, 12)]
    with pytest.raises(ValueError, match="closed month"):
        totals.merge(
            make_landed_df(spark, [(41, payment(1, 2))]), empty_df, "stragglers"
        )


def test_scam_history_adds_version_only_on_state_change(spark, tmp_path):
    def make_delivery(*observations):
        return make_landed_df(
            spark, [(n, scam(address(1), status=status)) for n, status in observations]
        )

    history = ScamHistory(spark, str(tmp_path))
    first_delivery_df = make_delivery((1, "Active"), (2, "Active"), (3, "Active"))
    history.merge(first_delivery_df, "first")
    history.merge(
        make_delivery((3, "Offline"), (4, "Offline"), (5, "Active")), "second"
    )
    history.merge(first_delivery_df, "first")
    assert rows_of(history.read(), "version", "status", "valid_from", "valid_to") == [
        (1, "Active", day(1), day(3)),
        (2, "Offline", day(3), day(5)),
        (3, "Active", day(5), None),
    ]
    with pytest.raises(ValueError, match="before 2023-01-06"):
        history.merge(first_delivery_df, "out of order")
