"""Tests for streaming jobs across micro-batches and crash recovery. All input lines are synthetic."""

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources.archive import SCAM_LINES, Archive
from ledgerloom.sources.deliveries import add_lines, plan_deliveries
from ledgerloom.storage.table import Table
from ledgerloom.streaming.alerts import LargeReceiverAlerts, ScamAlerts
from ledgerloom.streaming.backfill import backfill
from ledgerloom.streaming.bursts import SenderBursts
from ledgerloom.streaming.dedup import DeduplicatedLoad
from ledgerloom.streaming.miners import TransactionsWithMiner
from ledgerloom.streaming.totals import GasPriceWindows, MonthlyActivity, TopContracts
from tests.builders import (
    WEI_PER_COIN,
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
    write_landed,
)
from tests.comparing import assert_equals_definition
from tests.crashes import run_with_injected_crashes
from tests.parallel import run_cases_in_parallel

JOBS = {
    "stream_monthly_activity": MonthlyActivity,
    "stream_deduplicated_load": DeduplicatedLoad,
    "stream_scam_alerts": ScamAlerts,
    "stream_top_contracts": TopContracts,
    "stream_gas_price_windows": GasPriceWindows,
    "stream_transactions_with_miner": TransactionsWithMiner,
    "stream_sender_bursts": SenderBursts,
    "stream_large_receiver_alerts": LargeReceiverAlerts,
}


@pytest.fixture(scope="module")
def crashed_runs(request, spark, archives, tmp_path_factory, crash_prone):
    """Provide each job's result after crashing at every table write in its second batch, then backfilling."""
    archive = Archive(spark, archives["awkward"])
    root = tmp_path_factory.mktemp("streams")

    def run_job(query: str):
        scam_list_args = (
            [archive.location(SCAM_LINES)] if JOBS[query] is ScamAlerts else []
        )
        job = JOBS[query](
            spark, f"{root}/{query}/inbox", f"{root}/{query}/output", *scam_list_args
        )
        first_delivery, second_delivery, *_ = plan_deliveries(
            list(map(archive.lines, job.inputs)), count=4
        )
        for name in job.inputs:
            add_lines(
                first_delivery.of(archive.lines(name)),
                f"{job.inbox}/{name}",
                first_delivery.name,
            )
        job.catch_up()
        for name in job.inputs:
            add_lines(
                second_delivery.of(archive.lines(name)),
                f"{job.inbox}/{name}",
                second_delivery.name,
            )
        assert run_with_injected_crashes(job.catch_up, job.output) > 0
        backfill(job, archive, deliveries=4)
        job.finish()
        return job.result()

    yield from run_cases_in_parallel(request, run_job)


@pytest.mark.parametrize("query", JOBS)
def test_lines_are_processed_exactly_once_across_crashes(crashed_runs, archives, query):
    result_df = crashed_runs(query=query)
    assert assert_equals_definition(result_df, archives["awkward"], query) > 0


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one batch to the inbox and processes it with a new job instance."""
    file_ids = count()

    def run_batch(job_factory, *tables: list):
        job = job_factory(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
        for name, lines in zip(job.inputs, tables):
            write_landed(tmp_path / "inbox" / name / f"{next(file_ids)}.parquet", lines)
        job.catch_up()
        return job

    return run_batch


def test_job_can_start_with_no_input(deliver):
    assert deliver(MonthlyActivity).result().isEmpty()
    job = deliver(MonthlyActivity, [transaction(value=4), None, "header"])
    assert rows_of(job.result()) == [("01-23", 1, 4.0)]


def test_small_state_uses_fewer_partitions_without_changing_session_config(
    spark, deliver, tmp_path
):
    deliver(MonthlyActivity, [transaction()])
    assert len(list(tmp_path.glob("output/checkpoints/months/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_per_recipient_state_uses_rocksdb(deliver, tmp_path):
    deliver(TopContracts, [transaction()])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/checkpoints/totals/offsets/0").read_text()
    )


def test_order_independent_job_backfills_one_day_in_three_batches(spark, tmp_path):
    lines = [(file_id, 1, transaction()) for file_id in range(9)]
    job = MonthlyActivity(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    backfill(
        job,
        Archive(spark, write_archive(tmp_path / "archive", transaction_lines=lines)),
    )
    assert len(list(tmp_path.glob("output/checkpoints/months/commits/[0-9]*"))) == 3
    assert rows_of(job.result(), "txn_count") == [(9,)]


def test_daily_alerts_require_delivery_success_marker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.deliveries.MARKER_PATIENCE_SECONDS", 0)
    job = LargeReceiverAlerts(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    delivery_dir = tmp_path / "inbox/transaction_lines/first day"
    write_landed(delivery_dir / "early.parquet", [payment(1, 2, 100 * WEI_PER_COIN)])
    with pytest.raises(StreamingQueryException, match="no success marker"):
        job.catch_up()
    write_landed(delivery_dir / "late.parquet", [payment(1, 2, 7)])
    (delivery_dir / "_SUCCESS").touch()
    job.catch_up()
    assert rows_of(job.result()) == [(address(2), day(1), 100 * WEI_PER_COIN + 7, 2)]


def test_files_per_batch_splits_backlog_unless_job_is_order_dependent(
    spark, deliver, tmp_path
):
    write_landed(tmp_path / "inbox/transaction_lines/backlog.parquet", [transaction()])
    job = deliver(partial(MonthlyActivity, files_per_batch=1), [transaction()])
    assert rows_of(job.result(), "txn_count") == [(2,)]
    assert Table.open(spark, f"{job.output}/months").version().number == 2
    with pytest.raises(ValueError, match="at once"):
        deliver(partial(LargeReceiverAlerts, files_per_batch=1))


def test_drops_exact_duplicates_years_later_but_loads_modified_lines(deliver):
    line = transaction(hash="a", input="0x" + "0" * 5000)
    deliver(DeduplicatedLoad, [line, line, None])
    job = deliver(DeduplicatedLoad, [(900, line), (900, line + "2"), (900, "cut")])
    assert rows_of(job.result(), "hash") == [("a",), ("a",)]
    assert rows_of(job.quarantine(), "reason") == [("field_count",), ("null_line",)]


def test_alerts_only_on_payments_landed_on_or_after_listing_date(deliver, tmp_path):
    listings = [(5, scam(address(2), scam_id=1)), (7, scam(address(2), scam_id=2))]
    job_factory = partial(
        ScamAlerts, scam_list=write_landed(tmp_path / "scams.parquet", listings)
    )
    duplicate = payment(1, 2, hash="repeated")
    deliver(job_factory, [(4, payment(1, 2)), (5, duplicate)])
    actual = rows_of(
        deliver(job_factory, [(8, duplicate)]).result(), "hash", "scam_id", "alerted_on"
    )
    assert actual == [("repeated", "1", day(5)), ("repeated", "2", day(8))]


def test_top_contracts_include_value_received_before_listing(deliver):
    job = deliver(
        TopContracts, [payment(1, 2, 5), payment(1, 3, 9)], [contract(address(2))]
    )
    assert rows_of(job.result()) == [(1, address(2), 1, 5)]
    job = deliver(TopContracts, [], [contract(address(3)), contract(address(2))])
    assert rows_of(job.result()) == [(1, address(3), 1, 9), (2, address(2), 1, 5)]


def test_lateness_is_evaluated_per_line(deliver):
    late_line = transaction(gas_price=99)
    deliver(GasPriceWindows, [(1, transaction(block_timestamp=to_epoch_seconds(5000)))])
    job = deliver(GasPriceWindows, [(3, transaction(gas_price=7)), (4, late_line)])
    assert rows_of(job.result())[:7] == [
        (day(start), 1, 7.0, 7) for start in range(-6, 1)
    ]
    assert rows_of(job.late_lines(), "line") == [(late_line,)]


def test_transaction_joins_block_only_within_seven_days(deliver):
    def make_transactions(**landed_days):
        return [
            (n, transaction(hash=key, block_hash=key)) for key, n in landed_days.items()
        ]

    def make_blocks(**landed_days):
        return [(n, block(block_hash=key, miner="m")) for key, n in landed_days.items()]

    deliver(TransactionsWithMiner, make_transactions(a=0, b=0), make_blocks(c=0, d=0))
    job = deliver(TransactionsWithMiner, make_transactions(c=7), make_blocks(a=7))
    assert rows_of(job.result(), "hash", "miner") == [("a", "m"), ("c", "m")]
    job = deliver(TransactionsWithMiner, make_transactions(c=7, d=8), make_blocks(b=8))
    assert rows_of(job.result(), "hash", "miner") == [
        ("a", "m"),
        ("b", None),
        ("c", "m"),
    ]
    job.finish()
    job.finish()
    assert rows_of(job.result(), "hash", "miner")[2:] == [("c", "m"), ("d", None)]


def test_late_line_merges_sessions_across_months(deliver):
    def make_transactions(*timestamps):
        return [transaction(block_timestamp=timestamp) for timestamp in timestamps]

    january_to_march = [to_epoch_seconds(day_offset) for day_offset in range(29, 70)]
    job = deliver(
        SenderBursts,
        make_transactions(
            *january_to_march, to_epoch_seconds(71), to_epoch_seconds(72, 1)
        ),
    )
    assert rows_of(job.result(), "txn_count") == [(41,)]
    job = deliver(SenderBursts, make_transactions(to_epoch_seconds(70)))
    assert rows_of(job.result()) == [
        (address(1), to_epoch_seconds(29), to_epoch_seconds(71), 43, 43)
    ]


def test_large_receiver_is_reported_once_with_end_of_day_total(deliver):
    below_threshold = payment(1, 2, 100 * WEI_PER_COIN - 1)
    assert (
        deliver(LargeReceiverAlerts, [(1, below_threshold), (2, below_threshold)])
        .result()
        .isEmpty()
    )
    deliver(
        LargeReceiverAlerts,
        [(3, below_threshold), *((n, payment(1, 2, 1)) for n in (4, 4, 5))],
    )
    job = deliver(LargeReceiverAlerts, [(6, payment(1, 2, 500 * WEI_PER_COIN))])
    assert rows_of(job.result()) == [(address(2), day(4), 100 * WEI_PER_COIN + 1, 3)]
