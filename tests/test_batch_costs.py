"""Tests that the cost of a small batch is independent of history size. All data is synthetic."""

from functools import partial

import pytest

from ledgerloom.incremental.transactions import TransactionTable
from ledgerloom.sources.archive import read_landed_lines
from ledgerloom.streaming.alerts import LargeReceiverAlerts, ScamAlerts
from ledgerloom.streaming.bursts import SenderBursts
from ledgerloom.streaming.dedup import DeduplicatedLoad
from ledgerloom.streaming.miners import TransactionsWithMiner
from ledgerloom.streaming.totals import TopContracts
from tests.builders import (
    address,
    block,
    contract,
    payment,
    scam,
    to_epoch_seconds,
    write_landed,
)
from tests.parallel import run_cases_in_parallel
from tests.plans import measure_rows_written

STREAMING_JOBS = {
    job.__name__: job
    for job in (
        DeduplicatedLoad,
        LargeReceiverAlerts,
        ScamAlerts,
        SenderBursts,
        TopContracts,
        TransactionsWithMiner,
    )
}


def delivery(num_senders: int, day_number: int) -> dict[str, list]:
    """Build a batch where each sender, in its own block, pays a scam contract and another address."""

    def make_payment(sender: int, recipient: int) -> str:
        timestamp = to_epoch_seconds(day_number - 1)
        return payment(
            sender,
            recipient,
            hash=f"{sender}-{recipient}",
            block_hash=sender,
            block_timestamp=timestamp,
        )

    senders = range(10, 10 + num_senders)
    lines_by_source = {
        "transaction_lines": [
            make_payment(sender, recipient)
            for sender in senders
            for recipient in (1, 10**6 + sender)
        ],
        "block_lines": [block(block_hash=sender) for sender in senders],
        "contract_lines": [contract(address(1))],
    }
    return {
        name: [(day_number, line) for line in lines]
        for name, lines in lines_by_source.items()
    }


@pytest.fixture(scope="module")
def costs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("costs")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scams_path = write_landed(root / "scams.parquet", [scam(address(1))])

    def process_batch(job: str, job_dir, num_senders: int, day_number: int) -> None:
        paths = {
            name: write_landed(job_dir / f"inbox/{name}/{day_number}.parquet", lines)
            for name, lines in delivery(num_senders, day_number).items()
        }
        if job in STREAMING_JOBS:
            extra_args = [scams_path] if STREAMING_JOBS[job] is ScamAlerts else []
            STREAMING_JOBS[job](
                session, f"{job_dir}/inbox", f"{job_dir}/output", *extra_args
            ).catch_up()
        else:
            lines_df = read_landed_lines(session, paths["transaction_lines"])
            TransactionTable(session, f"{job_dir}/table").merge(lines_df)

    def measure_batch_cost(job: str, history_size: int) -> int:
        process_batch(job, root / f"{job}-{history_size}", history_size, 1)
        return measure_rows_written(
            spark, partial(process_batch, job, root / f"{job}-{history_size}", 5, 2)
        )

    yield from run_cases_in_parallel(
        request,
        lambda job: (measure_batch_cost(job, 50), measure_batch_cost(job, 2000)),
    )


@pytest.mark.parametrize("job", [*STREAMING_JOBS, "TransactionTable"])
def test_rows_shuffled_and_written_do_not_grow_with_history(costs, job):
    short_history_cost, long_history_cost = costs(job=job)
    assert (
        5 <= short_history_cost and long_history_cost <= 1.2 * short_history_cost < 400
    )
