"""Data skew tests: no task reads all rows of a hot address or block, even without broadcasts.

Spark's size thresholds are scaled down to match the small synthetic ledger.
"""

from random import Random
from unittest.mock import patch

import pytest

from ledgerloom.operators.skew import ROWS_PER_TASK
from ledgerloom.registry import QUERIES
from ledgerloom.session import changed_settings
from ledgerloom.sources.archive import Archive
from tests.builders import address, block, contract, payment, scam, write_landed
from tests.parallel import run_cases_in_parallel
from tests.plans import measure_max_task_shuffle_read_rows

HOT_KEY_ROWS = ROWS_PER_TASK + 4000
NUM_FILES = 8
SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": str(NUM_FILES),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
# Queries in which aggregation alone cannot eliminate the skew from a hot key.
SKEW_PRONE_QUERIES = (
    "address_summary",
    "address_communities",
    "contract_audience_overlap",
    "fee_split_by_month",
    "gas_overpayments",
    "nonce_audit",
    "pass_through_payments",
    "scam_cashout_destinations",
    "scam_fund_tracing",
    "scam_profiles",
    "transaction_mix_rollup",
    "transaction_anomaly_scores",
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Yield a single-block archive where every payment involves address 1, a scam contract."""
    archive_dir = tmp_path_factory.mktemp("busy")
    rng = Random(2)
    counterparties = [rng.getrandbits(160) for _ in range(HOT_KEY_ROWS)]
    lines = [
        payment(
            *address_pair,
            rng.getrandbits(60),
            nonce=nonce,
            gas_price=rng.getrandbits(30),
        )
        for nonce, counterparty in enumerate(counterparties)
        for address_pair in ((counterparty, 1), (1, counterparty))
    ]
    for file_index in range(NUM_FILES):
        file_lines = lines[
            file_index
            * len(lines)
            // NUM_FILES : (file_index + 1)
            * len(lines)
            // NUM_FILES
        ]
        write_landed(
            archive_dir / f"transaction_lines.parquet/{file_index}.parquet", file_lines
        )
    write_landed(archive_dir / "block_lines.parquet", [block(block_hash="0xb")])
    write_landed(archive_dir / "contract_lines.parquet", [contract(address(1))])
    write_landed(archive_dir / "scam_lines.parquet", [scam(address(1))])
    with (
        changed_settings(spark, SPARK_CONF),
        patch("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", -1),
    ):
        yield str(archive_dir)


@pytest.fixture(scope="module")
def tasks(request, spark, archive):
    def measure_max_task_rows(query: str) -> int:
        return measure_max_task_shuffle_read_rows(
            spark, lambda: force_evaluation(QUERIES[query](spark, archive))
        )

    yield from run_cases_in_parallel(request, measure_max_task_rows)


def force_evaluation(df) -> None:
    df.write.format("noop").mode("append").save()


@pytest.mark.parametrize("query", SKEW_PRONE_QUERIES)
def test_hot_key_is_distributed_across_tasks(tasks, query):
    assert tasks(query=query) < HOT_KEY_ROWS


def test_shuffle_read_metric_detects_skewed_partition(spark, archive):
    skewed_df = Archive(spark, archive).transactions().repartition("to_address")
    assert (
        measure_max_task_shuffle_read_rows(spark, lambda: force_evaluation(skewed_df))
        >= HOT_KEY_ROWS
    )
