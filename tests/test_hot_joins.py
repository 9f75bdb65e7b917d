"""Check that no single task produces a large share of the output of a fan-out join.

These joins have small inputs, so Spark does not split them automatically. The ledger is synthetic.
"""

from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from ledgerloom.operators.similarity import similar_pairs
from ledgerloom.operators.unions import union_sizes
from ledgerloom.registry import QUERIES
from ledgerloom.session import changed_settings
from tests.builders import (
    address,
    payment,
    rows_of,
    scam,
    to_epoch_seconds,
    write_archive,
)
from tests.parallel import run_cases_in_parallel
from tests.plans import measure_max_task_rows_written

PAYMENTS, SCAMS = 1000, 300
NUM_PAIRS = PAYMENTS * SCAMS
SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Query name -> (column to sum, expected sum, row count of a naive join).
EXPECTED_TOTALS = {
    "stream_scam_alerts": ("value", 3 * NUM_PAIRS, 3 * NUM_PAIRS),
    "scam_profiles": ("victim_count", 2 * NUM_PAIRS, NUM_PAIRS),
    "scam_cashout_destinations": ("scam_count", NUM_PAIRS, NUM_PAIRS),
}


@pytest.fixture(scope="module", autouse=True)
def no_broadcasts(spark):
    with (
        changed_settings(spark, SPARK_CONF),
        patch("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", -1),
    ):
        yield


@pytest.fixture(scope="module")
def measured(request, spark, tmp_path_factory):
    """Measure each query's maximum rows written per task and column total on skewed data.

    Addresses 1 and 2 are hot keys: every scam lists both, each has many senders and recipients,
    and 1 repeatedly pays 2.
    """
    lines = [
        payment(sender, recipient, 1, block_timestamp=to_epoch_seconds(n))
        for n in range(PAYMENTS)
        for sender, recipient in [
            (10_000 + n, 1),
            (20_000 + n, 2),
            (1, 2),
            (1, 30_000 + n),
            (2, 30_000 + n),
        ]
    ]
    listings = [
        scam(address(hot_key), scam_id=n) for n in range(SCAMS) for hot_key in (1, 2)
    ]
    archive_dir = tmp_path_factory.mktemp("hot")
    archive = write_archive(archive_dir, transaction_lines=lines, scam_lines=listings)

    def measure_query(query: str) -> tuple[int, list]:
        totals = []

        def run_query() -> None:
            totals.extend(
                rows_of(
                    QUERIES[query](spark, archive).agg(F.sum(EXPECTED_TOTALS[query][0]))
                )
            )

        return measure_max_task_rows_written(spark, run_query), totals

    yield from run_cases_in_parallel(request, measure_query)


@pytest.mark.parametrize("query", EXPECTED_TOTALS)
def test_queries_avoid_skew_on_hot_addresses_shared_by_many_scams(measured, query):
    max_task_rows, totals = measured(query=query)
    _, expected_total, naive_join_rows = EXPECTED_TOTALS[query]
    assert totals == [(expected_total,)] and max_task_rows <= naive_join_rows / 4


def test_union_sizes_avoids_skew_on_large_disjoint_sets(spark):
    members_df = spark.range(2 * PAYMENTS).select(
        explode(array(col("id") % 2, col("id") + 2)).alias("set_id"), "id"
    )
    union_sets_df = spark.range(SCAMS).select(
        "id", explode(lit([0, 1]).cast("array<long>"))
    )
    sizes = []
    max_task_rows = measure_max_task_rows_written(
        spark,
        lambda: sizes.extend(rows_of(union_sizes(union_sets_df, members_df), "size")),
    )
    assert sizes == [(2 * PAYMENTS,)] * SCAMS and max_task_rows <= NUM_PAIRS / 4


def test_similarity_join_avoids_skew_when_all_sets_match(spark):
    memberships_df = spark.range(800).selectExpr("id as set_id", "0 as member")
    counts = []
    max_task_rows = measure_max_task_rows_written(
        spark,
        lambda: counts.append(similar_pairs(memberships_df, Fraction(1, 2)).count()),
    )
    assert counts == [800 * 799 // 2] and max_task_rows <= counts[0] / 4


def test_max_task_rows_metric_detects_single_task_join(spark):
    left_df, right_df = (
        spark.range(n).withColumn("key", col("id") < 10**6) for n in (PAYMENTS, SCAMS)
    )
    joined_df = left_df.join(right_df.toDF("other", "key"), "key").repartition(4)
    assert (
        measure_max_task_rows_written(
            spark, joined_df.write.format("noop").mode("append").save
        )
        == NUM_PAIRS
    )
