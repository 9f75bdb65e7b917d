"""Queries that backfill each streaming job from a landing archive, using scratch storage."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.archive import SCAM_LINES, Archive
from ledgerloom.storage.scratch import Scratch, create_scratch_folder
from ledgerloom.streaming.alerts import LargeReceiverAlerts, ScamAlerts
from ledgerloom.streaming.backfill import backfill
from ledgerloom.streaming.bursts import SenderBursts
from ledgerloom.streaming.dedup import DeduplicatedLoad
from ledgerloom.streaming.job import StreamingJob
from ledgerloom.streaming.miners import TransactionsWithMiner
from ledgerloom.streaming.totals import GasPriceWindows, MonthlyActivity, TopContracts


def _run_job_to_completion(
    spark: SparkSession, archive_dir: str, make_job: Callable[..., StreamingJob]
) -> DataFrame:
    with Scratch(spark) as scratch:
        job = make_job(
            spark, scratch.folder("inbox"), create_scratch_folder(spark, "stream")
        )
        backfill(job, Archive(spark, archive_dir))
    job.finish()
    return job.result()


def stream_monthly_activity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the running transaction count and average value per month."""
    return _run_job_to_completion(spark, archive_dir, MonthlyActivity)


def stream_deduplicated_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the typed table of deduplicated transaction lines."""
    return _run_job_to_completion(spark, archive_dir, DeduplicatedLoad)


def stream_scam_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return alerts for payments to previously reported scam addresses."""
    scam_list_path = Archive(spark, archive_dir).location(SCAM_LINES)
    return _run_job_to_completion(
        spark, archive_dir, partial(ScamAlerts, scam_list=scam_list_path)
    )


def stream_top_contracts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the running top ten contracts by value received."""
    return _run_job_to_completion(spark, archive_dir, TopContracts)


def stream_gas_price_windows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return gas price statistics over sliding seven-day windows, excluding late records."""
    return _run_job_to_completion(spark, archive_dir, GasPriceWindows)


def stream_transactions_with_miner(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each transaction with its block's miner, or a null miner if no block matched."""
    return _run_job_to_completion(spark, archive_dir, TransactionsWithMiner)


def stream_sender_bursts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each sender's activity bursts, including late records."""
    return _run_job_to_completion(spark, archive_dir, SenderBursts)


def stream_large_receiver_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return alerts for addresses whose total value received reached 100 coins."""
    return _run_job_to_completion(spark, archive_dir, LargeReceiverAlerts)
