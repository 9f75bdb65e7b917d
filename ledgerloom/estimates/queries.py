"""Approximate queries over a landing archive."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.estimates import sketches
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.transactions import filter_payments
from ledgerloom.storage.scratch import create_scratch_folder


def approx_active_addresses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate active addresses per month, per year and overall from stored monthly summaries."""
    transactions = Archive(spark, archive_dir).transactions()
    summaries = sketches.store_monthly_summaries(
        transactions, create_scratch_folder(spark, "summaries")
    )
    return sketches.estimate_active_addresses(summaries)


def approx_rolling_senders(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate distinct senders per day and over a rolling 30-day window."""
    return sketches.estimate_rolling_senders(Archive(spark, archive_dir).transactions())


def approx_value_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate payment value quantiles per month."""
    return sketches.estimate_value_quantiles(Archive(spark, archive_dir).transactions())


def approx_heavy_recipients(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find heavy hitters: recipients of roughly 0.5% or more of all transactions."""
    return sketches.estimate_frequent_recipients(
        Archive(spark, archive_dir).transactions()
    )


def approx_scam_victim_overlap(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate victim overlap for each pair of scam categories, including superseded payments."""
    archive = Archive(spark, archive_dir)
    return sketches.estimate_victim_overlap(
        filter_payments(archive.transactions()), archive.listings()
    )
