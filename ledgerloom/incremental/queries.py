"""Build incremental tables in scratch storage from a landing archive, one delivery at a time."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.incremental.monthly_totals import MonthlyTotals
from ledgerloom.incremental.scam_history import ScamHistory
from ledgerloom.incremental.scam_totals import ScamTotals
from ledgerloom.incremental.transactions import TransactionTable
from ledgerloom.sources.archive import SCAM_LINES, TRANSACTION_LINES, Archive
from ledgerloom.sources.deliveries import plan_deliveries, with_replay
from ledgerloom.storage.scratch import create_scratch_folder


def transactions_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert all deliveries, replaying one, and return the latest version of each transaction."""
    lines = Archive(spark, archive_dir).lines(TRANSACTION_LINES)
    table = TransactionTable(spark, create_scratch_folder(spark, "transactions"))
    for delivery in with_replay(plan_deliveries([lines])):
        table.merge(delivery.of(lines))
    return table.read().select(
        "hash",
        "block_hash",
        "block_number",
        "from_address",
        "to_address",
        "value",
        "gas_price",
        "block_timestamp",
        "first_landed_on",
        "last_landed_on",
    )


def monthly_totals_incremental(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge all deliveries, replaying one, and return monthly transaction counts and values."""
    lines = Archive(spark, archive_dir).lines(TRANSACTION_LINES)
    totals = MonthlyTotals(spark, create_scratch_folder(spark, "monthly-totals"))
    for delivery in with_replay(plan_deliveries([lines])):
        totals.merge(delivery.of(lines), delivery.name)
    return totals.read()


def scam_totals_incremental(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return scam income per category, by the month a transaction or listing revealed it."""
    archive = Archive(spark, archive_dir)
    transactions = archive.lines(TRANSACTION_LINES)
    scams = archive.lines(SCAM_LINES)
    totals = ScamTotals(spark, create_scratch_folder(spark, "scam-totals"))
    for delivery in plan_deliveries([transactions, scams], whole_months=True):
        totals.merge(delivery.of(transactions), delivery.of(scams), delivery.name)
    return totals.read()


def scam_status_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the category and status history of each scam listing."""
    scams = Archive(spark, archive_dir).lines(SCAM_LINES)
    history = ScamHistory(spark, create_scratch_folder(spark, "scam-history"))
    for delivery in plan_deliveries([scams]):
        history.merge(delivery.of(scams), delivery.name)
    return history.read()
