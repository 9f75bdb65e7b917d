"""Audit queries over a landing archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.audits import completeness, deliveries
from ledgerloom.sources.archive import BLOCK_LINES, TRANSACTION_LINES, Archive
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.transactions import TRANSACTION


def _union_with_source(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    return transactions.select(lit("transactions").alias("source"), "*").union(
        blocks.select(lit("blocks"), "*")
    )


def field_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile empty values, numeric values and lengths for each transaction and block field."""
    archive = Archive(spark, archive_dir)
    return _union_with_source(
        deliveries.field_profile(archive.lines(TRANSACTION_LINES), TRANSACTION),
        deliveries.field_profile(archive.lines(BLOCK_LINES), BLOCK),
    )


def delivery_lateness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report each month's arrival delays and last arrival date for transactions and blocks."""
    archive = Archive(spark, archive_dir)
    return _union_with_source(
        deliveries.compute_arrival_delays(archive.transactions()),
        deliveries.compute_arrival_delays(archive.blocks()),
    )


def repeat_inflation_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure how much duplicate and superseded records inflate monthly counts and values."""
    return deliveries.count_duplicates_by_month(
        Archive(spark, archive_dir).transactions()
    )


def block_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find ranges of missing block numbers and count the orphan transactions in each."""
    archive = Archive(spark, archive_dir)
    return completeness.find_block_gaps(archive.blocks(), archive.transactions())


def block_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find blocks whose transaction counts differ between the block and transaction exports."""
    archive = Archive(spark, archive_dir)
    blocks = archive.current_blocks("transaction_count")
    return completeness.block_reconciliation(blocks, archive.transactions())


def nonce_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find senders whose nonces indicate missing or replaced transactions."""
    return completeness.nonce_audit(Archive(spark, archive_dir).transactions())
