"""Entry points that run the full loads against a landing archive.

Output is written to scratch storage. Use ``loads.tables`` and ``loads.screening`` directly to set
the output path.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.loads import screening, tables
from ledgerloom.sources.archive import (
    BLOCK_LINES,
    CONTRACT_LINES,
    SCAM_LINES,
    TRANSACTION_LINES,
    Archive,
)
from ledgerloom.storage.scratch import create_scratch_folder


def transactions_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the typed transaction table, partitioned by month, and quarantine invalid lines."""
    lines = Archive(spark, archive_dir).lines(TRANSACTION_LINES)
    return tables.load_transactions(lines, create_scratch_folder(spark, "load")).table


def blocks_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the typed block table with corrections applied, and quarantine invalid lines."""
    lines = Archive(spark, archive_dir).lines(BLOCK_LINES)
    return tables.load_blocks(lines, create_scratch_folder(spark, "load")).table


def contract_registry(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the registry of contract addresses and their latest deployments."""
    lines = Archive(spark, archive_dir).lines(CONTRACT_LINES)
    return tables.load_contract_registry(lines, create_scratch_folder(spark, "load"))


def scam_list_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the cleaned scam list, keeping the latest row per scam and address."""
    lines = Archive(spark, archive_dir).lines(SCAM_LINES)
    return tables.load_scam_list(lines, create_scratch_folder(spark, "load")).table


def _validate_archive_lines(archive: Archive) -> DataFrame:
    return screening.validate_lines(
        archive.lines(TRANSACTION_LINES), archive.lines(BLOCK_LINES)
    )


def rejected_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every line rejected by a report job's validation filter, with the reason."""
    check_results = _validate_archive_lines(Archive(spark, archive_dir))
    return screening.quarantine_rejected(
        check_results, create_scratch_folder(spark, "load")
    )


def line_check_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the valid and rejected lines for each validation filter."""
    return screening.summarize_checks(
        _validate_archive_lines(Archive(spark, archive_dir))
    )


def file_quality_gate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report whether each transaction file contains a line that would fail a strict run."""
    lines = Archive(spark, archive_dir).lines(TRANSACTION_LINES)
    return screening.run_quality_gate(lines, create_scratch_folder(spark, "load"))
