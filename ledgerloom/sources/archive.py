"""The landing archive: every ingested line, with its source file ID and landing date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.contracts import contract_addresses
from ledgerloom.sources.scams import well_formed_listings
from ledgerloom.sources.transactions import TRANSACTION, filter_payments, payments_to

LANDED_LINES = "file_id bigint, landed_on date, line string"

TRANSACTION_LINES = "transaction_lines"
BLOCK_LINES = "block_lines"
CONTRACT_LINES = "contract_lines"
SCAM_LINES = "scam_lines"


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed lines from Parquet. ``line`` is null where the source text was unreadable."""
    return (
        spark.read.schema(LANDED_LINES)
        .parquet(path)
        .select("file_id", "landed_on", "line")
    )


@dataclass(frozen=True)
class Archive:
    """A folder with one Parquet table of landed lines per export, and its typed views."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        """Return the path of one of the four tables."""
        return f"{self.path}/{table}.parquet"

    def lines(self, table: str) -> DataFrame:
        """Read the raw rows of one of the four tables."""
        return read_landed_lines(self.spark, self.location(table))

    def transactions(self) -> DataFrame:
        """Parse all well-formed transaction lines, including duplicates and superseded versions."""
        return TRANSACTION.parse(self.lines(TRANSACTION_LINES))

    def current_transactions(self, through: str | None = None) -> DataFrame:
        """Return the latest version of each transaction.

        ``through`` names the last field to include; by default all fields are returned. Stopping
        before ``input`` keeps the call data, the only large field, out of the shuffle.
        """
        return TRANSACTION.current(self.lines(TRANSACTION_LINES), through)

    def payments(self, through: str | None = None) -> DataFrame:
        """Return the current transactions that transfer value between two different addresses."""
        return filter_payments(self.current_transactions(through))

    def payments_to_scams(self) -> DataFrame:
        """Return payments to scam addresses. This is much cheaper than filtering all payments."""
        scam_addresses = self.listings().select("address").distinct()
        return payments_to(self.lines(TRANSACTION_LINES), scam_addresses)

    def blocks(self) -> DataFrame:
        """Parse all well-formed block lines, including duplicates and superseded versions."""
        return BLOCK.parse(self.lines(BLOCK_LINES))

    def current_blocks(self, *fields: str) -> DataFrame:
        """Return the latest version of each block, including orphaned blocks.

        All fields are returned by default. Select ``fields`` to keep the large hex fields out of
        the shuffle.
        """
        lines = self.lines(BLOCK_LINES)
        return BLOCK.current_fields(lines, *fields) if fields else BLOCK.current(lines)

    def contracts(self) -> DataFrame:
        """Return the distinct contract addresses."""
        return contract_addresses(self.lines(CONTRACT_LINES))

    def listings(self) -> DataFrame:
        """Return all well-formed scam listings."""
        return well_formed_listings(self.lines(SCAM_LINES))
