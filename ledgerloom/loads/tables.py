"""Load each export into a typed table. Rerunning a load overwrites its table."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import utc_month
from ledgerloom.functions.fields import null_if_empty, with_fields
from ledgerloom.operators.ranking import latest_by_landing
from ledgerloom.session import run_concurrently
from ledgerloom.sources.archive import LANDED_LINES
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.contracts import latest_deployments
from ledgerloom.sources.scams import parse_listings_validated
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.table import Table

QUARANTINE_SCHEMA = f"{LANDED_LINES}, reason string"
TRANSACTIONS_SCHEMA = (
    f"{TRANSACTION.schema()}, {QUARANTINE_SCHEMA}, outcome string, month_start date"
)
BLOCKS_SCHEMA = (
    "block_hash string, block_number bigint, parent_hash string, miner string, weight bigint, "
    "gas_limit bigint, gas_used bigint, block_timestamp bigint, transaction_count bigint, "
    "base_fee bigint, line_count bigint"
)
REGISTRY_SCHEMA = (
    "address string, line_count bigint, deployments bigint, block_number bigint, "
    "is_token boolean, is_collectible boolean, method_count int"
)
SCAM_LIST_SCHEMA = (
    "scam_id string, address string, name string, category string, status string, "
    "first_listed_on date"
)


class LoadResult(NamedTuple):
    """The typed rows and quarantined rows written by a load, read back from storage."""

    table: DataFrame
    quarantine: DataFrame


def load_transactions(lines: DataFrame, output: str) -> LoadResult:
    """Write all valid transaction lines to a typed table partitioned by month.

    This is the largest export, so it is scanned only once. Rejected rows go to the
    ``outcome=quarantined`` partition in the same write, so loaded and rejected rows are published
    together and their counts always add up to the input count.
    """
    is_valid = col("reason").isNull()
    typed_columns = dict(TRANSACTION.typed)
    typed_columns["to_address"] = null_if_empty(typed_columns["to_address"])
    typed_columns["month_start"] = utc_month(typed_columns["block_timestamp"])
    transactions = (
        with_fields(lines)
        .withColumn("reason", TRANSACTION.problem)
        .withColumns(
            {name: when(is_valid, column) for name, column in typed_columns.items()}
        )
        .withColumn("line", when(~is_valid, col("line")))
        .withColumn("outcome", when(is_valid, "loaded").otherwise("quarantined"))
    )
    path = f"{output}/transactions"
    table = Table(
        lines.sparkSession, path, TRANSACTIONS_SCHEMA, ["outcome", "month_start"]
    )
    table.replace(transactions)
    return LoadResult(
        table.read(["loaded"]).select(*typed_columns),
        table.read(["quarantined"]).select("file_id", "landed_on", "line", "reason"),
    )


def _publish(
    valid_rows: DataFrame, rejected_rows: DataFrame, path: str, schema: str
) -> LoadResult:
    spark = valid_rows.sparkSession
    table = Table(spark, path, schema)
    quarantine = Table(spark, f"{path}_quarantine", QUARANTINE_SCHEMA)
    run_concurrently(
        spark,
        [
            partial(table.replace, valid_rows),
            partial(quarantine.replace, rejected_rows),
        ],
    )
    return LoadResult(table.read(), quarantine.read())


def load_blocks(lines: DataFrame, output: str) -> LoadResult:
    """Write blocks deduplicated by hash, keeping the latest valid line for each."""
    _key, *fields, _line_count = StructType.fromDDL(BLOCKS_SCHEMA).names
    latest_blocks = BLOCK.current_fields(lines, *fields)
    return _publish(
        latest_blocks, BLOCK.malformed(lines), f"{output}/blocks", BLOCKS_SCHEMA
    )


def load_scam_list(lines: DataFrame, output: str) -> LoadResult:
    """Write the latest listing per scam and normalized address, using quote-aware parsing."""
    listings = parse_listings_validated(lines)
    is_valid = col("reason").isNull()
    attribute_columns = ("name", "category", "status")
    latest_listings = (
        listings.where(is_valid)
        .groupBy("scam_id", "address")
        .agg(
            latest_by_landing(*attribute_columns).alias("latest"),
            F.min("landed_on").alias("first_listed_on"),
        )
        .withColumns(
            {name: null_if_empty(col("latest")[name]) for name in attribute_columns}
        )
    )
    return _publish(
        latest_listings,
        listings.where(~is_valid),
        f"{output}/scam_list",
        SCAM_LIST_SCHEMA,
    )


def load_contract_registry(lines: DataFrame, output: str) -> DataFrame:
    """Write the latest deployment for each contract address and return the table."""
    registry = Table(lines.sparkSession, f"{output}/contract_registry", REGISTRY_SCHEMA)
    registry.replace(latest_deployments(lines))
    return registry.read()
