"""A typed table with the latest version of every transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, nullif, struct

from ledgerloom.functions.dates import utc_month
from ledgerloom.operators.sieve import Sieve
from ledgerloom.sources.transactions import TRANSACTION, hash_fingerprint
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.updates import UpdatableTable

# The raw line is the tie-breaker between versions. It is rebuilt from the typed fields, and stored
# in ``irregular_line`` only when it would not round-trip (e.g. a padded number).
SCHEMA = (
    f"{TRANSACTION.schema()}, first_landed_on date, last_landed_on date, irregular_line string, "
    "fingerprint bigint, month_start date"
)
VERSION_COLUMNS = ("first_landed_on", "last_landed_on", "line")


class TransactionTable:
    """One row per hash, divided by month. It can stand in for ``Archive.current_transactions``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpdatableTable(spark, path, SCHEMA, "fingerprint", "month_start")

    def merge(self, lines: DataFrame, batch_id: str | None = None) -> None:
        """Upsert ``lines`` by transaction hash, keeping the latest version of each.

        Duplicates in the batch and the table are detected using 8-byte fingerprints. Lines with a
        unique hash are inserted directly. Only the rest are shuffled and compared as text, and
        only changed records are written. The merge is therefore idempotent, and ``batch_id``
        only serves to skip duplicate detection on a retry.
        """
        if batch_id is not None and self.table.stored.has_batch(batch_id):
            return
        landed_on = col("landed_on")
        versions = lines.select(
            landed_on.alias("first_landed_on"),
            landed_on.alias("last_landed_on"),
            "line",
        )
        with Scratch(lines.sparkSession) as scratch:
            duplicate_filter = self._contested_hashes(lines, scratch)
            duplicate_rows, unique_rows = duplicate_filter.split(
                versions, hash_fingerprint()
            )
            incoming = TRANSACTION.parse(duplicate_rows).select(
                "hash", *VERSION_COLUMNS
            )
            existing = self._known_versions(duplicate_filter)
            changed = scratch.store(
                _get_changed_records(
                    incoming.unionByName(existing, allowMissingColumns=True)
                )
            )
            superseded = changed.dropna(subset="row_id").select(
                "row_id", hash_fingerprint()
            )
            upserts = _to_storage_schema(
                TRANSACTION.parse_validated(changed.select(*VERSION_COLUMNS))
            )
            inserts = _to_storage_schema(TRANSACTION.parse(unique_rows))
            added = inserts.unionByName(self.table.stored.balanced(upserts))
            self.table.update(added, superseded, batch_id, rebalance=False)

    def read(self) -> DataFrame:
        """Return all typed fields, the first and last landing dates, and ``month_start``."""
        return self.table.read().drop("row_id", "irregular_line", "fingerprint")

    def _contested_hashes(self, lines: DataFrame, scratch: Scratch) -> Sieve:
        """Build a filter for the hashes in ``lines`` that are duplicated or already stored."""
        incoming = scratch.store(lines.select(hash_fingerprint()))
        if not self.table.partitions():
            return Sieve.of_repeated(incoming, scratch)
        existing = self.table.passing(Sieve(incoming, scratch)).select("fingerprint")
        return Sieve.of_repeated(incoming.union(existing), scratch)

    def _known_versions(self, duplicate_filter: Sieve) -> DataFrame:
        existing = self.table.passing(duplicate_filter)
        raw_line = coalesce("irregular_line", TRANSACTION.regular_line)
        return existing.withColumn("line", raw_line).select(
            "hash", *VERSION_COLUMNS, "row_id"
        )


def _get_changed_records(versions: DataFrame) -> DataFrame:
    """Return the merged version of each new or changed hash, with its stored ``row_id``, if any.

    The result is unaffected by input order or duplicate versions.
    """
    merged = versions.groupBy("hash").agg(
        F.min("first_landed_on").alias("first_landed_on"),
        F.max(struct("last_landed_on", "line", "row_id")).alias("latest"),
        F.max(struct("row_id", "first_landed_on")).alias("stored"),
    )
    # A stored version sorts above an identical incoming one, whose row_id is null.
    is_superseded = col("latest.row_id").isNull()
    landed_earlier = col("first_landed_on") < col("stored.first_landed_on")
    return merged.where(is_superseded | landed_earlier).select(
        "first_landed_on", "latest.last_landed_on", "latest.line", "stored.row_id"
    )


def _to_storage_schema(parsed: DataFrame) -> DataFrame:
    enriched = parsed.select(
        "*",
        nullif(col("line"), TRANSACTION.regular_line).alias("irregular_line"),
        hash_fingerprint(),
        utc_month().alias("month_start"),
    )
    return enriched.drop("line")
