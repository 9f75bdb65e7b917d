"""Load each distinct transaction line exactly once, no matter how late its duplicates arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import utc_month
from ledgerloom.functions.fields import digest
from ledgerloom.loads.tables import QUARANTINE_SCHEMA
from ledgerloom.operators.sieve import Sieve
from ledgerloom.session import run_concurrently
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.table import Table
from ledgerloom.streaming.job import StreamingJob

DEDUP_KEY = ("line_digest", "month_start")
DEDUP_KEY_SCHEMA = "line_digest binary, month_start date"

LOADED_COLUMNS = (
    "hash",
    "block_hash",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "block_timestamp",
)


def parse_transactions_with_dedup_key(lines: DataFrame) -> DataFrame:
    """Parse well-formed transaction lines and add the ``DEDUP_KEY`` columns."""
    return TRANSACTION.parse(lines).withColumns(
        {"line_digest": digest("line"), "month_start": utc_month()}
    )


def deduplicate_against_table(
    table: Table, df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the distinct rows of ``df`` that are not already in the month-partitioned ``table``.

    Duplicates share a timestamp, so only the digests in the batch's month partitions are read.
    Only rows with a non-unique fingerprint are shuffled and compared by their full digest.
    The trade-off is that ``df`` is scanned three times.
    """
    fingerprint = xxhash64("line_digest").alias("fingerprint")
    fingerprints_df, metrics = scratch.store_observing(
        df.select(fingerprint, "month_start"), months=collect_set("month_start")
    )
    batch_keys = fingerprints_df.select("fingerprint")
    history = table.read(metrics["months"])[["line_digest"]]
    existing_keys = (
        Sieve(batch_keys, scratch).passing(history, fingerprint).select(fingerprint)
    )
    duplicate_filter = Sieve.of_repeated(batch_keys.union(existing_keys), scratch)
    possible_duplicates, unique_rows = duplicate_filter.split(df, fingerprint)
    existing_digests = duplicate_filter.passing(history, fingerprint)
    new_rows = possible_duplicates.distinct().join(
        existing_digests, "line_digest", "left_anti"
    )
    return unique_rows.unionByName(table.balanced(new_rows))


class DeduplicatedLoad(StreamingJob):
    """Load deduplicated well-formed lines into a typed table and quarantine malformed rows."""

    @property
    def _transactions(self) -> Table:
        schema = f"{TRANSACTION.schema(*LOADED_COLUMNS)}, {DEDUP_KEY_SCHEMA}"
        return self.table("transactions", schema, "month_start")

    @property
    def _quarantine(self) -> Table:
        return self.table("quarantine", QUARANTINE_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"load": self.arriving().writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_quarantine = partial(
            self._quarantine.append, TRANSACTION.malformed(batch_df), str(batch_id)
        )
        run_concurrently(
            self.spark, [partial(self._load, batch_df, str(batch_id)), write_quarantine]
        )

    def _load(self, batch_df: DataFrame, batch_id: str) -> None:
        table = self._transactions
        if table.has_batch(batch_id):
            return
        parsed = parse_transactions_with_dedup_key(batch_df).select(
            *DEDUP_KEY, *LOADED_COLUMNS
        )
        with Scratch(self.spark) as scratch:
            table.append(
                table.draft(deduplicate_against_table(table, parsed, scratch)), batch_id
            )

    def result(self) -> DataFrame:
        return self._transactions.read().select(*LOADED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the malformed rows with their rejection reasons."""
        return self._quarantine.read()
