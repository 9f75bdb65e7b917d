"""Merge-on-read tables whose update cost scales with the size of the change, not the table.

Updates do not rewrite files. New rows are appended along with tombstones holding the IDs of the
deleted rows, which are filtered out on read. Once the tombstone ratio exceeds a threshold, the
table is compacted to purge the deleted rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from ledgerloom.operators.broadcast import broadcast_if_small, filter_by_batch_keys
from ledgerloom.operators.sieve import Sieve
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.table import Table

MAX_TOMBSTONE_RATIO = 0.25
ROW_ID_BYTES = 16

# Tombstones contain only a row ID and key, so Spark writes them to the null partition.
_TOMBSTONE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UpdatableTable:
    """A table whose rows are identified by ``row_id`` and looked up by ``key``.

    The ``partition_by`` column must never be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, partition_by: str
    ):
        schema_with_id = f"row_id struct<version: bigint, serial: bigint>, {schema}"
        self.stored = Table(spark, path, schema_with_id, [partition_by])
        self._key = key

    def partitions(self) -> list[str]:
        """Return the partition values as strings, excluding the tombstone partition."""
        return [
            name for name in self.stored.partitions() if name != _TOMBSTONE_PARTITION
        ]

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._without_retired(self.stored.read())

    def matching(
        self,
        batch_df: DataFrame,
        scratch: Scratch,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read current rows whose key is in ``batch_df``, optionally limited to ``partitions``."""
        partitions = self.partitions() if partitions is None else partitions
        if not partitions:
            return self.stored.read([])
        df = self.stored.read([*partitions, _TOMBSTONE_PARTITION])
        return self._without_retired(
            filter_by_batch_keys(df, batch_df, self._key, scratch)
        )

    def passing(self, key_filter: Sieve) -> DataFrame:
        """Read current rows that pass ``key_filter``. The table's key must be a fingerprint."""
        return self._without_retired(
            key_filter.passing(self.stored.read(), col(self._key))
        )

    def update(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        batch_id: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically apply inserts and deletes. ``deletes`` selects rows by ``row_id`` and key.

        Deleted rows must be current. If ``rebalance`` is False, inserts are not shuffled.
        """
        if batch_id is not None and self.stored.has_batch(batch_id):
            return
        version, (partition_col,) = self.stored.version(), self.stored.partition_by
        version_col = lit(version.number).cast("long").alias("version")
        # Assign IDs in the write task so that a retry cannot produce duplicate IDs.
        row_id = struct(version_col, monotonically_increasing_id().alias("serial"))
        inserts = self.stored.balanced(inserts) if rebalance else inserts
        staged_write = self.stored.draft(
            inserts.withColumn("row_id", row_id).unionByName(
                deletes.select("row_id", self._key).hint("rebalance"),
                allowMissingColumns=True,
            )
        )
        changes = self.stored.read_draft(staged_write)
        counts = changes.agg(
            F.count(partition_col), count_if(isnull(partition_col))
        ).first()
        totals = {
            name: count + int(version.notes.get(name, 0))
            for name, count in zip(("added", "retired"), counts)
        }
        if totals["retired"] <= MAX_TOMBSTONE_RATIO * totals["added"]:
            self.stored.append(
                staged_write, batch_id, **{k: str(totals[k]) for k in totals}
            )
            return
        df = self._without_retired(
            self.stored.read().unionByName(changes), totals["retired"]
        )
        live_count = totals["added"] - totals["retired"]
        self.stored.replace(df, batch_id, added=str(live_count), retired="0")

    def _without_retired(
        self, df: DataFrame, num_deleted: int | None = None
    ) -> DataFrame:
        """Filter out tombstones and the rows they mark as deleted.

        Spark estimates the size of the tombstone IDs from the whole table, so the recorded count
        is used to decide whether to broadcast them.
        """
        if num_deleted is None:
            num_deleted = int(self.stored.version().notes.get("retired", 0))
        is_tombstone = isnull(self.stored.partition_by[0])
        ids = broadcast_if_small(
            df.where(is_tombstone)[["row_id"]], num_deleted, ROW_ID_BYTES
        )
        return df.where(~is_tombstone).join(ids, "row_id", "left_anti")
