"""Per-sender sessionization, where a late record can extend or merge sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, floor, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import SECONDS_PER_DAY, utc_month
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.updates import UpdatableTable
from ledgerloom.streaming.job import StreamingJob

MAX_GAP_SECONDS = SECONDS_PER_DAY
MIN_BURST_TRANSACTIONS = 3

SCHEMA = (
    "from_address string, first_timestamp bigint, last_timestamp bigint, txn_count bigint, "
    "total_value decimal(38,0), last_month date"
)


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_value").alias("total_value"),
    ]


def _assign_changed_sessions(intervals: DataFrame) -> DataFrame:
    """Assign a per-sender ``session`` number and keep the sessions that contain a new interval."""
    sender_window = Window.partitionBy("from_address").orderBy(
        "first_timestamp", "last_timestamp"
    )
    prev_end = F.max("last_timestamp").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_new_interval = bool_or(isnull("row_id")).over(
        Window.partitionBy("from_address", "session")
    )
    return (
        intervals.withColumn(
            "after_gap", col("first_timestamp") - prev_end > MAX_GAP_SECONDS
        )
        .withColumn("session", count_if("after_gap").over(sender_window))
        .withColumn("is_changed", has_new_interval)
        .where("is_changed")
    )


class SenderBursts(StreamingJob):
    """Detect sessions of three or more transactions per sender, with gaps of at most one day.

    Shorter sessions are also stored, since they may still grow. The table is partitioned by session
    end month. Each micro-batch looks up only its own senders in the partitions it can affect, and
    writes only the sessions that changed.
    """

    @property
    def _sessions(self) -> UpdatableTable:
        path = f"{self.output}/sessions"
        return UpdatableTable(self.spark, path, SCHEMA, "from_address", "last_month")

    def writers(self) -> dict[str, DataStreamWriter]:
        events = TRANSACTION.parse(self.arriving()).select(
            "from_address",
            col("block_timestamp").alias("first_timestamp"),
            col("block_timestamp").alias("last_timestamp"),
            lit(1).alias("txn_count"),
            col("value").alias("total_value"),
        )
        return {"sessions": events.writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A sender's events in the same gap-sized bucket always share a session. Pre-aggregating
        # them reduces even the most skewed sender to one row per day.
        bucket = floor(col("first_timestamp") / MAX_GAP_SECONDS).alias("slot")
        sessions = self._sessions
        with Scratch(self.spark) as scratch:
            intervals, metrics = scratch.store_observing(
                batch_df.groupBy("from_address", bucket)
                .agg(*_session_aggregates())
                .drop("slot"),
                back=F.min(utc_month(col("first_timestamp") - MAX_GAP_SECONDS)),
            )
            months = [
                month
                for month in sessions.partitions()
                if month >= str(metrics["back"])
            ]
            existing = sessions.matching(intervals, scratch, months)
            combined = intervals.unionByName(existing, allowMissingColumns=True)
            changed = scratch.store(_assign_changed_sessions(combined))
            merged = changed.groupBy("from_address", "session").agg(
                *_session_aggregates()
            )
            upserts = merged.drop("session").withColumn(
                "last_month", utc_month("last_timestamp")
            )
            sessions.update(upserts, changed.dropna(subset="row_id"), str(batch_id))

    def result(self) -> DataFrame:
        sessions = self._sessions.read().drop("row_id", "last_month")
        return sessions.where(col("txn_count") >= MIN_BURST_TRANSACTIONS)
