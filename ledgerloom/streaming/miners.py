"""Stream-stream join of transactions and blocks, where either side may arrive first."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    datediff,
    exists,
    lit,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.amounts import transaction_fee
from ledgerloom.operators.broadcast import filter_by_batch_keys
from ledgerloom.operators.sieve import Sieve
from ledgerloom.sources.archive import BLOCK_LINES, TRANSACTION_LINES
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.table import Table
from ledgerloom.streaming.job import StreamingJob

MATCH_WITHIN_DAYS = 7

SCHEMA = (
    "hash string, block_hash string, landed_on date, fee decimal(38,0), miner string"
)
COLUMNS = ("hash", "block_hash", "landed_on", "fee", "miner")


def _is_block() -> Column:
    return col("miner").isNotNull()


class TransactionsWithMiner(StreamingJob):
    """Enrich each transaction with its block's miner if the two land within a week of each other.

    A match is appended as soon as both sides have arrived. An unmatched transaction is appended
    with a null miner when its join window expires, or by ``finish``. Both streams must arrive in
    landing order. Only rows that can still match are kept in state, about two weeks of data.
    """

    inputs = (TRANSACTION_LINES, BLOCK_LINES)
    needs_landing_order = True

    @property
    def _matches(self) -> Table:
        return self.table("transactions", SCHEMA)

    @property
    def _waiting(self) -> Table:
        """The join state: recent transactions (null miner) and recent blocks (null fee).

        Partitioned by the last day a row is needed, so that eviction drops whole partitions.
        """
        return self.table("waiting", f"{SCHEMA}, last_day int", "last_day")

    def writers(self) -> dict[str, DataStreamWriter]:
        transactions = TRANSACTION.parse(self.arriving()).select(
            "hash", "block_hash", "landed_on", transaction_fee().alias("fee")
        )
        blocks = BLOCK.parse(self.arriving(BLOCK_LINES)).select(
            "block_hash", "landed_on", "miner"
        )
        events = transactions.unionByName(blocks, allowMissingColumns=True)
        return {"matches": events.writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run the join only for block hashes that have new rows or expiring transactions."""
        day = unix_date("landed_on")
        with Scratch(self.spark) as scratch:
            batch_df, metrics = scratch.store_observing(
                batch_df,
                transactions=F.max(when(~_is_block(), day)),
                blocks=F.max(when(_is_block(), day)),
            )
            latest_days = self._waiting.version().notes
            latest_days |= {
                name: str(max_day)
                for name, max_day in metrics.items()
                if max_day is not None
            }
            watermark = _compute_watermark_day(**latest_days)
            expired_partitions = [
                p for p in self._waiting.partitions() if int(p) < watermark
            ]
            expiring_txns = self._waiting.read(expired_partitions).where(~_is_block())
            join_keys = batch_df.select("block_hash").union(
                expiring_txns.select("block_hash")
            )
            state = scratch.store(
                filter_by_batch_keys(self._known(), join_keys, "block_hash", scratch)
            )
            combined = state.unionByName(batch_df.withColumn("known", lit(False)))
            deduplicated = _deduplicate_rows(combined, scratch)
            if not self._matches.has_batch(str(batch_id)):
                # The join has already distributed the rows evenly across partitions.
                to_emit = self._matches.draft(
                    _get_rows_to_emit(deduplicated, day < watermark)
                )
                self._matches.append(to_emit, str(batch_id))
            last_day = when(_is_block(), day + MATCH_WITHIN_DAYS).otherwise(day)
            new_rows = deduplicated.where(~col("known") & (last_day >= watermark))
            self._waiting.replace_partitions(
                new_rows.withColumn("last_day", last_day),
                expired_partitions,
                str(batch_id),
                **latest_days,
            )

    def _known(self) -> DataFrame:
        return self._waiting.read().select(*COLUMNS, lit(True).alias("known"))

    def finish(self) -> None:
        """Flush the remaining unmatched transactions to the output."""
        batch_id = f"finish-{self._waiting.version().number}"
        self._matches.append(_get_rows_to_emit(self._known(), lit(True)), batch_id)
        self._waiting.replace(self._waiting.read().where(_is_block()), batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()


def _compute_watermark_day(
    transactions: str | None = None, blocks: str | None = None
) -> float:
    """Return the day before which a transaction can no longer match a block or be redelivered.

    The arguments are each stream's latest landing day. All days are counted from the Unix epoch.
    """
    if transactions is None or blocks is None:
        return -math.inf
    return min(int(transactions), int(blocks) - MATCH_WITHIN_DAYS)


def _deduplicate_rows(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate rows, setting ``known`` if any duplicate has it. Unique rows skip the shuffle."""
    fingerprint = xxhash64(*COLUMNS).alias("fingerprint")
    possible_duplicates, unique_rows = Sieve.of_repeated(
        df.select(fingerprint), scratch
    ).split(df, fingerprint)
    deduplicated = possible_duplicates.groupBy(*COLUMNS).agg(
        bool_or("known").alias("known")
    )
    return unique_rows.unionByName(scratch.store(deduplicated))


def _get_rows_to_emit(df: DataFrame, is_expired: Column) -> DataFrame:
    """Return matches not emitted by earlier micro-batches, plus expired unmatched transactions."""
    landed_on = col("landed_on")
    transactions = df.where(~_is_block()).drop("miner")
    # Aggregate to one row per block and miner so that the join cannot produce duplicate matches.
    blocks = (
        df.where(_is_block())
        .groupBy(col("block_hash").alias("mined_hash"), "miner")
        .agg(
            collect_set(landed_on).alias("days"),
            collect_set(when(col("known"), landed_on)).alias("known_days"),
        )
    )

    def is_in_join_window(days_col: str) -> Column:
        return exists(
            days_col, lambda day: F.abs(datediff(day, landed_on)) <= MATCH_WITHIN_DAYS
        )

    join_condition = (col("block_hash") == col("mined_hash")) & is_in_join_window(
        "days"
    )
    already_emitted = col("known") & is_in_join_window("known_days")
    return transactions.join(blocks, join_condition, "left").where(
        when(col("miner").isNull(), is_expired).otherwise(~already_emitted)
    )
