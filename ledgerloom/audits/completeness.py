"""Completeness checks for missing blocks and for missing transactions per block or sender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    explode,
    instr,
    lit,
    reverse,
    when,
)

from ledgerloom.functions.amounts import coalesce_zero
from ledgerloom.operators.running import with_running
from ledgerloom.operators.skew import skew_join, not_among
from ledgerloom.storage.scratch import materialize


def find_block_gaps(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find ranges of missing block numbers and count the orphan transactions in each.

    To avoid a range join, the block numbers of orphan transactions are sorted together with the
    existing block numbers. The closest preceding existing number identifies each orphan's gap.
    """
    block_number = col("block_number")
    existing_numbers = materialize(blocks.select(block_number).distinct())
    block_references = transactions.select(block_number, "hash").distinct()
    orphans = materialize(not_among(block_references, "block_number", existing_numbers))
    all_numbers = existing_numbers.withColumn("is_present", lit(True)).union(
        orphans.select(block_number, lit(False)).distinct()
    )
    numbers_with_gap_start = with_running(
        all_numbers,
        [],
        ["block_number"],
        present=(F.max, when(col("is_present"), block_number)),
    ).select(block_number, "is_present", (col("present_before") + 1).alias("gap_start"))

    gaps = numbers_with_gap_start.where(
        col("is_present") & (col("gap_start") < block_number)
    )
    orphan_counts = (
        skew_join(
            orphans, numbers_with_gap_start.where(~col("is_present")), "block_number"
        )
        .groupBy("gap_start")
        .agg(count_distinct("hash").alias("orphans"))
    )
    return gaps.join(orphan_counts, "gap_start", "left").select(
        "gap_start",
        (block_number - 1).alias("gap_end"),
        (block_number - col("gap_start")).alias("missing_count"),
        coalesce_zero("orphans").alias("orphan_transactions"),
    )


def block_reconciliation(
    current_blocks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find blocks whose declared transaction count does not match the transaction export."""
    expected_counts = current_blocks.select(
        "block_hash", col("transaction_count").alias("claimed")
    )
    actual_counts = transactions.groupBy("block_hash").agg(
        count_distinct("hash").alias("found")
    )
    expected = col("claimed")
    actual = coalesce_zero("found")
    mismatch_type = (
        when(expected.isNull(), "no_block")
        .when(actual < expected, "too_few")
        .when(actual > expected, "too_many")
    )
    return (
        expected_counts.join(actual_counts, "block_hash", "full")
        .select(
            "block_hash",
            "claimed",
            actual.alias("found"),
            mismatch_type.alias("problem"),
        )
        .where(col("problem").isNotNull())
    )


def nonce_audit(transactions: DataFrame) -> DataFrame:
    """Find senders with nonce gaps or nonces reused across transactions.

    Nonces are packed into 64-bit bitmaps, where each nonce also marks the next one as expected.
    The lowest expected but unused bit is the first gap, which avoids sorting each sender's rows.
    """
    nonces = transactions.groupBy("from_address", "nonce").agg(
        (F.min("hash") < F.max("hash")).alias("reused")
    )
    is_observed = col("step") == 0
    expected_nonce = col("nonce") + col("step")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (expected_nonce % 64).cast("int")
    )
    bitmaps = (
        nonces.withColumn("step", explode(lit([0, 1])))
        .groupBy("from_address", (expected_nonce - expected_nonce % 64).alias("base"))
        .agg(
            bit_or(bit_mask)
            .bitwiseXOR(coalesce_zero(bit_or(when(is_observed, bit_mask))))
            .alias("unused"),
            F.min("nonce").alias("first_nonce"),
            F.max("nonce").alias("last_nonce"),
            count_if(is_observed).alias("used_count"),
            count_if(is_observed & col("reused")).alias("reused_count"),
        )
    )
    lowest_unused_bit = instr(reverse(F.bin("unused")), "1") - 1
    sender_stats = bitmaps.groupBy("from_address").agg(
        F.min("first_nonce").alias("first_nonce"),
        F.max("last_nonce").alias("last_nonce"),
        F.sum("used_count").alias("used_count"),
        F.min(when(col("unused") != 0, col("base") + lowest_unused_bit)).alias(
            "first_unused"
        ),
        F.sum("reused_count").alias("reused_count"),
    )
    missing_count = col("last_nonce") - col("first_nonce") + 1 - col("used_count")
    return sender_stats.where((missing_count > 0) | (col("reused_count") > 0)).select(
        "from_address",
        "first_nonce",
        "last_nonce",
        missing_count.alias("missing_count"),
        when(missing_count > 0, col("first_unused")).alias("first_missing"),
        "reused_count",
    )
