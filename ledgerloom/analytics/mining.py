"""Mining analytics: miner concentration, fee income, streaks and fork resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    last,
    struct,
    when,
)

from ledgerloom.functions.amounts import (
    exact_sum,
    transaction_fee,
    coalesce_zero,
    safe_divide,
)
from ledgerloom.functions.dates import utc_month
from ledgerloom.graph.trees import compute_subtree_maxima
from ledgerloom.operators.ranking import arg_max
from ledgerloom.operators.running import with_position, with_running
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize

MIN_STREAK = 3

# Linear chain segments are detected within ranges of this many block numbers.
BLOCK_RANGE_SIZE = 65_536


def compute_miner_concentration(current_blocks: DataFrame) -> DataFrame:
    """Compute the monthly top miner share, Herfindahl-Hirschman index and Nakamoto coefficient."""
    miner_totals = current_blocks.groupBy(
        utc_month().alias("month_start"), "miner"
    ).agg(count("*").alias("block_count"), exact_sum("weight").alias("weight"))
    ranked = with_running(
        miner_totals,
        ["month_start"],
        [desc("weight"), "miner"],
        weight=(F.sum, col("weight")),
    )
    share = safe_divide("weight", "weight_overall")
    needed_for_majority = coalesce_zero("weight_before") * 2 <= col("weight_overall")
    return (
        ranked.where(col("weight_overall") > 0)
        .groupBy("month_start")
        .agg(
            F.sum("block_count").alias("block_count"),
            count("*").alias("miner_count"),
            arg_max("miner", "weight").alias("top_miner"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("concentration"),
            count_if(needed_for_majority).alias("miners_for_majority"),
        )
    )


def compute_fee_income(
    current_blocks: DataFrame, current_transactions: DataFrame
) -> DataFrame:
    """Aggregate block counts and transaction fees by miner and month."""
    block_fees = current_transactions.groupBy("block_hash").agg(
        count("*").alias("txn_count"), exact_sum(transaction_fee()).alias("fee")
    )
    return (
        current_blocks.join(block_fees, "block_hash", "left")
        .groupBy("miner", utc_month().alias("month_start"))
        .agg(
            count("*").alias("block_count"),
            count_if(col("txn_count").isNull()).alias("empty_blocks"),
            coalesce_zero(F.sum("txn_count")).alias("txn_count"),
            coalesce_zero(F.sum("fee")).alias("total_fee"),
        )
    )


def find_mining_streaks(blocks: DataFrame, min_length: int = MIN_STREAK) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive block numbers with the same miner."""
    ranked_blocks = with_position(
        blocks.select("miner", "block_number").distinct(), ["miner"], ["block_number"]
    )
    # Gaps and islands: block number minus position is constant within a run, so it identifies it.
    return (
        ranked_blocks.groupBy(
            "miner", (col("block_number") - col("position")).alias("run")
        )
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            count("*").alias("streak_length"),
        )
        .where(col("streak_length") >= min_length)
        .drop("run")
    )


def resolve_forks(
    current_blocks: DataFrame, numbers_per_span: int = BLOCK_RANGE_SIZE
) -> DataFrame:
    """Find each block's highest chain tip, and flag the block if a competing block's is higher.

    Forks are rare, so linear chain segments are collapsed first, and only the much smaller tree
    of segments is traversed.
    """
    blocks = current_blocks.select("block_hash", "block_number", "parent_hash", "miner")
    segmented_blocks = materialize(
        _with_chain_segment(materialize(blocks), numbers_per_span)
    )
    tips = compute_subtree_maxima(_build_segment_tree(segmented_blocks)).toDF(
        "stretch", "tip_number"
    )
    with_tips = skew_join(segmented_blocks, tips, "stretch")
    forks_by_height = with_tips.where("has_rival").groupBy("block_number")
    best_tips = forks_by_height.agg(F.max("tip_number").alias("best_tip"))
    return skew_join(with_tips, best_tips, "block_number", "left").select(
        "block_hash",
        "block_number",
        "miner",
        "tip_number",
        (col("tip_number") < coalesce_zero("best_tip")).alias("abandoned"),
    )


def _with_chain_segment(blocks: DataFrame, numbers_per_span: int) -> DataFrame:
    """Add ``has_rival`` and ``stretch``, the hash of the first block in the linear segment."""
    height = col("block_number")
    uncontested_blocks = (
        blocks.groupBy(height)
        .agg(
            count("*").alias("blocks"),
            F.min(struct("block_hash", "parent_hash")).alias("only"),
        )
        .where(col("blocks") == 1)
        .select(height, "only.*", floor(height / numbers_per_span).alias("span"))
    )
    span_window = Window.partitionBy("span").orderBy(height)

    def lag_in_span(column: str) -> Column:
        return lag(column).over(span_window)

    extends_segment = (lag_in_span("block_number") == height - 1) & (
        lag_in_span("block_hash") == col("parent_hash")
    )
    with_starts = uncontested_blocks.withColumn(
        "start", when(extends_segment, None).otherwise(col("block_hash"))
    )
    segments = with_starts.select(
        height, last("start", ignorenulls=True).over(span_window).alias("stretch")
    )
    return skew_join(blocks, segments, "block_number", "left").withColumns(
        {
            "has_rival": col("stretch").isNull(),
            "stretch": coalesce("stretch", "block_hash"),
        }
    )


def _build_segment_tree(segmented_blocks: DataFrame) -> DataFrame:
    """Return one ``node`` per segment, with its ``parent`` and last block number as ``value``."""
    first_blocks = segmented_blocks.where(col("stretch") == col("block_hash"))
    parent_lookup = segmented_blocks.select(
        col("block_hash").alias("parent_hash"),
        (col("block_number") + 1).alias("block_number"),
        col("stretch").alias("parent"),
    )
    max_heights = segmented_blocks.groupBy("stretch").agg(
        F.max("block_number").alias("value")
    )
    return (
        skew_join(first_blocks, parent_lookup, ["parent_hash", "block_number"], "left")
        .join(max_heights, "stretch")
        .select(col("stretch").alias("node"), "parent", "value")
    )
