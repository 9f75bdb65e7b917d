"""Gas price analytics: distributions, spikes and overpayments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from ledgerloom.functions.amounts import (
    exact_sum,
    transaction_fee,
    coalesce_zero,
    safe_divide,
)
from ledgerloom.functions.dates import utc_day, utc_month
from ledgerloom.operators.quantiles import (
    contains_percentile,
    with_cumulative_frequency,
    with_group_median,
)
from ledgerloom.operators.ranking import arg_max
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize

PERCENTILES = (10, 50, 90, 99)

SPIKE_BASELINE_DAYS = 30
SPIKE_FACTOR = 2

OVERPAYMENT_MIN_BLOCK_SIZE = 5
OVERPAYMENT_FACTOR = 3

UTILIZATION_BUCKETS = 10


def compute_price_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact gas price percentiles and the gas-weighted mean price per month."""
    histogram = transactions.groupBy(utc_month().alias("month_start"), "gas_price").agg(
        count("*").alias("frequency"), exact_sum("gas").alias("gas")
    )
    return (
        with_cumulative_frequency(histogram, ["month_start"], "gas_price")
        .groupBy("month_start")
        .agg(
            F.sum("frequency").alias("txn_count"),
            *(
                F.min(when(contains_percentile(percent), col("gas_price"))).alias(
                    f"p{percent}"
                )
                for percent in PERCENTILES
            ),
            safe_divide(exact_sum(transaction_fee()), F.sum("gas")).alias(
                "weighted_price"
            ),
        )
    )


def find_price_spikes(transactions: DataFrame) -> DataFrame:
    """Find days whose mean gas price is more than twice the mean of the previous 30 days.

    Each row includes that day's top recipient by gas.
    """
    daily_totals = (
        transactions.groupBy(utc_day().alias("day"), "to_address")
        .agg(
            count("*").alias("txn_count"),
            exact_sum("gas_price").alias("prices"),
            exact_sum("gas").alias("gas"),
        )
        .groupBy("day")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("prices").alias("prices"),
            arg_max("to_address", "gas").alias("top_recipient"),
        )
    )
    # This unpartitioned window processes only one row per calendar day.
    baseline_window = Window.orderBy(unix_date("day")).rangeBetween(
        -SPIKE_BASELINE_DAYS, -1
    )
    with_baseline = daily_totals.withColumns(
        {
            "earlier_prices": F.sum("prices").over(baseline_window),
            "earlier_count": F.sum("txn_count").over(baseline_window),
        }
    )
    # Cross-multiply to compare the two means without rounding error.
    is_spike = col("prices") * col("earlier_count") > (
        col("earlier_prices") * col("txn_count") * SPIKE_FACTOR
    )
    return with_baseline.where(is_spike).select(
        "day",
        "txn_count",
        safe_divide("prices", "txn_count").alias("avg_gas_price"),
        safe_divide("earlier_prices", "earlier_count").alias("baseline"),
        "top_recipient",
    )


def find_overpayments(current_transactions: DataFrame) -> DataFrame:
    """Find transactions that paid more than three times their block's median gas price."""
    prices = materialize(
        current_transactions.select("hash", "block_hash", "gas", "gas_price")
    )
    price = col("gas_price")
    median = col("median")
    return (
        with_group_median(prices, "block_hash", "gas_price")
        .where(col("group_size") >= OVERPAYMENT_MIN_BLOCK_SIZE)
        .where(price > OVERPAYMENT_FACTOR * median)
        .select(
            "hash",
            "block_hash",
            price,
            median.alias("block_median"),
            transaction_fee("gas", price - median).alias("excess_fee"),
        )
    )


def compute_price_by_block_utilization(
    current_blocks: DataFrame, current_transactions: DataFrame
) -> DataFrame:
    """Compute the monthly mean gas price by block utilization, in 10% buckets."""
    block_totals = current_transactions.groupBy("block_hash").agg(
        count("*").alias("txn_count"), exact_sum("gas_price").alias("prices")
    )
    raw_bucket = call_function(
        "div", UTILIZATION_BUCKETS * col("gas_used"), "gas_limit"
    )
    bucket = least(raw_bucket, lit(UTILIZATION_BUCKETS - 1)).cast("int")
    return (
        current_blocks.where(col("gas_limit") > 0)
        .join(block_totals, "block_hash", "left")
        .groupBy(utc_month().alias("month_start"), bucket.alias("band"))
        .agg(
            count("*").alias("block_count"),
            coalesce_zero(F.sum("txn_count")).alias("txn_count"),
            safe_divide(F.sum("prices"), F.sum("txn_count")).alias("avg_gas_price"),
        )
    )


def compute_fee_breakdown(
    current_blocks: DataFrame, current_transactions: DataFrame
) -> DataFrame:
    """Split each month's fees into base fees and tips.

    In a block without a base fee, the entire fee counts as a tip. Transactions without a matching
    block are excluded.
    """
    gas_totals = current_transactions.groupBy("block_hash", "gas_price").agg(
        count("*").alias("txn_count"), exact_sum("gas").alias("gas")
    )
    blocks = current_blocks.select(
        "block_hash", utc_month().alias("month_start"), "base_fee"
    )
    base_price = least("gas_price", greatest("base_fee", lit(0)))
    return (
        skew_join(gas_totals, blocks, "block_hash")
        .groupBy("month_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            exact_sum(transaction_fee("gas", base_price)).alias("base_fees"),
            exact_sum(transaction_fee("gas", col("gas_price") - base_price)).alias(
                "tips"
            ),
        )
        .withColumn("tip_share", safe_divide("tips", col("base_fees") + col("tips")))
    )
