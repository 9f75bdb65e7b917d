"""Distinct counts, quantiles, frequent items and overlaps, with Spark's built-in sketches.

Every input partition yields one sketch per group. At a million partitions that is too much for
one task to merge, so sketches are merged in two stages: within salt buckets, then across them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from ledgerloom.functions.dates import ALL_TIME, enclosing_periods, utc_day, utc_month
from ledgerloom.operators.broadcast import distinct_semi_join
from ledgerloom.operators.running import with_position
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import Scratch, materialize
from ledgerloom.storage.table import Table

SALT_BUCKETS = 256

# 2^14 registers or entries give distinct counts a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# This many counters keep the frequency error below 0.05% of the row count, in any row order.
FREQUENCY_COUNTERS = 6144

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ROLLING_DAYS = 30
HEAVY_HITTER_MIN_SHARE = 0.0045

MONTHLY_SUMMARY_SCHEMA = "month_start date, txn_count bigint, addresses binary"


def _aggregate_sketches(
    df: DataFrame,
    keys: list[str],
    sketch_agg: Column,
    merge_agg: Callable[[str], Column],
) -> DataFrame:
    """Group by ``keys`` and return the merged ``sketch`` and exact ``row_count``."""
    return (
        df.withColumn("lane", spark_partition_id() % SALT_BUCKETS)
        .groupBy(*keys, "lane")
        .agg(sketch_agg.alias("sketch"), count("*").alias("row_count"))
        .groupBy(*keys)
        .agg(merge_agg("sketch").alias("sketch"), F.sum("row_count").alias("row_count"))
    )


def store_monthly_summaries(transactions: DataFrame, path: str) -> DataFrame:
    """Store and return each month's row count and a HyperLogLog sketch of its addresses."""
    # The sketch ignores empty strings, which excludes the missing recipient of a contract creation.
    address_sketch = hll_union(
        hll_sketch_agg("from_address", LOG_SKETCH_SIZE),
        hll_sketch_agg("to_address", LOG_SKETCH_SIZE),
    )
    with_month = transactions.withColumn("month_start", utc_month())
    monthly_sketches = _aggregate_sketches(
        with_month, ["month_start"], address_sketch, hll_union_agg
    )
    summary_table = Table(transactions.sparkSession, path, MONTHLY_SUMMARY_SCHEMA)
    summary_table.replace(
        monthly_sketches.toDF("month_start", "addresses", "txn_count")
    )
    return summary_table.read()


def estimate_active_addresses(monthly_summaries: DataFrame) -> DataFrame:
    """Estimate distinct addresses per month, per year and overall, using only the summaries."""
    return (
        monthly_summaries.withColumn("period", explode(enclosing_periods()))
        .groupBy("period")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("active_addresses"),
        )
    )


def estimate_rolling_senders(transactions: DataFrame) -> DataFrame:
    """Estimate distinct senders for each active day and the 30-day window ending on it."""
    sender_sketch = hll_sketch_agg("from_address", LOG_SKETCH_SIZE)
    daily_sketches = _aggregate_sketches(
        transactions.withColumn("day", utc_day()), ["day"], sender_sketch, hll_union_agg
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(ROLLING_DAYS - 1)))
        )
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("senders_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("senders_30d"),
        )
        .where(col("senders_1d").isNotNull())
    )


def estimate_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive values, per month and overall."""
    positive_txns = transactions.where(col("value") > 0).withColumn(
        "month_start", utc_month()
    )
    value_sketch = kll_sketch_agg_double(
        col("value").cast("double"), QUANTILE_SKETCH_SIZE
    )
    periods = array(date_format("month_start", "yyyy-MM"), lit(ALL_TIME))
    return (
        _aggregate_sketches(
            positive_txns, ["month_start"], value_sketch, kll_merge_agg_double
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("txn_count"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
        .select(
            "period",
            "txn_count",
            *(
                kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
                for name, rank in QUANTILES.items()
            ),
        )
    )


def estimate_frequent_recipients(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return recipients estimated to appear in at least ``min_share`` of rows with a recipient.

    The default finds every recipient with a share of at least 0.5%, and none below 0.4%.
    """
    num_counters = lit(FREQUENCY_COUNTERS)
    frequency_sketches = _aggregate_sketches(
        transactions.where(col("to_address") != "").withColumn("period", lit(ALL_TIME)),
        ["period"],
        call_function("approx_top_k_accumulate", "to_address", num_counters),
        lambda sketch: call_function("approx_top_k_combine", sketch, num_counters),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", num_counters)
    return (
        frequency_sketches.select(
            "row_count", inline(top_items).alias("to_address", "estimated_count")
        )
        .where(col("estimated_count") >= min_share * col("row_count"))
        .drop("row_count")
    )


def estimate_victim_overlap(payments: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the victims of each pair of scam categories.

    Uses one theta sketch per category to avoid a self-join on victims.
    """
    categories = listings.select(
        col("address").alias("to_address"), "category"
    ).distinct()
    payers = payments.select("from_address", "to_address")
    with Scratch(payments.sparkSession) as scratch:
        scam_payments = distinct_semi_join(
            payers, "to_address", categories.select("to_address"), scratch
        )
        victim_sketches = materialize(
            _aggregate_sketches(
                skew_join(scam_payments, categories, "to_address"),
                ["category"],
                theta_sketch_agg("from_address", LOG_SKETCH_SIZE),
                lambda sketch: theta_union_agg(sketch, LOG_SKETCH_SIZE),
            )
        )
    indexed_sketches = with_position(victim_sketches, [], ["category"])
    position = col("position")
    last_position = col("group_size")
    left_sketches = indexed_sketches.where(position < last_position).select(
        col("category").alias("category_a"),
        col("sketch").alias("sketch_a"),
        explode(sequence(position + 1, last_position)).alias("position"),
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch", LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("sketch_a", "sketch"))
    # Spark's size estimates ignore sketch replication, so hint a merge join to prevent a broadcast.
    return left_sketches.join(indexed_sketches.hint("merge"), "position").select(
        "category_a",
        col("category").alias("category_b"),
        union_size.alias("either_victims"),
        least(intersection_size, union_size).alias("shared_victims"),
    )
