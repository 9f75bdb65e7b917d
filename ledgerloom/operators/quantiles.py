"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, row_number, when

from ledgerloom.functions.amounts import coalesce_zero
from ledgerloom.operators.running import with_running
from ledgerloom.operators.skew import ROWS_PER_TASK, find_hot_keys


def with_cumulative_frequency(
    histogram: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running and total ``frequency`` per group, as required by ``contains_percentile``."""
    return with_running(
        histogram, group_by, [value_col], frequency=(F.sum, col("frequency"))
    )


def contains_percentile(percent: int) -> Column:
    """Test whether a histogram row covers rank ceil(percent * n / 100) of its group's n values."""
    preceding = coalesce_zero("frequency_before")
    target = col("frequency_overall") * percent
    return (preceding * 100 < target) & (target <= (preceding + col("frequency")) * 100)


def with_group_median(
    df: DataFrame, key: str, value_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add each key's ``group_size`` and ``median``, using the lower median for even-sized groups.

    Non-skewed groups need a single shuffle and a window. The few hot keys are handled separately
    with a distributed sort. ``df`` is read more than once, so materialize it first.
    """
    hot_keys = find_hot_keys(df, key, rows_per_task).select(key)
    window = Window.partitionBy(key)
    is_median = col("_position") == ceil(col("group_size") / 2)
    non_skewed = (
        df.join(broadcast(hot_keys), key, "left_anti")
        .withColumn("_position", row_number().over(window.orderBy(value_col)))
        .withColumn("group_size", count("*").over(window))
        .withColumn("median", F.max(when(is_median, col(value_col))).over(window))
        .drop("_position")
    )
    if hot_keys.isEmpty():
        return non_skewed

    skewed = df.join(broadcast(hot_keys), key, "left_semi")
    histogram = skewed.groupBy(key, value_col).agg(count("*").alias("frequency"))
    medians = (
        with_cumulative_frequency(histogram, [key], value_col)
        .where(contains_percentile(50))
        .select(
            key,
            col("frequency_overall").alias("group_size"),
            col(value_col).alias("median"),
        )
    )
    return non_skewed.unionByName(skewed.join(broadcast(medians), key))
