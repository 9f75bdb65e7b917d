"""Delivery audits: field profiles, arrival delays and duplicate counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    length,
    posexplode,
    when,
)

from ledgerloom.functions.amounts import exact_sum, coalesce_zero
from ledgerloom.functions.dates import utc_day, utc_month
from ledgerloom.functions.fields import digest
from ledgerloom.operators.ranking import get_latest_values
from ledgerloom.sources.layout import Layout
from ledgerloom.storage.scratch import materialize

# Records normally arrive the day after their event date.
EXPECTED_DELAY_DAYS = 1


def field_profile(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count empty and digit-only values and compute length statistics per field position."""
    field_length = length("text")
    return (
        layout.complete(lines)
        .select(posexplode("fields").alias("field_no", "text"))
        .groupBy("field_no")
        .agg(
            count("*").alias("line_count"),
            count_if(col("text") == "").alias("empty_count"),
            count_if(col("text").rlike(r"\A[0-9]++\z")).alias("digits_count"),
            F.max(field_length).alias("max_length"),
            F.sum(field_length).alias("total_length"),
        )
    )


def compute_arrival_delays(records: DataFrame) -> DataFrame:
    """Compute monthly arrival delay statistics, in days, for parsed transactions or blocks.

    The 99th percentile is exact. It is computed from a histogram with one row per month and delay.
    """
    delay = col("delay")
    histogram = records.groupBy(
        utc_month().alias("month_start"),
        datediff("landed_on", utc_day()).alias("delay"),
    ).agg(count("*").alias("lines"), F.max("landed_on").alias("landed_on"))
    month_window = Window.partitionBy("month_start")
    covers_99_percent = F.sum("lines").over(month_window.orderBy(delay)) * 100 >= (
        F.sum("lines").over(month_window) * 99
    )
    return (
        histogram.withColumn("covers_99_percent", covers_99_percent)
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            coalesce_zero(F.sum(when(delay > EXPECTED_DELAY_DAYS, col("lines")))).alias(
                "late_count"
            ),
            F.min(when(col("covers_99_percent"), delay)).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
            F.max("landed_on").alias("complete_on"),
        )
    )


def count_duplicates_by_month(transactions: DataFrame) -> DataFrame:
    """Count exact duplicates, superseded versions and current records per month.

    Lines are deduplicated in a single pass, using a digest in place of the full text.
    """
    transactions_with_month = transactions.withColumn("month_start", utc_month())
    distinct_lines = materialize(
        transactions_with_month.groupBy(
            "hash", digest("line").alias("text"), "month_start", "value"
        )
        .agg(count("*").alias("copies"), F.max("landed_on").alias("landed_on"))
        .drop("text")
    )
    raw_totals = distinct_lines.groupBy("month_start").agg(
        F.sum("copies").alias("line_count"),
        exact_sum(col("value") * col("copies")).alias("line_value"),
        count("*").alias("text_count"),
    )
    current_totals = (
        get_latest_values(
            distinct_lines,
            "hash",
            ["month_start", "value"],
            lines=transactions_with_month,
        )
        .groupBy("month_start")
        .agg(
            count("*").alias("current_count"), exact_sum("value").alias("current_value")
        )
    )
    return raw_totals.join(current_totals, "month_start", "left").select(
        "month_start",
        "line_count",
        "line_value",
        (col("line_count") - col("text_count")).alias("repeat_count"),
        (col("text_count") - coalesce_zero("current_count")).alias("superseded_count"),
        coalesce_zero("current_count").alias("current_count"),
        coalesce_zero("current_value").alias("current_value"),
    )
