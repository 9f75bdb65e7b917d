"""Top-N and latest-record selection with deterministic tie-breaking and no global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    negative,
    row_number,
    struct,
    unix_date,
)

from ledgerloom.operators.broadcast import filter_by_batch_keys
from ledgerloom.storage.scratch import Scratch

LEADERBOARD_SIZE = 10


def top_n(
    df: DataFrame, *order_by: Column | str, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the first ``size`` rows by ``order_by``, with a 1-based ``rank`` as the first column.

    Each task keeps only its local top rows, and the window runs on the limited result.
    """
    top_rows = df.orderBy(*order_by).limit(size)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def arg_max(column: str, metric: Column | str) -> Column:
    """Aggregate to the ``column`` value with the largest ``metric``; ties take the smallest value."""
    return F.min(struct(negative(metric), column))[column]


def latest_by_landing(*columns: str) -> Column:
    """Aggregate to a struct with ``columns`` of the last row by ``landed_on``, then ``line``."""
    return F.max(struct("landed_on", "line", *columns))


def get_latest_values(
    versions: DataFrame, key: str, columns: Sequence[str], lines: DataFrame
) -> DataFrame:
    """Return the ``columns`` selected by ``latest_by_landing`` and the ``line_count`` per ``key``.

    Only those columns of ``versions`` are shuffled, not the raw text. The text is only a tie-breaker
    for conflicting versions on a key's latest landing date, so ``lines`` is read for just those keys.
    """
    values = struct(*columns).alias("values")
    # Take the max and min values on the latest landing date to detect conflicts.
    summary = versions.groupBy(key).agg(
        F.max(struct("landed_on", values))["values"].alias("latest"),
        F.min(struct(-unix_date("landed_on"), values))["values"].alias("rival"),
        count("*").alias("line_count"),
    )
    with Scratch(versions.sparkSession) as scratch:
        summary, metrics = scratch.store_observing(
            summary.withColumn("disputed", col("latest") != col("rival")).drop("rival"),
            disputes=count_if("disputed"),
        )
        consistent = (
            scratch.keep(summary)
            .where("not disputed")
            .select(key, "latest.*", "line_count")
        )
        if not metrics["disputes"]:
            return consistent
        conflicts = summary.where("disputed").select(key, "line_count")
        lines_by_key = filter_by_batch_keys(lines, conflicts, key, scratch).groupBy(key)
        resolved = conflicts.join(
            lines_by_key.agg(latest_by_landing(*columns).alias("latest")), key
        )
        resolved = resolved.select(key, "latest.*", "line_count").select(
            consistent.columns
        )
        return consistent.union(scratch.keep(scratch.store(resolved)))
