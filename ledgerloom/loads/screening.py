"""Pre-run data quality checks that find lines the report jobs would drop or fail on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    inline,
    lit,
    struct,
    when,
)

from ledgerloom.functions.fields import field_count, with_fields
from ledgerloom.plans.filters import (
    GAS_FILTER,
    TRANSACTION_FILTERS,
    VALUE_FILTER,
    WEIGHT_FILTER,
    FatalLineError,
    LineFilter,
    is_fatal,
)
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.table import Table

REJECTED_SCHEMA = (
    "file_id bigint, line string, field_count int, reason string, check_name string"
)
FATAL_LINES_SCHEMA = "file_id bigint, line string, copies bigint"
GATE_SCHEMA = (
    "file_id bigint, line_count bigint, dropped_count bigint, fatal_count bigint, "
    "first_fatal_line string, accepted boolean"
)


def _apply_checks(lines: DataFrame, *filters: LineFilter) -> DataFrame:
    result_structs = (
        struct(lit(check.name).alias("check_name"), check.reason.alias("reason"))
        for check in filters
    )
    return with_fields(lines).select(
        "file_id",
        "line",
        field_count().alias("field_count"),
        inline(array(*result_structs)),
    )


def validate_lines(transaction_lines: DataFrame, block_lines: DataFrame) -> DataFrame:
    """Return one row per input line and validation filter. ``reason`` is null if the line passes."""
    transaction_results = _apply_checks(transaction_lines, *TRANSACTION_FILTERS)
    return transaction_results.union(_apply_checks(block_lines, WEIGHT_FILTER))


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Summarize ``validate_lines`` output per filter, counting valid rows and rejections by reason."""
    reason = col("reason")
    return check_results.groupBy("check_name").agg(
        count("*").alias("line_count"),
        count_if(reason.isNull()).alias("valid_count"),
        count_if(reason == "null_line").alias("null_lines"),
        count_if(reason == "field_count").alias("wrong_field_counts"),
        count_if(reason == "bad_number").alias("bad_numbers"),
    )


def quarantine_rejected(check_results: DataFrame, output: str) -> DataFrame:
    """Write the rows that failed ``validate_lines``, partitioned by filter, and return them."""
    path = f"{output}/rejected_lines"
    quarantine = Table(
        check_results.sparkSession, path, REJECTED_SCHEMA, ["check_name"]
    )
    quarantine.replace(check_results.where(col("reason").isNotNull()))
    return quarantine.read().select(
        "check_name", "file_id", "line", "field_count", "reason"
    )


def run_quality_gate(
    transaction_lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write and return one result per export file, marked ``accepted`` if it has no fatal lines.

    By default, fatal lines are quarantined alongside the results. In ``strict`` mode, a fatal line
    raises ``FatalLineError`` and no output is published.
    """
    spark = transaction_lines.sparkSession
    is_dropped = ~(VALUE_FILTER.passes | GAS_FILTER.passes)
    # Aggregate each file's non-fatal lines into one row so a single scan produces both outputs.
    line_counts = (
        with_fields(transaction_lines)
        .groupBy("file_id", when(is_fatal(), col("line")).alias("line"))
        .agg(count("*").alias("copies"), count_if(is_dropped).alias("dropped"))
    )
    is_fatal_line = col("line").isNotNull()
    with Scratch(spark) as scratch:
        line_counts, metrics = scratch.store_observing(
            line_counts, fatal_line=F.min("line")
        )
        if strict and metrics["fatal_line"] is not None:
            raise FatalLineError(metrics["fatal_line"])
        Table(spark, f"{output}/fatal_lines", FATAL_LINES_SCHEMA).replace(
            line_counts.where(is_fatal_line)
        )
        results_table = Table(spark, f"{output}/file_verdicts", GATE_SCHEMA)
        results_table.replace(
            line_counts.groupBy("file_id").agg(
                F.sum("copies").alias("line_count"),
                F.sum("dropped").alias("dropped_count"),
                F.sum(when(is_fatal_line, col("copies")).otherwise(0)).alias(
                    "fatal_count"
                ),
                F.min("line").alias("first_fatal_line"),
                every(~is_fatal_line).alias("accepted"),
            )
        )
    return results_table.read()
