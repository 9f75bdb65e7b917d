"""Helpers for inspecting Spark query plans and measuring shuffle and I/O volume."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def _collect_stage_ids(spark: SparkSession, action: Callable[[], object]) -> set[int]:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    return {stage_id for job in jobs for stage_id in job.stageIds}


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    status_store = spark.sparkContext._jsc.sc().statusStore()
    return list(map(status_store.lastStageAttempt, _collect_stage_ids(spark, action)))


def _collect_max_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list:
    """Return the maximum of each task metric for every stage run by ``action``."""
    sc = spark.sparkContext
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        status_store.taskSummary(stage_id, 0, quantiles)
        for stage_id in _collect_stage_ids(spark, action)
    )
    return [summary.get() for summary in summaries if summary.isDefined()]


def measure_max_stage_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of shuffle rows written by any stage."""
    return max(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_rows_scanned(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of rows each stage reads from files."""
    return [stage.inputRecords() for stage in _collect_stage_metrics(spark, action)]


def measure_rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows written to shuffles and files."""
    stages = _collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def measure_bytes_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total bytes shuffled, spilled to disk and written to files."""
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in _collect_stage_metrics(spark, action)
    )


def measure_max_task_shuffle_read_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of shuffle rows read by any task."""
    max_metrics = _collect_max_task_metrics(spark, action)
    return int(
        max(
            metrics.shuffleReadMetrics().readRecords().head() for metrics in max_metrics
        )
    )


def measure_max_task_rows_written(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum rows any task writes to a shuffle or to files."""
    row_counts = (
        records.head()
        for metrics in _collect_max_task_metrics(spark, action)
        for records in (
            metrics.shuffleWriteMetrics().writeRecords(),
            metrics.outputMetrics().recordsWritten(),
        )
    )
    return int(max(row_counts))
