"""Running aggregates and row numbers over groups of any size.

A window function processes each group in a single task. To avoid that, rows are range-partitioned
by sort order into roughly equal partitions. Each partition is aggregated to one row per group,
these partial aggregates provide each partition's offset, and the window then runs per partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, first, lit, spark_partition_id

from ledgerloom.functions.amounts import coalesce_zero
from ledgerloom.storage.scratch import materialize

RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def with_running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add ``name_before`` and ``name_overall`` for each ``name=(aggregate, column)``.

    These aggregate the group's preceding rows (null for the first row) and the whole group,
    respectively. The aggregate must be ``F.sum``, ``F.min`` or ``F.max``. ``order_by`` must be
    unique within a group. An empty ``group_by`` treats the whole DataFrame as one group.
    """
    inputs = {f"_{name}_input": column for name, (_, column) in aggs.items()}
    # Range boundaries are sampled. Materialize so both reads below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumns(inputs)

    partial_aggs = partitioned.groupBy(*group_by, "_slice").agg(
        *(agg(f"_{name}_input").alias(name) for name, (agg, _) in aggs.items())
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_partitions = window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partial_aggs.select(
        *group_by,
        "_slice",
        lit(True).alias("_opening"),
        *(
            agg(n).over(preceding_partitions).alias(f"_{n}_input")
            for n, (agg, _) in aggs.items()
        ),
        *(
            agg(n).over(all_partitions).alias(f"{n}_overall")
            for n, (agg, _) in aggs.items()
        ),
    )

    preceding_rows = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    results = {}
    for name, (agg, _) in aggs.items():
        results[f"{name}_before"] = agg(f"_{name}_input").over(preceding_rows)
        results[f"{name}_overall"] = first(f"{name}_overall").over(preceding_rows)
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(results)
        .where(col("_opening").isNull())
        .drop("_slice", "_opening", *inputs)
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    running_counts = with_running(df, group_by, order_by, rows_seen=(F.sum, lit(1)))
    return running_counts.select(
        *df.columns,
        (coalesce_zero("rows_seen_before") + 1).alias("position"),
        col("rows_seen_overall").alias("group_size"),
    )
