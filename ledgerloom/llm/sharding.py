"""Split an ordered table into contiguous shards of roughly equal byte size.

Rows are partitioned into many small ranges by sort key. Per-range totals give each range its byte
offset, so a row's global prefix sum only needs a window over its own range.
Only built-in functions are used, and the rows themselves are shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerloom.storage.scratch import Scratch

ADDED_COLUMNS = ("size", "bytes_before", "shard", "slot")

# These only tune how the work is partitioned; they do not affect any row's shard or slot.
BYTES_PER_RANGE = 16 * 2**20
RANGES_PER_PARTITION = 8
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 8


def text_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``size``, ``bytes_before`` and the zero-based ``shard`` and ``slot`` columns.

    Shard boundaries are evenly spaced in bytes, and each row goes to the shard containing its
    midpoint. A shard therefore deviates from its target size by at most the largest row, and only
    an oversized row can leave a shard empty.

    All rows are kept, including duplicates. Nulls sort first, and ties preserve read order.
    A size that is null or below 1 counts as 1. Input columns with the same names as the added
    columns are replaced. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # A tie-breaking ID lets equal keys span ranges. Materializing the rows keeps the ID stable.
    sort_keys = [col(key) if isinstance(key, str) else key for key in order_by]
    sort_keys.append(monotonically_increasing_id())
    with Scratch(df.sparkSession) as scratch:
        materialized, totals = scratch.store_observing(
            df.select(
                struct("*").alias("row"),
                struct(
                    *(key.alias(f"key_{n}") for n, key in enumerate(sort_keys))
                ).alias("key"),
                greatest(size.cast("long"), lit(1)).alias("size"),
            ),
            row_count=count("*"),
            size=coalesce(F.sum("size"), lit(1)),
        )
        scratch.keep(materialized)

    with_offsets = _with_prefix_sums(
        materialized.withColumn("range", _range_partition_id(materialized, **totals))
    )
    twice_midpoint = "CAST(2 * bytes_before + size AS DECIMAL(20, 0))"
    shard = expr(f"{twice_midpoint} * {num_shards} DIV {2 * totals['size']}")
    sharded = with_offsets.withColumn("shard", shard.cast("int"))
    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("opening"))
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .withColumn("slot", col("rows_before") - col("opening"))
        .select(
            *(
                col("row")[c].alias(c)
                for c in df.columns
                if c.lower() not in ADDED_COLUMNS
            ),
            *ADDED_COLUMNS,
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _range_partition_id(df: DataFrame, row_count: int, size: int) -> Column:
    """Return the ID of the range containing ``key``, by binary search over sampled boundaries."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        max(num_partitions * RANGES_PER_PARTITION, size // BYTES_PER_RANGE), MAX_RANGES
    )
    # Weight the sample by each row's share of both rows and bytes, to keep ranges small in both.
    weight = (col("size") / size + 1 / max(row_count, 1)) / 2
    uniform_hash = pmod(xxhash64("key"), lit(2**40)) / 2**40
    sample = df.where(uniform_hash < weight * num_ranges * SAMPLES_PER_RANGE)
    sorted_keys = sort_array(collect_list("key"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: index % SAMPLES_PER_RANGE == 0
    )
    bounds_json, num_bounds = sample.agg(
        to_json(boundary_keys), F.size(boundary_keys)
    ).first()
    bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(df.schema["key"].dataType))
    )

    def advance(position: Column, step: Column) -> Column:
        can_advance = get(bounds, position + step - 1) <= col("key")
        return when(can_advance, position + step).otherwise(position)

    steps = [2**power for power in range(num_bounds.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add the exclusive prefix sums ``bytes_before`` and ``rows_before``, ordered by ``key``."""
    totals = df.groupBy("range").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    # This unpartitioned window and the broadcast hold one row per range, about MAX_RANGES at most.
    global_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    range_offsets = totals.select(
        "range",
        (F.sum("bytes").over(global_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(global_window) - col("rows")).alias("rows_before"),
    )
    range_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(broadcast(range_offsets), "range").withColumns(
        {
            "bytes_before": col("bytes_before")
            + F.sum("size").over(range_window)
            - col("size"),
            "rows_before": col("rows_before") + row_number().over(range_window) - 1,
        }
    )
