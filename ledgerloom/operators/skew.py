"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.storage.scratch import Scratch

# Hot key threshold: a single task can comfortably process this many rows for one key.
ROWS_PER_TASK = 20_000
MAX_BUSY_KEYS = 50_000
ROWS_PER_TILE = 100
# Caps row replication. Keys that would need more tiles use larger tiles instead.
MAX_TILES = 1000


def _forget_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by ``keys`` hidden from the optimizer."""
    return rows.withColumn(keys[0], explode(array(keys[0])))


def skew_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to ``table``.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small enough at runtime. Otherwise
    it splits skewed partitions across tasks, but only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. Aggregating on the same key just
    before or after the join silently disables this. This join preserves both conditions.

    AQE measures partitions in compressed bytes, so skew from duplicate rows goes undetected.
    Deduplicate or aggregate them before the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _forget_partitioning(
        rows.join(_forget_partitioning(table, keys), keys, how), keys
    )


def semi_join(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in the single-column DataFrame ``keys``."""
    return skew_join(rows, keys.toDF(column), column, "left_semi")


def not_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is not in the single-column DataFrame ``keys`` (anti join)."""
    return skew_join(rows, keys.toDF(column), column, "left_anti")


def with_membership(
    rows: DataFrame, column: str, keys: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``, true if ``column`` is in ``keys``, which must be one column of unique values."""
    flagged = skew_join(
        rows, keys.toDF(column).withColumn(flag, lit(True)), column, "left"
    )
    return flagged.withColumn(flag, col(flag).isNotNull())


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_size: int = ROWS_PER_TILE
) -> DataFrame:
    """Perform a salted inner join on keys that may be skewed on both sides.

    A many-to-many join can be expensive even on small inputs, which AQE does not detect. Each side
    hashes a key's rows into tiles of about ``tile_size``, and each pair of tiles is joined under its
    own shuffle key. Both sides are read twice, so materialize them first.
    """

    def count_tiles(rows: DataFrame, side: str) -> DataFrame:
        num_tiles = least(ceil(count("*") / tile_size), lit(MAX_TILES))
        return rows.groupBy(*keys).agg(num_tiles.alias(f"_{side}_tiles"))

    tile_counts = count_tiles(left, "left").join(count_tiles(right, "right"), keys)

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), col(f"_{side}_tiles"))
        other_salts = explode(sequence(lit(0), col(f"_{other_side}_tiles") - 1))
        return skew_join(rows, tile_counts, keys).select(
            *rows.columns, salt.alias(f"_{side}"), other_salts.alias(f"_{other_side}")
        )

    # Size estimates ignore the replication, so hint a sort-merge join to prevent a broadcast.
    salted_left = salt_and_replicate(left, "left", "right").hint("merge")
    joined = salted_left.join(
        salt_and_replicate(right, "right", "left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows, along with their ``row_count``.

    The result is capped at the top ``MAX_BUSY_KEYS`` keys so it can be broadcast. Any omitted key
    has under 1/MAX_BUSY_KEYS of the rows, and callers treat it as non-skewed.
    """
    counts = rows.groupBy(key).agg(count("*").alias("row_count"))
    hot_keys = counts.where(col("row_count") > rows_per_task)
    with Scratch(rows.sparkSession) as scratch:
        top_keys, metrics = scratch.store_observing(
            hot_keys.orderBy(desc("row_count")).limit(MAX_BUSY_KEYS), keys=count("*")
        )
        # limit(0) is known to be empty at planning time, so the optimizer prunes joins against it.
        return scratch.keep(top_keys) if metrics["keys"] else hot_keys.limit(0)
