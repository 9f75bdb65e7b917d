"""Filter documents by a list of keys while shuffling as little text as possible.

A small key list is broadcast. For a larger one, a Bloom filter is broadcast instead, and only rows
that pass it are shuffled for the exact join. The filter has a fixed size: its false positive rate
is about 2% at fifty million keys and nearly 100% at a billion. The result is exact either way.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from ledgerloom.operators.broadcast import MAX_BROADCAST_BYTES, try_broadcast
from ledgerloom.storage.scratch import materialize

# Size of the bitmaps produced by ``bitmap_construct_agg``.
_BLOCK_BYTES = 4096
FILTER_BLOCKS = MAX_BROADCAST_BYTES // _BLOCK_BYTES
BITS_PER_KEY = 3


def having_key(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in the single-column table ``keys``. Null keys never match."""
    return _filter_by_keys(rows, key, keys, "left_semi")


def lacking_key(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is null or not in the single-column table ``keys``."""
    return _filter_by_keys(rows, key, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    keys = keys.toDF("key")
    # Nest the input columns in a struct so their names cannot collide with the join key.
    wrapped = rows.select(struct("*").alias("row"), key.alias("key"))
    if (broadcast_keys := try_broadcast(keys)) is not None:
        return wrapped.join(broadcast_keys, "key", how).select("row.*")

    keys = materialize(keys)
    # Cast to a common type, since equal keys only hash equally if their types match.
    typed_key = col("key").cast(wrapped[["key"]].union(keys).schema["key"].dataType)
    bloom_filter = broadcast(_build_bloom_filter(keys, typed_key))
    might_match = _might_contain(typed_key)
    selected = wrapped.join(bloom_filter, might_match, "left_semi").join(
        keys, "key", how
    )
    if how == "left_anti":
        selected = selected.unionByName(wrapped.join(bloom_filter, might_match, how))
    return selected.select("row.*")


def _block_index(key: Column) -> Column:
    return pmod(xxhash64(key), lit(FILTER_BLOCKS))


def _bits(key: Column) -> list[Column]:
    return [
        pmod(xxhash64(key, lit(n)), lit(8 * _BLOCK_BYTES)) for n in range(BITS_PER_KEY)
    ]


def _build_bloom_filter(keys: DataFrame, key: Column) -> DataFrame:
    """Build one ``bitmap`` per non-empty ``block``, returning at most ``FILTER_BLOCKS`` rows."""
    # Repartition first: map-side aggregation would make every task shuffle a full filter.
    by_block = keys.withColumn("block", _block_index(key)).repartition("block")
    bits = by_block.select("block", explode(array(*_bits(key))).alias("bit"))
    return bits.groupBy("block").agg(bitmap_construct_agg("bit").alias("bitmap"))


def _might_contain(key: Column) -> Column:
    def is_set(bit: Column) -> Column:
        byte = substring("bitmap", shiftright(bit, 3).cast("int") + 1, lit(1))
        return (
            bit_get(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
        )

    return reduce(
        operator.and_, map(is_set, _bits(key)), col("block") == _block_index(key)
    )
