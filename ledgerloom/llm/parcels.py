"""Shuffle many small records efficiently by batching them into binary payloads.

Spark's shuffle overhead is about twenty bytes and a microsecond per row, which is too much for one
record per word of a corpus. Instead, each task sorts a batch by ``key`` and serializes each shard's
key range as one payload in the ``parcel`` column: a small Parquet file at 4-6 bytes per record.

With very many shards, a batch would have only a few records per shard. The shuffle then runs in
stages: intermediate tasks merge the payloads for a range of shards and repartition their records.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from ledgerloom.llm.tasks import bounded_batches, group_by_shard, map_batches
from ledgerloom.session import changed_settings

SHARD_PAYLOAD_SCHEMA = "shard long, parcel binary"
BATCH_BYTES = 2**22
# Even a small corpus uses MIN_SHARDS. At MAX_SHARDS the range boundaries take 64 MB per task, so
# beyond that the shards grow in size instead of in number.
MIN_SHARDS, MAX_SHARDS = 64, 2**23
PARCELS_PER_BATCH = 1024

ShardBatches = Iterable[tuple[int, pa.Table]]


def compute_shard_count(num_records: int, records_per_shard: int) -> int:
    """Return the shard count for ``num_records``, clamped to [MIN_SHARDS, MAX_SHARDS]."""
    return min(max(num_records // records_per_shard, MIN_SHARDS), MAX_SHARDS)


def serialize_records(records: pa.Table) -> bytes:
    """Serialize records, already sorted by ``key``, into one Parquet payload."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="none",
        column_encoding={"key": "DELTA_BINARY_PACKED"},
        use_dictionary=[name for name in records.column_names if name != "key"],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_columns(
    payloads: pa.Array | pa.ChunkedArray, *names: str
) -> list[np.ndarray]:
    """Return the named int64 columns, concatenated across all ``payloads``."""
    tables = list(map(_deserialize_payload, payloads))
    chunks = (
        [chunk for table in tables for chunk in table[name].chunks] for name in names
    )
    return [pa.chunked_array(column, pa.int64()).to_numpy() for column in chunks]


def iter_payload_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield payloads in size-bounded chunks, as a shard may be too large to deserialize at once."""
    payload_batches = (batch.select(["parcel"]) for batch in batches)
    return (batch["parcel"] for batch in bounded_batches(payload_batches, BATCH_BYTES))


def split(records: pa.Table, lows: np.ndarray, highs: np.ndarray) -> ShardBatches:
    """Split sorted records by key range, yielding ``(shard, records)`` for each non-empty shard.

    A record belongs to a shard if ``lows[shard] <= key < highs[shard]``.
    """
    keys = records["key"].to_numpy()
    if not len(keys):
        return
    for shard in range(
        highs.searchsorted(keys[0], "right"), lows.searchsorted(keys[-1], "right")
    ):
        start, end = keys.searchsorted([lows[shard], highs[shard]])
        if start < end:
            yield shard, records.slice(start, end - start)


def to_payload_batch(deliveries: ShardBatches) -> pa.RecordBatch:
    """Serialize ``(shard, records)`` pairs into a batch matching ``SHARD_PAYLOAD_SCHEMA``."""
    rows = [
        {"shard": shard, "parcel": serialize_records(records)}
        for shard, records in deliveries
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"shard": pa.int64(), "parcel": pa.binary()})
    )


def partition_records(
    rows: DataFrame,
    make_records: Callable[..., pa.Table],
    boundaries: np.ndarray,
    subpartition: Callable[[ShardBatches], ShardBatches] = iter,
) -> DataFrame:
    """Range-partition records by ``boundaries`` and return them as per-shard payloads.

    ``make_records`` converts each batch of ``rows`` into records sorted by ``key``.
    ``subpartition`` may split the per-shard batches further.
    """
    strides = [1]
    while strides[0] * PARCELS_PER_BATCH < len(boundaries) - 1:
        strides.insert(0, strides[0] * PARCELS_PER_BATCH)

    def build_payloads(records: pa.Table, stride: int) -> pa.RecordBatch:
        """Build payloads for ranges of ``stride`` shards, keyed by each range's first shard."""
        if stride == 1:
            return to_payload_batch(
                subpartition(split(records, boundaries[:-1], boundaries[1:]))
            )
        lows = boundaries[:-1:stride]
        ranges = split(records, lows, np.append(lows[1:], boundaries[-1]))
        return to_payload_batch(
            (range_idx * stride, table) for range_idx, table in ranges
        )

    def add_shuffle_stage(payloads_df: DataFrame, stride: int) -> DataFrame:
        def repartition_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_payload_chunks(batches):
                records = pa.concat_tables(map(_deserialize_payload, chunk))
                yield build_payloads(records.sort_by("key"), stride)

        # Salt the shard key so each range is processed by as many tasks as it has shards.
        salt = spark_partition_id() % (stride * PARCELS_PER_BATCH)
        salted_df = payloads_df.withColumn("shard", col("shard") + salt)
        return group_by_shard(salted_df, len(boundaries) - 1).applyInArrow(
            repartition_payloads, SHARD_PAYLOAD_SCHEMA
        )

    payloads_df = map_batches(
        rows,
        lambda *columns: build_payloads(make_records(*columns), strides[0]),
        SHARD_PAYLOAD_SCHEMA,
        BATCH_BYTES,
    )
    return reduce(add_shuffle_stage, strides[1:], payloads_df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as soon as the result is stored."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return changed_settings(spark, {config_key: "true"})


def _deserialize_payload(parcel: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)
