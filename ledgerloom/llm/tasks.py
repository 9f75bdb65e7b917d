"""Run NumPy code on executors over Arrow batches of bounded byte size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import ledgerloom
from ledgerloom.llm.ragged import slices_by_size
from ledgerloom.storage import files
from ledgerloom.storage.scratch import scratch_root

# Per-character operations are fastest when their arrays fit in the CPU cache.
SMALL_BATCH_BYTES = 2**18
# Operations that aggregate repeated words benefit from more documents per batch.
LARGE_BATCH_BYTES = 2**22
# Per-row overhead added to the text size, so batches of empty strings are also bounded.
BYTES_PER_ROW = 64
# Spark keeps several off-heap copies of a batch while transferring it to Python.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_SIZE = "7m"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and use small Arrow batches unless a size is set."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(ledgerloom.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        # Executors that start later also fetch the zip, so ``release_scratch`` must not delete it.
        folder = files.ManagedFolder(spark, scratch_root(spark), "ledgerloom-code")
        files.write_bytes(
            spark, f"{folder.path}/ledgerloom-code.zip", buffer.getvalue()
        )
        sc.addPyFile(f"{folder.path}/ledgerloom-code.zip")
        _shipped_app_ids.add(sc.applicationId)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


@contextmanager
def _worker_memory_cleanup() -> Iterator[None]:
    """Release freed memory to the OS before and after a task.

    Workers are reused across tasks, and Arrow and NumPy would each retain their peak allocation.
    """
    _release_memory()
    yield
    _release_memory()


def _batch_slices(array: pa.Array, batch_bytes: int) -> Iterator[slice]:
    return slices_by_size(
        pc.binary_length(array).to_numpy() + BYTES_PER_ROW, batch_bytes
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = SMALL_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of the first column, which must be non-null string or binary."""
    with _worker_memory_cleanup():
        for batch in batches:
            for row_slice in _batch_slices(batch.column(0), batch_bytes):
                yield batch[row_slice]


def apply_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    batch_bytes: int = SMALL_BATCH_BYTES,
) -> Column:
    """Apply ``func`` in batches to a non-null string or binary column. Values are never split."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _worker_memory_cleanup():
            for array in arrays:
                for row_slice in _batch_slices(array, batch_bytes):
                    yield func(array[row_slice])

    return arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[..., pa.RecordBatch],
    schema: str,
    batch_bytes: int = LARGE_BATCH_BYTES,
) -> DataFrame:
    """Map ``func`` over the ``bounded_batches`` of ``df``, passing the columns as arguments."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, batch_bytes):
            yield func(*batch.columns)

    return df.mapInArrow(apply, schema)


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by ``shard``, an ID below ``num_shards``, assigning shards to tasks round-robin.

    Shards are equally sized by design, but hash partitioning would give some tasks several shards
    and others none.
    """
    num_tasks = min(
        int(num_shards), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with_task = df.withColumn("task", (col("shard") % num_tasks).cast("int"))
    return with_task.repartitionById(num_tasks, col("task")).groupBy("shard", "task")


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into the fields of a struct array."""
    return pa.record_batch(fields).to_struct_array()
