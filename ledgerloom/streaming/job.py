"""Base class for streaming jobs: file sources, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.session import changed_settings
from ledgerloom.sources.archive import LANDED_LINES, TRANSACTION_LINES
from ledgerloom.storage import files
from ledgerloom.storage.table import Table

# Start jobs one at a time so that session config overrides do not leak between them.
_start_lock = Lock()


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that stream Parquet files of landed lines from ``<inbox>/<table>/``.

    Tables and checkpoints are written under ``output``. A job recreated with the same directories
    resumes from its checkpoints without data loss or duplicates. ``files_per_batch``
    splits a backlog into several micro-batches, oldest files first.
    """

    inputs: ClassVar[tuple[str, ...]] = (TRANSACTION_LINES,)
    # Session config overrides that apply only to this job's queries.
    settings: ClassVar[Mapping[str, str]] = {}
    # If true, a micro-batch must not contain lines that landed before those of an earlier one.
    needs_landing_order: ClassVar[bool] = False

    spark: SparkSession
    inbox: str
    output: str
    _: KW_ONLY
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.files_per_batch and self.needs_landing_order:
            raise ValueError(
                f"{type(self).__name__} must get all files of a delivery at once"
            )

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def finish(self) -> None:
        """Signal the end of input. This is a no-op unless the job buffers rows."""

    def arriving(self, table: str = TRANSACTION_LINES) -> DataFrame:
        """Return a stream of a table's landed lines, even if no files have arrived yet."""
        files.make_folder(self.spark, f"{self.inbox}/{table}")
        reader = self.spark.readStream.schema(LANDED_LINES).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.inbox}/{table}")

    def table(self, name: str, schema: str, *partition_by: str) -> Table:
        """Return the named table under the job's output directory."""
        return Table(self.spark, f"{self.output}/{name}", schema, partition_by)

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job's queries with a trigger, such as ``processingTime="5 minutes"``."""
        writers = self.writers()
        # A streaming query captures the session config when it starts.
        with _start_lock, changed_settings(self.spark, self.settings):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
