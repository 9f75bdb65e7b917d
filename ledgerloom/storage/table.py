"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Each write goes to a new directory under ``data/``. It is committed by renaming a small JSON
manifest, which lists the table's current directories, into ``versions/``. If a job fails before
the commit, the previous version remains readable. Nothing is overwritten or deleted, so
concurrent readers are unaffected. Only one writer per table is supported at a time.

Manifests stay small as writes accumulate. Each records only the latest batch ID, while earlier
batches have markers in ``batches/``, and small append directories are compacted incrementally.
"""

import json
import logging
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.storage import files

log = logging.getLogger(__name__)

# Once a partition has this many directories in a tier, they are compacted into one in the next
# tier. Write amplification is therefore logarithmic in the number of appends, with this base.
FOLDERS_PER_TIER = 16


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds custom metadata set by the writer."""

    schema: str
    partition_by: Sequence[str] = ()
    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_batch: str | None = None
    notes: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data directories that have been written but not yet committed to a table version."""

    folders: list[str]


def _version_file(path: str, number: int) -> str:
    return f"{path}/versions/{number:010d}.json"


def _latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none.

    Version numbers are contiguous, so binary search avoids a directory listing.
    """

    def is_missing(number: int) -> bool:
        return not files.exists(spark, _version_file(path, number))

    upper_bound = next(2**power for power in count() if is_missing(2**power))
    latest = (
        bisect(range(upper_bound), False, lo=upper_bound // 2 + 1, key=is_missing) - 1
    )
    if not latest:
        return None
    return Version(**json.loads(files.read_text(spark, _version_file(path, latest))))


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _write_id_prefix(tier: int) -> str:
    return f"write_id=t{tier}-"


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. Writes with an already committed ``batch_id`` are no-ops."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at ``path``."""
        version = _latest_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no table has been published at {path}")
        return cls(spark, path, version.schema, version.partition_by)

    def version(self) -> Version:
        """Return the latest committed version, or an empty one before the first write."""
        return _latest_version(self.spark, self.path) or Version(self.schema)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether a write with this batch ID has been committed."""
        return self._knows(self.version(), batch_id)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of the first partition column."""
        folders = self.version().folders
        if partitions is not None:
            selected = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected
            ]
        return self._read(folders)

    def partitions(self) -> list[str]:
        """Return the distinct values of the first partition column as strings."""
        return sorted(set(map(_parse_partition_value, self.version().folders)))

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` for even file sizes, merging small and splitting large partitions."""
        return rows.hint("rebalance", *self.partition_by)

    def draft(self, rows: DataFrame, tier: int = 0) -> StagedWrite:
        """Stage ``rows`` without a shuffle, to be committed by ``append``.

        Each task writes one file per table partition present in its rows.
        """
        write_dir = _write_id_prefix(tier) + uuid4().hex
        writer = self._conformed(rows).write.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/data/{write_dir}", compression=files.PARQUET_CODEC)
        return StagedWrite(self._folders_of(write_dir))

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write."""
        return self._read(staged_write.folders)

    def append(
        self, rows: DataFrame | StagedWrite, batch_id: str | None = None, **notes: str
    ) -> None:
        """Append ``rows`` to the table."""
        self._publish(rows, lambda folder: True, batch_id, notes)

    def replace(
        self, rows: DataFrame, batch_id: str | None = None, **notes: str
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._publish(rows, lambda folder: False, batch_id, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        batch_id: str | None = None,
        **notes: str,
    ) -> None:
        """Truncate the given partitions and append ``rows``, which may span other partitions."""
        replaced = set(map(str, partitions))
        self._publish(
            rows,
            lambda folder: _parse_partition_value(folder) not in replaced,
            batch_id,
            notes,
        )

    def compact(self) -> None:
        """Compact the small files from repeated appends into fewer, larger files."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup."""
        referenced = set(self.version().folders)
        write_dirs = files.list_names(self.spark, f"{self.path}/data")
        all_folders = (
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = files.list_names(self.spark, f"{self.path}/data/{write_dir}")
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _marker(self, batch_id: str) -> str:
        return f"{self.path}/batches/batch-{quote(batch_id, safe='')}"

    def _knows(self, version: Version, batch_id: str) -> bool:
        return batch_id == version.last_batch or files.exists(
            self.spark, self._marker(batch_id)
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer that the relation is empty.
            return self.spark.createDataFrame([], self.schema).limit(0)
        base_path = f"{self.path}/data"
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).drop(
            "write_id"
        )

    def _merge_tiers(self, folders: list[str]) -> list[str]:
        for tier in count():
            in_tier = [
                folder
                for folder in folders
                if folder.startswith(_write_id_prefix(tier))
            ]
            counts = Counter(map(_parse_partition_value, in_tier))
            to_compact = [
                folder
                for folder in in_tier
                if counts[_parse_partition_value(folder)] >= FOLDERS_PER_TIER
            ]
            if not to_compact:
                return folders
            compacted = self._write(self._read(to_compact), tier + 1)
            folders = sorted({*folders, *compacted}.difference(to_compact))

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _write(self, rows: DataFrame | StagedWrite, tier: int = 0) -> list[str]:
        if isinstance(rows, StagedWrite):
            return rows.folders
        return self.draft(self.balanced(self._conformed(rows)), tier).folders

    def _publish(
        self,
        rows: DataFrame | StagedWrite,
        should_keep: Callable[[str], bool],
        batch_id: str | None,
        notes: dict[str, str],
    ) -> None:
        previous = self.version()
        if batch_id is not None and self._knows(previous, batch_id):
            log.info("%s already has batch %s", self.path, batch_id)
            return
        version = Version(
            schema=self.schema,
            partition_by=self.partition_by,
            number=previous.number + 1,
            folders=self._merge_tiers(
                [*filter(should_keep, previous.folders), *self._write(rows)]
            ),
            last_batch=previous.last_batch if batch_id is None else batch_id,
            notes=previous.notes | notes,
        )
        if previous.last_batch is not None:
            files.make_folder(self.spark, self._marker(previous.last_batch))
        staging_path = f"{self.path}/versions/draft-{uuid4().hex}"
        files.write_text(self.spark, staging_path, json.dumps(asdict(version)))
        files.move(self.spark, staging_path, _version_file(self.path, version.number))
        log.info("published version %d of %s", version.number, self.path)
