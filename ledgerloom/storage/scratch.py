"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a table cuts its lineage and survives the loss of any executor. Parquet is used rather
than ``checkpoint()`` because it can be read by column, and because it tells the optimizer the
true size, which is what decides whether a later join may broadcast.
"""

import atexit
import tempfile
from collections import defaultdict
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerloom.storage.files import ManagedFolder

SCRATCH_SETTING = "spark.checkpoint.dir"

_scratch_folders_by_app: dict[str, list[ManagedFolder]] = defaultdict(list)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ledgerloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


class Scratch:
    """Context manager for scratch space. Data is deleted on exit unless explicitly retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, ManagedFolder] = {}
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for folder in self._folders.values():
            folder.remove()

    def folder(self, label: str) -> str:
        """Return a new scratch directory path and register it for cleanup."""
        folder = ManagedFolder(
            self._spark, scratch_root(self._spark), f"ledgerloom-{label}"
        )
        self._folders[folder.path] = folder
        return folder.path

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame backed by those files."""
        path = self.folder("table")
        rows.write.parquet(path)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def store_observing(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and compute aggregate metrics in the same pass."""
        observation = Observation()
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return self.store(rows.observe(observation, *metric_cols)), observation.get

    def advance(
        self, previous: DataFrame, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next iteration's state, then delete the files backing ``previous``."""
        state = self.store_observing(rows, **metrics)
        self._folders.pop(self._paths.pop(previous)).remove()
        return state

    def keep_folder(self, path: str) -> str:
        """Retain a directory from this context until ``release_scratch`` is called."""
        app_id = self._spark.sparkContext.applicationId
        _scratch_folders_by_app[app_id].append(self._folders.pop(path))
        return path

    def keep(self, materialized_df: DataFrame) -> DataFrame:
        """Retain a table from this context until ``release_scratch`` is called."""
        self.keep_folder(self._paths.pop(materialized_df))
        return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse until ``release_scratch`` is called."""
    with Scratch(rows.sparkSession) as scratch:
        return scratch.keep(scratch.store(rows))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch directory path, retained until ``release_scratch`` is called."""
    with Scratch(spark) as scratch:
        return scratch.keep_folder(scratch.folder(label))


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's retained scratch data. Call this after saving the results."""
    for folder in _scratch_folders_by_app.pop(spark.sparkContext.applicationId, []):
        folder.remove()
