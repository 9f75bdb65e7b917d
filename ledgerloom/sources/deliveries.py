"""Ingest deliveries into an archive or inbox, and split historical data into batches."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    ntile,
    pmod,
    regexp_replace,
    trunc,
    try_validate_utf8,
    xxhash64,
)

from ledgerloom.sources.archive import LANDED_LINES
from ledgerloom.storage import files

log = logging.getLogger(__name__)

DEFAULT_DELIVERIES = 3
SUCCESS_MARKER = "_SUCCESS"
MARKER_PATIENCE_SECONDS = 60


@dataclass(frozen=True, order=True)
class Delivery:
    """A batch of lines that landed between ``first_day`` and ``last_day``, inclusive.

    If ``parts`` is greater than one, the delivery covers only hash bucket ``part`` of those lines.
    """

    first_day: date
    last_day: date
    part: int = 0
    parts: int = 1

    @property
    def name(self) -> str:
        """A deterministic batch ID that is stable across replays."""
        date_range = f"{self.first_day}_{self.last_day}"
        return (
            date_range
            if self.parts == 1
            else f"{date_range}_{self.part + 1}of{self.parts}"
        )

    def of(self, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to the rows in this delivery."""
        in_range = lines.where(
            col("landed_on").between(str(self.first_day), str(self.last_day))
        )
        is_in_bucket = pmod(xxhash64("file_id", "line"), lit(self.parts)) == self.part
        return in_range if self.parts == 1 else in_range.where(is_in_bucket)


def plan_deliveries(
    tables: Sequence[DataFrame],
    count: int = DEFAULT_DELIVERIES,
    whole_months: bool = False,
) -> list[Delivery]:
    """Split the landing dates in ``tables`` into ``count`` chronological deliveries.

    A day (or a month, with ``whole_months``) is never split across deliveries. If there are too
    few distinct periods, fewer deliveries are returned.
    """
    day = col("landed_on")
    start, end = (trunc(day, "month"), F.last_day(day)) if whole_months else (day, day)
    periods = (
        table.select(start.alias("first"), end.alias("last")) for table in tables
    )
    deliveries = (
        reduce(DataFrame.union, periods)
        .distinct()
        .withColumn("number", ntile(count).over(Window.orderBy("first")))
        .groupBy("number")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return sorted(Delivery(row.first, row.last) for row in deliveries.collect())


def split_deliveries(deliveries: list[Delivery], count: int) -> list[Delivery]:
    """Split deliveries by hash into at least ``count`` batches, for jobs allowing partial days."""
    parts = -(-count // max(len(deliveries), 1))
    return [
        replace(batch, part=part, parts=parts)
        for batch in deliveries
        for part in range(parts)
    ]


def with_replay(deliveries: list[Delivery]) -> list[Delivery]:
    """Simulate an upstream retry by replaying the first delivery after the second."""
    return [*deliveries[:2], *deliveries[:1], *deliveries[2:]]


def add_lines(lines: DataFrame, table: str, name: str) -> None:
    """Write landed lines to the ``name`` subfolder of ``table``, unless already delivered.

    The lines are staged in a hidden folder and then moved into place. The move is not atomic on
    object stores, so the success marker is written only after it completes.
    """
    spark = lines.sparkSession
    target = f"{table}/{name}"
    if files.exists(spark, f"{target}/{SUCCESS_MARKER}"):
        log.info("%s has already been delivered", target)
        return
    if not files.exists(spark, target):
        staging = files.ManagedFolder(spark, table, "_incoming")
        writer = lines.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(staging.path, compression=files.PARQUET_CODEC)
        files.move(spark, staging.path, target)
    elif spark.read.schema(LANDED_LINES).parquet(target).count() != lines.count():
        raise FileExistsError(
            f"{target} holds the remains of a delivery that was interrupted"
        )
    files.write_text(spark, f"{target}/{SUCCESS_MARKER}", "")


def with_folder(lines: DataFrame) -> DataFrame:
    """Add each line's source ``folder``, as required by ``read_complete_deliveries``."""
    return lines.withColumn(
        "folder", regexp_replace("_metadata.file_path", "/[^/]*$", "")
    )


def read_complete_deliveries(batch: DataFrame, table: str) -> DataFrame:
    """Read each delivery referenced by ``batch`` in full, after waiting for its success marker.

    If a delivery's remaining files arrive in a later batch, all its lines are returned again. A
    file directly under the ``table`` folder is treated as a standalone delivery.
    """
    spark = batch.sparkSession
    in_root = col("folder").endswith(f"/{table}")
    folders = [
        unquote(uri)
        for (uri,) in batch.where(~in_root)[["folder"]].distinct().collect()
    ]
    deadline = time.monotonic() + MARKER_PATIENCE_SECONDS
    for folder in folders:
        while not files.exists(spark, f"{folder}/{SUCCESS_MARKER}"):
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"{folder} has no success marker; start again once it has"
                )
            time.sleep(1)
    root_lines = batch.where(in_root).drop("folder")
    reader = spark.read.schema(LANDED_LINES).option("recursiveFileLookup", "true")
    return root_lines.unionByName(reader.parquet(*folders)) if folders else root_lines


def land_text(
    spark: SparkSession, export_path: str, table: str, landed_on: date, name: str
) -> None:
    """Ingest the text files at ``export_path`` into an archive or inbox table as one delivery.

    Lines with invalid UTF-8 become null. The write is idempotent per ``landed_on`` and ``name``.
    """
    if any(entry.endswith(".parquet") for entry in files.list_names(spark, table)):
        raise ValueError(
            f"{table} has loose files, which Spark would overlook beside a delivery"
        )
    lines = spark.read.text(export_path).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        lit(str(landed_on)).cast("date").alias("landed_on"),
        try_validate_utf8("value").alias("line"),
    )
    add_lines(lines, table, f"landed_on={landed_on}/delivery={name}")
