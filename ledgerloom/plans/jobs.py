"""Entry points for the report jobs, which read text exports and write JSON results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerloom.plans import catalog
from ledgerloom.plans.filters import GAS_FILTER, VALUE_FILTER, require_no_fatal_line
from ledgerloom.plans.shared_scan import compute_results
from ledgerloom.session import run_concurrently
from ledgerloom.sources.text import read_lines
from ledgerloom.storage.results import RunFolder
from ledgerloom.storage.scratch import Scratch

log = logging.getLogger(__name__)

_TRANSACTION_FILTER_OF_JOB = {
    catalog.MONTHLY_ACTIVITY_JOB: VALUE_FILTER,
    catalog.GAS_JOB: GAS_FILTER,
    catalog.SCAM_JOB: VALUE_FILTER,
}


@dataclass(frozen=True)
class ExportPaths:
    """Paths to the text exports, which may be in different folders or file systems."""

    transactions: str | None = None
    blocks: str | None = None
    contracts: str | None = None
    scams: str | None = None
    line_end: str | None = None

    def read(self, spark: SparkSession, export: str) -> DataFrame:
        """Read the raw lines of one export."""
        path = getattr(self, export)
        if path is None:
            raise ValueError(f"this run needs the path of the {export} export")
        return read_lines(spark, path, self.line_end)


@dataclass(frozen=True)
class JobRun:
    """The results that ``jobs`` write under ``output`` for a given ``run_time``."""

    spark: SparkSession
    output: str
    run_time: datetime
    jobs: Sequence[str] = catalog.JOBS

    def __post_init__(self) -> None:
        if not self.jobs or not set(self.jobs) <= set(catalog.JOBS):
            raise ValueError(f"jobs must be some of {', '.join(catalog.JOBS)}")

    @property
    def results(self) -> list[catalog.Result]:
        """The specs of the results this run produces."""
        return [
            result for result in catalog.RESULTS.values() if result.job in self.jobs
        ]

    def folder(self, job: str) -> RunFolder:
        """Return this run's output folder for ``job``."""
        return RunFolder(self.spark, self.output, job, self.run_time)

    def pending(self) -> list[catalog.Result]:
        """Return the unfinished results, starting with those that do not read transactions."""
        unfinished = (
            r for r in self.results if not self.folder(r.job).is_finished(r.name)
        )
        return sorted(unfinished, key=lambda result: "transactions" in result.exports)

    def read(self, name: str) -> DataFrame:
        """Read a finished result using its catalog schema."""
        result = catalog.RESULTS[name]
        return self.folder(result.job).read(name, result.schema)

    def manifest(self) -> DataFrame:
        """Return the job, row count and sum of the main measure per result of a finished run."""
        summaries = (
            self.read(result.name).agg(
                lit(result.name).alias("result"),
                lit(result.job).alias("job"),
                count("*").alias("row_count"),
                F.sum(result.figure).cast("double").alias("measure_sum"),
            )
            for result in self.results
        )
        return reduce(DataFrame.union, summaries)


def run_jobs(
    spark: SparkSession,
    exports: ExportPaths,
    output: str,
    run_time: datetime,
    jobs: Sequence[str] = catalog.JOBS,
    strict: bool = False,
    stop_after: int | None = None,
) -> JobRun:
    """Run one or more of the five jobs, sharing a single scan of the transactions.

    Calling this again with the same ``run_time`` resumes the run and skips finished results.
    ``stop_after`` limits the number of results this call writes. In ``strict`` mode, a line that
    is fatal to one of the jobs raises ``FatalLineError`` before anything is written.
    """
    run = JobRun(spark, output, run_time, jobs)
    results = run.pending()[:stop_after]
    log.info("making %d of the run's %d results", len(results), len(run.results))
    required_exports = {export for result in results for export in result.exports}
    lines = {export: exports.read(spark, export) for export in required_exports}

    filters = {_TRANSACTION_FILTER_OF_JOB.get(result.job) for result in results} - {
        None
    }
    if strict and filters:
        require_no_fatal_line(lines["transactions"], tuple(filters))

    with Scratch(spark) as scratch:
        result_dfs = compute_results(results, lines, scratch)
        run_concurrently(
            spark,
            [
                partial(run.folder(r.job).write, r.name, result_dfs[r.name])
                for r in results
            ],
        )
    return run
