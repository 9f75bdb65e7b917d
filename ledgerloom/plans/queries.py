"""Queries that run the report jobs and build their chart data from a landing archive.

Output goes to scratch space. Use ``plans.jobs`` and ``plans.charts`` to set the output path.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.plans import catalog, charts, reports
from ledgerloom.plans.jobs import ExportPaths, JobRun, run_jobs
from ledgerloom.plans.measures import contract_listings, line_measures, scam_listings
from ledgerloom.plans.shared_scan import compute_results
from ledgerloom.session import run_concurrently
from ledgerloom.sources.archive import (
    BLOCK_LINES,
    CONTRACT_LINES,
    SCAM_LINES,
    TRANSACTION_LINES,
    Archive,
)
from ledgerloom.sources.text import write_lines
from ledgerloom.storage.scratch import Scratch, create_scratch_folder

_TABLE_OF_EXPORT = {
    "transactions": TRANSACTION_LINES,
    "blocks": BLOCK_LINES,
    "contracts": CONTRACT_LINES,
    "scams": SCAM_LINES,
}


def _read_required_lines(
    archive: Archive, results: Iterable[catalog.Result]
) -> dict[str, DataFrame]:
    exports = {export for result in results for export in result.exports}
    return {export: archive.lines(_TABLE_OF_EXPORT[export]) for export in exports}


def _restore_exports(
    archive: Archive, jobs: Sequence[str], scratch: Scratch
) -> ExportPaths:
    """Write the archived lines required by ``jobs`` back out as text, one folder per export."""
    lines = _read_required_lines(
        archive, (r for r in catalog.RESULTS.values() if r.job in jobs)
    )
    paths = {export: scratch.folder(export) for export in lines}
    run_concurrently(
        archive.spark, [partial(write_lines, lines[e], paths[e]) for e in lines]
    )
    return ExportPaths(**paths, line_end="\n")


def _run_job(spark: SparkSession, archive_dir: str, job: str) -> JobRun:
    with Scratch(spark) as scratch:
        exports = _restore_exports(Archive(spark, archive_dir), [job], scratch)
        return run_jobs(
            spark,
            exports,
            create_scratch_folder(spark, "results"),
            datetime.now(UTC),
            [job],
        )


def _read_labelled_result(run: JobRun, name: str, item_col: str) -> DataFrame:
    """Read a result, prepending its name as ``result`` and a copy of ``item_col`` as ``item``."""
    return run.read(name).select(
        lit(name).alias("result"), col(item_col).alias("item"), "*"
    )


def monthly_activity_job(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write monthly transaction counts and average values, and return them joined on month."""
    run = _run_job(spark, archive_dir, catalog.MONTHLY_ACTIVITY_JOB)
    return run.read("numtransactions").join(run.read("averagetransactions"), "month")


def top_contracts_job(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write and return the top ten contracts by value received."""
    return _run_job(spark, archive_dir, catalog.TOP_CONTRACTS_JOB).read(
        "top10contracts"
    )


def top_miners_job(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write and return the top ten miners by total block weight."""
    return _run_job(spark, archive_dir, catalog.TOP_MINERS_JOB).read("activeminers")


def gas_job(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write monthly gas price, monthly contract gas and top ten first calls; return their union."""
    run = _run_job(spark, archive_dir, catalog.GAS_JOB)
    monthly = _read_labelled_result(run, "gasprice", "month").union(
        _read_labelled_result(run, "gasused", "month")
    )
    first_calls = _read_labelled_result(run, "top10gasused", "address").drop("address")
    return monthly.unionByName(first_calls, allowMissingColumns=True)


def scam_job(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the top scams by value and the monthly scam income, and return their union."""
    run = _run_job(spark, archive_dir, catalog.SCAM_JOB)
    top_scams = _read_labelled_result(run, "scamvalues", "scam_id").drop("scam_id")
    return top_scams.unionByName(
        _read_labelled_result(run, "scamsovertime", "month").drop("month")
    )


def all_reports_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write all nine results in a run that is stopped and resumed, and return its manifest."""
    output = create_scratch_folder(spark, "results")
    run_time = datetime.now(UTC)
    with Scratch(spark) as scratch:
        exports = _restore_exports(Archive(spark, archive_dir), catalog.JOBS, scratch)
        run_jobs(spark, exports, output, run_time, stop_after=1)
        return run_jobs(spark, exports, output, run_time).manifest()


def _export_for_charts(spark: SparkSession, archive_dir: str, *names: str) -> str:
    results = [catalog.RESULTS[name] for name in names]
    lines = _read_required_lines(Archive(spark, archive_dir), results)
    folder = create_scratch_folder(spark, "charts")
    with Scratch(spark) as scratch:
        charts.export_results(spark, compute_results(results, lines, scratch), folder)
    return folder


def monthly_chart_series(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export the four monthly results as arrays and read them back as chronological series."""
    folder = _export_for_charts(spark, archive_dir, *charts.MONTHLY_RESULTS)
    return charts.monthly_series(spark, folder)


def scam_series_long(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export monthly scam income as an array and read it back with its keys split into columns."""
    return charts.scam_series(
        spark, _export_for_charts(spark, archive_dir, "scamsovertime")
    )


def scam_series_wide(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export monthly scam income as an array and read it back pivoted by category."""
    return charts.pivot_by_category(scam_series_long(spark, archive_dir))


def top_gas_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export the top ten first calls as an array and read them back in chronological order."""
    return charts.top_gas_table(
        spark, _export_for_charts(spark, archive_dir, "top10gasused")
    )


def result_roundtrip(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export the top ten contracts, miners and scams as arrays and read them back as one table."""
    return charts.leaderboards(
        spark, _export_for_charts(spark, archive_dir, *charts.LEADERBOARDS)
    )


def _read_measures(archive: Archive) -> DataFrame:
    return line_measures(archive.lines(TRANSACTION_LINES))


def _read_contracts(archive: Archive) -> DataFrame:
    return contract_listings(archive.lines(CONTRACT_LINES))


def _read_scams(archive: Archive) -> DataFrame:
    return scam_listings(archive.lines(SCAM_LINES))


def distinct_contracts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each address the reports treat as a contract, with its weight in the gas average."""
    return _read_contracts(Archive(spark, archive_dir)).toDF("address", "listings")


def txn_count_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the transaction count per month."""
    return reports.txn_count_by_month(_read_measures(Archive(spark, archive_dir)))


def avg_value_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the average transaction value per month."""
    return reports.avg_value_by_month(_read_measures(Archive(spark, archive_dir)))


def top_contracts_by_value(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top ten contracts by value received."""
    archive = Archive(spark, archive_dir)
    return reports.top_contracts_by_value(
        _read_measures(archive), _read_contracts(archive)
    )


def top_miners(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top ten miners by total block weight."""
    return reports.top_miners(Archive(spark, archive_dir).lines(BLOCK_LINES))


def avg_gas_price_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the average gas price per month."""
    return reports.avg_gas_price_by_month(_read_measures(Archive(spark, archive_dir)))


def avg_gas_by_month_for_contracts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the average gas of contract calls per month."""
    archive = Archive(spark, archive_dir)
    return reports.avg_gas_by_month_for_contracts(
        _read_measures(archive), _read_contracts(archive)
    )


def top_contracts_single_txn(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top ten contracts by the value of their earliest transaction."""
    archive = Archive(spark, archive_dir)
    return reports.top_contracts_single_txn(
        _read_measures(archive), _read_contracts(archive)
    )


def top_scams_by_value(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top ten scams by value received."""
    archive = Archive(spark, archive_dir)
    return reports.top_scams_by_value(_read_measures(archive), _read_scams(archive))


def scam_value_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return scam income by month and category."""
    archive = Archive(spark, archive_dir)
    return reports.scam_value_by_month(_read_measures(archive), _read_scams(archive))
