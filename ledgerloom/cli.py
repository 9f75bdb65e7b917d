"""Command-line interface with one subcommand per job type."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from ledgerloom.incremental.monthly_totals import MonthlyTotals
from ledgerloom.incremental.scam_history import ScamHistory
from ledgerloom.incremental.scam_totals import ScamTotals
from ledgerloom.incremental.transactions import TransactionTable
from ledgerloom.loads import screening, tables
from ledgerloom.models import gas_models, scam_classifier, segments
from ledgerloom.plans import catalog, charts
from ledgerloom.plans.jobs import ExportPaths, run_jobs
from ledgerloom.registry import QUERIES
from ledgerloom.session import session_builder
from ledgerloom.sources.archive import Archive, read_landed_lines
from ledgerloom.sources.deliveries import land_text
from ledgerloom.storage.scratch import release_scratch
from ledgerloom.storage.table import Table
from ledgerloom.streaming.alerts import LargeReceiverAlerts, ScamAlerts
from ledgerloom.streaming.backfill import backfill
from ledgerloom.streaming.bursts import SenderBursts
from ledgerloom.streaming.dedup import DeduplicatedLoad
from ledgerloom.streaming.miners import TransactionsWithMiner
from ledgerloom.streaming.totals import GasPriceWindows, MonthlyActivity, TopContracts

LOADERS = {
    "transactions": tables.load_transactions,
    "blocks": tables.load_blocks,
    "contracts": tables.load_contract_registry,
    "scams": tables.load_scam_list,
}
# Maps each incremental table to its class and the exports required for one batch.
INCREMENTAL_TABLES = {
    "transactions": (TransactionTable, ["transactions"]),
    "monthly_totals": (MonthlyTotals, ["transactions"]),
    "scam_totals": (ScamTotals, ["transactions", "scams"]),
    "scam_history": (ScamHistory, ["scams"]),
}
STREAMS = {
    "monthly_activity": MonthlyActivity,
    "deduplicated_load": DeduplicatedLoad,
    "scam_alerts": ScamAlerts,
    "top_contracts": TopContracts,
    "gas_price_windows": GasPriceWindows,
    "transactions_with_miner": TransactionsWithMiner,
    "sender_bursts": SenderBursts,
    "large_receiver_alerts": LargeReceiverAlerts,
}


def _get_required_option(options: argparse.Namespace, name: str) -> str:
    value = getattr(options, name)
    if value is None:
        raise SystemExit(f"{options.command} {options.name} needs --{name}")
    return value


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    export_paths = ExportPaths(
        options.transactions, options.blocks, options.contracts, options.scams
    )
    run_time = options.run_time or datetime.now(UTC)
    print(f"run time: {run_time:%Y-%m-%dT%H:%M:%S}", flush=True)
    run = run_jobs(
        spark, export_paths, options.output, run_time, options.jobs, options.strict
    )
    if options.charts:
        results = {result.name: run.read(result.name) for result in run.results}
        charts.export_results(spark, results, options.charts)
    run.manifest().show(truncate=False)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    land_text(spark, options.text, options.output, options.day, options.delivery)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    LOADERS[options.name](read_landed_lines(spark, options.lines), options.output)


def _run_quality_gate(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_landed_lines(spark, options.lines)
    validation_results = screening.run_quality_gate(
        lines, options.output, options.strict
    )
    validation_results.groupBy("accepted").count().show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    table_class, exports = INCREMENTAL_TABLES[options.name]
    batch_inputs = [
        read_landed_lines(spark, _get_required_option(options, export))
        for export in exports
    ]
    table_class(spark, options.output).merge(*batch_inputs, options.batch_id)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class = STREAMS[options.name]
    extra_args = (
        [_get_required_option(options, "scams")] if job_class is ScamAlerts else []
    )
    job = job_class(
        spark,
        options.inbox,
        options.output,
        *extra_args,
        files_per_batch=options.files_per_batch,
    )
    if options.backfill:
        backfill(job, Archive(spark, options.backfill), options.deliveries)
    if options.every:
        job.start(processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    if options.finish:
        job.finish()


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Table.open(spark, options.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _run_training(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = Archive(spark, options.archive)
    model_dir = f"{options.output}/model"
    if options.name == "scam_classifier":
        predictions = scam_classifier.score_addresses(
            archive.payments(), archive.listings(), model_dir
        )
    elif options.name == "segments":
        predictions = segments.segment_addresses(archive.payments(), model_dir)
    else:
        predictions = gas_models.forecast_block_prices(
            archive.transactions(), model_dir
        )
    predictions.write.parquet(f"{options.output}/predictions")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = QUERIES[options.name](spark, options.archive)
    if options.output:
        result.write.format(options.format).save(options.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Job subcommands set ``action`` to a ``(spark, options)`` handler."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Ledger analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if needs_output:
            subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(action=action)
        return subparser

    report = add_command("report", _run_report, "run report jobs over text exports")
    for export in ("transactions", "blocks", "contracts", "scams"):
        report.add_argument(
            f"--{export}", help=f"text file, folder or glob of the {export}"
        )
    report.add_argument("--jobs", nargs="+", choices=catalog.JOBS, default=catalog.JOBS)
    report.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="names the run; repeat it to resume",
    )
    report.add_argument("--strict", action="store_true", help="fail on a fatal line")
    report.add_argument("--charts", help="new folder for the results as JSON arrays")

    land = add_command(
        "land", _run_ingest, "add text files to a table of an archive or an inbox"
    )
    land.add_argument(
        "--text", required=True, help="text file, folder or glob of one export"
    )
    land.add_argument(
        "--day", required=True, type=date.fromisoformat, help="day of arrival"
    )
    land.add_argument(
        "--delivery", default="1", help="tells several deliveries of a day apart"
    )

    load = add_command("load", _load, "load landed lines into a typed table")
    load.add_argument("name", choices=LOADERS)
    load.add_argument("--lines", required=True, help="landed lines, in Parquet")

    gate = add_command(
        "gate",
        _run_quality_gate,
        "find the transaction files that would end a strict run",
    )
    gate.add_argument(
        "--lines", required=True, help="landed transaction lines, in Parquet"
    )
    gate.add_argument("--strict", action="store_true", help="fail on a fatal line")

    merge = add_command("merge", _merge, "merge one delivery into an incremental table")
    merge.add_argument("name", choices=INCREMENTAL_TABLES)
    merge.add_argument(
        "--batch-id", required=True, help="a known id is not applied again"
    )
    merge.add_argument("--transactions", help="the delivery's landed transaction lines")
    merge.add_argument("--scams", help="the delivery's landed scam lines")

    stream = add_command(
        "stream", _run_stream, "process the files that have arrived in an inbox"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="holds a folder per table of landed lines"
    )
    stream.add_argument("--scams", help="landed scam lines, for scam_alerts")
    stream.add_argument(
        "--backfill", metavar="ARCHIVE", help="first replay this archive"
    )
    stream.add_argument(
        "--deliveries", type=int, default=30, help="batches of the backfill"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="divide a backlog into batches"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--finish", action="store_true", help="no more lines will come")

    compact = add_command(
        "compact",
        _run_compaction,
        "compact a table, and list its unused folders",
        needs_output=False,
    )
    compact.add_argument(
        "table", help="folder of a stored table whose job is not running"
    )

    train = add_command(
        "train", _run_training, "fit a model, and store it with its predictions"
    )
    train.add_argument("name", choices=("scam_classifier", "segments", "gas_forecast"))
    train.add_argument("--archive", required=True, help="folder of the landing archive")

    query = add_command(
        "query", _run_query, "run a named query over an archive", needs_output=False
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--archive", required=True, help="folder of the landing archive")
    query.add_argument(
        "--output", help="new folder to write to; without it, rows are shown"
    )
    query.add_argument(
        "--format", choices=("parquet", "orc", "json"), default="parquet"
    )

    subparsers.add_parser("list", help="describe the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand, using a dedicated Spark session for jobs."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in QUERIES.items()
        }
        print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    overrides = dict(setting.split("=", 1) for setting in options.conf)
    builder = session_builder(f"ledgerloom {options.command}").config(map=overrides)
    with builder.getOrCreate() as spark:
        try:
            options.action(spark, options)
        finally:
            release_scratch(spark)
