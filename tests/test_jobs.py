"""Tests for running, stopping and resuming the report jobs. All input is synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from ledgerloom.plans import catalog
from ledgerloom.plans.filters import FatalLineError
from ledgerloom.plans.jobs import ExportPaths, JobRun, run_jobs
from tests.builders import block, contract, rows_of, scam, transaction, write_text

NOON = datetime(2024, 7, 1, 12)
MONTHLY_JOBS = [catalog.MONTHLY_ACTIVITY_JOB]


@pytest.fixture
def exports(tmp_path) -> ExportPaths:
    transactions = [transaction(to_address="a", value=value) for value in (2, 4)]
    return ExportPaths(
        transactions=write_text(
            tmp_path / "ledger/transactions.csv", ["header", *transactions]
        ),
        blocks=write_text(tmp_path / "ledger/blocks.csv", [block(weight="damaged")]),
        contracts=write_text(tmp_path / "ledger/contracts.csv", [contract("a")]),
        scams=write_text(tmp_path / "elsewhere/scams.csv", [scam("a")]),
    )


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def get_file_mtimes(directory: Path) -> set[tuple[Path, int]]:
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_each_run_writes_json_to_separate_directory(spark, exports, output):
    run_jobs(spark, exports, str(output), NOON, MONTHLY_JOBS)
    first_run_mtimes = get_file_mtimes(output)
    run_jobs(spark, exports, str(output), NOON.replace(second=1), MONTHLY_JOBS)

    assert sorted(path.name for path in output.iterdir()) == [
        "monthly_activity_job_20240701_120000",
        "monthly_activity_job_20240701_120001",
    ]
    assert first_run_mtimes < get_file_mtimes(output)
    (result_file,) = output.glob("*_120000/averagetransactions/*.json")
    assert json.loads(result_file.read_text()) == {"month": "01-23", "avg_value": 3.0}


def test_resumed_run_computes_only_pending_results(spark, exports, output):
    run = run_jobs(spark, exports, str(output), NOON, stop_after=4)
    assert len(run.pending()) == 5
    completed_mtimes = get_file_mtimes(output)

    exports_without_blocks = replace(exports, blocks=None)
    manifest_df = run_jobs(spark, exports_without_blocks, str(output), NOON).manifest()
    assert completed_mtimes < get_file_mtimes(output)
    assert rows_of(manifest_df, "result", "row_count", "measure_sum") == [
        ("activeminers", 0, None),
        ("averagetransactions", 1, 3),
        ("gasprice", 1, 10),
        ("gasused", 1, 21_000),
        ("numtransactions", 1, 2),
        ("scamsovertime", 1, 6),
        ("scamvalues", 1, 6),
        ("top10contracts", 1, 6),
        ("top10gasused", 1, 2),
    ]
    assert not run_jobs(spark, ExportPaths(), str(output), NOON).pending()


def test_partial_output_is_neither_read_nor_deleted(spark, exports, output):
    partial_file = (
        output / "monthly_activity_job_20240701_120000/numtransactions/part-0.json"
    )
    write_text(partial_file, ['{"month": "01-23", "txn_count": 1}'])
    with pytest.raises(FileNotFoundError):
        JobRun(spark, str(output), NOON).read("numtransactions")

    run = run_jobs(spark, exports, str(output), NOON, MONTHLY_JOBS)
    assert rows_of(run.read("numtransactions")) == [("01-23", 2)]
    assert partial_file.exists()


def test_strict_run_reports_fatal_line_and_writes_nothing(
    spark, exports, output, tmp_path
):
    fatal_line = transaction(to_address="a", value="1e18")
    exports = replace(
        exports, transactions=write_text(tmp_path / "fatal.csv", [fatal_line])
    )
    with pytest.raises(FatalLineError, match=fatal_line):
        run_jobs(spark, exports, str(output), NOON, strict=True)
    assert not output.exists()

    run = run_jobs(
        spark, exports, str(output), NOON, [catalog.TOP_CONTRACTS_JOB], strict=True
    )
    assert rows_of(run.read("top10contracts")) == [(1, "a", 1e18)]


def test_invalid_arguments_raise_descriptive_errors(spark, exports, output):
    with pytest.raises(ValueError, match="scams export"):
        run_jobs(spark, replace(exports, scams=None), str(output), NOON)
    with pytest.raises(ValueError, match="jobs must be"):
        run_jobs(spark, exports, str(output), NOON, ["weather_job"])
