"""End-to-end tests for each CLI subcommand, using synthetic exports."""

import json
import re
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.registry import QUERIES
from ledgerloom.storage.table import Table
from tests.builders import block, rows_of, transaction, write_text


@pytest.fixture
def run(spark):
    """Return a helper that runs a CLI command in the test Spark session."""

    def run_command(command_line: str) -> None:
        args = cli.build_parser().parse_args(command_line.split())
        args.action(spark, args)

    return run_command


@pytest.fixture
def export(tmp_path) -> str:
    return write_text(
        tmp_path / "export.csv", ["header", transaction(), transaction(value=3)]
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(QUERIES)


def test_report_writes_results_and_chart_data(run, tmp_path, capsys):
    blocks_path = write_text(tmp_path / "blocks.csv", [block(miner="m", weight=7)])
    run(
        f"report --blocks {blocks_path} --jobs top_miners_job --run-time 2024-07-01T06:00 "
        f"--output {tmp_path}/results --charts {tmp_path}/charts"
    )
    assert "activeminers" in capsys.readouterr().out
    assert (
        tmp_path / "results/top_miners_job_20240701_060000/activeminers/_SUCCESS"
    ).exists()
    assert json.loads((tmp_path / "charts/activeminers.txt").read_text()) == [
        ["m", 7.0]
    ]


def test_landed_text_can_be_validated_loaded_merged_and_queried(
    spark, run, export, tmp_path
):
    lines_path = f"{tmp_path}/archive/transaction_lines.parquet"
    run(f"land --text {export} --day 2023-01-02 --output {lines_path}")
    run(f"gate --strict --lines {lines_path} --output {tmp_path}")
    run(f"load transactions --lines {lines_path} --output {tmp_path}")
    run(
        f"merge monthly_totals --batch-id 1 --transactions {lines_path} --output {tmp_path}/months"
    )
    run(
        f"query avg_value_by_month --archive {tmp_path}/archive --output {tmp_path}/average"
    )

    def read_table_rows(name: str, *columns: str) -> list[tuple]:
        return rows_of(Table.open(spark, f"{tmp_path}/{name}").read(), *columns)

    assert read_table_rows("file_verdicts", "line_count", "accepted") == [(3, True)]
    assert read_table_rows("transactions", "outcome") == [
        ("loaded",),
        ("loaded",),
        ("quarantined",),
    ]
    assert read_table_rows("months", "txn_count") == [(2,)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/average")) == [("01-23", 2.0)]


def test_stream_ingests_landed_text_and_output_can_be_compacted(
    spark, run, export, tmp_path
):
    run(
        f"land --text {export} --day 2023-01-02 --output {tmp_path}/inbox/transaction_lines"
    )
    run(f"stream gas_price_windows --inbox {tmp_path}/inbox --output {tmp_path}/live")
    run(f"compact {tmp_path}/live/windows")
    windows_table = Table.open(spark, f"{tmp_path}/live/windows")
    assert rows_of(windows_table.read(), "txn_count") == [(2,)] * 7
    assert windows_table.version().number == 2


def test_train_saves_model_and_predictions(spark, run, archives, tmp_path):
    run(f"train gas_forecast --archive {archives['small']} --output {tmp_path}")
    report = json.loads((tmp_path / "model/report.json").read_text())
    assert (
        spark.read.parquet(f"{tmp_path}/predictions").count()
        == report["test_blocks"]
        > 0
    )


def test_missing_input_error_names_required_option(run, tmp_path):
    with pytest.raises(SystemExit, match="stream scam_alerts needs --scams"):
        run(f"stream scam_alerts --inbox {tmp_path} --output {tmp_path}")
