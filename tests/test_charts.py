"""Tests for reading stored JSON arrays as chart data. All stored results are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from ledgerloom.plans import charts
from tests.builders import make_df, rows_of


@pytest.fixture
def store(tmp_path):
    """Return a helper that writes results as plain JSON files, as an external program might."""

    def write_results(**results: list) -> str:
        for name, entries in results.items():
            (tmp_path / f"{name}.txt").write_text(json.dumps(entries))
        return str(tmp_path)

    return write_results


def test_export_sorts_entries_by_rank_or_month(spark, tmp_path):
    scams = [("1", "Ponzi", 9), ("2", "Ponzi", 10)]
    results = {
        "activeminers": make_df(
            spark, "rank int, miner string, w int", [(2, "a", 1), (1, "b", 2)]
        ),
        "scamvalues": make_df(
            spark, "scam_id string, category string, total_value int", scams
        ),
        "gasprice": make_df(
            spark, "month string, average double", [("01-23", 1), ("12-22", 2)]
        ),
    }
    charts.export_results(spark, results, str(tmp_path))
    assert {
        path.name: json.loads(path.read_text()) for path in tmp_path.glob("[!.]*")
    } == {
        "activeminers.txt": [["b", 2], ["a", 1]],
        "scamvalues.txt": [[["2", "Ponzi"], 10], [["1", "Ponzi"], 9]],
        "gasprice.txt": [["12-22", 2], ["01-23", 1]],
    }


def test_monthly_series_numbers_rows_chronologically_and_truncates_gas_used(
    spark, store
):
    results_dir = store(
        numtransactions=[["01-23", 5], ["12-22", 4], ["12-69", 1]],
        averagetransactions=[],
        gasprice=[["01-23", 2.9]],
        gasused=[["01-23", 2.9], ["02-23", -2.9]],
    )
    assert rows_of(charts.monthly_series(spark, results_dir)) == [
        ("gasprice", date(2023, 1, 1), 2.9, 1),
        ("gasused", date(2023, 1, 1), 2.0, 1),
        ("gasused", date(2023, 2, 1), -2.0, 2),
        ("numtransactions", date(1969, 12, 1), 1.0, 1),
        ("numtransactions", date(2022, 12, 1), 4.0, 2),
        ("numtransactions", date(2023, 1, 1), 5.0, 3),
    ]


def test_top_gas_table_is_ordered_by_month_then_address(spark, store):
    entries = [
        ["b", 1e21, 7.0, "01-23"],
        ["", 2.0, 8.0, "01-23"],
        ["c", 3.0, 9.0, "02-22"],
    ]
    top_gas_df = charts.top_gas_table(spark, store(top10gasused=entries))
    assert rows_of(top_gas_df, "row_no", "address", "value") == [
        (1, "c", 3),
        (2, "", 2),
        (3, "b", 1e21),
    ]


def test_scam_series_splits_keys_on_colons_and_preserves_precision(spark, store):
    results_dir = store(
        scamsovertime=[["01-16:a:b", 10**30 + 1], ["01-16", 2], ["01-16:", 3]]
    )
    series_df = charts.scam_series(spark, results_dir)
    assert rows_of(series_df, "category", "total_value") == [
        (None, 2),
        ("", 3),
        ("a", 10**30 + 1),
    ]


def test_pivot_sums_and_reports_colliding_entries(spark, store):
    entries = [
        ["01-23:Ponzi", 1],
        ["01-23:Ponzi:Mobile", 2],
        ["01-23:ponzi", 4],
        ["02-23:", 8],
    ]
    series_df = charts.scam_series(spark, store(scamsovertime=entries))
    pivoted_df = charts.pivot_by_category(series_df)
    assert rows_of(
        pivoted_df, "month_start", "phishing", "ponzi", "other", "collisions"
    ) == [
        (date(2023, 1, 1), None, 3.0, 4.0, 1),
        (date(2023, 2, 1), None, None, 8.0, 0),
    ]
    with pytest.raises(PySparkException, match="several entries for 01-23 Ponzi"):
        charts.pivot_by_category(series_df, strict=True).collect()
    assert (
        charts.pivot_by_category(
            series_df.where("total_value > 1"), strict=True
        ).count()
        == 2
    )


def test_leaderboards_flatten_nested_entries(spark, store):
    scams = [[["7", "Ponzi"], 2e21]]
    results_dir = store(top10contracts=[["a", 1.5]], activeminers=[], scamvalues=scams)
    assert rows_of(charts.leaderboards(spark, results_dir)) == [
        ("scamvalues", "7", "Ponzi", 2e21),
        ("top10contracts", "a", None, 1.5),
    ]


def test_read_entries_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "gasprice.txt").write_text('[["01-23", 2.9], ["02-')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        charts.read_entries(spark, str(tmp_path), "gasprice").collect()
