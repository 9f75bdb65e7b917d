"""Tests for full loads, quarantine tables and the quality gate. Malformed lines are synthetic."""

import pytest

from ledgerloom.loads import screening, tables
from ledgerloom.plans.filters import FatalLineError
from ledgerloom.sources.archive import (
    BLOCK_LINES,
    SCAM_LINES,
    TRANSACTION_LINES,
    Archive,
)
from ledgerloom.storage.table import Table
from tests.builders import make_landed_df, rows_of, transaction
from tests.comparing import select


@pytest.fixture
def archive(spark, archives) -> Archive:
    return Archive(spark, archives["awkward"])


def test_transaction_load_is_partitioned_by_month_and_idempotent(archive, tmp_path):
    lines_df = archive.lines(TRANSACTION_LINES)
    tables.load_transactions(lines_df, str(tmp_path))
    loaded_df, quarantined_df = tables.load_transactions(lines_df, str(tmp_path))

    assert loaded_df.count() + quarantined_df.count() == lines_df.count()
    assert quarantined_df.drop("reason").exceptAll(lines_df).isEmpty()
    assert all("/month_start=20" in file for file in loaded_df.inputFiles())


def test_every_block_line_is_counted_or_quarantined(archive, tmp_path):
    lines_df = archive.lines(BLOCK_LINES)
    loaded_df, quarantined_df = tables.load_blocks(lines_df, str(tmp_path))
    assert (
        sum(row.line_count for row in loaded_df.collect()) + quarantined_df.count()
        == lines_df.count()
    )
    assert (None, "null_line") in rows_of(quarantined_df, "line", "reason")


def test_every_scam_line_is_accepted_or_quarantined(archive, tmp_path):
    lines_df = archive.lines(SCAM_LINES)
    [(accepted_count,)] = select(archive.path, "SELECT count(*) FROM careful_listings")
    quarantined_df = tables.load_scam_list(lines_df, str(tmp_path)).quarantine
    assert accepted_count + quarantined_df.count() == lines_df.count()


FATAL_LINE = transaction(block_timestamp="yesterday")
LANDED_LINES = [
    (1, 0, transaction()),
    (1, 0, None),
    (2, 0, FATAL_LINE),
    (2, 0, FATAL_LINE),
    (2, 0, "cut"),
]


def test_quality_gate_quarantines_fatal_lines_and_continues(spark, tmp_path):
    results_df = screening.run_quality_gate(
        make_landed_df(spark, LANDED_LINES), str(tmp_path)
    )
    assert rows_of(results_df) == [
        (1, 2, 1, 0, None, True),
        (2, 3, 1, 2, FATAL_LINE, False),
    ]
    assert rows_of(Table.open(spark, f"{tmp_path}/fatal_lines").read()) == [
        (2, FATAL_LINE, 2)
    ]


def test_strict_quality_gate_reports_fatal_line_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FatalLineError, match=FATAL_LINE):
        screening.run_quality_gate(
            make_landed_df(spark, LANDED_LINES), str(tmp_path), strict=True
        )
    assert not list(tmp_path.iterdir())
    results_df = screening.run_quality_gate(
        make_landed_df(spark, LANDED_LINES[:2]), str(tmp_path), strict=True
    )
    assert rows_of(results_df, "accepted") == [(True,)]
