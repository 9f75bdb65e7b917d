"""Tests for versioned tables, JSON array files and scratch storage."""

import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from ledgerloom.storage import scratch
from ledgerloom.storage.json_arrays import read_json_array, write_json_array
from ledgerloom.storage.table import Table
from ledgerloom.storage.updates import UpdatableTable
from tests.builders import make_df, rows_of
from tests.plans import measure_rows_written

SCHEMA = "amount bigint, part string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["part"])
    table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]), "first")
    return table


def test_table_is_empty_before_first_write(spark, tmp_path):
    df = Table(spark, str(tmp_path), SCHEMA).read()
    assert (df.columns, df.count()) == (["amount", "part"], 0)
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path))


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in ("second", "first", "second"):
        table.append(make_df(spark, SCHEMA, [(3, "a")]), batch_id)
    assert rows_of(table.read()) == [(1, "a"), (2, "b"), (3, "a")]
    assert list(map(table.has_batch, ("first", "second", "first/../third"))) == [
        True,
        True,
        False,
    ]


def test_tiered_compaction_limits_folders_per_version(spark, table, monkeypatch):
    monkeypatch.setattr("ledgerloom.storage.table.FOLDERS_PER_TIER", 2)
    for batch_number in range(2, 9):
        table.append(make_df(spark, SCHEMA, [(batch_number, "a")]), str(batch_number))
        version = table.version()
        assert (version.number, len(version.folders)) == (
            batch_number,
            1 + batch_number.bit_count(),
        )
    assert rows_of(table.read(["a"]), "amount") == [(amount,) for amount in range(1, 9)]
    assert table.has_batch("first") and table.has_batch("5")


def test_update_defers_rewrite_until_many_rows_are_deleted(spark, tmp_path):
    table = UpdatableTable(spark, str(tmp_path), SCHEMA, "amount", "part")
    table.update(make_df(spark, SCHEMA, [(n, "a") for n in range(8)]), table.read())
    initial_files = set(table.stored.read().inputFiles())
    for _ in range(2):
        table.update(
            make_df(spark, SCHEMA, [(10, "b")]),
            table.read().where("amount = 0"),
            "once",
        )
    assert rows_of(table.read(), "amount") == [(n,) for n in (*range(1, 8), 10)]
    assert initial_files < set(table.stored.read().inputFiles())

    table.update(make_df(spark, SCHEMA, [(11, "b")]), table.read().where("amount < 7"))
    assert rows_of(table.stored.read(), "amount", "part") == [
        (7, "a"),
        (10, "b"),
        (11, "b"),
    ]


def test_lookup_does_not_shuffle_unmatched_rows_or_tombstones(
    spark, tmp_path, many_tasks
):
    table = UpdatableTable(spark, str(tmp_path), SCHEMA, "amount", "part")
    df = spark.range(5000).selectExpr("id as amount", "'a' as part")
    table.update(df, table.read())
    table.update(df.limit(0), table.read().where("amount < 1000"))
    with scratch.Scratch(spark) as scratch_space:
        matched_df = table.matching(df.where("amount in (999, 1000)"), scratch_space)
        assert measure_rows_written(spark, matched_df.collect) < 10
        assert rows_of(matched_df, "amount") == [(1000,)]


def test_replace_partitions_preserves_other_partitions(spark, table):
    initial_files = set(table.read(["b"]).inputFiles())
    table.replace_partitions(make_df(spark, SCHEMA, [(4, "b"), (5, "c")]), ["a"])
    assert rows_of(table.read()) == [(2, "b"), (4, "b"), (5, "c")]
    assert initial_files < set(table.read(["b"]).inputFiles())


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") * 10))
    assert rows_of(snapshot_df, "amount") == [(1,), (2,)]
    assert rows_of(table.read(), "amount") == [(10,), (20,)]


def test_failed_write_is_not_committed(table):
    failing_df = table.read().withColumn("amount", raise_error("lost").cast("bigint"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, "second")
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]
    assert not table.has_batch("second")


def test_compaction_preserves_rows_batch_metadata_and_old_folders(spark, table):
    table.append(make_df(spark, SCHEMA, [(3, "a")]), "second", reached="March")
    Table.open(spark, table.path).compact()
    assert rows_of(table.read()) == [(1, "a"), (2, "b"), (3, "a")]
    assert len(table.read(["a"]).inputFiles()) == 1
    assert table.has_batch("first") and table.version().notes == {"reached": "March"}
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True] * 3


ENTRY_SCHEMA = (
    "name struct<id: string, label: string>, amount decimal(38,0), mean double"
)
ENTRIES = [
    (("", 'quote " and \\ and ] and é😀\n'), Decimal(10**37 + 1), 0.1 + 0.2),
    (("007", "null"), Decimal(-1), 1e300),
    (("x", None), None, None),
]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_json_arrays_round_trip_exactly_and_are_valid_json(spark, tmp_path, count):
    df = make_df(spark, ENTRY_SCHEMA, ENTRIES[:count])
    write_json_array(df, f"{tmp_path}/result", df.columns, order=["name"])
    assert rows_of(
        read_json_array(spark, f"{tmp_path}/result", ENTRY_SCHEMA)
    ) == rows_of(df)
    expected = [[list(name), *rest] for name, *rest in ENTRIES[:count]]
    assert json.loads((tmp_path / "result").read_text()) == expected


def test_scratch_uses_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.materialize(spark.range(1)).inputFiles()
    )


def test_scratch_cleans_up_only_its_own_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "scratch_root", lambda _session: str(tmp_path))
    (tmp_path / "of_another_job").mkdir()
    with scratch.Scratch(spark) as scratch_space:
        scratch_space.store(spark.range(3))
        initial_df = scratch_space.store(spark.range(9))
        retained_df, metrics = scratch_space.advance(
            initial_df, initial_df.where("id < 5"), total=F.sum("id")
        )
        scratch_space.keep(retained_df)
        assert len(list(tmp_path.iterdir())) == 3
    assert (retained_df.count(), metrics, len(list(tmp_path.iterdir()))) == (
        5,
        {"total": 10},
        2,
    )
    scratch.release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_SETTING):
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
