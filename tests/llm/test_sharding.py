"""Tests that shards are contiguous and balanced regardless of input data and partitioning."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, when

from ledgerloom.llm import definitions, queries
from ledgerloom.llm.sharding import (
    ADDED_COLUMNS,
    assign_shards,
    text_size,
    write_shards,
)
from tests.builders import make_df, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, run_reference_sql, documents, sort_rows
from tests.plans import measure_max_task_shuffle_read_rows, get_physical_plan


def test_balanced_shards_matches_reference_sql_without_python_udfs(spark, archives):
    shards_df = queries.balanced_shards(spark, archives["medium"])
    actual = rows_of(shards_df, "doc_id", "size", "shard", "slot")
    assert actual == run_reference_sql(definitions.BALANCED_SHARDS, archives["medium"])
    assert "Python" not in get_physical_plan(
        shards_df
    ) and "Arrow" not in get_physical_plan(shards_df)

    totals = [
        sum(size for _, size, row_shard, _ in actual if row_shard == shard)
        for shard in range(16)
    ]
    assert max(abs(total - sum(totals) / 16) for total in totals) <= max(
        row[1] for row in actual
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_assigned_contiguous_slots(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    shards_df = queries.balanced_shards(spark, str(tmp_path))
    assert shards_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int>"
    )
    actual = rows_of(shards_df, "shard", "slot", "doc_id", "text_crc32", "size")
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert [row[2:] for row in actual] == sort_rows(
        (doc_id, zlib.crc32(content), len(content) + 1)
        for doc_id, content in encoded_docs
    )
    row_counts = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    ]


def test_assigns_shard_by_row_midpoint(spark):
    df = make_df(spark, "id long, weight long", enumerate([4, 4, 30, None, 1]))
    sharded_df = assign_shards(df, 4, col("weight"), ["id"])
    assert rows_of(sharded_df, "bytes_before", "shard", "slot") == [
        (0, 0, 0),
        (4, 0, 1),
        (8, 2, 0),
        (38, 3, 0),
        (39, 3, 1),
    ]
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(df, 0, col("weight"), ["id"])


def test_duplicate_rows_are_distributed_across_tasks(spark, many_tasks):
    df = spark.range(9000).select(when(col("id") < 3000, col("id")).alias("doc_id"))
    sharded_df = assign_shards(df, 3, lit(7), ["doc_id"])
    actual = []
    max_task_rows = measure_max_task_shuffle_read_rows(
        spark, lambda: actual.extend(rows_of(sharded_df, "bytes_before", "shard"))
    )
    assert max_task_rows < 3000
    assert actual == [
        (offset, offset // 21_000) for offset in accumulate([0] + [7] * 8999)
    ]


def test_write_shards_preserves_order_and_columns(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(10, 50)])
    write_shards(
        assign_shards(docs_df, 2, text_size(), ["doc_id"]), f"{tmp_path}/shards"
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert set(written_df.columns) == {*docs_df.columns, *ADDED_COLUMNS}
    expected = [
        (*divmod(doc_id - 10, 20), f"text {doc_id}", "clash")
        for doc_id in range(10, 50)
    ]
    assert rows_of(written_df, "shard", "slot", "text", "key") == expected
