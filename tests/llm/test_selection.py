"""Test that broadcast and non-broadcast key filters agree and avoid shuffling unmatched rows."""

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2

from ledgerloom.llm import selection
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.selection import having_key, lacking_key
from ledgerloom.operators import broadcast
from ledgerloom.storage.scratch import materialize
from tests.builders import make_df, rows_of
from tests.llm.samples import documents
from tests.plans import measure_shuffle_bytes


@pytest.fixture
def long_lists(monkeypatch, many_tasks):
    """Treat every key list as too large to broadcast."""
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.parametrize(
    "limit", [broadcast.MAX_BROADCAST_BYTES, -1], ids=["short", "long"]
)
@pytest.mark.parametrize("listed", [[], [1, 1, -3, 9, None]], ids=["empty", "odd"])
def test_handles_nulls_duplicates_and_column_name_collisions(
    spark, monkeypatch, limit, listed
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", limit)
    rows = [(n, "a", "b", "c", None) for n in (None, -3, 1, 1, 2)]
    schema = "doc_id long, key string, block string, bitmap string, row string"
    df = make_df(spark, schema, rows)
    keys_df = make_df(spark, "id int", list(zip(listed)))
    matched = [row for row in rows if row[0] is not None and row[0] in listed]
    unmatched = [row for row in rows if row not in matched]
    assert rows_of(having_key(df, col("doc_id"), keys_df)) == matched
    assert rows_of(lacking_key(df, col("doc_id"), keys_df)) == unmatched


def test_saturated_bloom_filter_still_gives_exact_results(
    spark, monkeypatch, long_lists
):
    monkeypatch.setattr(selection, "FILTER_BLOCKS", 1)
    df = spark.range(40_000)
    even_keys_df = spark.range(0, 40_000, 2)
    for start, select in enumerate((having_key, lacking_key)):
        assert rows_of(select(df, col("id"), even_keys_df)) == list(
            zip(range(start, 40_000, 2))
        )


@pytest.mark.parametrize("select", [having_key, lacking_key])
def test_large_key_list_avoids_full_shuffle(spark, long_lists, select):
    text = concat(*(sha2(concat_ws(":", "id", lit(n)), 512) for n in range(8)))
    df = materialize(spark.range(5000).withColumn("text", text))
    keys_df = spark.range(0, 5000, 20)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(df.repartition("id"))
    )
    actual_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(select(df, col("id"), keys_df))
    )
    assert actual_bytes < baseline_bytes / 10


def test_removes_near_duplicates_without_broadcast(spark, long_lists):
    text_a, text_b = (" ".join(f"{prefix}{n}" for n in range(60)) for prefix in "ab")
    rows = [(1, text_a), (1, text_a), (2, f"{text_a} more"), (3, text_b), (4, None)]
    deduped_df = JaccardJoin(documents(spark, rows)).without_duplicates()
    assert rows_of(deduped_df, "doc_id", "text") == [
        (1, text_a),
        (3, text_b),
        (4, None),
    ]
