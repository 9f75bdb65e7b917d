"""Tests for the Bloom filter used to prune rows before a shuffle."""

import pytest
from pyspark.sql.functions import xxhash64

from ledgerloom.operators.broadcast import filter_by_batch_keys
from ledgerloom.operators.sieve import WORDS, Sieve
from ledgerloom.storage.scratch import Scratch
from tests.builders import rows_of
from tests.plans import measure_rows_written


@pytest.mark.parametrize("words, passed", [(WORDS, 500), (1, 2000)])
def test_split_matches_duplicate_keys_and_preserves_all_rows(
    spark, monkeypatch, words, passed
):
    monkeypatch.setattr("ledgerloom.operators.sieve.WORDS", words)
    df = spark.range(2000)
    fingerprint = xxhash64("id").alias("fingerprint")
    with Scratch(spark) as scratch:
        bloom_filter = Sieve.of_repeated(
            df.union(spark.range(500)).select(fingerprint), scratch
        )
        matched_rows, unmatched_rows = map(rows_of, bloom_filter.split(df, fingerprint))
    assert matched_rows == [(n,) for n in range(passed)]
    assert unmatched_rows == [(n,) for n in range(passed, 2000)]


def test_prunes_history_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", 0)
    with Scratch(spark) as scratch:
        matched_df = filter_by_batch_keys(
            spark.range(5000), spark.range(4990, 5010), "id", scratch
        )
        assert measure_rows_written(spark, matched_df.collect) < 100
        assert rows_of(matched_df) == [(n,) for n in range(4990, 5000)]
