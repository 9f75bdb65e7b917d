"""Test the array helpers against pure Python equivalents on arbitrary input."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import parcels
from ledgerloom.llm.fitting import minimize
from ledgerloom.llm.ngrams import (
    WordSpans,
    hash_character_ngrams,
    to_code_points,
    hash_word_ngrams,
)
from ledgerloom.llm.ragged import Ragged, slices_by_size

ROWS = st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=6)
TEXTS = st.lists(st.text("ab é\n\x00 ", max_size=40), min_size=1, max_size=5)
no_deadline = settings(deadline=None, database=None)


def to_lists(ragged: Ragged) -> list[list]:
    return [ragged[i].tolist() for i in range(len(ragged))]


@no_deadline
@given(ROWS)
def test_ragged_rows_behave_like_lists(rows):
    ragged = Ragged.from_lists(rows, np.int32)
    assert to_lists(ragged.take(np.arange(len(rows))[::-1])) == rows[::-1]
    assert to_lists(ragged.where(ragged.values > 1)) == [
        [v for v in row if v > 1] for row in rows
    ]
    assert to_lists(ragged.followed_by(9)) == [[*row, 9] for row in rows]
    assert ragged.sums(int).tolist() == list(map(sum, rows))
    distinct, counts = ragged.counted()
    actual = [
        dict(zip(*row))
        for row in zip(to_lists(distinct), to_lists(distinct.holding(counts)))
    ]
    assert actual == list(map(Counter, rows))
    assert to_lists(Ragged.from_arrow(ragged.to_binary()[1:], np.int32)) == rows[1:]


@no_deadline
@given(st.lists(st.integers(1, 30)), st.integers(1, 50))
def test_slices_cover_each_row_once_and_respect_size_limit(sizes, limit):
    slices = [sizes[row_slice] for row_slice in slices_by_size(np.array(sizes), limit)]
    assert sum(slices, []) == sizes
    assert all(sum(part[:-1]) <= limit for part in slices)


@no_deadline
@given(TEXTS)
def test_hashes_are_equal_iff_word_bigrams_are_equal(texts):
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    bigrams = [bigram for words in word_lists for bigram in zip(words, words[1:])]
    hashes = hash_word_ngrams(WordSpans(pa.array(texts)).hashes(), 2)
    assert hashes.lengths.tolist() == [max(len(words) - 1, 0) for words in word_lists]
    assert (
        len(set(bigrams))
        == len(set(hashes.values))
        == len(set(zip(bigrams, hashes.values)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["x" * n + "y" + "x" * (40 - n) for n in range(41)] + [
        "x" * n for n in range(1, 42)
    ]
    assert len(set(WordSpans(pa.array([" ".join(words)])).hashes().values)) == len(
        words
    )


@no_deadline
@given(TEXTS)
def test_character_ngrams_are_independent_of_batching(texts):
    def hash_trigrams(batch: list[str]) -> list[list]:
        code_points = to_code_points(pa.array(batch), 2)
        return to_lists(
            code_points.holding(*hash_character_ngrams(code_points.values, [3], 20))
        )

    assert hash_trigrams(texts) == [hash_trigrams([text])[0] for text in texts]


def test_records_are_sharded_by_key_and_round_trip_unchanged():
    records = pa.table({"key": [0, 5, 5, 2**61], "node": [-(2**63), 1, 1, 2**63 - 1]})
    bounds = np.array([0, 5, 6, 7, 2**62])
    batch = parcels.to_payload_batch(parcels.split(records, bounds[:-1], bounds[1:]))
    assert batch["shard"].to_pylist() == [0, 1, 3]
    assert (
        pa.table(
            parcels.deserialize_columns(batch["parcel"], "key", "node"), ["key", "node"]
        )
        == records
    )


def test_multi_stage_shuffle_routes_records_with_bounded_payload_count(
    spark, monkeypatch
):
    def to_records(texts: pa.Array) -> pa.Table:
        return pa.table({"key": texts.cast(pa.int64()).sort()})

    monkeypatch.setattr(parcels, "PARCELS_PER_BATCH", 4)
    texts_df = spark.range(1000, numPartitions=3).selectExpr("string(id * 7 % 500)")
    payloads = parcels.partition_records(
        texts_df, to_records, np.arange(0, 501, 10)
    ).toArrow()
    actual = [
        (shard, key)
        for i, shard in enumerate(payloads["shard"].to_pylist())
        for key in parcels.deserialize_columns(payloads["parcel"][i : i + 1], "key")[0]
    ]
    assert sorted(actual) == sorted([(key // 10, key) for key in range(500)] * 2)
    assert len(payloads) <= 3 * 50


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 1000.0])
    target = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)),
        np.zeros(3),
        60,
    )
    assert np.allclose(solution, target, atol=1e-4)
