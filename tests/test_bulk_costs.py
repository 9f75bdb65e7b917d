"""Tests that large batches are not repeatedly shuffled or rewritten. All data is synthetic."""

from hashlib import shake_128

import pytest

from ledgerloom.incremental.transactions import TransactionTable
from ledgerloom.sources.archive import read_landed_lines
from ledgerloom.sources.deliveries import add_lines
from ledgerloom.streaming.dedup import DeduplicatedLoad
from ledgerloom.streaming.miners import TransactionsWithMiner
from tests.builders import (
    block,
    day,
    make_landed_df,
    rows_of,
    transaction,
    write_landed,
)
from tests.plans import measure_bytes_written, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("many_tasks")

# Use very long hashes so that the size of the other columns is negligible.
BATCH_SIZE, HASH_DIGITS = 1000, 2000
BATCH_BYTES = BATCH_SIZE * HASH_DIGITS


def make_batch_with_duplicates(batch_id: int) -> list[str]:
    """Build a batch that overlaps the previous one by ten lines and has ten internal duplicates."""
    row_ids = range(batch_id * BATCH_SIZE, (batch_id + 1) * BATCH_SIZE + 10)
    hashes = (shake_128(str(n).encode()).hexdigest(HASH_DIGITS // 2) for n in row_ids)
    lines = [transaction(hash=txn_hash) for txn_hash in hashes]
    return lines + lines[500:510]


@pytest.fixture
def overfull(monkeypatch):
    """Simulate a huge batch by saturating the Bloom filter and disabling key broadcasts."""
    monkeypatch.setattr("ledgerloom.operators.sieve.WORDS", 1)
    monkeypatch.setattr("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", 0)


def test_merge_writes_new_lines_once_and_read_does_not_shuffle(spark, tmp_path):
    table = TransactionTable(spark, f"{tmp_path}/table")
    for batch_id in range(2):
        path = write_landed(
            tmp_path / f"{batch_id}.parquet",
            [(batch_id, line) for line in make_batch_with_duplicates(batch_id)],
        )
        assert (
            measure_bytes_written(
                spark, lambda: table.merge(read_landed_lines(spark, path))
            )
            < BATCH_BYTES
        )
    assert measure_shuffle_bytes(spark, table.read().collect) == 0
    counts_df = table.read().groupBy("first_landed_on", "last_landed_on").count()
    assert rows_of(counts_df) == [
        (day(0), day(0), 1000),
        (day(0), day(1), 10),
        (day(1), day(1), 1000),
    ]


def test_merge_is_exact_despite_bloom_filter_false_positives(spark, tmp_path, overfull):
    table = TransactionTable(spark, str(tmp_path))
    for batch_id, hashes in enumerate([range(600), range(300, 900)]):
        table.merge(
            make_landed_df(
                spark, [(batch_id, transaction(hash=n, value=batch_id)) for n in hashes]
            )
        )
    expected = sorted((str(n), int(n >= 300), day(n >= 600)) for n in range(900))
    assert rows_of(table.read(), "hash", "value", "first_landed_on") == expected


def test_delivery_compresses_to_about_half_its_hex_size(spark, tmp_path):
    lines_df = make_landed_df(spark, make_batch_with_duplicates(0))
    assert (
        measure_bytes_written(
            spark, lambda: add_lines(lines_df, str(tmp_path), "first")
        )
        < 0.7 * BATCH_BYTES
    )


def test_deduplicated_load_writes_new_lines_once(spark, tmp_path):
    job = DeduplicatedLoad(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    for batch_id in range(2):
        write_landed(
            tmp_path / f"inbox/transaction_lines/{batch_id}.parquet",
            make_batch_with_duplicates(batch_id),
        )
        assert (
            BATCH_BYTES / 2 < measure_bytes_written(spark, job.catch_up) < BATCH_BYTES
        )
    assert (
        job.result().count() == job.result().distinct().count() == 2 * BATCH_SIZE + 10
    )


def test_load_is_exact_despite_bloom_filter_false_positives(spark, tmp_path, overfull):
    job = DeduplicatedLoad(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    for batch_id, hashes in enumerate([range(600), range(300, 900)]):
        lines = [transaction(hash=n) for n in hashes]
        write_landed(tmp_path / f"inbox/transaction_lines/{batch_id}.parquet", lines)
        job.catch_up()
    assert rows_of(job.result(), "hash") == sorted((str(n),) for n in range(900))


def test_unbuffered_transactions_are_shuffled_only_for_block_join(spark, tmp_path):
    job = TransactionsWithMiner(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    blocks = [
        (landed_on, block(block_hash="0xb", miner="m")) for landed_on in (1, 1, 30)
    ]
    write_landed(tmp_path / "inbox/block_lines/0.parquet", blocks)
    write_landed(
        tmp_path / "inbox/transaction_lines/0.parquet",
        [*make_batch_with_duplicates(0), (30, transaction())],
    )
    assert BATCH_BYTES / 2 < measure_shuffle_bytes(spark, job.catch_up) < BATCH_BYTES
    job.finish()
    assert rows_of(job.result().groupBy("miner").count()) == [("m", BATCH_SIZE + 11)]
