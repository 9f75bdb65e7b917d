"""Size-limited broadcasts for key sets that grow with the ledger."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from ledgerloom.operators.sieve import Sieve
from ledgerloom.operators.skew import semi_join
from ledgerloom.storage.scratch import Scratch

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 * 2**20
# Per-entry overhead in a broadcast hash table, excluding the key itself.
BYTES_PER_ENTRY = 64


def _materialize_and_check_size(
    keys: DataFrame, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Materialize single-column ``keys``; return the result and whether it can be broadcast."""
    (key,) = keys.columns
    entry_bytes = octet_length(col(key).cast("string")) + BYTES_PER_ENTRY
    materialized, metrics = scratch.store_observing(keys, size=F.sum(entry_bytes))
    size_bytes = metrics["size"] or 0
    if size_bytes > MAX_BROADCAST_BYTES:
        log.info("not broadcasting %d bytes of %s", size_bytes, key)
    return materialized, size_bytes <= MAX_BROADCAST_BYTES


def try_broadcast(keys: DataFrame) -> DataFrame | None:
    """Materialize single-column ``keys`` and add a broadcast hint, or return None if too large.

    Spark only switches to a broadcast join after it has started shuffling the other side.
    Deciding up front lets the caller filter rows before any shuffle.
    """
    with Scratch(keys.sparkSession) as scratch:
        materialized, can_broadcast = _materialize_and_check_size(keys, scratch)
        return broadcast(scratch.keep(materialized)) if can_broadcast else None


def broadcast_if_small(keys: DataFrame, count: int, key_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``keys`` fits the size limit, given at most ``count`` rows."""
    can_broadcast = count * (key_bytes + BYTES_PER_ENTRY) <= MAX_BROADCAST_BYTES
    return broadcast(keys) if can_broadcast else keys


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Return the rows of ``history`` whose ``key`` is in ``batch``. The key types must match.

    A small batch avoids shuffling ``history``. Otherwise a Bloom filter first drops most non-matches.
    """
    keys, can_broadcast = _materialize_and_check_size(
        batch.select(key).distinct(), scratch
    )
    if can_broadcast:
        return semi_join(history, key, broadcast(keys))
    fingerprint = xxhash64(key).alias("fingerprint")
    return semi_join(
        Sieve(keys.select(fingerprint), scratch).passing(history, fingerprint),
        key,
        keys,
    )


def distinct_semi_join(
    rows: DataFrame, column: str, keys: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the distinct rows whose ``column`` is in the single-column DataFrame ``keys``.

    A small key set is broadcast to filter before any shuffle. Otherwise rows are deduplicated first.
    """
    keys, can_broadcast = _materialize_and_check_size(keys.distinct(), scratch)
    if can_broadcast:
        return semi_join(rows, column, broadcast(keys)).distinct()
    return semi_join(rows.distinct(), column, keys)
