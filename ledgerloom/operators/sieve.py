"""Bloom filtering to avoid shuffling wide rows that have no match.

Candidate rows are identified by shuffling 8-byte fingerprints. These populate a Bloom filter of
bounded size, which can be broadcast regardless of cardinality. The filter only routes rows and
allows false positives, so callers must compare the actual keys of all rows that pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from ledgerloom.storage.scratch import Scratch

# Filter size in 64-bit words. The false positive rate is about 5% at ten million fingerprints.
WORDS = 2**20
BITS_PER_FINGERPRINT = 4


def _word_index(fingerprint: Column) -> Column:
    return pmod(fingerprint, lit(WORDS)).alias("_word")


def _bit_mask(fingerprint: Column) -> Column:
    """Return the bit mask a fingerprint sets in its word, derived from its upper 32 bits."""
    positions = (
        shiftright(fingerprint, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_FINGERPRINT)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


class Sieve:
    """Bloom filter over the 64-bit hashes in the single-column DataFrame ``fingerprints``."""

    def __init__(self, fingerprints: DataFrame, scratch: Scratch):
        (fingerprint,) = map(col, fingerprints.columns)
        bits = bit_or(_bit_mask(fingerprint)).alias("_bits")
        self._words = broadcast(
            scratch.store(fingerprints.groupBy(_word_index(fingerprint)).agg(bits))
        )

    @classmethod
    def of_repeated(cls, fingerprints: DataFrame, scratch: Scratch) -> "Sieve":
        """Build a Bloom filter from the ``fingerprints`` that occur more than once."""
        counts = fingerprints.groupBy(*fingerprints.columns).count()
        return cls(counts.where(col("count") > 1).drop("count"), scratch)

    def split(self, df: DataFrame, fingerprint: Column) -> tuple[DataFrame, DataFrame]:
        """Return possible matches and definite non-matches. Each scans ``df`` without a shuffle."""
        mask = _bit_mask(fingerprint)
        might_contain = (col("_word") == _word_index(fingerprint)) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        # With an inner join here, Spark would run a caller's semi join first, on unfiltered rows.
        candidates = df.join(self._words, might_contain, "left_semi")
        return candidates, df.join(self._words, might_contain, "left_anti")

    def passing(self, df: DataFrame, fingerprint: Column) -> DataFrame:
        """Return the rows that pass the filter, including false positives."""
        return self.split(df, fingerprint)[0]
