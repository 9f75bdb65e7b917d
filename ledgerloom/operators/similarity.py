"""An exact set-similarity join that avoids comparing every pair of sets with a common member.

Members are ordered by ascending frequency. Two sets that share ``k`` members must match on one
that is followed by at least ``k - 1`` more in both, so only the prefix of each set needs to be
joined. The most frequent members, which would produce nearly a cross join, fall in the suffix and
are only used to verify candidates. These are the prefix, length and position filters
of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Large sets often share one prefix member by chance. Their prefixes are therefore extended slightly,
and each added member requires one more match (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
)

from ledgerloom.operators.running import with_position
from ledgerloom.operators.skew import skew_join, tiled_join
from ledgerloom.storage.scratch import Scratch

# Sets that share a member are joined in tiles of about this size, in separate tasks.
SETS_PER_TILE = 200
# Prefixes are extended by one member for each multiple of this value in the required overlap.
SHARED_MEMBERS_PER_EXTRA_MATCH = 10


def similar_pairs(
    memberships: DataFrame,
    threshold: Fraction,
    min_shared: int = 1,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Find all pairs of sets with overlap >= ``min_shared`` and Jaccard index >= ``threshold``.

    ``memberships`` must contain distinct (``set_id``, ``member``) rows.
    Returns ``set_a`` < ``set_b``, the number of ``shared`` members and their ``similarity``.
    """
    with Scratch(memberships.sparkSession) as scratch:
        members = scratch.keep(
            scratch.store(_shared_members(scratch.store(memberships)))
        )
    candidates = _find_candidate_pairs(members, threshold, min_shared, sets_per_tile)

    smaller_members = members.select(col("set_id").alias("smaller"), "member")
    larger_members = members.select(col("set_id").alias("larger"), "member")
    candidate_members = skew_join(smaller_members, candidates, "smaller")
    overlaps = (
        skew_join(candidate_members, larger_members, ["larger", "member"], "left_semi")
        .groupBy("smaller", "larger", "summed_size")
        .agg(count("*").alias("shared"))
    )
    shared = col("shared")
    union_size = col("summed_size") - shared
    return overlaps.where(
        (shared >= min_shared) & _meets_ratio(shared, threshold, union_size)
    ).select(
        least("smaller", "larger").alias("set_a"),
        greatest("smaller", "larger").alias("set_b"),
        shared,
        (shared / union_size).alias("similarity"),
    )


def _meets_ratio(value: Column, ratio: Fraction, total: Column) -> Column:
    return value * ratio.denominator >= total * ratio.numerator


def _shared_members(memberships: DataFrame) -> DataFrame:
    """Return the membership rows whose member occurs in more than one set.

    Each row includes its set's ``size`` and ``remaining``, the length of the set's suffix from
    this member through the most frequent one.
    """
    sizes = memberships.groupBy("set_id").agg(count("*").alias("size"))
    frequencies = memberships.groupBy("member").agg(count("*").alias("popularity"))
    shared = skew_join(memberships, frequencies.where(col("popularity") > 1), "member")
    ranked = with_position(shared, ["set_id"], [desc("popularity"), "member"])
    return skew_join(ranked, sizes, "set_id").select(
        "set_id", "member", "size", col("position").alias("remaining")
    )


def _size_bucket(size: Column) -> Column:
    """Bucket ``size`` by bit length, so sets of very different sizes are never compared."""
    return length(F.bin(size))


def _ceil_fraction(ratio: Fraction, total: Column) -> Column:
    dividend = total * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", dividend, lit(ratio.denominator))


def _find_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_shared: int, sets_per_tile: int
) -> DataFrame:
    """Return a superset of the similar pairs as (``smaller``, ``larger``, ``summed_size``)."""

    def required_overlap(ratio: Fraction, total: Column) -> Column:
        return greatest(_ceil_fraction(ratio, total), lit(min_shared))

    def extra_matches(min_overlap: Column) -> Column:
        return floor(min_overlap / SHARED_MEMBERS_PER_EXTRA_MATCH)

    def in_prefix(remaining: Column, min_overlap: Column) -> Column:
        return remaining >= min_overlap - extra_matches(min_overlap)

    size = col("size")
    remaining = col("remaining")
    # Similar sets overlap by at least this fraction of their combined size.
    overlap_ratio = threshold / (1 + threshold)
    entry = struct("size", "set_id", "remaining")
    smaller_prefixes = members.where(
        in_prefix(remaining, required_overlap(2 * overlap_ratio, size))
    ).select("member", _size_bucket(size).alias("size_class"), entry.alias("smaller"))
    candidate_buckets = sequence(
        _size_bucket(_ceil_fraction(threshold, size)), _size_bucket(size)
    )
    larger_prefixes = members.where(
        in_prefix(remaining, required_overlap(threshold, size))
    ).select(
        "member", explode(candidate_buckets).alias("size_class"), entry.alias("larger")
    )

    smaller = col("smaller")
    larger = col("larger")
    summed_size = col("summed_size")
    min_overlap = required_overlap(overlap_ratio, summed_size)
    return (
        tiled_join(
            larger_prefixes, smaller_prefixes, ["member", "size_class"], sets_per_tile
        )
        .withColumn("summed_size", smaller["size"] + larger["size"])
        .where(
            (smaller < larger)
            & _meets_ratio(smaller["size"], threshold, larger["size"])
        )
        .where(in_prefix(least(smaller["remaining"], larger["remaining"]), min_overlap))
        .groupBy(
            smaller["set_id"].alias("smaller"),
            larger["set_id"].alias("larger"),
            summed_size,
        )
        .agg(count("*").alias("meetings"))
        .where(col("meetings") > extra_matches(min_overlap))
        .drop("meetings")
    )
