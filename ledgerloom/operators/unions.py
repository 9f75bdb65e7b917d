"""Exact cardinalities of many set unions, where one large set may appear in most of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from ledgerloom.operators.skew import skew_join, tiled_join
from ledgerloom.storage.scratch import materialize


def union_sizes(union_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return each non-empty ``union_id`` with its distinct member count as ``size``.

    ``union_sets`` must contain distinct (union, set) rows and ``members`` distinct (set, member)
    rows. Both are read more than once, so materialize them first.

    A direct join would replicate each set for every union that contains it. Instead, members that
    belong to exactly the same sets are collapsed into one. Each union's largest set contributes
    only its count; the other sets are expanded with a tiled join and anti-joined against it.
    """
    union_sets = union_sets.toDF("union_id", "set_id")
    members = materialize(
        _collapse_equivalent_members(members.toDF("set_id", "member"))
    )
    sizes = members.groupBy("set_id").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    largest_sets = (
        skew_join(union_sets, sizes, "set_id")
        .groupBy("union_id")
        .agg(F.max(struct("rows", "set_id", "size")).alias("largest"))
    )
    union_sets = materialize(skew_join(union_sets, largest_sets, "union_id"))
    is_largest = col("set_id") == col("largest.set_id")
    candidates = tiled_join(members, union_sets.where(~is_largest), ["set_id"]).select(
        "union_id", "largest.set_id", "member", "size"
    )
    extra_members = skew_join(
        candidates, members, ["member", "set_id"], "left_anti"
    ).distinct()
    return (
        union_sets.where(is_largest)
        .select("union_id", "largest.size")
        .union(extra_members.select("union_id", "size"))
        .groupBy("union_id")
        .agg(F.sum("size").alias("size"))
    )


def _collapse_equivalent_members(members: DataFrame) -> DataFrame:
    """Collapse members of exactly the same sets to one representative, with their count as ``size``."""
    signature_cols = (
        bit_xor(xxhash64(lit(half), "set_id")).alias(half) for half in ("high", "low")
    )
    representatives = (
        members.groupBy("member")
        .agg(*signature_cols)
        .groupBy("high", "low")
        .agg(F.min("member").alias("member"), count("*").alias("size"))
    )
    return skew_join(members, representatives.select("member", "size"), "member")
