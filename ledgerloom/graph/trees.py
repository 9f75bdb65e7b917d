"""Subtree aggregation by pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import Scratch


def compute_subtree_maxima(forest: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``maximum`` of ``value`` over itself and all its descendants.

    ``forest`` has one row per ``node``, with a null ``parent`` at the roots. After iteration k a
    node holds the maximum within 2^k levels and points 2^k levels up, so a depth of a million
    takes twenty iterations.
    """
    pointer_count = count("ancestor")
    null_ancestor = lit(None)
    with Scratch(forest.sparkSession) as scratch:
        state, metrics = scratch.store_observing(
            forest.select("node", "parent", "value").toDF(
                "node", "ancestor", "maximum"
            ),
            pointers=pointer_count,
        )
        while metrics["pointers"]:
            active_nodes = state.where(col("ancestor").isNotNull())
            ancestor_pointers = active_nodes.select("node", "ancestor").toDF(
                "ancestor", "further"
            )
            next_state = (
                skew_join(active_nodes, ancestor_pointers, "ancestor")
                .select("node", "further", "maximum")
                .union(state.select("node", null_ancestor, "maximum"))
                .union(active_nodes.select("ancestor", null_ancestor, "maximum"))
                .groupBy("node")
                .agg(
                    F.max("further").alias("ancestor"),
                    F.max("maximum").alias("maximum"),
                )
            )
            state, metrics = scratch.advance(state, next_state, pointers=pointer_count)
        return scratch.keep(state).select("node", "maximum")
