"""Tile pairwise comparisons for groups that may not fit one task, and label connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.graph.components import connected_components
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize


def replicate_to_tile_pairs(
    df: DataFrame, group_column: str, weight: Column, settled: Column
) -> DataFrame:
    """Hash each group's rows into tiles by ``node``, and replicate them to each of their tile pairs.

    The ``weight`` of a tile's rows sums to about 1. Each replica has its source ``tile`` and the
    tile pair as ``low`` and ``high``. Any two rows in a group are compared in exactly one pair:
    within the tile if ``low == high``, otherwise across the two tiles. The exception is two
    ``settled`` rows, which are never compared because the caller already knows their relationship.
    This keeps the cost linear for a very large group of near-duplicates.
    """
    df = df.withColumn("settled", settled)
    tile_counts = df.groupBy(group_column).agg(
        ceil(F.sum(when(~col("settled"), weight).otherwise(0))).alias("open_tiles"),
        ceil(F.sum(when(col("settled"), weight).otherwise(0))).alias("settled_tiles"),
    )
    node_hash = xxhash64("node")
    open_tiles = col("open_tiles")
    settled_tiles = col("settled_tiles")
    tile = when(col("settled"), open_tiles + pmod(node_hash, settled_tiles))
    num_partners = when(col("settled"), open_tiles).otherwise(
        open_tiles + settled_tiles
    )
    return (
        skew_join(df, tile_counts.where(open_tiles > 0), group_column)
        .withColumn("tile", tile.otherwise(pmod(node_hash, open_tiles)))
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("settled", "open_tiles", "settled_tiles", "partner")
    )


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Set ``component`` to the smallest node connected to each row by the materialized ``edges``."""
    components = (
        connected_components(edges)
        .select("node", "component")
        .toDF(node_column, "_name")
    )
    labelled = skew_join(df, components, node_column, "left").withColumn(
        "component", coalesce("_name", node_column)
    )
    return materialize(labelled.drop("_name"))


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum ID in a row's ``component``, or its own ID if it has none."""
    min_ids = df.groupBy("component").agg(F.min(id_column).alias("component_id"))
    labelled = skew_join(df, min_ids, "component", "left")
    return labelled.withColumn("component_id", coalesce("component_id", id_column))
