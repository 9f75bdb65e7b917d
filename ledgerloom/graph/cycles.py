"""Strongly connected components: sets of mutually reachable nodes.

Each node is labelled with the smallest node that reaches it and the smallest node that it reaches.
If the two labels match, they identify its component. An edge whose endpoints differ in either label
cannot be on a cycle and is dropped. The process repeats on the remaining edges until none are left.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    least,
    lit,
    posexplode,
    stack,
    when,
    xxhash64,
)

from ledgerloom.graph.components import canonicalize_component_labels
from ledgerloom.graph.edges import assign_node_ids
from ledgerloom.operators.skew import semi_join, skew_join
from ledgerloom.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Trimming is repeated while it removes at least this fraction of the edges.
MIN_TRIM_FRACTION = 0.25


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its ``component`` and ``component_size``.

    A component is identified by its smallest node, and only those with two or more nodes are
    returned. Cycles may have any length. ``edges`` is read more than once, so materialize it first.
    """
    with Scratch(edges.sparkSession) as scratch:
        trimmed_edges, _ = _trim_edges(edges, scratch)
        # Assigning IDs in pseudorandom order keeps the iteration count low on long cycles.
        graph = assign_node_ids(trimmed_edges, [xxhash64("node"), "node"])
        edges, resolved_labels = graph.edges, []
        while True:
            min_labels = _propagate_min_labels(edges, scratch)
            is_resolved = col("upstream") == col("downstream")
            resolved_labels.append(
                min_labels.where(is_resolved).select("node", "upstream")
            )
            unresolved_edges = scratch.store(
                _filter_same_label_edges(edges, min_labels.where(~is_resolved))
            )
            edges, edge_count = _trim_edges(unresolved_edges, scratch)
            if not edge_count:
                break
        labels = graph.named(
            reduce(DataFrame.union, resolved_labels).toDF("node", "label"), "node"
        )
        labels = scratch.keep(scratch.store(labels))
    return canonicalize_component_labels(labels).where(col("component_size") > 1)


def _trim_edges(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Drop edges of nodes with zero in-degree or out-degree. Return the rest and their count.

    Nodes are compared by hash to keep rows narrow. A collision only leaves an edge untrimmed.
    """
    hash_columns = {"src_hash": xxhash64("src"), "dst_hash": xxhash64("dst")}
    edge_count = edges.count()
    while edge_count:
        hashed_edges = edges.withColumns(hash_columns)
        internal_nodes = scratch.store(
            hashed_edges.select(posexplode(array(*hash_columns)).alias("role", "node"))
            .groupBy("node")
            .agg((F.min("role") < F.max("role")).alias("both_roles"))
            .where("both_roles")
            .select("node")
        )
        internal_edges = semi_join(
            semi_join(hashed_edges, "src_hash", internal_nodes),
            "dst_hash",
            internal_nodes,
        )
        edges, metrics = scratch.store_observing(
            internal_edges.select("src", "dst"), edges=count("*")
        )
        previous_count = edge_count
        edge_count = metrics["edges"]
        log.info("%d of %d edges may still lie on a cycle", edge_count, previous_count)
        if edge_count > (1 - MIN_TRIM_FRACTION) * previous_count:
            break
    return edges, edge_count


def _propagate_min_labels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the smallest node ``upstream`` and ``downstream`` of each ``node``, including itself.

    In each direction, a node takes the minimum of its own and its neighbours' labels. Two shortcuts
    speed up convergence on long paths: the node its label points to, and its ``anchor``. The anchor
    follows single-predecessor chains by pointer doubling, up to a node with several predecessors.
    If the chain ends at a node with none, the node is not on a cycle and is excluded.
    """
    both_directions = stack(lit(2), "dst", lit(True), "src", "src", lit(False), "dst")
    neighbours = edges.select(both_directions.alias("node", "forward", "source"))
    state = scratch.store(
        neighbours.groupBy("node", "forward").agg(
            F.min(least("node", "source")).alias("label"),
            when(count("*") == 1, F.min("source"))
            .otherwise(col("node"))
            .alias("anchor"),
        )
    )
    shortcuts = posexplode(array("node", "label", "anchor")).alias("way", "source")
    is_from_self = col("way") == 0
    is_from_anchor = col("way") == 2
    label = col("label")
    changed = True
    while changed:
        sources = state.select("node", "forward", shortcuts).unionByName(
            neighbours, allowMissingColumns=True
        )
        messages = skew_join(
            sources, state.withColumnRenamed("node", "source"), ["source", "forward"]
        )
        state, metrics = scratch.advance(
            state,
            messages.groupBy("node", "forward").agg(
                F.min(label).alias("label"),
                F.min(when(is_from_anchor, col("anchor"))).alias("anchor"),
                (F.min(label) < F.min(when(is_from_self, label))).alias("changed"),
            ),
            changed=bool_or("changed"),
        )
        changed = metrics["changed"]
    return (
        state.groupBy("node")
        .agg(
            F.min(when(col("forward"), label)).alias("upstream"),
            F.min(when(~col("forward"), label)).alias("downstream"),
            count("anchor").alias("anchors"),
        )
        .where(col("anchors") == 2)
        .drop("anchors")
    )


def _filter_same_label_edges(edges: DataFrame, min_labels: DataFrame) -> DataFrame:
    """Keep edges whose endpoints have the same upstream and downstream labels in ``min_labels``."""
    labelled_edges = skew_join(
        edges, min_labels.withColumnRenamed("node", "src"), "src"
    )
    dst_labels = min_labels.withColumnRenamed("node", "dst")
    return skew_join(
        labelled_edges, dst_labels, dst_labels.columns, "left_semi"
    ).select("src", "dst")
