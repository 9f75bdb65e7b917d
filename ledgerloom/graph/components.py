"""Connected components by randomised contraction.

Each node is merged into the member of its neighbourhood with the smallest hash, and the graph is
contracted to the edges between those representatives. Each reseeding is expected to eliminate a
constant fraction of the nodes, so even a long chain takes a logarithmic number of iterations. See
Bögeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgerloom.graph.edges import relabel_endpoints
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import Scratch

log = logging.getLogger(__name__)

# A hub's edges move to the node with the smallest of many hashes. Reusing the seed keeps that node
# the minimum, so it absorbs all its neighbours at once instead of a fraction per iteration.
ITERATIONS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and ``component_size``.

    Edges are treated as undirected. ``edges`` is read twice, so materialize it first.
    """
    with Scratch(edges.sparkSession) as scratch:
        contractions = []
        for iteration in count():
            representatives = scratch.store(
                _choose_neighbours(edges, iteration // ITERATIONS_PER_SEED)
            )
            contractions.append(representatives)
            contracted = relabel_endpoints(edges, representatives).where(
                col("src") != col("dst")
            )
            edges, metrics = scratch.store_observing(
                contracted.select(
                    least("src", "dst").alias("src"),
                    greatest("src", "dst").alias("dst"),
                ).distinct(),
                edges=F.count("*"),
            )
            log.info(
                "%d edges remain after contraction %d", metrics["edges"], iteration + 1
            )
            if not metrics["edges"]:
                break
        labels = scratch.keep(scratch.store(_compose_contractions(contractions)))
    return canonicalize_component_labels(labels)


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the node with the smallest hash among it and its neighbours."""

    def node_hash(column: str) -> Column:
        return xxhash64(column, lit(seed))

    min_hash_endpoint = when(node_hash("src") < node_hash("dst"), col("src")).otherwise(
        col("dst")
    )
    return (
        edges.select(
            explode(array("src", "dst")).alias("node"),
            min_hash_endpoint.alias("winner"),
        )
        .groupBy("node")
        .agg(min_by("winner", node_hash("winner")).alias("label"))
    )


def _compose_contractions(contractions: list[DataFrame]) -> DataFrame:
    """Resolve each node's final label by composing the contractions, last (smallest) first."""
    labels = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        joined = skew_join(contraction, labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def canonicalize_component_labels(labels: DataFrame) -> DataFrame:
    """Replace each arbitrary ``label`` with its component's smallest node, and add the size."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, "label").select(
        "node", "component", "component_size"
    )
