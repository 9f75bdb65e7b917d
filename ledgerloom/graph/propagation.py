"""Propagate scores, labels or timestamps along edges for a fixed number of iterations."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    when,
)

from ledgerloom.graph.edges import Links, symmetrize_with_self_loops
from ledgerloom.operators.ranking import arg_max
from ledgerloom.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Iterations per Spark job when the driver does not need the previous iteration's result.
CHECKPOINT_INTERVAL = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank ``score``. ``edges`` must be materialized and deduplicated.

    Scores start uniform and always sum to 1: a dangling node (no outgoing edges) distributes its
    score evenly to all nodes. The dangling total is observed on write, avoiding an extra pass.
    """
    is_dangling = col("degree") == 0
    with Scratch(edges.sparkSession) as scratch, Links(edges) as links:
        endpoints = edges.select(
            posexplode(array("dst", "src")).alias("outgoing", "node")
        )
        state, node_counts = scratch.store_observing(
            endpoints.groupBy("node").agg(
                F.sum("outgoing").alias("degree"), lit(0.0).alias("inflow")
            ),
            all=count("*"),
            dead_ends=count_if(is_dangling),
        )
        # A node's score is the base score shared by all nodes plus its damped inflow.
        uniform_weight = 1 / max(node_counts["all"], 1)
        base_score, dangling_inflow = uniform_weight, 0.0
        for iteration in range(1, iterations + 1):
            log.info("PageRank iteration %d of %d", iteration, iterations)
            contribution = (base_score + damping * col("inflow")) / col("degree")
            senders = state.where(~is_dangling).select(
                "node", contribution.alias("sent")
            )
            messages = links.leaving(senders).select("dst", lit(0), "sent")
            dangling_mass = (
                node_counts["dead_ends"] * base_score + damping * dangling_inflow
            )
            state, metrics = scratch.advance(
                state,
                state.withColumn("inflow", lit(0.0))
                .union(messages)
                .groupBy("node")
                .agg(F.max("degree").alias("degree"), F.sum("inflow").alias("inflow")),
                dead_end_inflow=F.sum(when(is_dangling, col("inflow"))),
            )
            base_score = (1 - damping + damping * dangling_mass) * uniform_weight
            dangling_inflow = metrics["dead_end_inflow"] or 0.0
        return scratch.keep(state).select(
            "node", (base_score + damping * col("inflow")).alias("score")
        )


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each node's ``label`` after ``iterations`` (1 or more) synchronous updates.

    Each node starts with its own name as its label, then takes the most frequent label among itself
    and its neighbours. Ties go to the smallest label. Edge direction and duplicates are ignored.
    """
    with Scratch(edges.sparkSession) as scratch:
        symmetric_edges = scratch.store(symmetrize_with_self_loops(edges).distinct())
        # All labels are distinct in the first iteration, so the tie-break selects the minimum.
        labels = symmetric_edges.groupBy(col("dst").alias("node")).agg(
            F.min("src").alias("label")
        )
        with Links(symmetric_edges) as links:
            for iteration in range(1, iterations):
                if iteration % CHECKPOINT_INTERVAL == 0:
                    labels = scratch.store(labels)
                label_counts = (
                    links.leaving(labels)
                    .groupBy(col("dst").alias("node"), "label")
                    .count()
                )
                labels = label_counts.groupBy("node").agg(
                    arg_max("label", "count").alias("label")
                )
            return scratch.keep(scratch.store(labels))


def propagate_scores(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute a ``score`` for each ``node`` within ``iterations`` (1 or more) hops from a source.

    ``edges`` must be materialized, with a ``weight``, a ``from_source`` flag and no edges into a
    source. Sources score 1, and in each iteration every other node takes the weighted sum of its
    predecessors' scores. Only reached nodes are tracked, and their scores are clamped to the
    smallest positive double so that none is lost to underflow.
    """
    with Scratch(edges.sparkSession) as scratch, Links(
        edges.where("not from_source")
    ) as links:
        first_hops = edges.where("from_source").groupBy(col("dst").alias("node"))
        scores = direct_scores = scratch.store(
            first_hops.agg(F.sum("weight").alias("score"))
        )
        for iteration in range(1, iterations):
            if iteration % CHECKPOINT_INTERVAL == 0:
                scores = scratch.store(scores)
            contributions = links.leaving(scores).select(
                "dst", col("weight") * col("score")
            )
            scores = (
                direct_scores.union(contributions)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        clamped_scores = scores.withColumn(
            "score", greatest("score", lit(math.ulp(0.0)))
        )
        return scratch.keep(scratch.store(clamped_scores))


def find_earliest_arrivals(edges: DataFrame, max_hops: int) -> DataFrame:
    """Find each ``node`` reachable from a source along a path with non-decreasing ``time``.

    ``edges`` must be materialized, with a ``time``, a ``from_source`` flag and no edges into a
    source. ``hops`` is the length of the shortest such path, and ``arrival`` is the earliest
    arrival over paths of at most ``max_hops`` edges. An earlier arrival never rules out an outgoing
    edge, so one timestamp per node is enough and paths are never enumerated.
    """
    with Scratch(edges.sparkSession) as scratch, Links(
        edges.where("not from_source")
    ) as links:
        first_hops = edges.where("from_source").groupBy(col("dst").alias("node"))
        reached = scratch.store(
            first_hops.agg(
                lit(1).alias("hops"),
                F.min("time").alias("arrival"),
                lit(True).alias("improved"),
            )
        )
        for hops in range(2, max_hops + 1):
            frontier_edges = links.leaving(
                reached.where("improved").select("node", "arrival")
            )
            valid_edges = frontier_edges.where(col("time") >= col("arrival"))
            previous_arrival = F.min(when(col("hops") < hops, col("arrival")))
            reached, metrics = scratch.advance(
                reached,
                reached.drop("improved")
                .union(valid_edges.select("dst", lit(hops), "time"))
                .groupBy("node")
                .agg(
                    F.min("hops").alias("hops"),
                    F.min("arrival").alias("arrival"),
                    (~previous_arrival.eqNullSafe(F.min("arrival"))).alias("improved"),
                ),
                improved=count_if("improved"),
            )
            log.info(
                "hop %d reaches %d nodes anew or sooner", hops, metrics["improved"]
            )
            if not metrics["improved"]:
                break
        return scratch.keep(reached).drop("improved")
