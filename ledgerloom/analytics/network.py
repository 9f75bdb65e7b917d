"""Payment graph analytics: PageRank, components, communities, cycles and scam fund tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct

from ledgerloom.analytics.scams import get_listed_addresses
from ledgerloom.functions.amounts import exact_sum, safe_divide
from ledgerloom.graph import propagation
from ledgerloom.graph.components import connected_components
from ledgerloom.graph.cycles import strongly_connected_components
from ledgerloom.graph.edges import assign_node_ids
from ledgerloom.operators.skew import skew_join, not_among, with_membership
from ledgerloom.storage.scratch import Scratch, materialize

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85
COMMUNITY_ITERATIONS = 5
TAINT_ITERATIONS = 10
MAX_TRACE_HOPS = 6


def _to_edges(payments: DataFrame, *columns: str) -> DataFrame:
    return payments.select(
        col("from_address").alias("src"), col("to_address").alias("dst"), *columns
    )


def compute_address_pagerank(
    payments: DataFrame, contracts: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute the PageRank of every address.

    Edges are unweighted and deduplicated, so large or repeated payments cannot inflate a score.
    """
    with Scratch(payments.sparkSession) as scratch:
        graph = assign_node_ids(scratch.store(_to_edges(payments).distinct()))
    scores = propagation.pagerank(graph.edges, iterations, PAGERANK_DAMPING)
    address_scores = graph.named(scores, "node").toDF("address", "score")
    return with_membership(address_scores, "address", contracts, "is_contract")


def components(payments: DataFrame) -> DataFrame:
    """Assign each address to its weakly connected component in the payment graph."""
    with Scratch(payments.sparkSession) as scratch:
        node_components = connected_components(
            scratch.store(_to_edges(payments).distinct())
        )
    return node_components.withColumnRenamed("node", "address")


def detect_communities(
    payments: DataFrame, iterations: int = COMMUNITY_ITERATIONS
) -> DataFrame:
    """Return each address's community and community size, using label propagation."""
    with Scratch(payments.sparkSession) as scratch:
        graph = assign_node_ids(scratch.store(_to_edges(payments).distinct()))
    labels = propagation.propagate_labels(graph.edges, iterations)
    sizes = labels.groupBy("label").agg(count("*").alias("community_size"))
    communities = graph.named(sizes.withColumn("community", col("label")), "community")
    return skew_join(graph.named(labels, "node"), communities, "label").select(
        col("node").alias("address"), "community", "community_size"
    )


def find_wash_trading_cycles(payments: DataFrame) -> DataFrame:
    """Find groups of addresses that transfer an identical amount in a cycle.

    All amounts are searched at once, in a graph whose nodes are (value, address) pairs.
    """
    value = col("value")
    transfers = materialize(
        _to_edges(payments, "value")
        .groupBy("value", "src", "dst")
        .agg(count("*").alias("payments"))
    )
    edges = transfers.select(
        *(
            struct(value, col(endpoint).alias("address")).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )
    members = materialize(
        strongly_connected_components(edges).select(
            "node.*",
            col("component.address").alias("circle"),
            col("component_size").alias("circle_size"),
        )
    )
    cycles = members.select("address", "value", "circle")
    member_transfers = skew_join(
        transfers, cycles.withColumnRenamed("address", "src"), ["src", "value"]
    )
    recipients = cycles.withColumnRenamed("address", "dst")
    counts = (
        skew_join(member_transfers, recipients, recipients.columns, "left_semi")
        .groupBy("value", "circle")
        .agg(F.sum("payments").alias("payment_count"))
    )
    return skew_join(members, counts, ["circle", "value"]).select(
        *members.columns, "payment_count"
    )


def _get_edges_to_unlisted(edges: DataFrame, listings: DataFrame) -> DataFrame:
    """Return edges to unlisted addresses, with ``from_source`` set if the sender is listed."""
    listed = get_listed_addresses(listings)
    return with_membership(
        not_among(edges, "dst", listed), "src", listed, "from_source"
    )


def trace_funds(
    payments: DataFrame, listings: DataFrame, max_hops: int = MAX_TRACE_HOPS
) -> DataFrame:
    """Find unlisted addresses reachable from a listed address through time-ordered payments."""
    temporal_edges = _to_edges(payments, "block_timestamp").withColumnRenamed(
        "block_timestamp", "time"
    )
    with Scratch(payments.sparkSession) as scratch:
        edges = scratch.store(_get_edges_to_unlisted(temporal_edges, listings))
        arrivals = propagation.find_earliest_arrivals(edges, max_hops)
    return arrivals.toDF("address", "hops", "first_reached")


def compute_taint_scores(
    payments: DataFrame, listings: DataFrame, iterations: int = TAINT_ITERATIONS
) -> DataFrame:
    """Compute the fraction of each unlisted address's income that originates from listed ones.

    Only addresses with a positive score are returned.
    """
    edge_totals = (
        _to_edges(payments, "value")
        .groupBy("src", "dst")
        .agg(exact_sum("value").alias("value"))
    )
    with Scratch(payments.sparkSession) as scratch:
        edge_totals = scratch.store(_get_edges_to_unlisted(edge_totals, listings))
        income = edge_totals.groupBy("dst").agg(F.sum("value").alias("income"))
        edges = scratch.store(
            skew_join(edge_totals, income, "dst").select(
                "src",
                "dst",
                "from_source",
                safe_divide("value", "income").alias("weight"),
            )
        )
        scores = propagation.propagate_scores(edges, iterations)
    return scores.select("node", least("score", lit(1.0))).toDF("address", "taint")
