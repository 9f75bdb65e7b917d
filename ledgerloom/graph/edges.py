"""Prepare edges for iterative algorithms with compact node IDs and one-time partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.operators.skew import ROWS_PER_TASK, find_hot_keys, skew_join
from ledgerloom.storage.scratch import materialize

# Salt buckets are hashed to partitions, so they must be much smaller than one to balance the load.
PARTS_PER_PARTITION = 16


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return one row per distinct ``node`` in ``edges``."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions plus a self-loop per endpoint, without deduplicating."""
    endpoints = array("src", "dst")
    return edges.select(
        explode(endpoints).alias("end"), endpoints.alias("ends")
    ).select(col("end").alias("src"), explode("ends").alias("dst"))


def relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge using ``mapping``, a table of (old, new) pairs."""
    for endpoint in ("src", "dst"):
        joined = skew_join(edges, mapping.toDF(endpoint, "new_name"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("new_name", endpoint)
    return edges


@dataclass(frozen=True)
class IndexedGraph:
    """A graph whose ``edges`` use 64-bit IDs; ``nodes`` maps each ``node`` to its ``id``."""

    nodes: DataFrame
    edges: DataFrame

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the IDs in ``columns`` back to their original node names."""
        for column in columns:
            joined = skew_join(df, self.nodes.toDF("node_name", column), column)
            df = joined.withColumn(column, col("node_name")).select(df.columns)
        return df


def assign_node_ids(
    edges: DataFrame, order_by: Sequence[Column | str] = ("node",)
) -> IndexedGraph:
    """Assign node IDs that increase with ``order_by``.

    An ID takes a fifth of the space of an address in every downstream shuffle. ``edges`` is read
    twice, so materialize it first.
    """
    nodes = materialize(
        get_nodes(edges)
        .orderBy(*order_by)
        .withColumn("id", monotonically_increasing_id())
    )
    return IndexedGraph(nodes, materialize(relabel_endpoints(edges, nodes)))


class Links:
    """Context manager that caches edges partitioned by source node.

    Each iteration then shuffles only the node state. The edges of a hot source key are salted
    across several partitions, and its state is replicated to each. ``edges`` should be a
    materialized table, from which Spark can recompute partitions after an executor failure.
    """

    def __init__(self, edges: DataFrame, rows_per_task: int = ROWS_PER_TASK):
        # AQE does not coalesce cached partitions, so use fewer partitions for small graphs.
        edge_count = edges.count()
        max_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(max_partitions, edge_count // rows_per_task + 1)
        bucket_size = edge_count // (num_partitions * PARTS_PER_PARTITION) + 1
        num_buckets = ceil(col("row_count") / bucket_size).alias("parts")
        self._busy = broadcast(
            find_hot_keys(edges, "src", rows_per_task).select("src", num_buckets)
        )
        self._edges = (
            self._with_parts(edges)
            .withColumn("part", pmod(xxhash64(*edges.columns), col("parts")))
            .drop("parts")
            .repartition(num_partitions, "src", "part")
            .sortWithinPartitions("src", "part")
        )

    def __enter__(self) -> "Links":
        self._edges.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._edges.unpersist()

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(self._busy, "src", "left").fillna({"parts": 1})

    def leaving(self, state: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``node`` in ``state``, joined with its state."""
        replicated_state = self._with_parts(
            state.withColumnRenamed("node", "src")
        ).withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        return self._edges.join(replicated_state, ["src", "part"]).drop("part", "parts")
