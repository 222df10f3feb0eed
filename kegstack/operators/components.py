"""Connected components by randomised contraction.

In each iteration, every node merges into the lowest-hash node known to be reachable from it
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The candidates
include all its neighbours, so the graph shrinks by a constant factor per iteration and a chain of
any length converges in a logarithmic number of iterations. Each task also runs union-find on its
own batch of edges, which contracts a star subgraph in one pass and avoids the final, small
iterations.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.operators.joins import with_group_aggregates
from kegstack.session import session_options
from kegstack.sources.scratch import materialise, materialise_lookup

BATCH_EDGES = 500_000


def connected_components(edges: DataFrame, batch_size: int = BATCH_EDGES) -> DataFrame:
    """Assign a component to every ``node`` in the undirected edge list ``a``, ``b`` (both bigint).

    ``component`` is the smallest node id in the component and ``component_size`` its node count.
    Each task processes at most ``batch_size`` edges at a time.
    """
    leader_mappings = []
    edges = materialise(edges.select("a", "b"), "edges")
    arrow_options = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    with session_options(edges.sparkSession, arrow_options):
        for iteration in count():
            leaders = materialise_lookup(
                _choose_leaders(edges, seed=iteration), "leaders"
            )
            leader_mappings.append(leaders)
            edges = materialise(_contract_edges(edges, leaders), "edges")
            if edges.isEmpty():
                break

    # Work back from the smallest graph so that each mapping is joined only once.
    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = _propagate_leaders(leaders, roots)
    return with_group_aggregates(
        roots,
        ["leader"],
        F.min("node").alias("component"),
        F.count("*").alias("component_size"),
    ).drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints, hashes = np.array(
                [column.to_numpy() for column in batch.columns]
            ).reshape(2, -1)
            # xxhash64 is collision-free on bigints, so this indexes the nodes in hash order.
            _, first_indices, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            leader = np.arange(len(first_indices))
            a, b = node_indices.reshape(2, -1)
            while (a != b).any():
                np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
                while (leader[leader] != leader).any():
                    leader = leader[leader]
                a, b = leader[a], leader[b]
            yield pa.record_batch({"node": nodes, "leader": nodes[leader]})

    return (
        edges.select(
            "a", "b", hash_node("a").alias("lot_a"), hash_node("b").alias("lot_b")
        )
        .mapInArrow(find_batch_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "left"), "a")
        .join(leaders.toDF("b", "right"), "b")
        .filter(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
        )
        .distinct()
    )


def _propagate_leaders(leaders: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's root, if it has one."""
    return leaders.join(roots.toDF("leader", "root"), "leader", "left").select(
        "node", F.coalesce("root", "leader").alias("leader")
    )
