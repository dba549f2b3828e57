"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from vanehouse.schemas import struct_of
from vanehouse.session import written

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges (``node``, ``neighbour``).

    Each pass hashes every node with a new seed and merges it into the locally reachable node with
    the lowest hash. This removes a constant fraction of the nodes on average, so the number of
    passes is logarithmic regardless of graph diameter. Node IDs must be non-null numbers or
    strings, and each component is labelled with one of its node IDs.
    """
    leader_mappings = []
    edges = written(edges)
    while not leader_mappings or not edges.isEmpty():
        candidates = written(_propose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(
            candidates.where("offer = leader").select("node", "leader")
        )
        edges = candidates.where("offer <> leader").selectExpr(
            "leader AS node", "offer AS neighbour"
        )

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for mapping in reversed(leader_mappings):
        labels = mapping.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _propose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's candidate leaders (``offer``) and the lowest-hash one (``leader``).

    Within an Arrow batch of edges, a node's candidate is the lowest-hash node it is connected to.
    Sorting puts nearby edges in the same batch, which eliminates most passes. A node has at most
    one candidate per batch regardless of its degree. Rejected candidates form the next pass's edges.
    """

    def find_batch_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch.node, batch.neighbour])
            hashes = np.concatenate([batch.node_lot, batch.neighbour_lot])
            nodes = pd.Index(endpoints[np.argsort(hashes)]).unique()
            left, right = nodes.get_indexer(endpoints).reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[left] != parent[right]).any():
                min_root, max_root = np.sort([parent[left], parent[right]], axis=0)
                np.minimum.at(parent, max_root, min_root)
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pd.DataFrame({"node": nodes, "offer": nodes[parent]})

    node_type = edges.schema["node"].dataType
    leader = min_by("offer", xxhash64(lit(seed), "offer")).over(
        Window.partitionBy("node")
    )
    return (
        edges.repartitionByRange(*_EDGE_COLUMNS)
        .sortWithinPartitions(*_EDGE_COLUMNS)
        .withColumns(
            {
                f"{endpoint}_lot": xxhash64(lit(seed), endpoint)
                for endpoint in _EDGE_COLUMNS
            }
        )
        .mapInPandas(find_batch_leaders, struct_of(node=node_type, offer=node_type))
        .repartition("node")
        .distinct()
        .withColumn("leader", leader)
    )
