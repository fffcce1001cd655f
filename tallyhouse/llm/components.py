"""Connected components of an edge list, computed by repeated graph contraction in blocks of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_skew_threshold
from tallyhouse.sources.scratch import materialize, releases_scratch

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to a representative node, its ``component``.

    All ids are longs. Edges are hashed into blocks by both endpoints, so a high-degree node is spread
    across all blocks. Each block contracts its own edges. A node in several blocks then connects its
    local roots, and that smaller graph is solved recursively. Every level is materialized.
    """
    links = links.select("left", "right")
    n_blocks = links.count() // get_skew_threshold(links.sparkSession) + 1
    blocks = links.groupBy(
        pmod(xxhash64("left", "right"), lit(n_blocks)).alias("block")
    )
    roots = blocks.applyInArrow(_contract_components, "node long, component long")
    if n_blocks == 1:
        return materialize(roots)

    canonical_root = min_by("component", xxhash64("component")).over(
        Window.partitionBy("node")
    )
    roots = materialize(
        roots.select(
            "node", col("component").alias("left"), canonical_root.alias("right")
        )
    )
    root_edges = materialize(
        roots.where(col("left") != col("right")).drop("node").distinct()
    )
    root_components = connected_components(root_edges).withColumnRenamed(
        "node", "right"
    )
    nodes = lookup(
        roots.select("node", "right").distinct(),
        root_components,
        "right",
        keys_like=roots,
    )
    return materialize(
        nodes.select("node", coalesce("component", "right").alias("component"))
    )


def _contract_components(links: pa.Table) -> pa.Table:
    """Run union-find: attach each root to its lowest-ranked neighbour and compress paths until no edge spans two trees.

    Nodes are ranked by a multiplicative hash, so chains of consecutive ids converge as fast as any other.
    """
    endpoints = np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()])
    _, first_indices, ranks = np.unique(
        endpoints.view(np.uint64) * _ODD_MULTIPLIER,
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    edges = ranks.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
    return pa.table({"node": nodes, "component": nodes[parents]})
