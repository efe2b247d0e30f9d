"""Connected components by alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the path length, and the number of edges never grows. In this implementation the small-star step also contracts the
other edges in each partition, and one per-node aggregation serves both the large-star step and the convergence check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import new_scratch_folder, materialize_to_parquet

# Number of Arrow batches of edges (10,000 rows each by default) that a task contracts at a time.
BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. Node IDs are bigints."""
    current_edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    current_edges = current_edges.where("node != root")
    previous_scratch = None
    while True:
        scratch = new_scratch_folder(edges.sparkSession, "links")
        current_edges = materialize_to_parquet(
            _small_star(current_edges), scratch / "links"
        )
        min_neighbours = materialize_to_parquet(
            _find_min_neighbours(current_edges), scratch / "nodes"
        )
        if previous_scratch:
            previous_scratch.discard()
        if min_neighbours.where("NOT settled").isEmpty():
            scratch.discard("links")
            return min_neighbours.select("node", col("lowest").alias("root"))
        current_edges = _large_star(current_edges, min_neighbours)
        previous_scratch = scratch


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, or to an even smaller node.

    Map-side contraction leaves one edge per node per chunk, so a high-degree node does not skew the shuffle.
    """
    by_node = (
        _contract_within_partitions(edges)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return _contract_within_partitions(by_node)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each `node` whose minimum neighbour (`lowest`) is smaller, marked `settled` if that is its only one."""
    adjacency = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    min_neighbour = F.min("neighbour")
    nodes = adjacency.groupBy("node").agg(
        min_neighbour.alias("lowest"),
        (F.max("neighbour") == min_neighbour).alias("settled"),
    )
    return nodes.where("lowest < node")


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller still."""
    joined = lookup_join(
        edges,
        min_neighbours.select(col("node").alias("root"), "lowest"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, in chunks of bounded size.

    The edge of each chunk's largest node carries over to the next chunk, so with sorted input all of a node's edges
    are merged.
    """
    chunk_size = BATCHES_PER_CONTRACTION

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        while chunk := list(islice(batches, chunk_size)):
            endpoints = np.hstack(
                [
                    [batch["node"].to_numpy(), batch["root"].to_numpy()]
                    for batch in carryover + chunk
                ]
            )
            nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
            src, dst = endpoint_indices.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            is_non_root = nodes[roots] != nodes
            star_edges = pa.record_batch(
                [nodes[is_non_root], nodes[roots][is_non_root]], names=["node", "root"]
            )
            carryover = [star_edges[-1:]]
            yield star_edges[:-1]
        yield from carryover

    return edges.mapInArrow(contract_edges, "node bigint, root bigint")
