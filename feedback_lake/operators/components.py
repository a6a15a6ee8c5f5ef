"""Connected components for graphs with long paths and high-degree nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It never increases the edge count, and the number of
iterations is logarithmic in the path length.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize

EDGES_PER_TASK = 1_000_000

# Roughly EDGES_PER_TASK edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return (node, root) rows, where root is the component's minimum node. Roots have no row.

    Partitions are sized by edge count, since local contraction achieves little on small ones.
    """
    endpoints = alias_columns(
        node=greatest(src_col, dst_col), root=least(src_col, dst_col)
    )
    edges = materialize(edges_df.select(*endpoints).filter("node <> root"))
    num_partitions = edges.count() // edges_per_task + 1
    while True:
        edges = edges.distinct().coalesce(num_partitions).sortWithinPartitions("root")
        edges = materialize(edges.mapInArrow(_contract_local_components, edges.schema))
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component, for a graph that fits in one task."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node reachable within its chunk, to save global iterations."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = find_component_roots(len(nodes), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], edges.schema
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(*alias_columns(links=count("*"), least=F.min("root")))
    return degrees.filter("least < node AND links > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(least("node", "root")).alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"], spread_by="root", stored=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("root AS node", "node AS root")
    joined = _with_min_neighbour(reversed_edges, _symmetrize_edges(edges))
    return joined.selectExpr("root AS node", "least AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, edges)
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")
