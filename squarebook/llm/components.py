"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.tuning import checkpoint_reliably

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (node, parent) edges, return one row per node with the smallest node of its component as ``parent``.

    Those root nodes get no row. Two steps alternate until convergence: star contraction within each partition, then
    pointer jumping. Edges are partitioned by their larger endpoint, so the root of a large star is not a hot key.
    Every partition may emit the same edge between two roots, so edges are deduplicated before repartitioning.
    """
    while True:
        partitioned_df = edges_df.distinct().repartition(F.greatest("node", "parent"))
        stars_df = checkpoint_reliably(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        unconverged_df = checkpoint_reliably(_find_unconverged_nodes(stars_df))
        if unconverged_df.isEmpty():
            return stars_df
        edges_df = stars_df.join(unconverged_df, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "parent": nodes[root[leaves]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        edges = pa.Table.from_batches(partition)
        yield build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children, with the smallest parent as ``above``."""
    outgoing_df = stars_df.select("node", "parent")
    incoming_df = stars_df.select(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    return (
        outgoing_df.unionByName(incoming_df)
        .groupBy("node")
        .agg(F.min("parent").alias("above"), F.count("*").alias("degree"))
        .filter(F.col("above").isNotNull() & (F.col("degree") > 1))
        .select(F.col("node").alias("parent"), "above")
    )
