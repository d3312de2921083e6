"""Distributed connected components for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.workspace import stage

# Number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(feed_id, a, b)`` with the minimum node id of its ``component``.

    Edges are range-partitioned, which keeps neighbouring ids together and splits large feeds.
    Each task contracts its local components to their minimum node, the local root. A node assigned
    different roots by different tasks creates edges between those roots, and that much smaller graph
    is contracted in turn until no edges remain. No task needs to hold an entire component.
    """
    node_type = links.schema["a"].dataType.simpleString()
    schema = f"feed_id string, node {node_type}, root {node_type}"

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_find_local_roots, _iter_chunks(batches, links_per_chunk))

    levels = []
    while True:
        edges = links.select(
            "feed_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        roots = (
            edges.distinct()
            .repartitionByRange("feed_id", "a", "b")
            .mapInPandas(contract_partition, schema)
        )
        # A node has at most one row per chunk, so the window is small even for high-degree nodes.
        min_root = F.min("root").over(Window.partitionBy("feed_id", "node"))
        labelled = stage(roots.withColumn("component", min_root))
        levels.append(labelled.drop("root").distinct())
        conflicts = labelled.where(F.col("root") != F.col("component"))
        if conflicts.isEmpty():
            break
        links = conflicts.drop("node").toDF("feed_id", "a", "b")

    labels = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = labels.toDF("feed_id", "component", "merged")
        labels = fine_labels.join(
            coarse_labels, ["feed_id", "component"], "left"
        ).select(
            "feed_id", "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def label_components(nodes: DataFrame, links: DataFrame, node_col: str) -> DataFrame:
    """Add ``component`` and ``component_size`` to nodes. An isolated node is its own component."""
    labels = connected_components(links).withColumnRenamed("node", node_col)
    labelled = nodes.join(labels, ["feed_id", node_col], "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
    sizes = labelled.groupBy("feed_id", "component").agg(
        F.count("*").alias("component_size")
    )
    return labelled.join(sizes, ["feed_id", "component"])


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges ``src``-``dst`` into union-find ``roots`` and return each node's minimum connected index."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > chunk_size:
            combined = pd.concat(buffer)
            yield combined.iloc[:chunk_size]
            buffer = [combined.iloc[chunk_size:]]
    if buffer:
        yield pd.concat(buffer)


def _find_local_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Find the minimum node id reachable from each node using only the given edges."""
    feed_codes, feeds = pd.factorize(links["feed_id"])
    id_codes, ids = pd.factorize(pd.concat([links["a"], links["b"]]), sort=True)
    nodes, endpoints = np.unique(
        np.tile(feed_codes, 2) * len(ids) + id_codes, return_inverse=True
    )
    roots = union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
    feed_indices, id_indices = np.divmod(nodes, len(ids))
    return pd.DataFrame(
        {
            "feed_id": feeds[feed_indices],
            "node": ids[id_indices],
            "root": ids[id_indices[roots]],
        }
    )
