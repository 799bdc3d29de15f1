"""Compute the connected components of a graph from its edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import Batches, rebatch_by_group
from feedgauge.llm.tables import broadcast_if_small, skew_join, stored

EDGE_SCHEMA = "id long, root long"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Given (``id``, ``root``) `edges`, map each non-root ``id`` to its ``root``, the smallest id in its component.

    Each task contracts its partition of the edges into star graphs. Until the stars are disjoint, each edge is
    redirected to its root's parent (pointer jumping), and the edges are repartitioned by id and contracted again. Path
    lengths halve per iteration, the edge count never grows, and a high-degree vertex's edges are never collected in one task.
    """

    def contract_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(batches, ["id"], links_per_task):
            ids, endpoint_indices = np.unique(
                np.concatenate([batch["id"], batch["root"]]), return_inverse=True
            )
            roots = ids[
                merge_labels(np.arange(len(ids)), *endpoint_indices.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"id": ids[ids != roots], "root": roots[ids != roots]}
            )

    edges = edges.select("id", "root")
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    star_edges = stored(
        edges.coalesce(num_partitions).mapInArrow(contract_to_stars, EDGE_SCHEMA)
    )
    while _has_conflicting_roots(star_edges):
        parents = (
            star_edges.groupBy("id")
            .agg(F.min("root").alias("parent"))
            .withColumnRenamed("id", "root")
        )
        root_updates = stored(star_edges.groupBy("root").count().join(parents, "root"))
        edges_with_parents = skew_join(
            star_edges, root_updates, ["root"], "count", "left"
        )
        redirected_edges = edges_with_parents.select(
            "id", F.coalesce("parent", "root").alias("root")
        )
        star_edges = stored(
            redirected_edges.repartition(num_partitions, "id")
            .sortWithinPartitions("id")
            .mapInArrow(contract_to_stars, EDGE_SCHEMA)
        )
    return star_edges


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the row's component, and ``kept``, true if that is the row's own id."""
    roots = broadcast_if_small(
        connected_components(edges).withColumnRenamed("id", id_column)
    )
    component_id = F.coalesce("root", id_column).alias("component_id")
    return df.join(roots, id_column, "left").select(
        *df.columns, component_id, F.isnull("root").alias("kept")
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`left`, `right`) index pair using union-find. Sets are labeled by their smallest index."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = left[labels_differ]
        right = right[labels_differ]
        merged = labels.copy()
        np.minimum.at(
            merged,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while not np.array_equal(labels := merged[merged], merged):
            merged = labels
    return labels


def _has_conflicting_roots(star_edges: DataFrame) -> bool:
    """Return whether any id has multiple roots, or is both a leaf and a root."""
    endpoints = star_edges.select("id", F.lit(True).alias("leaf")).union(
        star_edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.bool_or("leaf").alias("leaf")
    )
    return degrees.filter(F.col("leaf") & (F.col("links") > 1)).count() > 0
