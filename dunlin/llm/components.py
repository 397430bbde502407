"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import columns_to_numpy
from dunlin.llm.tables import ScratchDirectory
from dunlin.operators.skew import join_dimensions

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: ScratchDirectory, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every id in `edges` (doc_id, other) with the smallest id in its connected component.

    Each round relabels every node with its lowest-hash neighbour, which shrinks any graph, including long chains, by
    a constant factor. Rounds repeat until the remaining edge count fits in a single task.

    Returns a materialised DataFrame of (doc_id, component_id).
    """

    def find_components(edges: DataFrame, depth: int) -> DataFrame:
        endpoints = F.least("doc_id", "other").alias("doc_id"), F.greatest(
            "doc_id", "other"
        ).alias("other")
        edges = scratch.store(
            edges.select(*endpoints).filter("doc_id != other").distinct()
        )
        if edges.count() <= links_per_task:
            return scratch.store(
                edges.coalesce(1).mapInArrow(
                    _label_local_components, "doc_id long, component_id long"
                )
            )
        symmetric_edges = edges.unionByName(edges.toDF("other", "doc_id"))
        neighbours = symmetric_edges.select(
            "doc_id", F.explode(F.array("doc_id", "other")).alias("name")
        )
        min_hash_neighbour = F.min_by("name", F.xxhash64("name", F.lit(depth))).alias(
            "name"
        )
        labels = scratch.store(neighbours.groupBy("doc_id").agg(min_hash_neighbour))
        half_relabelled = (
            join_dimensions(edges, "doc_id", labels)
            .select("other", "name")
            .toDF("doc_id", "other")
        )
        contracted_edges = (
            join_dimensions(half_relabelled, "doc_id", labels)
            .select("other", "name")
            .toDF("doc_id", "other")
        )
        label_roots = find_components(contracted_edges, depth + 1).toDF("name", "root")
        node_roots = scratch.store(
            join_dimensions(labels, "name", label_roots).select(
                "doc_id", F.coalesce("root", "name").alias("root")
            )
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return scratch.store(
            join_dimensions(node_roots, "root", derived=[component_ids]).select(
                "doc_id", "component_id"
            )
        )

    return find_components(edges, 0)


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of a small graph in memory with a vectorised union-find.

    Attaches each root to its smallest adjacent root and compresses paths until every edge's endpoints share a root.
    """
    edge_arrays = [
        np.column_stack(columns_to_numpy(batch, "doc_id", "other")) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, nodes = np.unique(np.concatenate(edge_arrays).ravel(), return_inverse=True)
    roots = np.arange(len(ids))
    while ((left := roots[nodes[0::2]]) != (right := roots[nodes[1::2]])).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    yield pa.record_batch({"doc_id": ids, "component_id": ids[roots]})
