"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import Columns, map_batches
from riskloom.operators.joins import splittable_join
from riskloom.sources.scratch import Store

# Contract the graph until at most this many edges remain, then label it in a single task.
FINISHING_EDGES = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Nodes are indexed from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(edges: DataFrame, store: Store, depth: int = 0) -> DataFrame:
    """Label each ``key`` with its component's smallest id (``component_id``) and that node's key (``representative``).

    Edges are undirected, with binary endpoints ``key`` and ``other`` and the ``id`` of ``key``. Every node must
    appear as the ``key`` of an edge. Ties on id are broken by key, and null ids sort last.

    Each round relabels every node with its lowest-hash neighbour, which shrinks any graph by a constant factor.
    Skew from high-degree nodes is handled by partial aggregation and splittable joins.
    """
    edges = edges.select("key", "other", F.col("id").cast("long"))
    if edges.count() <= FINISHING_EDGES:
        return store(
            map_batches(
                edges.coalesce(1),
                _resolve_components_locally,
                "key binary, representative binary, component_id long",
            )
        )

    endpoints = edges.select(F.explode(F.array("key", "other")).alias("node"), "*")
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(endpoint, F.lit(depth)), F.col(endpoint).alias("name"))
            for endpoint in ("key", "other")
        )
    )
    node_id = F.when(F.col("node") == F.col("key"), F.col("id"))
    nodes = store(
        endpoints.groupBy("node").agg(
            F.min(min_endpoint)["name"].alias("name"), F.min(node_id).alias("id")
        )
    )
    for endpoint in ("key", "other"):
        edges = splittable_join(
            edges.withColumnRenamed(endpoint, "node"), nodes.drop("id"), ["node"]
        )
        edges = edges.drop("node").withColumnRenamed("name", endpoint)
    contracted_edges = edges.filter("key != other").selectExpr(
        "stack(2, key, other, other, key) AS (key, other)", "0 AS id"
    )
    components = connected_components(
        store(contracted_edges.distinct()), store, depth + 1
    ).selectExpr("key AS name", "representative")

    labelled = splittable_join(nodes, components, ["name"], "left")
    labelled = store(
        labelled.selectExpr(
            "node AS key", "id", "coalesce(representative, name) AS component"
        )
    )
    representatives = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")
    )
    labelled = splittable_join(labelled, representatives, ["component"])
    return store(
        labelled.selectExpr(
            "key", "first.key AS representative", "first.id AS component_id"
        )
    )


def with_component(
    members: DataFrame, id_column: str, edges: DataFrame, store: Store
) -> DataFrame:
    """Left-join the :func:`connected_components` labels on ``key``.

    Rows outside the graph get a null ``representative`` and their own id as ``component_id``.
    """
    labelled = splittable_join(
        members, connected_components(edges, store), ["key"], "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))


def _resolve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if not (batches := list(batches)):
        return
    # Nodes are indexed in order of first appearance, so after this sort the smallest index is the representative.
    edges = pa.Table.from_batches(batches).sort_by(
        [("id", "ascending"), ("key", "ascending")]
    )
    nodes = pa.concat_arrays(
        [*edges["key"].chunks, *edges["other"].chunks]
    ).dictionary_encode()
    node_indices = nodes.indices.to_numpy().astype(np.intp)
    roots = find_component_roots(len(nodes.dictionary), *np.split(node_indices, 2))
    _, first_edge_indices = np.unique(node_indices, return_index=True)
    yield {
        "key": nodes.dictionary,
        "representative": nodes.dictionary.take(roots),
        "component_id": edges["id"].combine_chunks().take(first_edge_indices[roots]),
    }
