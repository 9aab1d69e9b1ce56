"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a cosine similarity of at least ``t`` means a distance of at most ``r = sqrt(2 - 2t)``.
Each vector is assigned to the Voronoi cell of its nearest pivot (as a ``resident``). If ``x`` is within
``r`` of a vector in another cell, the triangle inequality gives ``d(x, that pivot) <= d(x, own pivot) + 2r``.
The hyperplane bisecting the two pivots also separates the two vectors, so it is within ``r`` of ``x``.
A vector probes the higher-numbered cells that pass both filters (as a ``visitor``). Each pair is therefore
compared in exactly one cell, and cells are joined independently.

Pivot choice affects only the cost, never the result: the more clustered the vectors, the fewer probes.
Uniformly distributed high-dimensional vectors probe most cells, as in any exact method.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import with_component
from riskloom.llm.tasks import Columns, digest, flatten_list_array, map_groups
from riskloom.llm.tiles import assign_tiles, link_tiles, link_exact_duplicates
from riskloom.operators.joins import splittable_join
from riskloom.sources.scratch import materialize, temporary_tables

# Floating-point tolerance for the cell pruning filters; it can only add probes.
_TOLERANCE = 1e-6
_CELL_KEY = ["space", "cell"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    cell_size: int = 1024,
    max_pivots: int = 2048,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id).
    Similarity is computed in double precision. Each label gets one pivot per ``cell_size`` distinct
    vectors, up to ``max_pivots``; larger cells are split into more tiles.

    Rows are never linked if the label is null, or if the vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths never match. Duplicate rows count separately and link
    to each other. A null id is never ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    space = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    rows = embeddings.select(
        "vec_id",
        F.when(is_valid, digest(F.concat(space, vector.cast("string")))).alias("key"),
        space.alias("space"),
        "embedding",
    )
    with temporary_tables(embeddings.sparkSession) as store:
        rows = store(rows)
        valid_rows = rows.filter("key IS NOT NULL")
        by_vector = valid_rows.groupBy("key", "space", "embedding")
        vectors = store(
            by_vector.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        cell_assignments = store(
            _assign_cells(
                vectors.drop("id", "copies"),
                math.sqrt(2 - 2 * threshold),
                cell_size,
                max_pivots,
            )
        )
        tiles = assign_tiles(
            cell_assignments.withColumn("load", F.lit(1)), _CELL_KEY, cell_size
        )
        links = store(
            link_tiles(
                tiles.join(vectors.drop("space"), "key"),
                _CELL_KEY,
                partial(_cosine_match_mask, threshold),
            )
        )

        links = links.unionByName(link_exact_duplicates(vectors))
        degrees = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        with_degrees = splittable_join(
            valid_rows.select("vec_id", "key"), degrees, ["key"], "left"
        ).fillna(0, "n_links")
        clustered = with_component(with_degrees, "vec_id", links, store).select(
            "vec_id", "n_links", "component_id"
        )
        invalid_rows = rows.filter("key IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        is_representative = F.coalesce(
            F.col("vec_id") == F.col("component_id"), F.lit(False)
        )
        return materialize(
            clustered.unionByName(invalid_rows).withColumn("kept", is_representative)
        )


def _assign_cells(
    vectors: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Assign each vector its home and probe cells. Pivots are replicated per slice of their space, not broadcast."""
    n_slices = F.ceil(F.count("*") / cell_size)
    slice_counts = vectors.groupBy("space").agg(n_slices.alias("n_slices"))
    sliced = splittable_join(vectors, slice_counts, ["space"]).withColumn(
        "slice", F.pmod(F.xxhash64("key"), "n_slices")
    )
    pivots = (
        sliced.filter(F.col("slice") < max_pivots)
        .groupBy("space", "n_slices", F.col("slice").alias("pivot"))
        .agg(F.min_by("embedding", "key").alias("embedding"))
        .select(
            "space",
            "pivot",
            "embedding",
            F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"),
        )
    )
    vectors_and_pivots = sliced.select(
        "space", "slice", "key", "embedding"
    ).unionByName(pivots, allowMissingColumns=True)
    schema = "space string, cell long, key binary, resident boolean, visitor boolean"
    return map_groups(
        vectors_and_pivots,
        ["space", "slice"],
        partial(_assign_group_cells, radius),
        schema,
    )


def _assign_group_cells(radius: float, group: pa.Table) -> Columns:
    pivots = group.filter(group["pivot"].is_valid()).sort_by("pivot")
    vectors = group.filter(group["pivot"].is_null())
    matrix = _to_scaled_matrix(pa.concat_tables([pivots, vectors]))
    centres, points = np.split(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), [pivots.num_rows]
    )

    sq_distances = np.maximum(2 - 2 * points @ centres.T, 0)
    home_cells = sq_distances.argmin(axis=1)
    min_sq_distances = sq_distances.min(axis=1, keepdims=True)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * centres[home_cells] @ centres.T, 0))
    triangle_mask = (
        np.sqrt(sq_distances) <= np.sqrt(min_sq_distances) + 2 * radius + _TOLERANCE
    )
    hyperplane_mask = (
        sq_distances - min_sq_distances <= 2 * pivot_distances * radius + _TOLERANCE
    )
    vector_indices, cells = np.nonzero(
        triangle_mask
        & hyperplane_mask
        & (np.arange(len(centres)) >= home_cells[:, None])
    )
    return {
        "space": vectors["space"].take(vector_indices),
        "cell": cells,
        "key": vectors["key"].take(vector_indices),
        "resident": cells == home_cells[vector_indices],
        "visitor": np.ones(len(vector_indices), bool),
    }


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two. The scaling is exact and keeps squares in range."""
    matrix = (
        flatten_list_array(table["embedding"])[0]
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_match_mask(
    threshold: float, residents: pa.Table, visitors: pa.Table
) -> np.ndarray:
    left = _to_scaled_matrix(residents)
    right = _to_scaled_matrix(visitors)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= threshold
    )
