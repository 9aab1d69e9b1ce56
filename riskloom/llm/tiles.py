"""Pairwise comparison of a cell's build-side and probe-side records, in bounded tiles regardless of cell size."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import find_component_roots
from riskloom.llm.tasks import Columns, map_groups
from riskloom.operators.joins import splittable_join

Linker = Callable[[pa.Table, pa.Table], np.ndarray]


def assign_tiles(df: DataFrame, cell_cols: Sequence[str], tile_load: int) -> DataFrame:
    """Replicate each record to the tiles (``tile_row``, ``tile_column``) of its cell that need it.

    Each record has a ``key``, a ``load`` and two flags. Build-side (``resident``) records are hashed into tile
    rows and probe-side (``visitor``) records into tile columns, each with a total load of about ``tile_load``.
    Records on both sides must also be compared with each other; they get dedicated columns that mirror the
    rows, and only tiles on or above the diagonal are generated.
    """
    is_build = F.col("resident")
    is_probe = F.col("visitor")

    def count_buckets(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least("load", F.lit(tile_load))).otherwise(0))
            / tile_load
        ).cast("int")

    def make_tile(row: Column, column: Column, in_row: bool) -> Column:
        return F.struct(
            row.alias("tile_row"),
            column.alias("tile_column"),
            F.lit(in_row).alias("in_row"),
        )

    grid_shapes_df = df.groupBy(*cell_cols).agg(
        count_buckets(is_build).alias("n_rows"),
        count_buckets(~is_build).alias("n_guest_columns"),
        F.bool_or(is_build & is_probe).alias("mutual"),
    )
    joined_df = splittable_join(
        df,
        grid_shapes_df.filter("n_rows > 0 AND (mutual OR n_guest_columns > 0)"),
        cell_cols,
    )
    n_rows = F.col("n_rows")
    n_probe_only_columns = F.col("n_guest_columns")
    bucket = F.pmod(
        F.xxhash64("key", F.lit("tile")),
        F.when(is_build, n_rows).otherwise(n_probe_only_columns),
    ).cast("int")
    columns = F.sequence(
        F.when(F.col("mutual"), bucket).otherwise(n_rows),
        n_rows + n_probe_only_columns - 1,
    )
    rows = F.sequence(F.lit(0), F.when(is_build, bucket).otherwise(n_rows - 1))
    probe_column = F.when(is_build, bucket).otherwise(n_rows + bucket)
    assignments = F.concat(
        F.when(
            is_build,
            F.transform(columns, lambda column: make_tile(bucket, column, True)),
        ).otherwise(F.array()),
        F.when(
            is_probe, F.transform(rows, lambda row: make_tile(row, probe_column, False))
        ).otherwise(F.array()),
    )
    passthrough_cols = [
        name for name in df.columns if name not in ("resident", "visitor", "load")
    ]
    return joined_df.select(*passthrough_cols, F.inline(assignments))


def link_tiles(
    tiles_df: DataFrame, cell_cols: Sequence[str], linked: Linker
) -> DataFrame:
    """Apply ``linked``, which returns a Boolean match matrix of build by probe records, to every tile.

    Pairs are aggregated within the task and never shuffled. For each ``key`` with a link in the tile, return its
    ``id``, its connected component's root in that tile (``other``), and the sum of its matches' ``copies`` (``n_links``).
    """
    group_cols = [*cell_cols, "tile_row", "tile_column"]
    return map_groups(
        tiles_df,
        group_cols,
        partial(_summarise_tile_links, linked),
        "key binary, id long, other binary, n_links long",
    )


def link_exact_duplicates(distinct_df: DataFrame) -> DataFrame:
    """Return links between exact duplicates, which are never compared, in the output schema of :func:`link_tiles`."""
    return distinct_df.filter("copies > 1").selectExpr(
        "key", "id", "key AS other", "copies - 1 AS n_links"
    )


def _summarise_tile_links(linked: Linker, tile: pa.Table) -> Columns:
    build_side = tile.filter(tile["in_row"])
    probe_side = tile.filter(pc.invert(tile["in_row"]))
    if not build_side.num_rows or not probe_side.num_rows:
        return {"key": [], "id": [], "other": [], "n_links": []}
    records = pa.concat_tables([build_side, probe_side]).select(["key", "id", "copies"])
    keys = records["key"].combine_chunks().dictionary_encode()
    nodes = keys.indices.to_numpy().astype(np.intp)
    distinct_records = records.take(np.unique(nodes, return_index=True)[1])
    copies = distinct_records["copies"].to_numpy()

    left, right = np.nonzero(linked(build_side, probe_side))
    left = nodes[left]
    right = nodes[build_side.num_rows + right]
    if tile["tile_row"][0] == tile["tile_column"][0]:
        left, right = left[left < right], right[left < right]
    n_links = np.bincount(left, copies[right], len(copies)) + np.bincount(
        right, copies[left], len(copies)
    )
    linked_nodes = np.flatnonzero(n_links)
    return {
        "key": keys.dictionary.take(linked_nodes),
        "id": distinct_records["id"].take(linked_nodes),
        "other": keys.dictionary.take(
            find_component_roots(len(copies), left, right)[linked_nodes]
        ),
        "n_links": n_links[linked_nodes].astype(np.int64),
    }
