"""Find the nearest pages in posting lists of any length, skipping any number of duplicates and URL variants.

Each entry assigns a page, identified by ``rank``, to a posting ``list``. Duplicates share an ``outline``, and
query-string variants share a ``base``. Entries are range-partitioned, sorted and split into blocks. When a list spans
several blocks, only the few boundary entries that could be nearest to a page in another block are replicated to
those blocks, so no task holds a whole list.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import Columns, lengths_to_offsets, to_list_array, map_groups
from riskloom.operators.joins import build_lookup_table
from riskloom.sources.scratch import Store

BLOCK_ENTRIES = 1 << 17

# Maps each search mode to its direction and whether it includes query-string variants of the page.
SEARCH_MODES = {
    "before": (-1, False),
    "after": (1, False),
    "any_before": (-1, True),
    "any_after": (1, True),
}

_ENTRY_COLUMNS = ("list", "rank", "base", "outline")


def find_nearest_neighbours(entries: DataFrame, reach: int, store: Store) -> DataFrame:
    """Return each query entry's ``rank`` and its ``reach`` nearest ranks for each of ``SEARCH_MODES``.

    Query entries are those with ``asks`` set. Entries without any neighbours are omitted.
    """
    block = F.expr(f"monotonically_increasing_id() div {BLOCK_ENTRIES}")
    sorted_entries = store(
        entries.select(*_ENTRY_COLUMNS, "asks")
        .orderBy("list", "rank")
        .withColumn("block", block)
    )
    block_bounds = sorted_entries.groupBy("block").agg(
        F.array_distinct(F.array(F.min("list"), F.max("list"))).alias("lists")
    )
    boundary_lists = build_lookup_table(
        block_bounds.select("block", F.explode("lists").alias("list"))
    )
    schema = ", ".join(f"{name} long" for name in (*_ENTRY_COLUMNS, "lender"))
    boundary_entries = map_groups(
        sorted_entries.join(boundary_lists, boundary_lists.columns, "left_semi"),
        boundary_lists.columns,
        partial(_get_boundary_entries, reach),
        schema,
    )
    replicas = (
        boundary_entries.join(boundary_lists, "list")
        .filter("block != lender")
        .select(*_ENTRY_COLUMNS, F.lit(False).alias("asks"), "block")
    )
    schema = ", ".join(["rank long", *(f"{name} array<long>" for name in SEARCH_MODES)])
    return map_groups(
        sorted_entries.unionByName(replicas),
        ["block"],
        partial(_search_block, reach),
        schema,
    )


def _get_boundary_entries(reach: int, stretch: pa.Table) -> Columns:
    """Return the entries of a posting list segment that a search from either end can reach."""
    stretch = stretch.sort_by("rank")
    entries = list(
        enumerate(zip(stretch["base"].to_pylist(), stretch["outline"].to_pylist()))
    )
    # A search skips at most 2 * reach of these as variants and 2 * reach as duplicates, so 5 * reach is enough.
    indices = {
        idx
        for scan in (entries, reversed(entries))
        for idx in islice(_iter_reachable_entries(scan, reach), 5 * reach)
    }
    boundary_entries = stretch.take(sorted(indices))
    return {
        **{name: boundary_entries[name] for name in _ENTRY_COLUMNS},
        "lender": boundary_entries["block"],
    }


def _iter_reachable_entries(
    entries: Iterable[tuple[int, tuple[int, int]]], reach: int
) -> Iterator[int]:
    """Yield entry indices, skipping an entry if every search that accepts it already has ``reach`` similar matches."""
    base_counts = Counter()
    outline_counts = Counter()
    pair_counts = Counter()
    for idx, (base, outline) in entries:
        if (
            pair_counts[base, outline] < reach
            and max(base_counts[base], outline_counts[outline]) < 2 * reach
        ):
            base_counts[base] += 1
            outline_counts[outline] += 1
            pair_counts[base, outline] += 1
            yield idx


def _search_block(reach: int, block: pa.Table) -> Columns:
    block = block.sort_by([("list", "ascending"), ("rank", "ascending")])
    query_indices = np.flatnonzero(block["asks"].to_numpy())
    neighbours = {
        name: _search_neighbours(block, query_indices, reach, *mode)
        for name, mode in SEARCH_MODES.items()
    }
    has_neighbours = np.any([ranks[:, 0] >= 0 for ranks in neighbours.values()], axis=0)
    columns = {"rank": block["rank"].take(query_indices[has_neighbours])}
    for name, ranks in neighbours.items():
        columns[name] = to_list_array(
            ranks[ranks >= 0],
            lengths_to_offsets((ranks[has_neighbours] >= 0).sum(axis=1)),
        )
    return columns


def _search_neighbours(
    block: pa.Table,
    query_indices: np.ndarray,
    reach: int,
    step: int,
    include_variants: bool,
) -> np.ndarray:
    """Return one row of neighbour ranks per query entry, nearest first and padded with -1.

    Consecutive duplicates or excluded variants are skipped in a single step.
    """
    list_ids, ranks, bases, outlines = (
        block[name].to_numpy() for name in _ENTRY_COLUMNS
    )
    next_outline_pos = _next_distinct_positions(outlines, step)
    next_base_pos = _next_distinct_positions(bases, step)
    neighbours = np.full((len(query_indices), reach), -1)
    counts = np.zeros(len(query_indices), int)
    rows = np.arange(len(query_indices))
    cursors = query_indices + step
    while len(rows):
        is_active = (
            (cursors >= 0)
            & (cursors < len(list_ids))
            & (list_ids.take(cursors, mode="clip") == list_ids[query_indices[rows]])
        )
        is_active &= counts[rows] < reach
        rows = rows[is_active]
        cursors = cursors[is_active]
        is_duplicate = outlines[cursors] == outlines[query_indices[rows]]
        is_excluded_variant = (bases[cursors] == bases[query_indices[rows]]) & (
            not include_variants
        )
        is_match = ~(is_duplicate | is_excluded_variant)
        neighbours[rows[is_match], counts[rows[is_match]]] = ranks[cursors[is_match]]
        counts[rows[is_match]] += 1
        cursors = np.select(
            [is_excluded_variant, is_duplicate],
            [next_base_pos[cursors], next_outline_pos[cursors]],
            cursors + step,
        )
    return neighbours


def _next_distinct_positions(values: np.ndarray, step: int) -> np.ndarray:
    """For each position, return the next one in direction ``step`` that has a different value or is out of bounds."""
    run_ids = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    return (
        np.searchsorted(run_ids, run_ids, "right")
        if step > 0
        else np.searchsorted(run_ids, run_ids) - 1
    )
