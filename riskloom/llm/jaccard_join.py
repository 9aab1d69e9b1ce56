"""Exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Identical texts are deduplicated. :mod:`~riskloom.llm.prefix_index` computes each text's prefix signatures
   and prunes texts whose prefix overlaps no other document. Full shingle sets are built only for the rest.
2. Each text is verified against the leader (the most typical text) of its family. Matches form a *core*: a
   cell known to be connected, so a million near duplicates cost only a million comparisons. The remaining
   texts form a second cell.
3. Each text probes the cells it shares a signature with, from the smaller family to the larger, and is verified
   against all their members in bounded-size tiles. Members of a cell are also compared pairwise, except in a core.
4. The connected components of the verified links are the duplicate clusters.

Sets are compared as 64-bit hashes of the shingles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import with_component
from riskloom.llm.prefix_index import index_texts
from riskloom.llm.prefix_signatures import shingle_sets
from riskloom.llm.similarity import Similarity
from riskloom.llm.tasks import (
    SLICE_BYTES,
    Columns,
    digest,
    flatten_list_array,
    to_list_array,
    map_texts,
    sanitize_text,
)
from riskloom.llm.tiles import assign_tiles, link_tiles, link_exact_duplicates
from riskloom.operators.frames import union_by_name
from riskloom.operators.joins import splittable_join
from riskloom.session import run_concurrently, tuned
from riskloom.sources.scratch import Store, materialize, temporary_tables

# Approximate shingle count and maximum text count for each side of a tile.
TILE_SHINGLES = 1 << 18
TEXTS_PER_TILE = 1024

# Limit the Arrow batch size: each batch is held both off-heap and in Python, and Spark's default allows 64 MB.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * SLICE_BYTES)}
_MATRIX_COLUMNS = 2048
_CELL_MEMBER_COLUMNS = ("key", "id", "copies", "load", "shingles")


def find_near_duplicate_texts(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its duplicate cluster).

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    ``count_links`` adds ``n_links``, the number of other rows linked directly. This requires comparing all
    pairs within each group of near duplicates, so the cost is quadratic in the size of the largest group.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single
    shingle; null texts and texts without words have no shingles and are never linked. Each row is evaluated
    on its own text, so duplicate rows link to each other. A null id never identifies a cluster. Other columns
    are ignored, and empty input returns no rows.
    """
    with temporary_tables(docs.sparkSession) as store, tuned(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        clusters = _cluster_duplicates(
            docs, width, Similarity.of(threshold), count_links, store
        )
        count_columns = ["n_links"] if count_links else []
        return materialize(
            clusters.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "component_id",
                *count_columns,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_texts` cluster, preserving all columns.

    Exact duplicate rows are reduced to one. A null id is kept only if its cluster has no other id.
    Rows without words are always kept.
    """
    with temporary_tables(docs.sparkSession) as store, tuned(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        clustered = _cluster_duplicates(
            docs, width, Similarity.of(threshold), False, store
        ).filter("representative IS NOT NULL")
        flagged = clustered.selectExpr(
            "struct(key, doc_id) id",
            "key = representative AND doc_id <=> component_id stays",
        )
        duplicates = materialize(
            flagged.groupBy("id", "stays").count().filter("NOT stays OR count > 1")
        )

    join_key = F.struct(
        digest(sanitize_text()).alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
    keyed_docs = docs.select(join_key.alias("id"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicates, "id", "left_anti")
    repeated_representatives = duplicates.filter("stays")
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            splittable_join(
                keyed_docs, repeated_representatives, ["id"], "left_semi"
            ).dropDuplicates(["id"])
        )
    return deduplicated.select("row.*")


def _cluster_duplicates(
    docs: DataFrame, width: int, similarity: Similarity, count_links: bool, store: Store
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text()).withColumn(
        "key", digest(F.col("text"))
    )
    with temporary_tables(spark) as store_blocks:
        tables = index_texts(texts, width, similarity, store_blocks)
        members, prefixes = run_concurrently(
            spark, [partial(store, table) for table in tables]
        )

    # Unlike a join, a union and aggregate merges duplicate texts map-side, before the shuffle.
    texts_and_prefixes = union_by_name(
        [texts, prefixes.select("key", F.struct("*").dropFields("key").alias("prefix"))]
    )
    distinct_texts = texts_and_prefixes.groupBy("key").agg(
        F.min("doc_id").alias("id"),
        F.count("text").alias("copies"),
        *(F.first(name, ignorenulls=True).alias(name) for name in ("text", "prefix")),
    )
    candidates = distinct_texts.filter("prefix IS NOT NULL OR copies > 1")
    passthrough_columns = ["key", "id", "copies", "prefix"]
    shingled = store(
        map_texts(
            candidates,
            partial(_shingle_batch, width),
            "shingles array<long>",
            passthrough_columns,
        ).filter("size(shingles) > 0")
    )

    cell_assignments = store(
        _assign_home_cells(
            shingled.filter("prefix IS NOT NULL"),
            similarity,
            with_cores=not count_links,
        )
    )
    home_rows = cell_assignments.selectExpr(
        *_CELL_MEMBER_COLUMNS,
        "rank.cell",
        "true AS resident",
        "NOT rank.cell.core AS visitor",
    )
    probe_rows = store(_assign_probe_cells(cell_assignments)).selectExpr(
        "*", "false AS resident", "true AS visitor"
    )
    tiles = assign_tiles(home_rows.unionByName(probe_rows), ["cell"], TILE_SHINGLES)
    links = store(
        link_tiles(tiles, ["cell"], partial(_jaccard_match_mask, similarity))
    ).unionByName(link_exact_duplicates(shingled))

    if count_links:
        degrees = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        members = splittable_join(members, degrees, ["key"], "left").fillna(
            0, "n_links"
        )
    leader_links = cell_assignments.filter("rank.cell.core").selectExpr(
        "key", "id", "leader AS other"
    )
    return with_component(
        members, "doc_id", union_by_name([links, leader_links]), store
    )


def _shingle_batch(width: int, part: pa.RecordBatch) -> Columns:
    return {"shingles": to_list_array(*shingle_sets(part["text"], width))}


def _assign_home_cells(
    shingled: DataFrame, similarity: Similarity, with_cores: bool
) -> DataFrame:
    """Assign each text its family's ``leader`` and a ``rank`` struct of the family's load and the text's ``cell``."""
    texts = shingled.select("*", "prefix.*").withColumn(
        "load", F.greatest("size", F.lit(TILE_SHINGLES // TEXTS_PER_TILE))
    )
    families = texts.groupBy("family").agg(
        F.min(F.struct("rarer", "key", "size", "shingles")).alias("leader"),
        F.sum("load").alias("family_load"),
    )
    overlap = F.size(F.array_intersect("shingles", "leader.shingles")).cast("long")
    is_core = F.lit(with_cores) & similarity.reached(
        overlap, F.col("size"), F.col("leader.size")
    )
    rank = F.struct(
        "family_load", F.struct("family", is_core.alias("core")).alias("cell")
    ).alias("rank")
    with_leaders = splittable_join(texts, families, ["family"])
    return with_leaders.select(
        *_CELL_MEMBER_COLUMNS, "signatures", rank, F.col("leader.key").alias("leader")
    )


def _assign_probe_cells(cell_assignments: DataFrame) -> DataFrame:
    """Pair each text with every higher-ranked ``cell`` that shares one of its signatures."""
    postings = cell_assignments.select(
        "key", "rank", F.explode("signatures").alias("signature")
    )
    signature_cells = postings.select(
        "signature", F.col("rank").alias("host")
    ).distinct()
    probes = (
        splittable_join(postings, signature_cells, ["signature"])
        .filter("rank < host")
        .select("key", "host.cell")
    )
    return (
        probes.repartition("key")
        .distinct()
        .join(cell_assignments.select(*_CELL_MEMBER_COLUMNS), "key")
    )


def _jaccard_match_mask(
    similarity: Similarity, residents: pa.Table, visitors: pa.Table
) -> np.ndarray:
    """Return a boolean mask of the pairs that meet the Jaccard threshold.

    Exact overlaps are computed by multiplying incidence matrices over the shingles common to both sides.
    """
    shingles, bounds = flatten_list_array(
        pa.chunked_array([*residents["shingles"].chunks, *visitors["shingles"].chunks])
    )
    sizes = np.diff(bounds)
    n_left = residents.num_rows
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    is_shared = (np.bincount(shingle_ids, row_indices < n_left) > 0) & (
        np.bincount(shingle_ids, row_indices >= n_left) > 0
    )
    row_indices = row_indices[is_shared[shingle_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    order = np.argsort(col_indices)
    row_indices = row_indices[order]
    col_indices = col_indices[order]
    n_columns = is_shared.sum()

    overlaps = np.zeros((n_left, len(sizes) - n_left), np.int64)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(col_indices, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return similarity.reached(overlaps, sizes[:n_left, None], sizes[None, n_left:])
