"""Detect short benchmark items inside long documents using only built-in Spark functions.

Containment is the fraction of an item's shingles that occur in a document. Jaccard-based MinHash banding
cannot detect it: a 15-word item inside 20,000 words has a similarity near zero. Instead, only the item is
reduced to a bottom-k MinHash sketch, and each document's hashes are streamed against all sketches. The
matched fraction of a sketch estimates containment regardless of document size.

Items are bucketed by size in powers of two. Each bucket has its own ``k``, slightly above the number of
missing shingles allowed for its largest item. A contained item cannot miss more sketch hashes than that,
so there are no false negatives. Candidates are verified by exact containment on the shingle strings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.similarity import Similarity
from riskloom.operators.joins import splittable_join
from riskloom.sources.scratch import Store, materialize, temporary_tables

# Sketch hashes beyond the allowed misses, so that a common phrase alone does not produce a candidate.
EXTRA_SKETCH_HASHES = 3

# Broadcast the benchmark's sketches and shingles up to this measured size; use a shuffle join above it.
BROADCAST_BYTES = 64 << 20

_ROW_BYTES = 64
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``threshold``.

    The output includes the numerator ``n_shared`` and denominator ``n_item_shingles``. Words are lowercased runs
    of letters and digits. An item with fewer than ``width`` words is a single shingle, and matches any document
    that contains those words consecutively.

    Null texts and texts without words never match. Duplicate rows count once; rows that share an id, including
    null, are evaluated independently by text. Other columns are ignored, and empty input returns no rows.
    """
    return _find_containment_matches(docs, benchmark, width, threshold).drop("row")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    contaminated = _find_containment_matches(docs, benchmark, width, threshold).select(
        "row"
    )
    keyed_docs = docs.select(_row_identity(), F.struct("*").alias("columns"))
    return keyed_docs.join(contaminated, "row", "left_anti").select("columns.*")


def _find_containment_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    min_containment = Similarity.of(threshold)
    texts = docs.select(_row_identity(), "text")
    with temporary_tables(docs.sparkSession) as store:
        items = store(_items(benchmark, width, min_containment))
        widths = sorted(
            row.width for row in items.select("width").distinct().collect()
        ) or [width]
        sketches = _build_sketches(items, min_containment)
        shingles = items.select("item", F.posexplode("shingles").alias("at", "shingle"))
        index_bytes = (
            shingles.agg(F.sum(F.octet_length("shingle") + _ROW_BYTES)).first()[0] or 0
        )
        if sketches.count() * _ROW_BYTES <= BROADCAST_BYTES:
            sketches = F.broadcast(sketches)
        if index_bytes <= BROADCAST_BYTES:
            shingles = F.broadcast(shingles)

        overlaps = _count_exact_overlaps(
            texts, _find_candidates(texts, sketches, widths, store), shingles, widths
        )
        verified = splittable_join(overlaps, items.drop("shingles"), ["item"]).filter(
            "n_shared >= size - may_miss"
        )
        return materialize(
            verified.select(
                "row",
                "row.doc_id",
                "item_id",
                "n_shared",
                F.col("size").alias("n_item_shingles"),
                (F.col("n_shared") / F.col("size")).alias("containment"),
            )
        )


def _row_identity() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "words", F.array_remove(F.split(F.lower("text"), _NON_WORD_PATTERN), "")
    ).drop("text")


def _map_shingles(width: int, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each shingle of the ``words`` column. Return null if there are no words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return F.when(
        F.size("words") > 0,
        F.transform(starts, lambda start: func(F.slice("words", start, width))),
    )


def _map_shingles_for_widths(
    widths: Sequence[int], func: Callable[[Column], Column]
) -> Column:
    """Concatenate the results of :func:`_map_shingles` for each shingle width used by the benchmark items."""
    return F.concat(*(_map_shingles(width, func) for width in widths))


def _join_words(words: Column) -> Column:
    return F.concat_ws(" ", words)


def _max_missing_shingles(size: str, share: Similarity) -> Column:
    return F.expr(
        f"{size} * {share.denominator - share.numerator} div {share.denominator}"
    )


def _items(benchmark: DataFrame, width: int, share: Similarity) -> DataFrame:
    tokenized = _with_words(benchmark.select("item_id", "text").distinct()).filter(
        "size(words) > 0"
    )
    item_width = F.least(F.size("words"), F.lit(width)).alias("width")
    return (
        tokenized.select(
            "item_id",
            item_width,
            F.array_distinct(_map_shingles(width, _join_words)).alias("shingles"),
        )
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "size": F.size("shingles").cast("long"),
            }
        )
        .withColumn("may_miss", _max_missing_shingles("size", share))
    )


def _build_sketches(items: DataFrame, share: Similarity) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the number of matches ``needed`` for a candidate."""
    bucketed = items.withColumn(
        "partition_top", F.expr("shiftleft(1L, int(ceil(log2(size))))")
    )
    k = F.least(
        _max_missing_shingles("partition_top", share) + EXTRA_SKETCH_HASHES,
        F.col("size"),
    )
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    bottom_k = F.slice(F.array_sort(hashes), 1, k.cast("int"))
    return bucketed.select(
        "item",
        (k - F.col("may_miss")).alias("needed"),
        F.posexplode(bottom_k).alias("at", "hash"),
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, widths: Sequence[int], store: Store
) -> DataFrame:
    hashes = _with_words(texts).select(
        "row", F.explode(_map_shingles_for_widths(widths, F.xxhash64)).alias("hash")
    )
    hits = (
        hashes.join(sketches, "hash")
        .groupBy("row", "item", "needed")
        .agg(F.collect_set("at").alias("hit"))
    )
    return store(hits.filter("size(hit) >= needed").select("row", "item"))


def _count_exact_overlaps(
    texts: DataFrame, candidates: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute ``n_shared`` for each candidate pair. A document is shingled once, however many pairs it is in."""
    candidate_docs = _with_words(
        texts.join(candidates.select("row"), "row", "left_semi")
    )
    doc_shingles = candidate_docs.select(
        "row", F.explode(_map_shingles_for_widths(widths, _join_words)).alias("shingle")
    )
    matches_by_pair = doc_shingles.join(shingles, "shingle").groupBy("row", "item")
    overlaps = matches_by_pair.agg(
        F.size(F.collect_set("at")).cast("long").alias("n_shared")
    )
    return overlaps.join(candidates, ["row", "item"], "left_semi")
