"""Extract the main text of web pages by diffing each page against the pages with the nearest URLs.

Nearby pages on a site share a template. Each page's lines are aligned, by longest common subsequence,
with those of its partners: the two pages on the same host with the nearest paths. Lines shared with both
are removed. Two partners are used because a single neighbour often shares a paragraph by chance.

Diffing cannot detect boilerplate that varies between pages, such as adverts and comments, and a host may
have only one page. The result is therefore refined using the markup; see :func:`select_main_lines`.

Partners are the nearest pages across the whole host. They are found in up to three passes, each limited to pages
that could still have a nearer partner. The passes search pages adjacent in URL order, then pages that share a line,
then all usable pages. Only line hashes are sorted and compared, in runs of bounded length, so no task holds a whole host.
"""

import os
import re
from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskloom.llm.alignment import longest_common_subsequence
from riskloom.llm.html_lines import ARTICLE, PAGE, PROSE_TAGS, Line, page_lines
from riskloom.llm.page_neighbours import SEARCH_MODES, find_nearest_neighbours
from riskloom.llm.tasks import (
    Columns,
    lengths_to_offsets,
    digest,
    flatten_list_array,
    map_groups,
    map_texts,
    sanitize_text,
)
from riskloom.llm.words import to_python_strings
from riskloom.operators.frames import create_local_df, union_by_name
from riskloom.operators.joins import splittable_join
from riskloom.sources.scratch import Store, materialize, temporary_tables

# Each page is diffed against the nearest ``MAX_PARTNERS`` usable pages on its host. A pass checks ``NEIGHBOUR_WINDOW``
# candidates on either side; any value of at least ``MAX_PARTNERS`` gives the same result.
MAX_PARTNERS = 2
NEIGHBOUR_WINDOW = 4

RUN_PAGES = 256

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)", re.IGNORECASE
)
_HEADING_TAGS = ("h1", "h2", "h3")


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_shared_lines`` and ``n_partners``. Text blocks are separated by a
    blank line. If ``use_markup`` is false, the text consists of all unshared lines. A neighbour is not used as a
    partner if it contains all of the page's lines (a duplicate) or none of them (a different template).

    Null HTML yields empty text. A page whose URL has no host has no partners. Every input row produces an
    output row, and duplicate rows count as one page; other columns are ignored.
    """
    rows = pages.select("page_id", "url", sanitize_text("html"))
    url = sanitize_text("url")
    rows = rows.select(
        "*",
        url.alias("address"),
        digest(F.concat(F.sha2(url, 256), "text")).alias("key"),
    )
    with temporary_tables(pages.sparkSession) as store:
        fingerprints = map_texts(
            rows,
            _fingerprint_pages,
            "host string, path string, lines array<long>",
            ["key"],
        )
        ranked = _rank_by_url(
            store(fingerprints.filter("host != ''").dropDuplicates(["key"])), store
        )
        shared = materialize(_find_shared_lines(ranked, store))
    joined = splittable_join(rows.drop("address"), shared, ["key"], "left").fillna(
        0, "n_partners"
    )
    output_schema = "text string, n_shared_lines int"
    extracted = map_texts(
        joined,
        partial(_extract_main_text_batch, use_markup),
        output_schema,
        ["page_id", "url", "n_partners"],
    )
    return extracted.select("page_id", "url", "text", "n_shared_lines", "n_partners")


def select_main_lines(lines: Sequence[Line], shared: Collection[int]) -> list[str]:
    """Return the lines whose indices are not in ``shared``, refined using the markup.

    Drops lines marked up as boilerplate, and everything outside ``<article>`` or ``<main>`` if the page has one.
    Bare links are dropped unless they are in an article. Article paragraphs are kept even if neighbours share them.
    """
    main_region = max(
        (context.region for _, context in lines if not context.furniture), default=PAGE
    )
    main_lines = []
    for line_idx, (text, context) in enumerate(lines):
        if context.furniture or context.region < main_region:
            continue
        is_article_prose = main_region == ARTICLE and context.block in PROSE_TAGS
        is_bare_link = (
            main_region != ARTICLE
            and context.link
            and context.block not in _HEADING_TAGS
        )
        if is_article_prose or not (line_idx in shared or is_bare_link):
            main_lines.append(text)
    return main_lines


def _fingerprint_pages(part: pa.RecordBatch) -> Columns:
    url_matches = [
        _URL.match(url.strip()) for url in to_python_strings(part["address"])
    ]
    pages = map(page_lines, to_python_strings(part["text"]))
    return {
        "host": [match[1].lower() for match in url_matches],
        "path": [match[2] for match in url_matches],
        "lines": [
            [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
            for lines in pages
        ],
    }


def _rank_by_url(fingerprints: DataFrame, store: Store) -> DataFrame:
    """Rank pages in URL order. Duplicates share an ``outline`` hash, and query-string variants share a ``base`` hash."""
    position_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_pages = store(
        fingerprints.orderBy("host", "path", "key").withColumns(position_columns)
    )
    # Collects only one row per sorted partition.
    partition_stats = sorted(
        sorted_pages.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    start_ranks = lengths_to_offsets(
        [count for _, _, count in partition_stats]
    ).tolist()
    rank_offsets = [
        (part, start - min_serial)
        for (part, min_serial, _), start in zip(partition_stats, start_ranks)
    ]
    ranked = sorted_pages.join(
        F.broadcast(
            create_local_df(
                fingerprints.sparkSession, rank_offsets, "part int, shift long"
            )
        ),
        "part",
    )
    ranked = ranked.select(
        "key", "host", "path", "lines", (F.col("serial") + F.col("shift")).alias("rank")
    )
    base_path = F.substring_index("path", "?", 1)
    return ranked.withColumns(
        {"outline": F.xxhash64("host", "lines"), "base": F.xxhash64(base_path)}
    )


def _find_shared_lines(ranked: DataFrame, store: Store) -> DataFrame:
    """Return ``key``, ``shared`` and ``n_partners`` for every page that has a partner."""

    def diff_runs(runs: DataFrame) -> DataFrame:
        schema = (
            "key binary, rank long, shared array<int>, n_partners int, settled boolean"
        )
        return store(
            map_groups(runs.drop("outline", "base"), ["run"], _diff_pages, schema)
        )

    pass_results = [diff_runs(_with_adjacent_pages(ranked))]
    for build_index in (_index_pages_by_line, _index_usable_partners):
        unresolved = (
            pass_results[-1]
            .filter("NOT settled")
            .select("rank", F.lit(True).alias("asks"))
        )
        if unresolved.isEmpty():
            break
        entries = build_index(
            ranked.join(unresolved, "rank", "left").fillna(False, "asks")
        )
        pass_results.append(
            diff_runs(
                _with_indexed_neighbours(
                    ranked, find_nearest_neighbours(entries, NEIGHBOUR_WINDOW, store)
                )
            )
        )
    return (
        union_by_name(pass_results)
        .filter("settled AND n_partners > 0")
        .select("key", "shared", "n_partners")
    )


def _with_adjacent_pages(ranked: DataFrame) -> DataFrame:
    """Assign each page to its ``run`` with adjacent ranks in ``near``, and replicate it to other runs within the window."""
    runs = F.sequence(
        F.expr(f"greatest(rank - {NEIGHBOUR_WINDOW}, 0) div {RUN_PAGES}"),
        F.expr(f"(rank + {NEIGHBOUR_WINDOW}) div {RUN_PAGES}"),
    )
    windows_sql = f"array(sequence(rank - 1, rank - {NEIGHBOUR_WINDOW}), sequence(rank + 1, rank + {NEIGHBOUR_WINDOW}))"
    neighbour_ranks = F.expr(f"if(run = rank div {RUN_PAGES}, {windows_sql}, NULL)")
    return ranked.withColumn("run", F.explode(runs)).withColumn("near", neighbour_ranks)


def _index_pages_by_line(pages: DataFrame) -> DataFrame:
    """Build an inverted index with one posting list of pages per (host, line)."""
    return pages.withColumn("line", F.explode(F.array_distinct("lines"))).withColumn(
        "list", F.xxhash64("host", "line")
    )


def _index_usable_partners(pages: DataFrame) -> DataFrame:
    """Build one posting list per unresolved ``outline``, containing its pages and all of their usable partners.

    Only pages fully contained in several of their candidates reach this pass. Duplicates share one scan of the host.
    """
    query_pages = pages.filter("asks").withColumn("list", F.col("outline"))
    query_lines = query_pages.select(
        "host", "list", F.col("lines").alias("wanted")
    ).dropDuplicates(["list"])
    match_count_sql = "aggregate(lines, 0, (matched, line) -> matched + int(get(wanted, matched) <=> line))"
    candidates = splittable_join(
        pages.withColumn("asks", F.lit(False)), query_lines, ["host"]
    )
    usable_partners = candidates.filter(
        f"arrays_overlap(lines, wanted) AND {match_count_sql} < size(wanted)"
    )
    return query_pages.unionByName(usable_partners.drop("wanted"))


def _with_indexed_neighbours(ranked: DataFrame, found: DataFrame) -> DataFrame:
    """Co-locate each page and its neighbours in the page's ``run``; ``near`` holds the nearest ranks across its lists."""
    windows = (
        F.slice(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list(name))), step > 0),
            1,
            NEIGHBOUR_WINDOW,
        )
        for name, (step, _) in SEARCH_MODES.items()
    )
    run_members = (
        found.withColumn("run", F.expr(f"rank div {RUN_PAGES}"))
        .repartition("run")
        .groupBy("run", F.col("rank").alias("page"))
        .agg(F.array(*windows).alias("near"))
        .withColumn(
            "rank", F.explode(F.array_union(F.array("page"), F.flatten("near")))
        )
        .groupBy("run", "rank")
        .agg(
            F.first(F.expr("if(rank = page, near, NULL)"), ignorenulls=True).alias(
                "near"
            )
        )
    )
    return splittable_join(run_members, ranked, ["rank"])


def _diff_pages(run: pa.Table) -> Columns:
    """Align each page with its best candidates in ``near``. Mark it ``settled`` if no unseen page can be better."""
    ranks, hosts, paths, neighbour_ranks = (
        run[name].to_pylist() for name in ("rank", "host", "path", "near")
    )
    hashes, bounds = flatten_list_array(run["lines"])
    lines = np.split(hashes, bounds[1:-1])
    query_indices = np.flatnonzero(run["near"].is_valid().to_numpy())
    row_lookup = {
        (host, rank): idx for idx, (host, rank) in enumerate(zip(hosts, ranks))
    }
    shared, n_partners, resolved = [], [], []
    for page in query_indices.tolist():
        windows = [
            [
                row_lookup[hosts[page], rank]
                for rank in window
                if (hosts[page], rank) in row_lookup
            ]
            for window in neighbour_ranks[page]
        ]
        distances = {
            other: (
                *_path_distance(paths[page], paths[other]),
                abs(ranks[other] - ranks[page]),
                ranks[other],
            )
            for other in set().union(*windows)
        }
        # The last page in a full window gives a lower bound on the distance to any page beyond it.
        lower_bounds = [
            (include_variants, *distances[window[-1]][1:])
            for window, (_, include_variants) in zip(windows, SEARCH_MODES.values())
            if len(window) == NEIGHBOUR_WINDOW
        ]
        alignments = []
        for other in sorted(distances, key=distances.get):
            aligned = longest_common_subsequence(lines[page], lines[other])
            if 0 < len(aligned) < len(lines[page]):
                alignments.append(set(aligned.tolist()))
            if len(alignments) == MAX_PARTNERS:
                lower_bounds = [
                    bound for bound in lower_bounds if bound < distances[other]
                ]
                break
        shared.append(sorted(set.intersection(*alignments)) if alignments else [])
        n_partners.append(len(alignments))
        resolved.append(not lower_bounds or len(lines[page]) < 2)
    id_columns = {name: run[name].take(query_indices) for name in ("key", "rank")}
    return {
        **id_columns,
        "shared": shared,
        "n_partners": n_partners,
        "settled": resolved,
    }


def _path_distance(path: str, other: str) -> tuple[bool, int]:
    """Return a sort key favouring longer common prefixes. Query-string variants would share the article, so they sort last."""
    return path.partition("?")[0] == other.partition("?")[0], -len(
        os.path.commonprefix([path, other])
    )


def _extract_main_text_batch(use_markup: bool, part: pa.RecordBatch) -> Columns:
    texts = []
    shared_per_page = [set(shared or ()) for shared in part["shared"].to_pylist()]
    for lines, shared in zip(
        map(page_lines, to_python_strings(part["text"])), shared_per_page
    ):
        unshared = (
            line.text for line_idx, line in enumerate(lines) if line_idx not in shared
        )
        texts.append(
            "\n\n".join(select_main_lines(lines, shared) if use_markup else unshared)
        )
    return {
        "text": texts,
        "n_shared_lines": [len(shared) for shared in shared_per_page],
    }
