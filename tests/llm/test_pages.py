"""Tests for HTML parsing, line alignment and page differencing. All sites and pages are synthetic."""

import os
import random
from functools import cache

import numpy as np
import pytest

from riskloom.llm import page_differencing, page_neighbours
from riskloom.llm.alignment import longest_common_subsequence
from riskloom.llm.html_lines import page_lines
from riskloom.llm.page_differencing import extract_main_text, select_main_lines
from riskloom.operators.frames import create_local_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_is_a_longest_common_subsequence():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        return (
            1 + lcs_length(left[1:], right[1:])
            if left[0] == right[0]
            else max(lcs_length(left[1:], right), lcs_length(left, right[1:]))
        )

    rng = random.Random(14)
    for _ in range(500):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(14))) for _ in range(2)
        )
        positions, remaining = longest_common_subsequence(
            np.array(left), np.array(right)
        ).tolist(), iter(right)
        assert len(positions) == lcs_length(left, right) and positions == sorted(
            set(positions)
        )
        assert all(left[i] in remaining for i in positions)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<title>t</title><p>a &amp;lt; <B>b</b>c\n\t d<br>e &#x1F600;<p>1 < 2",
            ["a &lt; bc d e 😀", "1 < 2"],
        ),
        (
            '<script>x="</p><p>no"</SCRIPT><!-- <p>no --><p title="a>b">yes<style>p{',
            ["yes"],
        ),
        (
            "<header>no</header><nav><li>no<li>no</nav><p class='cookie-notice'>no<p>yes<footer>no",
            ["yes"],
        ),
        (
            "<p>no<article><header><h1>a</h1></header><p>b <button>no</button><div id=comments><p>no</div></article>no",
            ["a", "b"],
        ),
        (
            "<body class=nav-open><div class='has-sidebar'><a href=/>no</a><p>see <a href=/>this</a><p hidden>no",
            ["see this"],
        ),
        (
            "<form><main><p>yes</p><aside><article>no</article></aside></main></form></div></div>",
            ["yes"],
        ),
        ("<div>" * 50_000 + "deep" + "<a b='" * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_selects_main_lines_from_markup_alone(page, lines):
    assert select_main_lines(page_lines(page), shared=()) == lines


def test_removes_section_boilerplate_across_runs_and_partitions(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(page_differencing, "RUN_PAGES", 7)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, expected = [], []
    for i in range(120):
        host = f"site{i % 3}.example"
        section = ("news", "blog", "help", "shop")[i % 4]
        html = wrap_in_divs(
            f"Welcome to {host}",
            f"All {section}",
            f"Story {i}",
            "Read on",
            f"End {i}",
            "Rights reserved",
        )
        rows.append(
            (i, f"https://{host.upper() if i % 2 else host}/{section}/{i}#top", html)
        )
        expected.append((i, f"Story {i}\n\nEnd {i}", 4, 2))
    assert (
        collect_sorted_rows(extract_main_text(make_pages_df(spark, rows)).drop("url"))
        == expected
    )


def test_preserves_text_of_duplicates_incidental_repeats_and_edge_case_rows(spark):
    cases = [
        (1, "http://a.example/1", wrap_in_divs("Menu", "Twice"), "Twice"),
        (1, "http://a.example/1", wrap_in_divs("Menu", "Twice"), "Twice"),
        (2, "http://a.example/1?print", wrap_in_divs("Menu", "Twice"), "Twice"),
        (
            3,
            "http://a.example/3",
            wrap_in_divs("Menu", "Quote", "Three"),
            "Quote\n\nThree",
        ),
        (
            4,
            "http://a.example/4",
            wrap_in_divs("Menu", "Quote", "Four"),
            "Quote\n\nFour",
        ),
        (5, "http://alone.example/", wrap_in_divs("Menu", "Five"), "Menu\n\nFive"),
        (
            6,
            "http://b.example/6",
            "<article><p>Six<p>Both<div>Print this</div>",
            "Six\n\nBoth",
        ),
        (
            7,
            "http://b.example/7",
            "<article><p>Seven<p>Both<div>Print this</div>",
            "Seven\n\nBoth",
        ),
        (8, "http://b.example/8", None, ""),
        (9, None, wrap_in_divs("Menu", "Nine"), "Menu\n\nNine"),
        (
            None,
            "",
            wrap_in_divs("Menu", "long " * 100_000),
            "Menu\n\n" + "long " * 99_999 + "long",
        ),
    ]
    pages_df = make_pages_df(spark, [case[:3] for case in cases])
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "url", "text"
    ) == sort_rows((*case[:2], case[3]) for case in cases)
    assert (
        extract_main_text(pages_df, use_markup=False).filter("page_id = 6").first().text
        == "Six"
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize("stamped", [False, True])
def test_removes_boilerplate_and_keeps_content_across_many_page_versions(
    spark, stamped
):
    content_by_path = {
        f"story?v={i}": ["Story", f"Seen {i} times"] if stamped else ["Story"]
        for i in range(20)
    }
    content_by_path |= {"about": ["About us"], "terms": ["Our terms"]}
    rows = [
        (i, f"http://a.example/{path}", wrap_in_divs("Menu", *lines))
        for i, (path, lines) in enumerate(content_by_path.items())
    ]
    expected = [
        (i, "\n\n".join(lines), 1, 2)
        for i, lines in enumerate(content_by_path.values())
    ]
    assert (
        collect_sorted_rows(extract_main_text(make_pages_df(spark, rows)).drop("url"))
        == expected
    )


def brute_force_page_diffs(site):
    """Compare all page pairs and yield each path with its unshared text, shared line count and neighbour count."""
    paths = sorted(site)
    for i, path in enumerate(paths):
        candidates = sorted(
            (
                path.split("?")[0] == other_path.split("?")[0],
                -len(os.path.commonprefix([path, other_path])),
                abs(j - i),
                other_path,
            )
            for j, other_path in enumerate(paths)
        )
        alignments = (
            set(
                longest_common_subsequence(
                    np.array(site[path]), np.array(site[other_path])
                )
            )
            for *_, other_path in candidates
        )
        neighbour_alignments = [
            alignment
            for alignment in alignments
            if 0 < len(alignment) < len(site[path])
        ][:2]
        shared_positions = (
            set.intersection(*neighbour_alignments) if neighbour_alignments else set()
        )
        text = "\n\n".join(
            str(line)
            for position, line in enumerate(site[path])
            if position not in shared_positions
        )
        yield path, text, len(shared_positions), len(neighbour_alignments)


@pytest.mark.parametrize("block_entries", [page_neighbours.BLOCK_ENTRIES, 64])
def test_selects_nearest_usable_neighbours_across_entire_host(
    spark, monkeypatch, settings, block_entries
):
    monkeypatch.setattr(page_differencing, "RUN_PAGES", 7)
    monkeypatch.setattr(page_neighbours, "BLOCK_ENTRIES", block_entries)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(9)
    page_generators = {
        "menus": lambda i: [rng.randrange(40), 100 + i],
        "copies": lambda i: [1, 2] if rng.random() < 0.97 else [1, 100 + i],
        "stubs": lambda i: rng.choices([[1, 2], [1, 2, 100 + i], [2, 1]], [20, 80, 2])[
            0
        ],
        "mixed": lambda i: rng.choices(range(4), k=rng.randrange(1, 9)),
    }
    sites = {
        f"http://{kind}{n_paths}.example/": {
            f"{rng.randrange(n_paths) if i % 140 else i}?v={i}": generate_page(i)
            for i in range(1, 151)
        }
        for kind, generate_page in page_generators.items()
        for n_paths in (1, 3, 500)
    }
    rows = [
        (0, host + path, wrap_in_divs(*lines))
        for host, site in sites.items()
        for path, lines in site.items()
    ]
    expected = [
        (host + path, *rest)
        for host, site in sites.items()
        for path, *rest in brute_force_page_diffs(site)
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)).drop("page_id")
    ) == sort_rows(expected)
