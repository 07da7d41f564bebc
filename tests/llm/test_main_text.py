"""Tests for main-text extraction on synthetic websites."""

import pytest

from tests.llm.corpora import create_pages_df, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm import main_text
from tillstar.llm.html_lines import FURNITURE, extract_page_lines
from tillstar.llm.main_text import extract_main_text, find_shared_lines


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;\n d<br>e<p>&#x1F600;",
            ["a &amp; bc d", "e", "😀"],
        ),
        (
            "<title>t</title><script>var p='</p>'</script><style>p{}</style><!-- <p>x -->a<p hidden>h",
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><div>a</div><aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            "<p>outside</p><article><header><h1>t</h1></header><p>a</p><div class='adBox'>x</div></article>",
            ["t", "a"],
        ),
        (
            "<article><p>a</p><section id='comments'><article><p>first!</p></article></section></article>",
            ["a"],
        ),
        (
            "<div class='page has-sidebar'><h2 id='related-work'>t</h2><div class='side-menu'>m</div></div>",
            ["t"],
        ),
        (
            "<ul><li class='ad'>x<li>a</ul><div><a href='/'>Home</a> | <a href='/x'>More</a></div>",
            ["a"],
        ),
        ("<form><div>menu</div><article><p>a</p></article></form>", ["a"]),
        (
            "<p>a <span class='share'>x</span>b</p></div></b><![odd[ c ]]><p>1 < 2",
            ["a b", "1 < 2"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_lines_and_flags_boilerplate(html, expected):
    assert [
        line.text for line in extract_page_lines(html) if line.role != FURNITURE
    ] == expected


def make_non_semantic_html(section: str, lines: list[str]) -> str:
    """Wrap the lines in a template that can only be detected by its repetition across pages."""
    return "".join(
        f"<div>{line}</div>"
        for line in ["Welcome", f"All about {section}", *lines, "Call us", "Welcome"]
    )


@pytest.mark.parametrize("tile_pages", [128, 2])
def test_page_diff_detects_template_per_section(
    spark, no_shortcuts, monkeypatch, tile_pages
):
    monkeypatch.setattr(main_text, "TILE_PAGES", tile_pages)
    bodies = {
        page_id: [generate_text(page_id, 9), generate_text(-page_id - 1, 9)]
        for page_id in range(30)
    }
    bodies[7].insert(1, "Welcome")
    sections = {page_id: ("cats", "dogs", "fish")[page_id % 3] for page_id in bodies}
    rows = [
        (
            page_id,
            f"https://Pets.example:80/{sections[page_id]}/{page_id}",
            make_non_semantic_html(sections[page_id], body),
        )
        for page_id, body in bodies.items()
    ]
    rows += [
        (30, "https://other.example/cats/1", make_non_semantic_html("cats", ["alone"]))
    ]
    expected = [
        *("\n".join(lines) for lines in bodies.values()),
        "Welcome\nAll about cats\nalone\nCall us\nWelcome",
    ]
    assert [
        row[2]
        for row in to_sorted_tuples(extract_main_text(create_pages_df(spark, rows)))
    ] == expected


def test_duplicate_is_not_used_as_reference_page(spark):
    bodies = {"a/1": "story", "a/1?ref=x": "story", "a/0": "before", "b": "after"}
    rows = [
        (page_id, f"http://a.example/{path}", make_non_semantic_html("x", [body]))
        for page_id, (path, body) in enumerate(bodies.items())
    ]
    assert to_sorted_tuples(find_shared_lines(create_pages_df(spark, rows))) == [
        (page_id, reference_id, [0, 1, 3, 4])
        for page_id, reference_id in enumerate([2, 2, 0, 0])
    ]


def test_removes_template_from_duplicates_spanning_multiple_tiles(spark, no_shortcuts):
    duplicate_ids = range(2 * main_text.TILE_PAGES + 3)
    story_html = make_non_semantic_html("x", ["story"])
    rows = [
        (
            page_id,
            f"http://a.example/a?ref={page_id}",
            "<nav>Menu</nav>" * (page_id % 3) + story_html,
        )
        for page_id in duplicate_ids
    ]
    rows += [
        (1000, "http://a.example/b", make_non_semantic_html("x", ["other"])),
        (1001, "http://b.example/a", story_html),
    ]
    texts = [
        row[2]
        for row in to_sorted_tuples(extract_main_text(create_pages_df(spark, rows)))
    ]
    assert texts == ["story"] * len(duplicate_ids) + [
        "other",
        "Welcome\nAll about x\nstory\nCall us\nWelcome",
    ]
    shared_lines = [
        (page_id, 1000, [i + page_id % 3 for i in (0, 1, 3, 4)])
        for page_id in duplicate_ids
    ]
    assert to_sorted_tuples(find_shared_lines(create_pages_df(spark, rows))) == [
        *shared_lines,
        (1000, 0, [0, 1, 3, 4]),
        (1001, None, []),
    ]


def test_reference_page_search_skips_pages_containing_full_text(spark, monkeypatch):
    monkeypatch.setattr(main_text, "TILE_PAGES", 2)
    bodies = {page_id: ["story", f"reply {page_id}"] for page_id in range(15)} | {
        0: ["far"],
        8: ["story"],
        14: ["near"],
    }
    rows = [
        (page_id, f"http://a.example/{page_id:02}", make_non_semantic_html("x", body))
        for page_id, body in bodies.items()
    ]
    rows += [
        (15, "http://b.example/1", "<div>story</div>"),
        (16, "http://b.example/2", make_non_semantic_html("x", ["story"])),
    ]
    reference_ids = {
        row[0]: row[1]
        for row in to_sorted_tuples(find_shared_lines(create_pages_df(spark, rows)))
    }
    assert (reference_ids[8], reference_ids[15]) == (14, None)
    assert (
        to_sorted_tuples(extract_main_text(create_pages_df(spark, rows)))[8][2]
        == "story"
    )


def test_keeps_article_paragraphs_shared_with_reference_page(spark):
    html = "<nav>Menu {0}</nav><article><p>Quoted</p><p>Own {0}</p><div>Tell a friend</div></article><footer>F</footer>"
    pages_df = create_pages_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", html.format(page_id))
            for page_id in (1, 2)
        ],
    )
    assert to_sorted_tuples(extract_main_text(pages_df))[0][2] == "Quoted\nOwn 1"
    assert (
        to_sorted_tuples(extract_main_text(pages_df, trust_markup=False))[0][2]
        == "Menu 1\nOwn 1"
    )


def test_extracts_text_from_edge_case_rows(spark):
    long_body = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, "http://a.example/1", None),
        (2, None, "<p>no url"),
        (3, "::", ""),
        (None, "a.example/z", make_non_semantic_html("x", ["z"])),
    ]
    rows += [(4, "http://a.example/4", make_non_semantic_html("x", ["twice"]))] * 2 + [
        (5, "http://a.example/44", make_non_semantic_html("x", long_body))
    ]
    texts = [
        row[2]
        for row in to_sorted_tuples(extract_main_text(create_pages_df(spark, rows)))
    ]
    assert texts == ["", "no url", "", "twice", "twice", "\n".join(long_body), "z"]
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
