import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstrung.llm import html_extraction
from firstrung.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_content_blocks,
    fit_block_classifier,
    extract_main_text,
)
from firstrung.llm.min_cut import find_source_partition
from firstrung.llm.tables import read_corpus_table
from tests.llm.corpus import generate_prose, with_clashing_columns
from tests.support import make_df

PRIOR = list(PRIOR_WEIGHTS.values())

# All pages defined here are synthetic.
ONE, TWO, THREE, ASIDE = (
    " ".join(generate_prose(seed, length).split()) + "."
    for seed, length in enumerate([60, 45, 70, 25])
)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "About us")
)
ARTICLE_HTML = f"<h1>The title</h1><p>{ONE}</p><h2>Part two</h2><p>{TWO}<p>Yes.<ul><li>first<li>second</ul><p>{THREE}</p>"
BLOCKS = ["The title", ONE, "Part two", TWO, "Yes.", "first", "second", THREE]

LAYOUTS = {
    "landmarks": f"""
        <header><h1>Site</h1><nav>{MENU}</nav></header>
        <main><article>{ARTICLE_HTML}</article><section><article><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>
    """,
    "furniture inside the article": f"""
        <article>{ARTICLE_HTML.replace("<h2>", f'<div class="ad-slot">{ASIDE}</div><h2>')}<ul>{MENU}</ul>
        <form><p>{ASIDE}<input><button>Go</button></form><div id="comments"><p>{ASIDE * 30}</div></article>
    """,
    "names only": f"""
        <div id="header">{ASIDE}</div><div class="cookieNotice"><p>{ASIDE}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="comment-list"><p>{ASIDE * 30}</div><div class="sidebar"><p>{ASIDE}</div>
        <div id="footer">{ASIDE}</div>
    """,
    "no marks at all": f"""
        <div><ul>{MENU}</ul></div><div><div>{ASIDE}</div></div><div><div>{ARTICLE_HTML}</div></div><div>© Site</div>
    """,
    "unmarked comments": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Ann</b><p>{ASIDE}</div>' * 20}</div></div>",
    "comments under a heading": f"<article>{ARTICLE_HTML}<div><h3>99 Comments</h3>{f'<p>{ASIDE}' * 99}</div></article>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "wrapped in a form": f"""
        <body class="ads"><form><div class="sidebar-layout"><nav>{MENU}</nav><div>{ARTICLE_HTML}</div></div></form>
    """,
    "sections": f"""
        <article><header>{ARTICLE_HTML.replace("</h1>", "</h1></header><section>").replace("<h2>", "</section><section><h2>")}
    """,
}

HTML_FRAGMENTS = "< > </ <! -- = \" ' & # x / <p> </p> <a <li> <td> <tr> <svg> </a> </svg> <h1> <main>".split()


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_classifier(
        read_corpus_table(spark, sample_dir, "pages"), sample_pages=100
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_content_from_unseen_layouts(fitted, layout):
    assert fitted != PRIOR
    assert (
        extract_content_blocks(LAYOUTS[layout], fitted)
        == extract_content_blocks(LAYOUTS[layout], PRIOR)
        == BLOCKS
    )


@pytest.mark.parametrize(
    "story",
    [
        '<h1>{}</h1><div class="x"><p>{}</div><div class="ad">Buy.</div><div class="x"><p>{}</div><div class="x"><p>{}',
        '<div class="lead"><h1>{}</h1><p>{}</div><div class="rest"><p>{}<p>{}',
        "<h2>{}</h2><p>{}<blockquote><p>{}</blockquote><p>{}<div>",
        "<h1>{}</h1><div>{}</div><div>{}</div><div>{}",
    ],
)
@pytest.mark.parametrize("repeats", [2, 12])
def test_extracts_full_article_split_across_non_semantic_containers(
    fitted, story, repeats
):
    blocks = ["The title", ONE, " ".join([TWO] * repeats), "Yes."]
    page = f'<div><ul>{MENU}</ul></div><div id="a">{story.format(*blocks)}</div></div><div id="b"><p>{ASIDE}</div>'
    assert extract_content_blocks(page, fitted) == blocks


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41; &copy c &unknown; 1 < 2",
            ["a &lt; b éA © c &unknown; 1 < 2"],
        ),
        ("<p>un<b>bro</b>ken<br>line \n\t end", ["unbroken line end"]),
        ('<p>a<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->b', ["ab"]),
        (
            '<P TITLE="a > b">one<p hidden>no<p style="display: none">no<p>two',
            ["one", "two"],
        ),
        ("<p><b>two<br><p>three</b>!", ["two", "three!"]),
        (
            "<p>a<svg><title>no</title><text>no</text></svg><svg/>b<select><option>no</select>c",
            ["abc"],
        ),
        (f"<p>&#{'9' * 5000}; &#0000000065;", ["\ufffd A"]),
        ('<p>cut off <a href="', ["cut off"]),
        ("<p>cut off <!-- here", ["cut off"]),
    ],
)
def test_parses_markup_like_a_browser(html, expected):
    assert (
        extract_content_blocks(f"<title>no</title><article>{html}", PRIOR) == expected
    )


def test_smoothing_keeps_link_block_between_content_blocks(monkeypatch):
    link = '<div><a href="/x">the full report</a></div>'
    page = f'<div><p>{ONE}</p>{link}<p>{TWO}</p></div><div><a href="/">Home</a></div>'
    assert extract_content_blocks(page, PRIOR) == [ONE, "the full report", TWO]
    monkeypatch.setattr(html_extraction, "_smoothness", lambda blocks: [])
    assert extract_content_blocks(page, PRIOR) == [ONE, TWO]


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-9, 9) for _ in range(8)]
    edges = [
        (u, v, rng.randint(1, 5))
        for u, v in rng.sample(list(combinations(range(8), 2)), 10)
    ]

    def cut_cost(source_nodes):
        unary_cost = sum(
            abs(score)
            for node, score in enumerate(scores)
            if (score > 0) != (node in source_nodes)
        )
        return unary_cost + sum(
            capacity
            for u, v, capacity in edges
            if (u in source_nodes) != (v in source_nodes)
        )

    all_subsets = (
        set(nodes) for size in range(9) for nodes in combinations(range(8), size)
    )
    assert find_source_partition(scores, edges) == min(all_subsets, key=cut_cost)


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block == block.strip() != ""
        for block in extract_content_blocks("".join(fragments), PRIOR)
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        len(extract_content_blocks("<article>" + "<p>A line." * 30_000, PRIOR))
        == 30_000
    )
    assert (
        len(extract_content_blocks("<article>" + "<div><b>A line." * 20_000, PRIOR))
        == 20_000
    )
    assert extract_content_blocks(
        "<b><article>" + "<i>" * 50_000 + "</b>" * 50_000 + "A line.", PRIOR
    ) == ["A line."]


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Only a menu</nav>"),
        (None, "Plain text."),
        (4, LAYOUTS["table"]),
    ]
    pages = with_clashing_columns(
        make_df(spark, [*rows, rows[-1]], "page_id long, html string")
    )
    texts = pages.select(
        extract_main_text("html", fit_block_classifier(pages))
    ).collect()
    assert sorted(text for text, in texts) == [
        "",
        "",
        "",
        "Plain text.",
        *["\n\n".join(BLOCKS)] * 2,
    ]
    assert fit_block_classifier(pages.limit(0)) == PRIOR
    assert pages.limit(0).select(extract_main_text("html")).collect() == []
