"""Test main-text extraction on synthetic websites."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starreel.llm.page_tree import parse_page
from starreel.llm.wrappers import extract_main_text, extract_articles, match_trees
from tests.llm.corpus import mutate_text, sort_rows, random_text
from tests.support.tables import sorted_rows

BOILERPLATE_NOTICE = "This long notice stands on every single page of the site. " * 12

# No tag or class identifies the boilerplate, so it can only be detected by comparing pages.
NON_SEMANTIC_LAYOUT = f"""<div><a href=/>Home</a> <a href=/x>{{aside}}</a></div>{{optional}}
<div class=c2><h1>{{title}}</h1><div>Print this page</div>{{body}}<p>Thanks for reading.
<ul><li><a href=/next>{{aside}}</a></ul></div>
<div class=c3><div><p>{{aside}}</div><div><p>{{aside}}!</div></div><div><p>{BOILERPLATE_NOTICE}</div>"""

SEMANTIC_LAYOUT = """<html><head><title>Site</title><style>p {{}}</style></head><body class=has-sidebar>
<header><h1>Site</h1></header><nav>{aside}</nav><form><main>{optional}<article class="tag-social">
<header><h1>{title}</h1></header><div class=topAd>{aside}</div>{body}<p hidden>{aside}
<section id=comments><article><p>{aside}</article></section><footer>{aside}</footer></article>
<aside>{aside}</aside></main></form><script>say("</p>")</script><!-- {aside} -->"""

SECTIONED_LAYOUT = """<div><h1>{title}</h1></div>{optional}<div class=text>{sections}</div>
<div class=cookie-notice>{aside}</div>"""


def render_page(rng, layout: str, blocks: list[str]) -> str:
    return layout.format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        sections="".join(f"<section><p>{block}</p></section>" for block in blocks[1:]),
        aside=random_text(rng, 8),
        optional=rng.choice(["", "<div class=c1><div>Sale today</div></div>"]),
    )


def article(rng) -> list[str]:
    return [
        random_text(rng, 5),
        *(random_text(rng, 30) for _ in range(rng.randint(2, 5))),
    ]


@pytest.mark.parametrize(
    ("layout", "count"),
    [
        (NON_SEMANTIC_LAYOUT, 8),
        (SEMANTIC_LAYOUT, 8),
        (SEMANTIC_LAYOUT, 1),
        (SECTIONED_LAYOUT, 8),
    ],
    ids=["unmarked", "marked", "alone", "sectioned"],
)
def test_extracts_articles_without_boilerplate(rng, layout, count):
    articles = [article(rng) for _ in range(count)]
    pages = [parse_page(render_page(rng, layout, blocks)) for blocks in articles]
    assert extract_articles(pages) == ["\n\n".join(blocks) for blocks in articles]


def test_near_duplicates_and_shared_lines_are_not_treated_as_boilerplate(rng):
    original = article(rng)
    near_duplicates = [
        [*original[:-1], mutate_text(rng, original[-1], n % 2)] for n in range(20)
    ]
    with_shared_line = [[*article(rng), "A common line."] for _ in range(3)]
    for articles in (
        near_duplicates,
        with_shared_line,
        near_duplicates + with_shared_line,
    ):
        pages = [
            parse_page(render_page(rng, SEMANTIC_LAYOUT, blocks)) for blocks in articles
        ]
        assert extract_articles(pages) == ["\n\n".join(blocks) for blocks in articles]


def test_tree_matching_preserves_order_and_prefers_larger_match():
    left = parse_page(
        "<div></div><div><ul></ul><table></table></div><section></section>"
    )
    right = parse_page(
        "<section></section><div><ul></ul><ol></ol><table></table></div>"
    )
    weight, pairs = match_trees(left.nodes[0], right.nodes[0])
    assert weight == 8
    assert [(left.nodes.index(a), right.nodes.index(b)) for a, b in pairs] == [
        (0, 0),
        (2, 2),
        (3, 3),
        (4, 5),
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p><b>a &amp;amp; b&#233;<br>c<p>d\n\te<i>f</i></p>g",
            "a &amp; bé c\n\nd ef\n\ng",
        ),
        ("<p>a<script>b</script> c <span class=ad>d</span><button>e</button>", "a c"),
        (
            "<article><ul><li>a<li><p>b<li>c</ul><table><td>d<td>e",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("plain <![odd]> text &#" + "9" * 5000, "plain text �"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["inline", "silent", "lists", "no article", "invalid", "deep"],
)
def test_extracts_text_from_malformed_html(html, text):
    assert extract_articles([parse_page(html)]) == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <h1> <li> <td> <div> </div> <a> <svg> < & x".split())
    )
)
def test_parses_arbitrary_markup_without_error(fragments):
    pages = [
        parse_page("".join(sequence)) for sequence in (fragments, reversed(fragments))
    ]
    assert len(extract_articles(pages)) == 2


def test_handles_skewed_hosts_and_edge_case_rows(shuffling_spark, rng):
    articles = [article(rng) for _ in range(130)] + [
        [random_text(rng, 3) for _ in range(9000)]
    ]
    rows = [
        (
            n,
            f"https://Big.example:80/{n}",
            render_page(rng, NON_SEMANTIC_LAYOUT, blocks),
            "\n\n".join(blocks),
        )
        for n, blocks in enumerate(articles)
    ]
    rows += [
        (None, None, "<p>🎬", "🎬"),
        (500, "not a url", None, ""),
        (501, "", "", ""),
        rows[0],
    ]
    ddl = "page_id long, url string, html string, text string"
    pages_df = shuffling_spark.createDataFrame(rows, ddl).selectExpr(
        "*", "1 AS host", "2 AS cohort"
    )
    assert sorted_rows(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
