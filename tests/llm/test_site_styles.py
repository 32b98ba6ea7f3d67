"""Test that main text extraction recovers known articles from synthetic pages."""

import math
from collections import Counter
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpora import collect_multiset, prose
from trailmill.llm.page_outline import Outline
from trailmill.llm.site_styles import extract_main_text, site_style_trees


def pages(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows).coalesce(2)
    return df.withColumns(
        {name: F.lit(name) for name in ("site", "text", "template", "salt")}
    )


def run_extraction(spark, rows, **options) -> Counter:
    pages_df = pages(spark, rows)
    return collect_multiset(
        extract_main_text(pages_df, site_style_trees(pages_df), **options)
    )


def article(seed: int, n_words: int = 30) -> tuple[str, str]:
    """Return an article's markup and its text."""
    title, *paragraphs = [
        prose(seed * 9 + n, n_words if n else 5) for n in range(2 + seed % 4)
    ]
    markup = f"<h1>{escape(title)}</h1>" + "".join(
        f"<p>{escape(text)}" for text in paragraphs
    )
    return markup, "\n\n".join(
        " ".join(block.split()) for block in [title, *paragraphs]
    )


def in_bare_boxes(markup: str, seed: int) -> str:
    """Wrap markup in non-semantic divs with rotating ads and a sidebar view counter."""
    sidebar = (
        "".join(f"<div>{prose(-n, 9)}</div>" for n in range(1, 6))
        + f"<div>{seed} views</div>"
    )
    return (
        f"<div>Home | News | About us</div><div><div>Buy product {seed % 3} today</div>"
        f"<div>{markup}</div></div><div>{sidebar}</div><div>{prose(7777, 200)}</div>"
    )


def in_a_table(markup: str, seed: int) -> str:
    return (
        f"<table><tr><td>Start<br>Archive<td class=c{seed}>{markup}<p class=x>Tell a friend."
        "<tr><td>All rights reserved.</table>"
    )


def wrap_in_boilerplate(markup: str, seed: int) -> str:
    tags = [
        "div class=cookie-notice",
        "header",
        "nav",
        "aside",
        "form",
        "div role=banner",
        "div",
    ]
    boilerplate = "".join(f"<{tag}>{prose(seed, 9)}</{tag.split()[0]}>" for tag in tags)
    comments = (
        f"<section id=comments><article><p>{prose(seed, 300)}</article></section>"
    )
    return f"{boilerplate}<article>{markup}<div class='ad top'>Offer {seed}</div></article>{comments}"


def test_style_tree_removes_boilerplate_without_semantic_markup(spark, at_any_scale):
    rows, expected = [], Counter()
    for host, layout, n_pages in [
        ("a.test", in_bare_boxes, 40),
        ("b.test", in_a_table, 2),
    ]:
        for seed in range(n_pages):
            markup, text = article(seed)
            url = (
                f"http://{host}/{seed}"
                if seed % 2
                else f"HTTPS://me@{host.upper()}:8/?{seed}"
            )
            rows.append((seed, url, layout(markup, seed)))
            expected[seed, url, text] = 1
    # Duplicate one page until it accounts for most of its site's pages.
    expected[rows[0][:2] + (article(0)[1],)] += 200
    assert run_extraction(spark, rows + rows[:1] * 200, trust_markup=False) == expected


def test_falls_back_to_markup_when_style_tree_is_uninformative(spark, small_blocks):
    markup, text = article(3)
    long_markup, long_text = article(2, 40_000)
    menu = "<div><a href=/>Home</a> <a href=/news>News</a></div>"
    cases = [
        (1, "http://alone.test/", wrap_in_boilerplate(markup, 1), text),
        (2, None, wrap_in_boilerplate(markup, 2), text),
        (None, "", f"{menu}<form><div>{markup}</div></form>", text),
        (3, "http://long.test", f"<main>{long_markup}", long_text),
        (4, "http://deep.test", "<div>" * 5000 + markup, text),
        (5, "http://empty.test", None, ""),
        (6, "http://empty.test", "", ""),
        (7, "http://empty.test", "<nav>Nothing but a menu</nav>", ""),
        *[(8, "http://copies.test", f"<nav>Menu</nav><div>{markup}</div>", text)] * 20,
    ]
    for seed in range(10, 20):
        markup, text = article(seed)
        cases.append(
            (seed, "http://comments.test", wrap_in_boilerplate(markup, seed), text)
        )
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert run_extraction(spark, [case[:3] for case in cases]) == expected


def test_importances_match_hand_computed_entropies(spark, small_blocks):
    bodies = ["<p>One. Same", "<p>Two. Same", "<p>Three<p>Four", "<h2>Five"]
    rows = [
        (1, "//a.test", f"<div id=top>Logo</div><div>{body}</div>") for body in bodies
    ]
    nodes = site_style_trees(pages(spark, rows)).collect()
    labels = {row.node: row.label for row in nodes}
    actual = {(labels.get(row.parent), row.label): row[4:] for row in nodes}
    assert actual == {
        (None, "page"): (4, 1, 0, None),
        ("page", "div.top"): (4, 1, 0, None),
        ("page", "div"): (4, 1, 0, None),
        ("div.top", "#text"): (4, 1, 0, 0),
        ("div", "#text"): (4, 3, 0.75, pytest.approx(1 - math.log(2, 4) / 6)),
    }


def test_empty_input_returns_no_rows(spark, small_blocks):
    assert not run_extraction(spark, [])


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("a &amp;amp; &#233;&#x1F642;&nbsp;\n b &am", ["a &amp; é🙂 b &am"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="long references"
        ),
        (
            "<p>un<b>bro</b>ken<br>line<p><b>open<P>last",
            ["unbroken line", "open", "last"],
        ),
        (
            '<script>a = "</p>"</SCRIPT ><style>p{}</style><title>t</title>x<!-- <p>y -->z',
            ["xz"],
        ),
        ('<div title="a > b">1 < 2<hr>3 <x</div>', ["1 < 2", "3"]),
        ("<div>a<div>b</div>c</span></div>d</p>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<button>b</button><svg/>c<i hidden>d</i><div style='display: none'>e</div>",
            ["ac"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><p>cut <a href='off",
            ["a", "b", "c", "cut"],
        ),
    ],
)
def test_extracts_visible_text_blocks_from_malformed_html(html, blocks):
    assert [text for _, text in Outline(html).blocks] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <li> <td> </tr> <b> </b> <hr> x y".split()
        )
    )
)
def test_arbitrary_nesting_preserves_text_and_order(parts):
    actual = "".join(text for _, text in Outline("".join(parts)).blocks)
    assert actual == "".join(filter(str.isalpha, parts))
