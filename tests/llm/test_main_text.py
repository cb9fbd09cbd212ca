"""Tests for template inference and article extraction. The pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeweir.llm.html_tokens import Block, Page, Text
from lakeweir.llm.main_text import extract_main_text
from lakeweir.llm.queries import page_articles
from lakeweir.llm.templates import deduce_templates
from tests.llm.support import random_text, sample_rows
from tests.support import multiset, data_folder, create_df

PAGES_SCHEMA = "url string, html string"

# No semantic tag or CSS class identifies the article.
UNLABELLED_HTML = """<html><body><div class=a>The Daily Example, all the news since long ago</div>
<div class=b><a href=/>Home</a> <a href=/{n}>Page {n}</a></div>
<div class=c><div class=d><h1>{title}</h1>
<p>{first}<p>Tell a friend about this story<p>{second}</div>
<div class=e><div class=f>{remark}</div></div></div>
<div class=g>All rights reserved. Served in {n} ms</div></body></html>"""

TABLE_LAYOUT_HTML = """<table><tr><td><a href=/{n}>Page {n}</a><td><h1>{title}</h1><div><p>{first}
<div>Read next<ul><li><a href=/>Story {n}</a></ul></div><p>{second}</div>
<div>{remark}</div></table>"""

LABELLED_HTML = """<body class="has-sidebar"><form id=page><header><h1>Site</h1></header>
<div role=dialog class="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav>
<main><article class="post category-social"><header><h1>Caf&eacute; &amp; bar</h1></header>
<p>One <b>wo</b>rd,\n <a title="a > b" href=x>a link</a><br>and 1 < 2.<div class="ad">Buy now</div>
<script>if (a<b) write("<p>no")</script><!-- <p>hidden --><ul><li>x<li><a href=y>y</a></ul>
<p>End<span class=share>Share</span>&#33;<form><label>Mail <input></label></form>
<section id=comments><article><p>First comment, and a long one at that</p></article></section>
</article><aside>More</aside></main><footer>Imprint</footer></form>"""


def extract_articles(spark, rows, **options) -> list[str]:
    pages_df = create_df(
        spark, f"n int, {PAGES_SCHEMA}", *((n, *row) for n, row in enumerate(rows))
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, page in sample_rows("pages", "page_id", "url", "html"):
        article_html = re.sub(
            "</?b>", "", page[page.index("<article>") : page.index("</article>")]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))

    assert multiset(page_articles(spark, data_folder("sf0.01"))) == multiset(expected)


@pytest.mark.parametrize(
    "layout",
    [UNLABELLED_HTML, re.sub(" class=.", "", UNLABELLED_HTML), TABLE_LAYOUT_HTML],
)
def test_template_extracts_articles_without_semantic_markup(spark, layout):
    def generate_fields(n: int) -> dict[str, str]:
        body_length, comment_length = (2, 90) if n == 0 else (60, 8)
        lengths = {
            "title": 3,
            "first": body_length,
            "second": body_length,
            "remark": comment_length,
        }
        return {
            name: random_text(10 * n + k, size)
            for k, (name, size) in enumerate(lengths.items())
        }

    rows = [
        (f"https://News.example:80/{n}", layout.format(n=n, **generate_fields(n)))
        for n in range(12)
    ]
    expected = [
        "{title} {first} {second}".format(**generate_fields(n)) for n in range(12)
    ]
    templates_df = deduce_templates(create_df(spark, PAGES_SCHEMA, *rows[1:]))

    assert extract_articles(spark, rows, templates=templates_df) == expected
    assert extract_articles(spark, rows[:1]) != expected[:1]


def test_equivalence_classes_nest_and_require_consistent_token_order(spark):
    def build_page(n: int) -> str:
        headings = (
            ["<h2></h2>", "<h3></h3>"][:: 1 if n % 4 else -1] if n % 2 == 0 else []
        )
        items = "".join(f"<li>Price<p>{n}.{k}</p></li>" for k in range(1 + n % 3))
        return f"<div>{''.join(headings)}<ul>{items}</ul></div>"

    nodes = {token: node for token, node in Page(build_page(2)).tokens if node}
    pages = [("//shop.example", build_page(n)) for n in range(12)]
    classes_df = deduce_templates(create_df(spark, PAGES_SCHEMA, *pages))

    def get_class_label(row) -> str:
        class_nodes = [
            nodes[member.token] for member in row.tokens if member.token in nodes
        ]
        return " ".join(
            sorted(x.text if isinstance(x, Text) else x.tag for x in class_nodes)
        )

    classes_by_label = {get_class_label(row): row for row in classes_df.collect()}
    assert set(classes_by_label) == {"div ul", "Price li p"}
    assert (
        classes_by_label["Price li p"].parent_id == classes_by_label["div ul"].class_id
    )
    assert (
        classes_by_label["div ul"].parent_id is None
        and classes_by_label["div ul"].host == "shop.example"
    )


def test_extracts_text_from_edge_case_pages(spark):
    long_text = random_text(0, 40_000)
    cases = [
        (
            "http://one.example/",
            LABELLED_HTML,
            "Café & bar One word, a link and 1 < 2. x y End !",
        ),
        (None, None, ""),
        (None, "", ""),
        ("not a url", "just  text &lt;p&gt;", "just text <p>"),
        ("http://two.example/", "<nav>Menu</nav><footer>Only furniture</footer>", ""),
        (
            "http://three.example/",
            f"<P>{long_text}<p>cut off <a href='x",
            f"{long_text} cut off",
        ),
        (
            "http://four.example/",
            "<div>" * 3_000 + "deep" + "</span></b>" * 3_000,
            "deep",
        ),
        *[
            (
                "http://copies.example/",
                "<h1>Same</h1><p>on every page",
                "Same on every page",
            )
        ]
        * 9,
    ]

    assert extract_articles(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    extra_columns = {
        name: lit("mine")
        for name in ("host", "template_host", "template_tokens", "text")
    }
    pages_df = create_df(spark, PAGES_SCHEMA, ("u", "<p>a")).withColumns(extra_columns)

    assert multiset(extract_main_text(pages_df)) == multiset(
        [("u", "<p>a", "mine", "mine", "mine", "a")]
    )
    assert extract_main_text(create_df(spark, PAGES_SCHEMA)).collect() == []


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([*re.findall("<[^>]*>", LABELLED_HTML), *"<>/='\"& x", "<!--"])
    )
)
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    end_token_stack = []
    for token, node in Page("".join(fragments)).tokens:
        if isinstance(node, Block):
            end_token_stack.append(~token)
        elif node is None:
            assert end_token_stack.pop() == token
    assert not end_token_stack
