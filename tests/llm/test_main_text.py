"""Test main text extraction on synthetic pages that the classifier was not trained on."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingestlib.llm import decision_tree, queries
from ingestlib.llm.decision_tree import Split
from ingestlib.llm.html_blocks import extract_blocks
from ingestlib.llm.main_text import (
    extract_main_text,
    build_labelled_examples,
    train_classifier,
)
from ingestlib.workspace import create_small_df
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import create_documents_df, prose, read_sample_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
TITLE, *PARAGRAPHS = ARTICLE = [
    "Harbour reopens after the storm",
    prose(1, 45),
    "Not yet.",
    prose(2, 70),
    prose(3, 18),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ["Home", "World news", "Sport", "About us"]
)
NOISE = prose(4, 35)
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1></header><nav><ul>{LINKS}</ul></nav><div role=alert>{NOISE}</div>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<form><label>{NOISE}</label><input></form>
        <footer>Filed under news</footer><article><p>{NOISE}</p></article></article></main>
        <aside><article><p>{NOISE}</p></article></aside><footer><p>{NOISE}</p></footer>""",
    "classes": f"""<body class="single comments-open"><div class="wrap has-sidebar"><div id="topMenu">{LINKS}</div>
        <div class="post tag-social"><h1>{TITLE}</h1><div class="ad-slot">{NOISE}</div>{BODY}</div>
        <div id="comments">{f'<div class="content"><p>{NOISE}</p></div>' * 9}</div></div>""",
    "meaningless classes": f"""<div class=a1><ul>{LINKS}</ul></div><div class=a2>{NOISE} <a href=/>OK</a></div>
        <div class=a3><div class=a4><h1>{TITLE}</h1>{BODY}</div><div class=a5><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div class=a6>{f'<div><a href=/>reader</a><p>{NOISE}</p></div>' * 5}</div>
        <div class=a7>All rights reserved</div>""",
    "misnamed frame": f"""<header><h1><a href=/>The Daily</a></h1></header><div class="content-sidebar-wrap">
        <div><h2 id="social-impact">{TITLE}</h2>{BODY}</div><div class=sidebar><p>{NOISE}</p></div></div>""",
    "unnamed comments inside": f"""<ul>{LINKS}</ul>
        <div><h1>{TITLE}</h1>{BODY}<div><div><b>reader</b><p>{NOISE}</p></div></div></div>""",
    "form around the page": f"<form><ul>{LINKS}</ul><div><h1>{TITLE}</h1>{BODY}</div><div>Terms of use</div></form>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h2>{TITLE}</h2>{BODY.replace('</p>', '')}<tr><td>Est. 1999</table>",
    "flat": f"<ul>{LINKS}</ul><h1>{TITLE}</h1>{BODY}<ul>{LINKS}</ul><p>All rights reserved</p>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(build_labelled_examples(spark))


def extract_block_texts(page: str) -> list[str]:
    return [block["text"] for block in extract_blocks(page)]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;amp; &#x41;&eacute; &lt;i&gt; </p>",
            ["a b &amp; Aé <i>"],
        ),
        (
            "<p>un<b>bro</b>ken<p><b>next<br>line<br> <br>block<br><p>last",
            ["unbroken", "next line", "block", "last"],
        ),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>x --><p>seen',
            ["seen"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p>c<button><div>d</div></button> e</p>',
            ["c e"],
        ),
        ("<div>a<div>b</div>c</div></span></div>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<![odd]>a<![if x]>b &#000000000065; &#" + "9" * 5000 + ";", ["ab A \ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("cut" + "<a b='" * 100_000, ["cut"]),
        (
            '<SCRIPT src="x"/><p title="a > b">one<svg/> two</P><script>never closed',
            ["one two"],
        ),
    ],
    ids=range(9),
)
def test_extracts_blocks(page, blocks):
    assert extract_block_texts(page) == blocks


def test_blocks_include_adjacent_block_features():
    first, second = extract_blocks(
        "<p><a href=/>ab</a> cd ef gh</p><p><a href=/>all linked</a></p>"
    )
    assert (first["words"], first["link_density"], first["prev_words"]) == (4, 0.25, 0)
    assert (
        first["next_words"],
        first["next_link_density"],
        second["prev_link_density"],
    ) == (2, 1, 0.25)


TAGS = "p a li td tr div h1 article nav form script svg button b br".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
            + ["<!", "<", "&#", " x "]
        )
    )
)
def test_parses_arbitrary_malformed_html(parts):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(parts))
    )


def test_extracts_article_from_unseen_layouts(spark, classifier):
    pages_df = create_documents_df(
        spark, [(0, name, page) for name, page in LAYOUTS.items()], PAGES_SCHEMA
    )
    assert dict(
        rows(extract_main_text(pages_df, classifier), "url", "text")
    ) == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE))


@pytest.mark.parametrize(
    ("around", "beside"),
    [("div", "id=comments"), ("div", "id=sidebar"), ("article", "id=x")],
)
def test_extracts_short_article_next_to_long_boilerplate(
    spark, classifier, around, beside
):
    page = f"{LINKS}<div><{around}><h1>{TITLE}</h1><p>Not yet.</{around}><div {beside}>{f'<p>{NOISE}' * 20}</div></div>"
    result_df = extract_main_text(
        create_documents_df(spark, [(1, None, page)], PAGES_SCHEMA), classifier
    )
    assert rows(result_df, "text") == [(f"{TITLE}\nNot yet.",)]


def test_accuracy_on_held_out_blocks(spark, classifier):
    prediction_sql = decision_tree.as_sql(classifier)
    assert (
        rows(
            build_labelled_examples(spark, seed=1),
            f"avg(int(is_main = {prediction_sql}))",
        )[0][0]
        > 0.97
    )
    assert all(
        feature in prediction_sql
        for feature in (
            "prev_words",
            "next_words",
            "prev_link_density",
            "next_link_density",
        )
    )


def test_tree_learns_known_rule_from_bounded_sample(spark):
    points = [(x, y, x > 4 and y <= 12) for x in range(20) for y in range(20)] * 3 + [
        (None, 1, True),
        (1, 1, None),
    ]
    labelled_df = create_small_df(spark, points, "x int, y int, label boolean")
    tree = decision_tree.fit(labelled_df, ["x", "y"], "label", max_rows=900)
    assert tree == Split("y", 12.5, Split("x", 4.5, False, True), False)
    assert decision_tree.fit(labelled_df.filter("false"), ["x", "y"], "label") is False


def test_edge_case_pages(spark, classifier):
    paragraphs = [prose(seed, 20) for seed in range(5000)]
    pages = [(1, None), (2, ""), (3, f"<nav>{LINKS}</nav>"), (None, "plain")]
    pages += [(4, "<p>twice"), (4, "<p>twice"), (5, "<p>".join(paragraphs))]
    expected_texts = ["", "", "", "plain", "twice", "twice", "\n".join(paragraphs)]
    result_df = extract_main_text(
        create_documents_df(
            spark, [(page_id, None, page) for page_id, page in pages], PAGES_SCHEMA
        ),
        classifier,
    )
    assert rows(result_df) == sort_nulls_first(
        (page_id, None, text, len(text))
        for (page_id, _), text in zip(pages, expected_texts)
    )
    assert (
        extract_main_text(
            create_documents_df(spark, [], PAGES_SCHEMA), classifier
        ).collect()
        == []
    )


def test_sample_pages(spark, medium_tables):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_sample_rows(medium_tables, "pages", "page_id", "url", "html")
    expected = sort_nulls_first(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    )
    assert rows(queries.page_main_texts(spark, medium_tables)) == expected
