"""Tests that complete articles are extracted from page layouts the decision tree was not trained on."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changestats.llm.decision_tree import fit_tree
from changestats.llm.html_extraction import (
    default_block_classifier,
    extract_main_text,
    main_text,
    train_block_classifier,
)
from changestats.llm.queries import page_texts
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

BLOCK_CLASSIFIER = default_block_classifier()
FIRST = generate_text(1, 50)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 45)
ARTICLE = f"<h1>The title</h1><p>{FIRST}<p>Yes.<h2>More</h2><ul><li>one point<li>another</ul><p>{SECOND}</p>"
EXPECTED_TEXT = f"The title\n{FIRST}\nYes.\nMore\none point\nanother\n{SECOND}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">All topics</a></ul>'

LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}<footer>{NOISE}</footer></article>"
    f'<section id="comments"><article><p>{NOISE}</article></section></main><aside><p>{NOISE}</aside>',
    "named": f'<div class="cookie-notice"><p>{NOISE}</div><div class="post has-sidebar">{ARTICLE}'
    f'<div class="adSlot">{NOISE}</div><form><label>Your mail</label><button>Send</button></form></div><p>{NOISE}',
    "unnamed": f'<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>Made in 2001 by <a href="/">us</a></div>',
    "prose around": f"<div><p>{SECOND}</div><div id=content><div>{ARTICLE}</div><div><p>{NOISE}</div></div>",
    "inside a form": f"<form><div>{MENU}</div><article>{ARTICLE}</article><p>{NOISE}</p></form>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{MENU}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}",
            BLOCK_CLASSIFIER,
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;amp; b &lt;i&gt; &#233;&#x41; &copy &nosuch;",
            "a &amp; b <i> éA © &nosuch;",
        ),
        ("<p> a\n\t b<br>c <b>d<i>e</b>f <p>&nbsp;<p>g", "a b c def\ng"),
        ('<p>a<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --> b', "a b"),
        ('<p title="1 > 0">a <span hidden>no</span><span class="ad">no</span>b', "a b"),
        ('<p>a<p style="display: none">no<p>b <noscript><p>no</noscript>c', "a\nb c"),
        (
            '<p>see <a href="/">this page</a> for more, 1 < 2</div></b><![odd]>',
            "see this page for more, 1 < 2",
        ),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert main_text(f"<article>{markup}", BLOCK_CLASSIFIER) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;!-[]=\"' \n?x1",
                "<p>",
                "</p>",
                "<a href",
                "<![",
                "<!--",
                "<script>",
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n" not in main_text("".join(fragments), BLOCK_CLASSIFIER)


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, MENU),
        (4, ARTICLE),
        (4, ARTICLE),
        (None, "<div>" * 20_000 + ARTICLE * 1000),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, pages, "page_id bigint, html string"), "text", "result"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, EXPECTED_TEXT),
        (4, EXPECTED_TEXT),
        (None, "\n".join([EXPECTED_TEXT] * 1000)),
    ]
    assert collect_rows(
        extract_main_text(pages_df, BLOCK_CLASSIFIER), "page_id", "text", "result"
    ) == [(*row, "mine") for row in expected]
    assert collect_rows(extract_main_text(pages_df.limit(0), BLOCK_CLASSIFIER)) == []


def test_decision_tree_learns_rule_and_prunes_noise():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 2] <= 0.7)
    tree = fit_tree(
        features[:400],
        labels[:400] ^ (np.arange(400) % 100 == 0),
        max_depth=8,
        min_gain=1,
    )
    assert tree.tests() == 2 and tree.describe("xyz").startswith("if x <= 0.")
    assert np.mean([tree.predict(row) for row in features[400:]] == labels[400:]) > 0.97


def test_trains_block_classifier_on_custom_data(spark):
    feature_schema = "words bigint, link_words bigint, kind string, region string"
    rows = [
        (
            "p",
            block_no,
            block_no * 7 % 60 + 1,
            0,
            "other",
            "unmarked",
            block_no * 7 % 60 > 39,
        )
        for block_no in range(60)
    ]
    blocks_df = make_dataframe(
        spark, rows, f"page string, block_no bigint, {feature_schema}, is_main boolean"
    )
    assert main_text(ARTICLE, train_block_classifier(blocks_df)) == FIRST
    assert (
        main_text(MENU, train_block_classifier(blocks_df.limit(0)))
        == "Home\nAll topics"
    )


def test_report_on_sample_data(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    texts = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(sample_dir, "pages")
    }
    actual = collect_by_id(
        page_texts(spark, sample_dir), "text", "n_chars", key="page_id"
    )
    assert actual == {page_id: (text, len(text)) for page_id, text in texts.items()}
