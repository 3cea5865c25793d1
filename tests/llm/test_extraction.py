"""Test main-text extraction on hand-written pages and held-out layouts. All pages are synthetic."""

import random
import time
from itertools import product

import numpy as np
import pytest

from ratingflow.llm import extraction
from ratingflow.llm.boosted_trees import BoostedTrees
from ratingflow.llm.dom import parse_pages
from ratingflow.llm.layouts import generate_page
from tests.llm.corpus import assert_passed_through, documents, sort_rows, random_text
from tests.llm.sites import TEMPLATES, render_page
from tests.support import create_df

PAGES_SCHEMA = "page_id bigint, html string"

TITLE = "The harbour reopens after the storm"
STORY = [
    "The harbour reopened on Monday, three weeks after a storm tore two of its piers loose and sank a dozen boats. "
    "Fishing crews were the first to go out, shortly before dawn, and most were back by noon with full holds.",
    "Repairs cost less than the council had feared. Divers found the foundations intact, and the timber for the new "
    "decking came from a mill that had lost its own roof in the same night.",
    "Ferries will follow next week, once the channel has been dredged and its buoys are back where the charts say. "
    "Until then the island is served twice a day by a chartered launch, weather permitting.",
]
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in STORY)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather", "Contact")
)
READER_COMMENT = (
    "I have kept a boat there for thirty years and have never seen anything like it. The council should have "
    "strengthened those piers long ago, as everybody on the quay has been telling them since the last big storm."
)
COOKIE_NOTICE = "We use cookies to measure our audience and to show you offers. By going on you agree to that use."
COPYRIGHT_NOTICE = "Copyright 2025 The Coast Courier. All rights reserved. Registered office: 1 Quay Street."

SITES = {
    "semantic": f"""
        <header><a href="/">The Coast Courier</a><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{PARAGRAPHS}<footer>Filed under harbours.</footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT} Yes.</p>
        </article></section></main><aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer>{COPYRIGHT_NOTICE}</footer>""",
    "named boxes": f"""
        <div class="cookie-bar"><p>{COOKIE_NOTICE}</p></div><div id="topMenu"><ul>{LINKS}</ul></div>
        <div class="page has-sidebar"><div class="post"><h1>{TITLE}</h1><p>{STORY[0]}</p>
        <div class="ad-slot">Buy two pairs of boots and get a third for nothing, this week only.</div>
        <p>{STORY[1]}</p><form><p>Get the news by mail.</p><input><button>Sign up</button></form><p>{STORY[2]}</p></div>
        <div class="comment-list">{f'<div class="comment"><b>Sam</b><p>{READER_COMMENT}</p></div>' * 8}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div><div class="site-footer">{COPYRIGHT_NOTICE}</div>""",
    "nameless boxes": f"""
        <div class="x1"><ul>{LINKS}</ul></div><div class="x2"><div class="x3"><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="x4"><h3>Comments</h3>{f'<div><div>Sam</div><p>{READER_COMMENT}</p></div>' * 2}</div></div>
        <div class="x5"><h3>More</h3><ul>{LINKS}</ul></div><div class="x6">{COPYRIGHT_NOTICE}</div>""",
    "table": f"""
        <table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{'<br><br>'.join(STORY)}
        <tr><td colspan=2>{COPYRIGHT_NOTICE} <a href="/terms">Terms</a></table>""",
    "unclosed": f"""
        <nav><ul>{LINKS}</ul></nav><div class="ad">{COOKIE_NOTICE}</div>
        <article><h1>{TITLE}</h1>{''.join(f'<p><b>{part}<br>' for part in STORY)}</article><footer>{COPYRIGHT_NOTICE}""",
    "bare": f"<h1>{TITLE}</h1>{PARAGRAPHS}",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    pages_df = create_df(
        spark,
        [(page_id, f"<p>{random_text(rng, 200)}</p>") for page_id in range(8)],
        PAGES_SCHEMA,
    )
    return extraction.fit_content_model(extraction.generate_synthetic_pages(pages_df))


def extract_visible_text(html):
    return [text for text in parse_pages([html]).texts if text]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d</p>\n<P> e\t\n f&nbsp;g </P>", ["a bc d", "e f g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &copy 1 < 2 & 3 &bogus;",
            ["<p> &amp; ééé © 1 < 2 & 3 &bogus;"],
        ),
        (
            '<script>var t="</p>";</script ><style>p{}</style><title>t</title><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ("<a href='x>y' title=\"a>b\">link</a><img alt=it's>text", ["linktext"]),
        (
            "<ul><li>one<li>two<ul><li>inner</ul><li>three</ul>",
            ["one", "two", "inner", "three"],
        ),
        (
            "<div>before<p>inside</div>after</span></p></div>end",
            ["before", "inside", "after end"],
        ),
        (
            "<p>a<span hidden>x</span>b<p style='display: none'>y<p>c<svg><text>z</text></svg><svg/>d",
            ["ab", "cd"],
        ),
        (
            "<p>a<template><p>x</p></template>b<select><option>y</select><h2>c</h3>d",
            ["ab", "c", "d"],
        ),
        ("<?xml version='1.0'?><!DOCTYPE html>text<!-- never closed <p>more", ["text"]),
        ("text<div class='never closed", ["text"]),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A�"]),
    ],
)
def test_parser_extracts_visible_text_blocks(html, blocks):
    assert extract_visible_text(html) == blocks


@pytest.mark.parametrize(
    "damage",
    ["<div>", "<b>x", "</p>", "<a href=x>", "<li><ul>", "<", "<x y='", "<!--", "&#1"],
)
def test_malformed_html_is_processed_in_linear_time(model, damage):
    start_time = time.process_time()
    extraction.main_blocks([damage * 30_000], model)
    assert time.process_time() - start_time < 10


def test_decode_selects_highest_scoring_rooted_subtree():
    rng = random.Random(2)
    for _ in range(100):
        parents = [0, *(rng.randrange(node) for node in range(1, 9))]
        scores = [rng.gauss(0, 1) for _ in parents]
        masks = [[True, *rest] for rest in product([False, True], repeat=8)]
        valid_masks = [
            mask
            for mask in masks
            if all(mask[parent] for parent, selected in zip(parents, mask) if selected)
        ]
        assert extraction.decode(parents, scores) == max(
            valid_masks, key=lambda mask: np.dot(mask, scores)
        )


def test_boosted_trees_learn_feature_interaction_regardless_of_row_order():
    features = np.random.default_rng(3).normal(size=(6_000, 4)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > features[:, 2]
    classifier = BoostedTrees.fit(
        features[:5_000], labels[:5_000], trees=40, depth=5, step=0.4
    )
    assert BoostedTrees.fit(
        features[4_999::-1], labels[4_999::-1], 40, 5, 0.4
    ) == BoostedTrees.from_json(classifier.to_json())
    assert np.mean((classifier.log_odds(features[5_000:]) > 0) == labels[5_000:]) > 0.95


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_hand_written_sites(model, site):
    [blocks] = extraction.main_blocks([SITES[site]], model)
    assert " ".join(blocks) == " ".join([TITLE, *STORY])


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_of_varying_length_from_hand_written_templates(
    model, template
):
    rng = random.Random(5)
    stories = [
        [f"{random_text(rng, rng.randint(15, 90))}." for _ in range(rng.randint(3, 12))]
        for _ in range(60)
    ]
    articles = [
        [" ".join(block.split()) for block in (random_text(rng, 7), *story)]
        for story in stories
    ]
    extracted = extraction.main_blocks(
        [render_page(TEMPLATES[template], blocks, rng) for blocks in articles], model
    )
    correct_chars = sum(
        len(block)
        for blocks, article in zip(extracted, articles)
        for block in blocks
        if block in article
    )
    for pages in (extracted, articles):
        assert (
            correct_chars / sum(len(block) for blocks in pages for block in blocks)
            > 0.97
        )


def test_headline_repeated_in_first_paragraph_is_not_deduplicated(model):
    blocks = [TITLE, TITLE, *STORY]
    assert extraction.main_blocks(
        [render_page(TEMPLATES["blog theme"], blocks, random.Random(6))], model
    ) == [blocks]


def test_html_fragments_are_extracted_in_full(model):
    fragments = [
        "just text",
        "<p>Hello</p>",
        "<article>a &amp; b</article>",
        "<p>One.<p>Two.",
    ]
    assert extraction.main_blocks(fragments, model) == [
        ["just text"],
        ["Hello"],
        ["a & b"],
        ["One.", "Two."],
    ]


def test_precision_and_recall_are_high_on_held_out_layouts(model):
    words = random_text(random.Random(4), 300).split()
    pages, texts = zip(
        *(generate_page(words, seed) for seed in range(100_000, 100_400))
    )
    extracted = extraction.main_blocks(list(pages), model)
    correct_chars = sum(
        len(block) + 1
        for blocks, text in zip(extracted, texts)
        for block in blocks
        if block in text
    )
    assert (
        correct_chars / sum(len(block) + 1 for blocks in extracted for block in blocks)
        > 0.97
    )
    assert correct_chars / sum(len(text) + 1 for text in texts) > 0.97


def test_handles_null_empty_and_duplicate_rows(spark, model):
    boilerplate_only = f"<nav><ul>{LINKS}</ul></nav><footer>{COPYRIGHT_NOTICE}</footer>"
    page = SITES["semantic"]
    text = " ".join([TITLE, *STORY])
    rows = [
        *enumerate([None, "", " \n", "<script>x</script>", boilerplate_only]),
        (6, page),
        (6, page),
        (None, page),
    ]
    result = extraction.extract_main_text(
        documents(spark, rows, PAGES_SCHEMA), model
    ).collect()
    assert sort_rows((row.page_id, row.text) for row in result) == sort_rows(
        (page_id, text if html == page else "") for page_id, html in rows
    )
    assert all(row.text == " ".join(row.blocks) for row in result)
    assert_passed_through(result)


def test_multi_megabyte_page_is_not_truncated(spark, model):
    html = SITES["semantic"].replace(PARAGRAPHS, PARAGRAPHS * 7_000)
    [row] = (
        extraction.extract_main_text(create_df(spark, [(1, html)], PAGES_SCHEMA), model)
        .select("text")
        .collect()
    )
    assert len(html) > 4_000_000 and row.text == " ".join([TITLE, *STORY * 7_000])


def test_untrained_model_keeps_all_visible_text(spark):
    untrained_model = extraction.fit_content_model(
        extraction.generate_synthetic_pages(create_df(spark, [], PAGES_SCHEMA))
    )
    assert extraction.main_blocks(["<nav>a</nav><p>b"], untrained_model) == [["a", "b"]]
