"""Tests for main text extraction, using synthetic pages whose templates are held out from training."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from downdraft.llm.dom import DomTrees
from downdraft.llm.dom_features import NodeTable, node_features
from downdraft.llm.main_text import decode_tree, extract_main_text, fit_extractor
from downdraft.llm.page_layouts import SyntheticLayout
from downdraft.plans.staging import create_small_df
from tests.llm.corpora import words

TEMPLATES = [
    """<!DOCTYPE html><html><head><title>{short}</title><script>let p = "</p>";</script></head><body>
    <div id="cookie-bar">{long} <button>OK</button></div><header><a href="/">{short}</a><nav>{menu}</nav></header>
    <main><article><h1>{title}</h1>{first}<div class="ad-slot">{long}</div>{rest}</article>
    <section id="comments"><h2>{short}</h2><article><b>{short}</b><p>{long}</p></article>
    <article><p>{long}</p></article><form><label>{short}</label><textarea>{short}</textarea></form></section></main>
    <aside><h3>{short}</h3><p>{long}</p></aside><footer><p>{long}</p></footer></body></html>""",
    """<body><div class="wrap"><div class="siteHeader">{short}<div class="main-menu">{menu}</div></div>
    <div class="row"><div class="col sidebar-left"><p>{long}</p>{menu}</div>
    <div class="col"><div class="post-body"><h1>{title}</h1>{first}{rest}</div>
    <div class="comment-list"><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></div>
    </div></div><div id="footer">{short}</div></div>""",
    """<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div><div><h4>{short}</h4>{menu}</div></div>
    <div>{short} <a href="/">{short}</a></div>""",
    """<nav>{menu}</nav><!-- {short} --><div class="ad">{long}</div>
    <article><h1>{title}</h1>{first}{rest}</article><footer>&copy; {short}</footer>""",
]


def make_article(rng):
    return [
        words(rng, 6),
        *(f"{words(rng, rng.randint(2, 70))}." for _ in range(rng.randint(3, 9))),
    ]


def render_page(template, blocks, rng):
    title, first, *rest = blocks
    menu = "".join(f'<li><a href="/">{words(rng, 1)}</a>' for _ in range(5))
    paragraphs = {
        "first": f"<p>{first}</p>",
        "rest": "".join(f"<p>{block}" for block in rest),
    }
    return template.format(
        title=title,
        **paragraphs,
        menu=f"<ul>{menu}</ul>",
        short=words(rng, 3),
        long=words(rng, 30),
    )


def make_pages_df(spark, html_pages):
    return create_small_df(spark, enumerate(html_pages), "page_id bigint, html string")


def extract_texts(spark, model, html_pages):
    rows = (
        extract_main_text(
            make_pages_df(spark, html_pages).withColumn("text", F.lit(0)), model
        )
        .orderBy("page_id")
        .collect()
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("extractor") / "model")


@pytest.fixture(scope="module")
def model(spark, model_path):
    rng = random.Random(16)
    articles = [make_article(rng) for _ in range(120)]
    main_tag_template = "<nav>{menu}</nav><main><h1>{title}</h1>{first}{rest}</main>"
    main_tag_rows = [
        (render_page(main_tag_template, blocks, rng), None) for blocks in articles[:60]
    ]
    labelled_rows = [
        (render_page("{menu}<h1>{title}</h1>{first}{rest}", a, rng), "\n".join(a))
        for a in articles[60:]
    ]
    pages_df = create_small_df(
        spark,
        [*main_tag_rows, *labelled_rows, (None, None)],
        "html string, main_text string",
    )
    return fit_extractor(pages_df, path=model_path)


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=["semantic", "named", "bare", "plain"]
)
def test_extracts_exact_articles_from_unseen_templates(spark, model, template):
    rng = random.Random(17)
    articles = [make_article(rng) for _ in range(40)]
    texts = extract_texts(
        spark, model, [render_page(template, blocks, rng) for blocks in articles]
    )
    assert (
        np.mean(
            [
                text == "\n".join(blocks)
                for text, blocks in zip(texts, articles, strict=True)
            ]
        )
        >= 0.95
    )


def test_block_precision_and_recall_on_held_out_layouts(spark, model):
    rng = random.Random(18)
    layouts = [
        SyntheticLayout(make_article(rng), seed) for seed in range(10**6, 10**6 + 200)
    ]
    extracted_blocks = [
        set(text.split("\n"))
        for text in extract_texts(spark, model, [layout.html() for layout in layouts])
    ]
    true_positives = sum(
        len(blocks & set(layout.blocks))
        for blocks, layout in zip(extracted_blocks, layouts, strict=True)
    )
    assert true_positives / sum(map(len, extracted_blocks)) >= 0.95
    assert true_positives / sum(len(layout.blocks) for layout in layouts) >= 0.95


def test_handles_edge_case_pages(spark, model):
    blocks = [f"{words(random.Random(seed), 40)}." for seed in range(6000)]
    long_page = render_page(TEMPLATES[-1], blocks, random.Random(19))
    menu_only_page = (
        '<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav>'
    )
    html_pages = [None, "", "<script>x", menu_only_page, long_page, long_page]
    assert extract_texts(spark, model, html_pages) == [
        "",
        "",
        "",
        "",
        "\n".join(blocks),
        "\n".join(blocks),
    ]
    assert extract_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a &amp;\n\t<b>b</b>c&nbsp;&#233; <p>d<br>e</p>f",
            ["a & bc é", "d", "e", "f"],
        ),
        ("<p><b>a<p>b</b>c</i></div>d", ["a", "bcd"]),
        (
            "<title>t</title><style>p{}</style><p hidden>x<p style='DISPLAY: none'>y<p>z<svg><text>s</text></svg>",
            ["z"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![weird]>1 < 2",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "misnested", "hidden", "table", "deep"],
)
def test_parses_html_into_text_blocks(html, blocks):
    nodes = NodeTable(DomTrees.of([html]))
    assert list(filter(None, nodes.texts)) == blocks
    assert np.isfinite(node_features(nodes)).all()


def test_log_odds_match_mllib(model, model_path):
    features = node_features(
        NodeTable(
            DomTrees.of([SyntheticLayout(make_article(random.Random(20)), 7).html()])
        )
    )
    mllib_model = GBTClassificationModel.load(model_path)
    assert model.log_odds(features) == pytest.approx(
        [2 * mllib_model.predictRaw(Vectors.dense(row))[1] for row in features]
    )


def test_decode_tree_finds_optimal_consistent_labelling():
    rng = np.random.default_rng(21)
    for _ in range(200):
        parent = np.array([0, *(rng.integers(node) for node in range(1, 9))])
        is_text, scores = ~np.isin(range(9), parent) & (
            rng.random(9) < 0.85
        ), rng.normal(size=9)

        def score_labelling(labels):
            has_main_text = list(labels)
            for node in range(8, 0, -1):
                has_main_text[parent[node]] |= has_main_text[node]
            return scores[has_main_text].sum()

        best_labels = max(
            product(
                *(
                    [False, True] if is_text_node else [False]
                    for is_text_node in is_text
                )
            ),
            key=score_labelling,
        )
        assert decode_tree(parent, is_text, scores).tolist() == list(best_labels)
