"""Tests for URL filtering. All hosts and pages are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from downdraft.llm.components import connected_components
from downdraft.llm.url_filter import RULES_SCHEMA, filter_urls
from downdraft.llm.urls import resolve_url
from downdraft.plans.joins import BROADCAST_BYTES_SETTING
from downdraft.plans.staging import create_small_df
from tests.comparing import physical_plan

RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("tie.org", "/", "block"),
    ("tie.org", "/", "allow"),
    ("all.org", None, "block"),
    (None, "/", "block"),
]

# Each case is the input URL and HTML, followed by the expected host, path, rule and verdict.
PAGES = [
    ("http://A.Example.NET/de/1?x#y", "", "a.example.net", "/de/1", "net/", "block"),
    (
        "http://example.net/en/1",
        "<link rel=canonical href=/de/1>",
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://notexample.net/en/", None, "notexample.net", "/en/", "net/", "block"),
    ("http://internet/", "", "internet", "/", None, "allow"),
    ("http://tie.org/a", "", "tie.org", "/a", "tie.org/", "allow"),
    ("http://all.org?q=/x", "", "all.org", "", "all.org", "block"),
    ("http://ÉX.com/A", "", "Éx.com", "/A", None, "allow"),
    ("http://me@spam.net.:80/x", "", "me@spam.net.:80", "/x", None, "block"),
    (
        "http://one.com/a",
        "<LINK HREF='//spam.net/p?a=1&amp;b=2' REL='canonical'/>",
        "one.com",
        "/a",
        None,
        "block",
    ),
    ("https://one.com/a?utm_source=z#top", "", "one.com", "/a", None, "block"),
    ("http://one.com/a?page=2", "", "one.com", "/a", None, "allow"),
    (
        "http://one.com/x/y",
        '<meta http-equiv="Refresh" content="0; URL=../a">',
        "one.com",
        "/x/y",
        None,
        "block",
    ),
    (
        "http://two.com/",
        '<!-- <link rel="canonical" href="http://spam.net/"> -->',
        "two.com",
        "/",
        None,
        "allow",
    ),
    (
        "http://two.com/b",
        '<link rel="stylesheet" href="http://spam.net/s.css">',
        "two.com",
        "/b",
        None,
        "allow",
    ),
    ("http://hop.com/0", "", "hop.com", "/0", None, "block"),
    ("http://hop.com/0", "", "hop.com", "/0", None, "block"),
    (
        "example.net/de/",
        '<link rel="canonical" href="http://spam.net/">',
        "",
        "",
        None,
        "allow",
    ),
    (None, "x" * 2_000_000, "", "", None, "allow"),
]


def make_pages_df(spark, pages):
    rows = [(page_id, *page[:2]) for page_id, page in enumerate(pages)]
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def make_links_df(spark, links, data_type="string"):
    return create_small_df(spark, links, f"source {data_type}, target {data_type}")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_rules_take_precedence_and_blocks_propagate_to_aliases(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    redirects = [
        *pairwise([*(f"http://hop.com/{n}" for n in range(3)), "http://end.net/"]),
        (None, "http://end.net/"),
    ]
    pages_df = make_pages_df(spark, PAGES).withColumns(
        {
            "order": F.col("page_id"),
            "page_id": F.nullif("page_id", F.lit(0)),
            "salt": F.lit("x"),
            "verdict": F.lit(1),
        }
    )
    result_df = filter_urls(
        pages_df,
        create_small_df(spark, RULES, RULES_SCHEMA),
        make_links_df(spark, redirects),
    )
    actual = (
        result_df.orderBy("order")
        .select("host", "path", "rule", "verdict", "salt")
        .collect()
    )
    assert [tuple(row) for row in actual] == [(*page[2:], "x") for page in PAGES]
    assert "Python" not in physical_plan(result_df)


def test_accepts_empty_inputs_and_rejects_unknown_actions(spark):
    empty_rules_df = create_small_df(spark, [], RULES_SCHEMA)
    assert (
        filter_urls(make_pages_df(spark, []), empty_rules_df)
        .select("verdict")
        .collect()
        == []
    )
    assert (
        filter_urls(make_pages_df(spark, PAGES[:1]), empty_rules_df).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="action"):
        filter_urls(
            make_pages_df(spark, []),
            create_small_df(spark, [("net", "/", "deny")], RULES_SCHEMA),
        )


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h/g",
        "?y",
        "g?y#s",
        "",
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "https://k/../z",
    ]
    cases = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a") for link in links
    ]
    actual = (
        make_links_df(spark, cases)
        .select(resolve_url(F.col("source"), F.col("target")))
        .collect()
    )
    assert [row[0] for row in actual] == [urljoin(*case) for case in cases]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(11)
    chain = pairwise(range(12))
    star = ((leaf, 999) for leaf in range(600, 900))
    edges = [
        *chain,
        *star,
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)),
        (50, 50),
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        make_links_df(spark, [*edges, *edges[:5], (None, 1)], "int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )
