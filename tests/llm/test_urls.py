"""Tests for URL filtering. All sites are fictitious."""

from itertools import pairwise
from random import Random

from boxmart.llm.components import connected_components
from boxmart.llm.queries import URL_RULES
from boxmart.llm.urls import ALLOW, BLOCK, filter_urls, create_rule_table
from tests.llm.texts import (
    frame,
    to_sorted_tuples,
    uses_python_udf,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def canonical_link_tag(target):
    return f'<LINK href="{target}" rel=canonical>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.b.EXAMPLE.net/en/1?q=/de/#x": (
            "a.b.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net": ("example.net", "", None, BLOCK),
        "http://example.net#/": ("example.net", "", None, BLOCK),
        "http://example.com#/de/": ("example.com", "", None, ALLOW),
        "http://É.example.com/de/a\nb": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            BLOCK,
        ),
        "x://planet/?to=http://a.net/": ("planet", "/", None, ALLOW),
        "http://tie.org/fr/": ("tie.org", "/fr/", "org/fr/", ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [
        *((n, url, "") for n, url in enumerate(cases)),
        *[(None, "http://example.net/EN/", None)] * 2,
    ]
    rules = create_rule_table(
        spark, [*URL_RULES, (BLOCK, "org", "/fr/"), (BLOCK, "", "")]
    )
    result = filter_urls(
        with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)), rules
    )
    assert not uses_python_udf(result)
    assert to_sorted_tuples(row[:5] for row in result.collect()) == to_sorted_tuples(
        (n, *cases[url]) for n, url, _ in rows
    )


def test_blocks_propagate_to_aliases_but_not_to_or_through_allowlisted_urls(spark):
    blocked = {
        "http://a.example/1": "x" * 10**6
        + canonical_link_tag("https://UNCRAWLED.net/?a=1&amp;b=2#top"),
        "https://a.example/dir/sub/2": canonical_link_tag("../.././1"),
        "http://b.example/3": "<meta http-equiv='refresh' content='0; URL=//a.example/dir/sub/2'>",
        "http://b.example/4": canonical_link_tag("/3"),
        "http://short.example/5": None,
        "http://spam.net/": canonical_link_tag("http://example.net/en/home"),
    }
    allowed = {
        "http://example.net/en/home": canonical_link_tag("http://spam.net/"),
        "http://mirror.example/": canonical_link_tag("http://example.net/en/home"),
        "http://a.example/1?page=2": canonical_link_tag("#top")
        + canonical_link_tag("mailto:someone@spam.net/"),
        "http://c.example/": f"<!-- {canonical_link_tag('http://spam.net/')} --><a href='http://spam.net/'>",
    }
    pages = frame(
        spark,
        [(n, *page) for n, page in enumerate((blocked | allowed).items())],
        PAGES_SCHEMA,
    )
    redirect_rows = [("http://short.example/5", "http://b.example/4"), (None, None)]
    redirects = frame(spark, redirect_rows, "url string, target string")
    result = sorted(
        filter_urls(pages, create_rule_table(spark, URL_RULES), redirects).collect()
    )
    assert [row.verdict for row in result] == [BLOCK] * len(blocked) + [ALLOW] * len(
        allowed
    )
    assert [row.blocked_alias for row in result] == ["uncrawled.net/?a=1&b=2"] * 5 + [
        None
    ] * 5


def test_blocks_equivalent_urls_after_normalization(spark):
    aliases = {
        "https://spam.net:443/a": "spam.net/a",
        "http://spam.net./b?x=1": "spam.net/b?x=1",
        "http://someone@example.com/de/1": "example.com/de/1",
        "http://example.com/en/../de/2": "example.com/de/2",
        "http://short.example/?utm_source=feed&id=7&gclid=1": "spam.net/c",
        "http://short.example/?id=8": None,
        "http://spam.net:8080/a": None,
        "https://example.net:443/en/": None,
    }
    pages = frame(
        spark, [(n, url, None) for n, url in enumerate(aliases)], PAGES_SCHEMA
    )
    redirects = frame(
        spark,
        [("http://short.example?id=7", "http://spam.net:80/c")],
        "url string, target string",
    )
    result = sorted(
        filter_urls(pages, create_rule_table(spark, URL_RULES), redirects).collect()
    )
    assert [row[3:] for row in result] == [
        (None, BLOCK if alias else ALLOW, alias) for alias in aliases.values()
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            frame(spark, [], PAGES_SCHEMA), create_rule_table(spark, [])
        ).collect()
        == []
    )


def test_connected_components_on_chain_star_and_degenerate_edges(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((2000, node) for node in range(1000, 3000))]
    edges += [(50, 50), (None, 51), (53, 52), (52, 53)]
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys(range(1001, 3000), 1000),
        53: 52,
    }
    assert to_sorted_tuples(
        connected_components(frame(spark, edges, "a long, b long")).collect()
    ) == to_sorted_tuples(expected.items())
