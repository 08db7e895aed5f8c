"""Test URL rule matching and alias resolution. All sites and pages are fictional."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from closebell.llm.reports import PAGE_RULES
from closebell.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    resolve_link,
    create_rules_df,
)
from tests.builders import values
from tests.llm.texts import table


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def build_canonical_link_html(url: str) -> str:
    return f"<html><LINK href='{url}' REL=canonical></html>"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 100_000 + "com"
    cases = [
        (
            "https://WWW.Example.ORG/es/1?q#f",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("x://org?to=http://a.com/de/", "org", "", None, ALLOW),
        ("://É.com/de/\n", "É.com", "/de/\n", "com/de/", BLOCK),
        ("http://a.com:8080/de/", "a.com:8080", "/de/", None, ALLOW),
        ("http://tie.test/x", "tie.test", "/x", "tie.test/", ALLOW),
        (f"http://{long_host}/de/", long_host, "/de/", "com/de/", BLOCK),
        *((url, "", "", None, ALLOW) for url in ("a.com/de/", "", None, None)),
    ]
    rules = [
        *PAGE_RULES,
        UrlRule(BLOCK, "tie.test", "/"),
        UrlRule(ALLOW, "tie.test", "/"),
        UrlRule(BLOCK, None, "/"),
    ]
    result_df = apply_url_rules(
        pages(spark, enumerate(url for url, *_ in cases)), create_rules_df(spark, rules)
    )
    assert values(result_df.drop("blocked_by"), "*") == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_blocks_propagate_to_aliases_unless_an_alias_is_allowed(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    blocked_url = "http://bad.test/?a=1&b=2"
    cases = [
        ("http://hop.test/0", None, BLOCK, blocked_url),
        (
            "https://www.hop.test/3/index.html?utm_source=x#top",
            None,
            BLOCK,
            blocked_url,
        ),
        (
            "http://one.test/",
            build_canonical_link_html("//bad.test/?a=1&amp;b=2"),
            BLOCK,
            blocked_url,
        ),
        (
            "http://hop.test/deep/page",
            '<meta content="0; URL=../5" http-equiv="Refresh">',
            BLOCK,
            blocked_url,
        ),
        (
            "http://hop.test/0?page=2",
            f"<!-- {build_canonical_link_html(blocked_url)} --><a href='{blocked_url}'>",
            ALLOW,
            None,
        ),
        (
            "http://bad.test/copy",
            build_canonical_link_html("http://good.test/"),
            BLOCK,
            None,
        ),
        (
            "http://good.test/",
            "x" * 1_000_000 + build_canonical_link_html("http://mirror.test/"),
            ALLOW,
            None,
        ),
        ("http://mirror.test/", None, ALLOW, None),
    ]
    redirects = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(8)] + [
        ("http://hop.test/8", blocked_url),
        (None, blocked_url),
    ]
    rules_df = create_rules_df(
        spark, [UrlRule(BLOCK, "bad.test", "/"), UrlRule(ALLOW, "good.test", "/")]
    )
    rows = [(page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)]
    result_df = apply_url_rules(
        pages(spark, rows * 2),
        rules_df,
        table(spark, "url string, target string", redirects),
    )
    expected = [(page_id, *case[2:]) for page_id, case in enumerate(cases)]
    assert values(result_df, "page_id", "verdict", "blocked_by") == sorted(expected * 2)


def test_resolve_link_matches_urljoin(spark):
    links = [
        "https://b.test/x",
        "//b.test/y",
        "/z?q",
        "?q=1",
        "sibling",
        "./a/b",
        "../up",
        "../../../../top",
    ]
    rows = [
        (base, link)
        for base in ("http://a.test", "http://a.test/one/two/page?old")
        for link in links
    ]
    url_col = resolve_link(F.col("link"), F.col("base"))
    resolved_df = table(spark, "base string, link string", rows).withColumn(
        "url", url_col
    )
    assert values(resolved_df, "base", "link", "url") == sorted(
        (*row, urljoin(*row)) for row in rows
    )


@pytest.mark.parametrize(
    "rows, rules", [([], PAGE_RULES), ([(None, "http://a.com/de/")], [])]
)
def test_handles_empty_pages_or_rules(spark, rows, rules):
    assert values(
        apply_url_rules(pages(spark, rows), create_rules_df(spark, rules)), "verdict"
    ) == [ALLOW] * len(rows)
