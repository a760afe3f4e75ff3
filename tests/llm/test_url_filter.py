"""Tests for URL filtering. All sites and pages are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from mealmart.llm import queries, urls
from mealmart.llm.url_filter import classify_urls, create_rule_table
from tests.llm.support import table
from tests.support import collect_by_key, make_df, values

PAGES_SCHEMA = "page_id long, url string, html string"
VERDICT_COLUMNS = "page_id", "host", "path", "rule", "verdict"


def reference_verdicts(pages: list[tuple], rules) -> list[tuple]:
    """Check every rule against every URL, then propagate verdicts among pages with the same normalized URL."""
    classified, actions_by_url = [], defaultdict(set)
    for page_id, url, *_ in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
        host, path, query = parts.groups() if parts else ("", "", "")
        host = host.encode().lower().decode()
        matching_rules = [
            (len(suffix + prefix), action == "allow", suffix + prefix, action)
            for action, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        rule, action = max(matching_rules, default=(None, None))[-2:]
        url_key = host.removeprefix("www.").removesuffix(":80"), path or "/", query
        actions_by_url[url_key] |= {action} - {None}
        classified.append(((page_id, host, path, rule), action, url_key))
    return [
        (*row, action or min(actions_by_url[url_key], default="allow"))
        for row, action, url_key in classified
    ]


def make_canonical_html(url: str) -> str:
    return f"<head><LINK href='{url}' rel=canonical></head>"


def test_longest_matching_rule_takes_precedence(spark, large_tables):
    rules = [*queries.URL_RULES, ("block", "a.org", "/f"), ("block", "org", "/fr/")]
    hosts = [
        "net",
        "Example.NET",
        "a.example.net",
        "myexample.net",
        "planet",
        "example.net:80",
    ]
    hosts += ["www.example.com", "a.org", "Ä.org", "", ".net", "x." * 500 + "net"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/x?y",
        "/fr/#z",
        "/fa",
        "?/en/",
        "/x://a.org/fr/",
    ]
    page_urls = [f"http://{host}{path}" for host in hosts for path in paths]
    rows = [
        (n, url, None)
        for n, url in enumerate([None, "", "example.net/en/", "://", *page_urls])
    ]
    rows += [(None, "ftp://hot.net/", "")] * 400
    pages_df = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        {"host": lit(1), "rule": lit(2)}
    )
    actual = values(
        classify_urls(pages_df, create_rule_table(spark, rules)), *VERDICT_COLUMNS
    )
    assert sorted(actual, key=str) == sorted(reference_verdicts(rows, rules), key=str)


def test_verdicts_propagate_to_aliases_and_allow_takes_precedence(spark):
    meta_refresh = '<meta http-equiv="Refresh" content="0; URL=//mirror.test/a?x=1&amp;utm_source=b">'
    pages = [
        (1, "http://mirror.test/a?x=1", make_canonical_html("https://bad.test/a")),
        (2, "http://old.test/", meta_refresh),
        (3, "https://WWW.old.test:443#top", None),
        (4, "http://short.test/1", ""),
        (5, "http://good.test/b", make_canonical_html("http://bad.test/b")),
        (6, "http://bad.test/b", None),
        (7, "http://copy.test/b", make_canonical_html("http://bad.test/b")),
        (
            8,
            "http://other.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} -->" + "<p>" * 300_000,
        ),
        (9, None, make_canonical_html("http://bad.test/")),
    ]
    redirects = [
        ("http://short.test/1", "2"),
        ("http://short.test/2", "http://old.test"),
        (None, None),
    ]
    rules = [
        ("block", "bad.test", None),
        ("allow", "good.test", "/"),
        (None, "test", "/"),
    ]
    redirects_df = make_df(spark, "source string, target string", redirects)
    verdicts_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, pages),
        create_rule_table(spark, rules),
        redirects_df,
    )
    assert collect_by_key(
        verdicts_df, "page_id", "verdict", "rule", "inherited_rule"
    ) == {
        **dict.fromkeys([1, 2, 3, 4], ("block", None, "bad.test")),
        5: ("allow", "good.test/", None),
        6: ("block", "bad.test", None),
        7: ("allow", None, "good.test/"),
        **dict.fromkeys([8, 9], ("allow", None, None)),
    }


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g/",
        "../g",
        "../../../g",
        "/g",
        "//h/g",
        "?y",
        "#s",
        "..",
        "http://z/",
    ]
    pairs = [
        (base, ref)
        for base in ("http://a/b/c/d?q/r", "https://a")
        for ref in references
    ]
    pairs_df = make_df(spark, "base string, reference string", pairs)
    resolved_df = pairs_df.select(
        urls.resolve_url(col("base"), col("reference")).alias("url")
    )
    assert values(resolved_df) == [urljoin(*pair) for pair in pairs]


def test_handles_empty_inputs(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/", None)])
    assert values(
        classify_urls(pages_df, create_rule_table(spark, []), default="block"),
        "verdict",
    ) == ["block"]
    assert (
        classify_urls(
            pages_df.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )


def test_query_matches_reference_on_sample_data(spark, medium_extract):
    pages = table(medium_extract, "pages")
    expected = reference_verdicts(
        [(page["page_id"], page["url"]) for page in pages], queries.URL_RULES
    )
    assert sorted(
        values(queries.url_verdicts(spark, medium_extract), *VERDICT_COLUMNS)
    ) == sorted(expected)
