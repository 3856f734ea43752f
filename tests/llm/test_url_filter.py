"""URL canonicalization and filtering tests. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from ordermill.llm import queries
from ordermill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_allowed_pages,
    canonicalize_url,
    classify_urls,
)
from tests.llm.corpora import read_sample_table, with_conflicting_columns
from tests.llm.plans import uses_python_workers
from tests.support import collect_as_dict, sort_rows, collect_sorted_rows

RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "com", "/de/"),
)

CANONICALIZATION_CASES = {
    "https://User:pw@WWW.Example.COM.:443//a/./b/?z=1&utm_source=x&&a=2#top": (
        "example.com/a/b?a=2&z=1"
    ),
    "http://example.com:80": "example.com",
    "http://example.com/?ref=x": "example.com",
    "http://example.com:8080/A?referee=1": "example.com:8080/A?referee=1",
    "http://m.example.com/a.html#x?y=1": "m.example.com/a.html",
    "http:///path": None,
    "example.com/a": None,
    "": None,
}

# Each URL with its expected host, path, matching rule and verdict.
CLASSIFICATION_CASES = [
    (
        "https://A.Example.org/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", ALLOW),
    ("https://listed.org/bad", "listed.org", "/bad", "org/", ALLOW),
    ("https://listed.org", "listed.org", "", None, BLOCK),
    ("ftp://com/de/", "com", "/de/", "com/de/", BLOCK),
    ("http://x.com:8080/de/1", "x.com:8080", "/de/1", None, ALLOW),
    ("http://x.com/DE/1", "x.com", "/DE/1", None, ALLOW),
    ("http://É.NET?u=http://x.com/de/", "É.net", "", None, ALLOW),
    ("a\n://x.net/b\nc#/d", "x.net", "/b\nc", None, ALLOW),
    ("https://www.listed.net/bad/#top", "www.listed.net", "/bad/", None, BLOCK),
    ("http://x.net/" + "a/" * 50_000, "x.net", "/" + "a/" * 50_000, None, ALLOW),
    ("listed.net/bad", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]
LISTED_URLS = [
    "http://listed.org/bad",
    "http://listed.org/",
    "HTTP://LISTED.NET/bad",
    None,
    "",
    "junk",
]


@pytest.fixture
def pages(tables):
    return lambda urls: tables.of(enumerate(urls), "page_id long, url string")


def test_canonicalizes_urls(pages):
    canonical_df = pages(CANONICALIZATION_CASES).withColumn(
        "canonical", canonicalize_url(col("url"))
    )
    assert collect_as_dict(canonical_df, "url", "canonical") == CANONICALIZATION_CASES


def test_applies_longest_matching_rule_before_blocklist(pages):
    verdicts_df = classify_urls(
        pages(row[0] for row in CLASSIFICATION_CASES), pages(LISTED_URLS * 2), RULES
    )
    assert not uses_python_workers(verdicts_df)
    assert collect_sorted_rows(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CLASSIFICATION_CASES)


@pytest.mark.parametrize(
    ("filter_bytes", "low", "high"), [(1 << 20, 0, 60), (64, 17_000, 18_000)]
)
def test_join_removes_bloom_filter_false_positives(
    spark, as_on_large_data, filter_bytes, low, high
):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://x.net/' || id AS url"
    )
    verdicts = classify_urls(
        pages_df, pages_df.filter("page_id % 10 = 0"), filter_bytes=filter_bytes
    ).collect()
    assert len(verdicts) == 20_000
    assert {row.page_id for row in verdicts if row.verdict == BLOCK} == set(
        range(0, 20_000, 10)
    )
    assert low <= sum(row.possible_hit and not row.listed for row in verdicts) <= high


def test_filter_preserves_columns_and_duplicate_rows(tables, pages, without_broadcasts):
    allowed_url = "http://fine.net/"
    blocked_url = "http://listed.net/bad"
    rows = [
        (1, allowed_url),
        (1, allowed_url),
        (1, blocked_url),
        (None, allowed_url),
        (None, blocked_url),
        (2, None),
    ]
    pages_df = with_conflicting_columns(tables.of(rows, "page_id long, url string"))
    allowed_df = filter_allowed_pages(pages_df, pages(LISTED_URLS))
    assert allowed_df.columns == pages_df.columns
    assert collect_sorted_rows(allowed_df, "page_id", "url") == sort_rows(
        row for row in rows if row[1] != blocked_url
    )


EFFECTIVE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def reference_classify_url(url, blocked_host_pattern):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    parsed_rules = ((rule, *rule.split("/", 1)) for rule in EFFECTIVE_RULES)
    matching_rules = [
        r
        for r, h, p in parsed_rules
        if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")
    ]
    rule = max(matching_rules, key=len, default=None)
    blocklist_verdict = BLOCK if re.search(blocked_host_pattern, host) else ALLOW
    return host, path, rule, EFFECTIVE_RULES.get(rule, blocklist_verdict)


def test_sample_verdicts_match_reference(spark, sample_data):
    pages_df = queries.read_table(spark, str(sample_data / "sf0.1"), "pages")
    verdicts_df = queries.url_verdicts(
        pages_df, pages_df.filter("url RLIKE '(?i)://[^/]*(casino|spam)'")
    )
    assert collect_sorted_rows(verdicts_df, *verdicts_df.columns[:5]) == sort_rows(
        (page["page_id"], *reference_classify_url(page["url"], "casino|spam"))
        for page in read_sample_table(sample_data, "pages", "sf0.1")
    )
    assert not verdicts_df.filter("listed AND rule IS NULL").isEmpty()


def test_handles_empty_inputs(pages):
    assert classify_urls(pages([]), pages(LISTED_URLS), RULES).isEmpty()
    assert collect_sorted_rows(
        classify_urls(pages(LISTED_URLS[:1]), pages([])), "verdict"
    ) == [(ALLOW,)]
