import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltag.llm import queries
from reeltag.llm.tables import read_table
from reeltag.llm.url_filter import Rule, TermBlocklist, classify_urls
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )


def reference_verdict(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    blocklist_result = None, (
        "block" if TermBlocklist().judge(url or "")[-1] else "allow"
    )
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=blocklist_result),
    )


# All URLs in this module are synthetic test data.
@pytest.mark.parametrize(
    "url, rejected",
    [
        ("http://casino.test/", True),
        ("http://a.test/CASINO777", True),
        ("http://a.test/?q=%63asino", True),
        ("http://cheap-pills.test/", True),
        ("http://essex.test/occasinos/casinoé", False),
        ("http://a.test/adult-education", False),
        ("http://poker.test/poker/poker", False),
        ("http://a.test/free-download", False),
    ],
)
def test_rejects_on_strict_term_or_combined_soft_term_weight(url, rejected):
    assert TermBlocklist().judge(url)[-1] is rejected


@given(st.text("ab-1", max_size=12))
def test_overlapping_terms_match_regex_reference(url):
    terms = ["a", "a-b", "ab", "b-a", "bab"]
    expected = [term for term in terms if re.search(f"(?<![ab]){term}(?![ab])", url)]
    assert TermBlocklist(terms, {}).judge(url)[0] == expected


def test_handles_edge_case_urls_and_applies_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "casino.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://notorg/",
        "x://É.ORG/Es/",
        "http://casino.example.org/en/2",
        "http://EXAMPLE.org/en/10#top",
        "x://myexample.org/es/",
        "http://a.com?u=http://b.com/de/",
        "http://a.com:80/de/",
        "a://b://c.com/de/",
        "http://a.com/de/\nmore",
        "http://a.net/" + "long/" * 100_000 + "casino",
    ]
    rows = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    result_df = classify_urls(create_pages_df(spark, rows), queries.SITE_RULES)
    assert collect_sorted(result_df, *COLUMNS) == sorted(
        (reference_verdict(*row) for row in rows), key=repr
    )


def test_breaks_ties_by_longer_host_then_block_verdict(spark):
    rules = [Rule("block", "net", "/a/"), Rule("allow", "b.net", "/")]
    rules += [Rule("allow", "org", "/"), Rule("block", "org", "/")]
    rows = [(1, "x://b.net/a/"), (2, "x://org/")]
    result_df = classify_urls(
        create_pages_df(spark, rows), rules, TermBlocklist([], {})
    )
    assert collect_sorted(result_df, "rule", "verdict") == [
        ("b.net/", "allow"),
        ("org/", "block"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_pages_df(spark, [])).collect() == []


def test_url_verdicts_query_matches_brute_force(spark, medium_dir):
    rows = collect_sorted(read_table(spark, medium_dir, "pages"), "page_id", "url")
    result_df = queries.url_verdicts(spark, medium_dir)
    assert collect_sorted(result_df, *COLUMNS) == sorted(
        (reference_verdict(*row) for row in rows), key=repr
    )
