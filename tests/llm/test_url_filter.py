"""Tests for trie-based URL filtering, checking the broadcast and join plans against brute-force rule matching."""

import itertools
import tracemalloc

import pytest

from staplestat.llm import queries, url_filter
from staplestat.llm.url_filter import apply_url_rules
from staplestat.sources.tables import from_rows
from tests.helpers import assert_same_rows, read_table, records
from tests.llm import brute_force
from tests.llm.corpus import assert_columns_preserved, with_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark, either_plan):
    rules = [
        *queries.URL_RULES,
        ("example.net", "/en/pri", "block"),
        ("example.net", "/en/private/ok", "allow"),
        ("a.example.net", "", "allow"),
        ("a.example.net", "/e", "block"),
        ("org", "/fr/", "allow"),
        ("example.org", "//", "allow"),
        ("example.org", "//", "block"),
    ]
    hosts = [
        "net",
        "Example.NET",
        "a.example.net",
        "bexample.net",
        "x.example.com",
        "example.org",
        "example.net:80",
        "É.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/pr",
        "/en/private/okay?x=/",
        "/de/#top",
        "/fr/a",
        "//",
        "?/en/",
        "/a\n/b",
    ]
    urls = [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [None, None, "", "example.net/en/", "a?b://example.net/en/://c"]
    pages = with_clashing_columns(
        from_rows(spark, zip(urls), "url string"), "host", "verdict", "_match"
    )
    result = apply_url_rules(pages, from_rows(spark, rules, RULES_SCHEMA)).toArrow()
    expected = [{"url": url, **brute_force.url_verdict(url, rules)} for url in urls]
    assert_same_rows(result.select(list(expected[0])), expected)
    assert_columns_preserved(result, "_match")


def test_handles_empty_input_and_edge_case_rules(spark):
    pages = from_rows(spark, [("http://a.net/x",)], "url string")
    assert apply_url_rules(
        pages, from_rows(spark, [], RULES_SCHEMA), default="block"
    ).first()[-2:] == (None, "block")
    rules = from_rows(
        spark,
        [("A.net", None, "block"), ("a.net", "/x", None), (None, "/", "allow")],
        RULES_SCHEMA,
    )
    assert apply_url_rules(pages, rules).first()[-2:] == ("a.net", "block")
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(pages, from_rows(spark, [("net", "/", "deny")], RULES_SCHEMA))


def test_url_verdicts_query_on_sample_data(spark, sample_dir):
    pages = records(read_table(sample_dir, "pages"))
    expected = [
        {
            "page_id": page["page_id"],
            **brute_force.url_verdict(page["url"], queries.URL_RULES),
        }
        for page in pages
    ]
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)


def test_trie_size_estimate_bounds_actual_memory_usage(spark):
    paths = {f"www.site{i}.example{i}": f"/part{i}/page/" for i in range(2000)}
    rows = [
        (host, path, (len(host + path), "block", host + path))
        for host, path in paths.items()
    ]
    rules = from_rows(
        spark,
        rows,
        "host string, path string, match struct<length int, verdict string, rule string>",
    )
    estimated_bytes = rules.agg(url_filter._estimate_trie_bytes()).first()[0]
    table = rules.toArrow()
    tracemalloc.start()
    trie, (allocated_bytes, _) = (
        url_filter._build_trie(table.to_pylist()),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (
        len(trie) == 2000 and allocated_bytes <= estimated_bytes < 1.5 * allocated_bytes
    )
