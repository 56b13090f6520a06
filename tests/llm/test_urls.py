"""Tests for URL rules, canonicalisation and the Bloom-filtered blocklist. All URLs are synthetic."""

import re

from linetally.llm.bloom import BloomFilter
from linetally.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, apply_url_rules
from linetally.sources.inline import from_rows
from tests.llm.support import executed_plan, with_colliding_columns
from tests.support import sort_rows, rows_of


def create_urls_df(spark, urls):
    return from_rows(spark, [(url,) for url in urls], "url string").repartition(2)


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "a.com", "/en/"),
        UrlRule(ALLOW, "www.a.com", "/en/"),
    ]
    rules += [UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "tie.org")]
    expected = {
        "HTTP://M.A.com/en/x?q=/#f": ("m.a.com", "/en/x", "a.com/en/", BLOCK, False),
        "https://x.www.a.com/en/": (
            "x.www.a.com",
            "/en/",
            "www.a.com/en/",
            ALLOW,
            False,
        ),
        "https://nota.com/en/": ("nota.com", "/en/", "com/", ALLOW, False),
        "https://a.com/EN/listed": ("a.com", "/EN/listed", "com/", ALLOW, True),
        "https://a.com?next=http://b.com/": ("a.com", "", None, ALLOW, False),
        "https://www.bad.net/x/#top": ("www.bad.net", "/x/", None, BLOCK, True),
        "ftp://ÀÉ.Net/\n"
        + "p" * 50_000: ("ÀÉ.net", "/\n" + "p" * 50_000, None, ALLOW, False),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK, False),
        **dict.fromkeys([None, "", "bad.net/x", "://"], ("", "", None, ALLOW, False)),
    }
    pages_df = with_colliding_columns(create_urls_df(spark, [*expected, *expected]))
    result_df = apply_url_rules(
        pages_df,
        create_urls_df(
            spark, ["bad.net/x", "http://BAD.net/x", "a.com/EN/listed", None, ""]
        ),
        rules,
    )
    assert result_df.columns == [*pages_df.columns, "path", "rule", "listed"]
    actual = rows_of(
        result_df.select("url", "host", "path", "rule", "verdict", "listed")
    )
    assert actual == sort_rows(
        [(url, *outcome) for url, outcome in expected.items()] * 2
    )


def test_canonical_forms(spark):
    expected = {
        "https://user:made-up@WWW.A.test.:443//p//q/?b=2&utm_source=x&a=1&#top": "a.test/p/q?a=1&b=2",
        "http://a.test:8080/P?gclid=1": "a.test:8080/P",
        "http://a.test/": "a.test",
        "a.test": None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .select("url", canonical_url("url"))
            .collect()
        )
        == expected
    )


def test_exact_join_removes_false_positives_without_python_udfs(cluster_like):
    urls = [f"http://a.test/{n}" for n in range(3000)]
    pages_df = create_urls_df(cluster_like, urls + urls[:1] * 1500)
    result_df = apply_url_rules(
        pages_df, create_urls_df(cluster_like, urls[::3]), max_blocks=1
    )
    blocked_urls = sorted(
        row.url for row in result_df.collect() if row.verdict == BLOCK
    )
    assert blocked_urls == sorted(urls[::3] + urls[:1] * 1500)
    plan = executed_plan(result_df)
    assert "ShuffledHashJoin" in plan and not re.search("Python|Arrow|NestedLoop", plan)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, absent_df = BloomFilter.of(spark.range(20_000), "id").split(
        spark.range(220_000)
    )
    assert absent_df.where("id < 20000").isEmpty()
    assert 20_000 <= candidates_df.count() == 220_000 - absent_df.count() < 20_500


def test_empty_tables(spark):
    urls_df = create_urls_df(spark, ["http://a.test/"])
    empty_df = create_urls_df(spark, [])
    assert apply_url_rules(empty_df, urls_df).isEmpty()
    assert apply_url_rules(urls_df, empty_df).first().verdict == ALLOW
