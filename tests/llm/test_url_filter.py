"""Tests that URL rule and blocklist verdicts are exact for any Bloom filter size. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.url_filter import UrlRule, canonical_url, evaluate_urls
from tests.llm.corpora import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def urls(spark, values):
    return table(spark, enumerate(values), "page_id", "url")


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            True,
        ),
        "https://notexample.net/en/1": (
            "notexample.net",
            "/en/1",
            "net/",
            "block",
            False,
        ),
        "ftp://net/": ("net", "/", "net/", "block", False),
        "https://a.net?next=b://c/": ("a.net", "", None, "allow", False),
        "https://É.org/FR/": ("É.org", "/FR/", None, "allow", False),
        "http://www.bad.example:80/p/?utm_medium=x": (
            "www.bad.example:80",
            "/p/",
            None,
            "block",
            True,
        ),
        "https://bad.example/p?id=1": ("bad.example", "/p", None, "allow", False),
        "http://x.org/"
        + "y\n" * 50_000: ("x.org", "/" + "y\n" * 50_000, None, "allow", False),
        "bad.example/p": ("", "", None, "allow", False),
        "": ("", "", None, "allow", False),
        None: ("", "", None, "allow", False),
    }
    blocklist_df = urls(
        spark,
        [
            "https://bad.example/p",
            "http://bad.example/p#a",
            "x://a.example.net/en/1?x=/",
            None,
            "",
        ],
    )
    rows = evaluate_urls(
        with_conflicting_columns(urls(spark, [*cases, *cases])), blocklist_df, RULES
    ).collect()
    assert preserves_conflicting_columns(rows)
    assert_same_rows(
        [(row.url, *row[-5:]) for row in rows],
        [(url, *cases[url]) for url in [*cases, *cases]],
    )


def test_url_variants_normalize_to_same_canonical_url(spark):
    variants = [
        "https://me@WWW.Shop.example.:443/a/?b=2&a=1&gclid=7#top",
        "http://shop.example/a?a=1&&b=2",
    ]
    assert (
        urls(spark, variants).select(canonical_url(col("url"))).collect()
        == [("shop.example/a?a=1&b=2",)] * 2
    )


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_bloom_filter_false_positives_do_not_block_urls(spark, filter_bytes):
    pages_df = urls(
        spark, [f"https://site.example/{page_id}" for page_id in range(3000)]
    )
    verdicts = collect_as_dict(
        evaluate_urls(pages_df, pages_df.where("page_id % 3 = 0"), [], filter_bytes),
        "page_id",
        "verdict",
    )
    assert verdicts == {
        page_id: "allow" if page_id % 3 else "block" for page_id in range(3000)
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(20_000)
    non_members_df = spark.range(20_000, 220_000)
    bloom = BlockedBloomFilter.of(members_df, "id")
    assert (
        bloom.possible(members_df).count() == 20_000
        and bloom.impossible(members_df).isEmpty()
    )
    assert (
        200_000 - bloom.impossible(non_members_df).count()
        == bloom.possible(non_members_df).count()
        < 400
    )
    assert BlockedBloomFilter.of(members_df, "id", max_bytes=640).blocks.count() == 10


def test_handles_empty_input_or_blocklist(spark):
    pages_df = urls(spark, ["https://site.example/"])
    empty_df = urls(spark, [])
    assert (
        evaluate_urls(empty_df, pages_df, RULES).isEmpty()
        and evaluate_urls(pages_df, empty_df).first().verdict == "allow"
    )
