"""Tests that Bloom filter cascades are exact and URL classification matches brute-force rule matching."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.bloom import MAX_BYTES_PER_MEMBER, BloomFilterCascade
from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.urls import classify_urls
from tests.helpers import bag_of, make_df, rows_of
from tests.llm.corpus import with_conflicting_columns

RULE_COLUMNS = "verdict string, host string, path string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def apply_url_rules(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url string")
    )
    return classify_urls(
        pages_df, make_df(spark, rules, RULE_COLUMNS), **options
    ).select(*RESULT_COLUMNS)


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(40_000).selectExpr("id", "string(id) AS key")
    cascade = BloomFilterCascade.build(
        universe_df.filter("id % 10 = 0"), universe_df, 40_000
    )
    keys = np.arange(40_000).astype(str).astype(object)
    assert cascade.levels[0].admits(keys).sum() > 4000
    assert np.flatnonzero(cascade.contains(keys)).tolist() == list(range(0, 40_000, 10))
    assert len(cascade.levels) > 2
    assert cascade.size_in_bytes < 4000 * MAX_BYTES_PER_MEMBER


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "x://WWW.Example.com/en/a?b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://É.NET/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert bag_of(
        apply_url_rules(spark, [row[0] for row in expected], URL_RULES)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "cascade_bytes", [1 << 20, 1500], ids=["one pass", "two passes"]
)
def test_large_rule_set_matches_brute_force(spark, cascade_bytes):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def classify_brute_force(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return url, host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    invalid_rules = [
        ("block", None, "/"),
        (None, "a", "/"),
        ("block", "a", "b"),
        ("maybe", "b", "/"),
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(2000)]
    result_df = apply_url_rules(
        spark, urls, rules + invalid_rules, default="block", cascade_bytes=cascade_bytes
    )
    assert bag_of(result_df) == Counter(map(classify_brute_force, urls))


def test_handles_empty_rules_and_empty_pages(spark):
    assert rows_of(apply_url_rules(spark, ["x://a/"], [])) == [
        ("x://a/", "a", "/", None, "allow")
    ]
    assert rows_of(apply_url_rules(spark, [], URL_RULES)) == []


def test_generates_path_prefixes_only_for_domains_with_rules(spark, monkeypatch):
    original_build = BloomFilterCascade.build
    universe_counts = []

    def build_spy(members, universe, universe_size):
        universe_counts.append(universe.count())
        return original_build(members, universe, universe_size)

    monkeypatch.setattr(BloomFilterCascade, "build", build_spy)
    rules = [("block", "ruled.org", "/" + "x" * length) for length in range(1, 100)]
    urls = [f"http://{name}.org/{'x' * 120}" for name in ("ruled", *range(500))]
    blocked_df = apply_url_rules(spark, urls, rules).filter("verdict = 'block'")
    assert rows_of(blocked_df.select("rule")) == [("ruled.org/" + "x" * 99,)]
    assert sum(universe_counts) < 2 * len(urls)
