"""Bloom filter cascades are exact, and URLs are classified by their longest matching rule."""

import random
import re

import pytest
from pyspark.sql import functions as F

from houselights.llm.bloom_cascade import BloomCascade
from houselights.llm.recipe import URL_RULES
from houselights.llm.url_filter import classify_urls, create_rules_table
from tests.llm.corpora import documents, sort_rows
from tests.support import get_physical_plan

PAGES = "page_id long, url string"
RULES = "rule string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    cascade = BloomCascade.build(universe_df.filter("id % 20 = 0"), universe_df, 60_000)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.levels[0].may_contain(F.col("key"))).count() > 3000
    )
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 20 == 0)
    ).isEmpty()
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 3000


def test_classifies_known_urls_without_joins_or_python_udfs(spark):
    cases = [
        (
            "https://Shop.EXAMPLE.net/en/1?q=/de/#x",
            "shop.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://a.example.com/de/\n://b.org/fr/",
            "a.example.com",
            "/de/\n://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("://É.ORG/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            "http://" + "a." * 5000 + "net/" + "b" * 50_000,
            "a." * 5000 + "net",
            "/" + "b" * 50_000,
            "net/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = documents(spark, [(None, case[0]) for case in cases], PAGES).selectExpr(
        "url", "1 AS keys", "2 AS verdict"
    )
    classified_df = classify_urls(pages_df, create_rules_table(spark, URL_RULES))
    assert sort_rows(classified_df.drop("keys").collect()) == sort_rows(cases)
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Join", "Python", "Arrow")
    )


@pytest.mark.parametrize("rules_per_pass", [10_000, 250])
def test_large_rule_set_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_labels)))
        return (
            host + "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))
        )

    rules = {
        generate_host_and_path(4, 3).rstrip(rng.choice(["", "/"])): rng.choice(
            ["allow", "block"]
        )
        for _ in range(500)
    }
    pages = [(n, f"http://{generate_host_and_path(5, 5)}") for n in range(1500)]
    expected = []
    parsed_rules = [re.fullmatch("([^/]*)(.*)", rule).groups() for rule in rules]
    for page_id, url in pages:
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matches = [
            (len(domain + prefix), len(domain), domain + prefix)
            for domain, prefix in parsed_rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        rule = max(matches)[2] if matches else None
        expected.append((page_id, rule, rules.get(rule, "block")))
    classified_df = classify_urls(
        documents(spark, pages, PAGES),
        documents(spark, rules.items(), RULES),
        "block",
        rules_per_pass,
    )
    assert (
        sort_rows(classified_df.select("page_id", "rule", "verdict").collect())
        == expected
    )


def test_handles_edge_case_rules_and_empty_inputs(spark):
    pages_df = documents(spark, [(1, "http://a.test/"), (2, None)], PAGES)
    edge_case_rules = [
        ("A.test", "allow"),
        ("a.test", "block"),
        (None, "block"),
        ("", "block"),
        ("test/", None),
    ]
    assert sort_rows(
        classify_urls(pages_df, documents(spark, edge_case_rules, RULES))
        .select("rule", "verdict")
        .collect()
    ) == [
        ("a.test", "block"),
        (None, "allow"),
    ]
    assert (
        classify_urls(pages_df, create_rules_table(spark, {}))
        .filter("verdict = 'allow'")
        .count()
        == 2
    )
    assert (
        classify_urls(pages_df.limit(0), create_rules_table(spark, URL_RULES)).count()
        == 0
    )
    with pytest.raises(Exception, match="must be allow or block"):
        classify_urls(pages_df, create_rules_table(spark, {"a.test": "deny"}))
