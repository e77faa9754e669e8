"""Allow or block URLs by host and path, using Bloom filter cascades instead of joins.

Each URL has a few candidate keys: every host suffix combined with every path prefix whose length matches some rule's
path. The cascades are built over all keys in the corpus, so they have no false positives on it. Classification is then
a per-row expression: pages are not shuffled, and a host with a third of all pages causes no skew.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.llm.bloom_cascade import BloomCascade
from houselights.llm.frames import set_aside
from houselights.operators.planning import evaluate_once
from houselights.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Cascades for this many rules stay under 20 MB for any corpus. Larger rule sets are applied in multiple passes.
RULES_PER_PASS = 2_000_000


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path, excluding the query and fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def create_rules_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A few rules such as ``{"example.net/en/": "allow"}`` as a table. Long lists are read from files instead."""
    entries = F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<string>")
            for items in (verdicts, verdicts.values())
        )
    )
    return spark.range(0, 1, 1, 1).select(F.explode(entries).alias("rule", "verdict"))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by normalised ``key``, with each one's host label count, path length and ``allows`` flag."""
    host, path = (
        F.regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule's verdict must be allow or block, not "), "verdict")
    )
    allows = F.when(
        F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == ALLOW
    ).otherwise(verdict_error)
    lengths = (
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )
    valid_rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    return valid_rules.groupBy(
        F.concat(_lower_ascii(host), path).alias("key"), *lengths
    ).agg(F.min(allows).alias("allows"))


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return the rule keys that could match ``host`` and ``path``, for the given label counts and path lengths."""
    n_labels = F.regexp_count("host", F.lit(r"\.")) + 1
    n_characters = F.length("path")
    counts, lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in (label_counts, path_lengths)
    )
    suffixes = F.transform(
        F.filter(counts, lambda n: n <= n_labels),
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(lengths, lambda n: n <= n_characters), lambda n: F.left("path", n)
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda host: F.transform(prefixes, lambda path: F.concat(host, path)),
        )
    )


def _longest_matching_rule(
    rules: DataFrame, universe: DataFrame, universe_size: int
) -> Column:
    """Return the longest rule among a row's ``keys``. One cascade tests rule membership, another the verdict."""
    rule_cascade = BloomCascade.build(rules, universe, universe_size)
    allow_cascade = BloomCascade.build(rules.filter("allows"), rules, rules.count())

    def to_match_struct(key: Column) -> Column:
        sizes = (
            F.length(key).alias("size"),
            F.length(F.substring_index(key, "/", 1)).alias("host_size"),
        )
        return F.struct(
            *sizes, key.alias("rule"), allow_cascade.contains(key).alias("allows")
        )

    return F.array_max(
        F.transform(
            F.filter("keys", lambda key: rule_cascade.contains(key)), to_match_struct
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``rule`` (a host with an optional path) and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, with ties going to the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate pages get the same
    verdict. Rules without a host or a verdict are ignored, and a rule listed with both verdicts blocks.
    """
    rules = materialize(_normalise_rules(rules), "url-rules")
    n_rules, *rule_lengths = rules.agg(
        F.count("*"), F.collect_set("n_labels"), F.collect_set("path_length")
    ).first()
    aliased_cols, restored_cols = set_aside(pages, "host", "path", "rule", "verdict")
    classified = evaluate_once(
        pages.select(*aliased_cols, "url"), *parse_host_and_path(F.col("url"))
    )
    classified = evaluate_once(
        classified, _candidate_keys(*rule_lengths).alias("keys")
    ).withColumn("fit", F.lit(None))
    universe = classified.select(F.explode("keys").alias("key"))
    universe_size = universe.count()
    n_passes = max(1, -(-n_rules // rules_per_pass))
    for pass_index in range(n_passes):
        best_match = _longest_matching_rule(
            rules.filter(F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index),
            universe,
            universe_size,
        )
        classified = evaluate_once(
            materialize(classified, "url-pass") if pass_index else classified,
            best_match.alias("next_fit"),
        )
        classified = classified.withColumn("fit", F.greatest("fit", "next_fit")).drop(
            "next_fit"
        )
    verdict = (
        F.when(F.col("fit").isNull(), default)
        .when(F.col("fit.allows"), ALLOW)
        .otherwise(BLOCK)
    )
    return classified.select(
        *restored_cols, "host", "path", "fit.rule", verdict.alias("verdict")
    )
