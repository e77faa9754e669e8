"""Tests that the quality rules compute correct metrics, keep prose and reject low-quality text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from houselights.llm.languages import REFERENCES
from houselights.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    fit_reference,
    jensen_shannon_distance,
)
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, generate_prose
from tests.support import evaluate_expression, get_physical_plan


def compute_reference_counts(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def collect_kept_flags(spark, texts, lang="en", rules=QualityRules()):
    docs = documents(
        spark,
        [(n, text, lang) for n, text in enumerate(texts)],
        "doc_id long, text string, lang string",
    )
    return [
        kept for _, kept in sorted(rules.judge(docs).select("doc_id", "kept").collect())
    ]


def test_base_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "#<é>\t",
        "\n",
        "\r\n",
        "\u2028",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, [9, 9, 3, 1, 1, 1, 1], k=n % 60)))
        for n in range(100, 400)
    ]
    rows += corpora.make_edge_case_documents()
    scored_df = QualityRules().judge(documents(spark, rows))
    assert sort_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS[:6]).collect()
    ) == sort_rows((n, *compute_reference_counts(t)) for n, t in rows)
    assert scored_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_base_rules_at_threshold_boundaries(spark):
    phrase = "Five words that come twice"
    at_repeat_limit, above_repeat_limit = (
        f"{phrase} {generate_prose(1, n)} {phrase}" for n in (40, 39)
    )
    assert collect_kept_flags(
        spark,
        [
            generate_prose(1, 9),
            generate_prose(1, 10),
            at_repeat_limit,
            above_repeat_limit,
        ],
    ) == [False, True, True, False]


def test_rejects_low_quality_text_by_character_or_word_distribution(spark):
    # Synthetic prose, deliberately corrupted for this test.
    words = generate_prose(1, 300).split()
    keywords = " ".join(word for word in words if len(word) > 5)
    corrupted = [
        "$$$ ".join(words),
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(map(str, range(300))),
        keywords,
    ]
    assert collect_kept_flags(spark, [" ".join(words), *corrupted]) == [True] + [
        False
    ] * len(corrupted)


def test_skips_histogram_checks_for_short_texts(spark):
    numbers = " ".join(f"{n:09}" for n in range(30))
    assert len(numbers) == 299 and collect_kept_flags(
        spark, [numbers, numbers + "0"]
    ) == [True, False]
    scored_df = QualityRules().judge(
        documents(spark, [(n, generate_prose(1, n)) for n in (49, 50)])
    )
    assert scored_df.filter("word_distance IS NOT NULL").select("doc_id").collect() == [
        (50,)
    ]


@pytest.mark.parametrize(
    ("lang", "kept"),
    [("de", [True, False]), (None, [True, False]), ("fi", [True, True])],
)
def test_tolerates_wrong_language_label_and_skips_word_check_for_unsupported_language(
    spark, lang, kept
):
    without_common_words = " ".join(
        word for word in generate_prose(2, 400).split() if len(word) > 5
    )
    assert (
        collect_kept_flags(spark, [generate_prose(1, 300), without_common_words], lang)
        == kept
    )


def test_fitted_reference_accepts_text_in_its_language(spark):
    texts = [
        generate_prose(seed, 300).translate(str.maketrans("aeio", "uyaa"))
        for seed in range(21)
    ]
    reference = fit_reference(documents(spark, [*enumerate(texts[1:]), (None, None)]))
    assert collect_kept_flags(spark, texts[:1], None) == [False]
    assert collect_kept_flags(
        spark, texts[:1], None, QualityRules({**REFERENCES, "xx": reference})
    ) == [True]


def test_jensen_shannon_distance_matches_known_values(spark):
    distance = jensen_shannon_distance(F.col("x"), F.lit(4), F.lit([0.5, 0.5, 0.0]))
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert evaluate_expression(
        spark, distance, "array<int>", [[2, 2, 0], [0, 0, 4], [4, 0, 0]]
    ) == pytest.approx([0, 1, half_overlap_distance])


def test_kept_flags_agree_with_sample_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = (
        QualityRules().judge(docs).filter("n_words >= 10").join(labels, "doc_id")
    )
    pass_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1


def test_handles_clashing_columns_and_empty_input_and_avoids_shuffles_and_udfs(spark):
    docs = corpora.with_clashing_columns(
        documents(spark, [(1, generate_prose(1, 50)), (2, None)])
    )
    filtered_df = QualityRules().filter(docs)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.select(
        "doc_id", "kept"
    ).collect() == [(1, "extra")]
    assert sort_rows(
        QualityRules().judge(docs).select("n_words", "kept", "words").collect()
    ) == [
        (0, False, "extra"),
        (50, True, "extra"),
    ]
    assert len(QualityRules().judge(docs).drop("text").collect()) == 2
    assert QualityRules().judge(docs.limit(0)).count() == 0
    plan = get_physical_plan(
        QualityRules().judge(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
