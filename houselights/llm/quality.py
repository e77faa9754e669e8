"""Text quality rules based on simple counts and on histogram distances from reference prose.

Every metric is a row-level expression, so scoring a corpus takes a single scan with no shuffle or Python worker.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.functions.binding import with_value
from houselights.llm.frames import WORD_PATTERN, set_aside, split_words
from houselights.llm.languages import CHARACTER_CLASSES, REFERENCES, LanguageReference
from houselights.operators.planning import evaluate_once

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
    "nearest_lang",
)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_duplicate_lines(text: Column) -> Column:
    return with_value(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _count_duplicates,
    )


def _adjacent_duplicates(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return both elements of every adjacent pair that satisfies ``is_equal``."""

    def find_matching_pairs(ranked: Column) -> Column:
        next_values = F.slice(ranked, 2, F.size(ranked))
        matches = F.zip_with(
            ranked, next_values, lambda a, b: F.when(is_equal(a, b), F.array(a, b))
        )
        return F.flatten(F.array_compact(matches))

    return with_value(F.sort_array(values), find_matching_pairs)


def _window_hashes(hashes: Column, shifts: Sequence[int] = (1, 2, 1)) -> Column:
    """Hash each sliding window of five hashes, widening the windows by each of the ``shifts`` in turn."""

    def widen_windows(current: Column) -> Column:
        shifted = F.slice(current, 1 + shifts[0], F.size(current))
        return F.zip_with(
            current,
            shifted,
            lambda a, b: F.shiftleft(a, 2 ** len(shifts)).bitwiseXOR(b),
        )

    return (
        _window_hashes(with_value(hashes, widen_windows), shifts[1:])
        if shifts
        else hashes
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Candidates are found by sorting longs that pack a window's hash in the high bits and its start in the low bits.
    Only those candidates are compared as strings.
    """

    def decode_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        window = F.concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS)))
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes,
            lambda window_hash, start: F.shiftleft(window_hash, 32).bitwiseOR(start),
        )
        candidates = F.array_distinct(
            _adjacent_duplicates(
                packed, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
            )
        )
        repeats = _adjacent_duplicates(
            F.transform(candidates, decode_window), lambda a, b: a.window == b.window
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            with_value(
                F.sort_array(F.array_distinct(repeats.start)), count_covered_words
            ),
        )

    hashes = _window_hashes(F.transform(words, lambda word: F.xxhash64(word)))
    full_windows = F.slice(hashes, 1, F.size(words) - WINDOW_WORDS + 1)
    return F.coalesce(
        F.when(
            F.size(words) > WINDOW_WORDS, with_value(full_windows, count_from_hashes)
        ),
        F.lit(0),
    )


def _counts_by_removal(text: Column, classes: Sequence[str]) -> Column:
    if not classes:
        return F.array(F.length(text))
    return with_value(
        F.regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)),
            _counts_by_removal(rest, classes[1:]),
        ),
    )


def count_character_classes(text: Column) -> Column:
    """Count the characters in each class, with symbols last, by removing one class at a time from the text.

    Lowercase ASCII letters and spaces make up most prose, so they are removed first and together, in long runs.
    """

    def merge_ascii_counts(counts: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        lower_and_space = with_value(
            n_spaces, lambda n: F.array(counts[0] - n + counts[1], n + counts[2])
        )
        return F.concat(lower_and_space, F.slice(counts, 4, F.size(counts)))

    return with_value(
        _counts_by_removal(text, ["a-z ", *CHARACTER_CLASSES.values()]),
        merge_ascii_counts,
    )


def normalise_words(words: Column) -> Column:
    """Lowercase an array of words and remove full stops and commas."""
    joined = F.replace(
        F.replace(F.lower(F.concat_ws(" ", words)), F.lit(".")), F.lit(",")
    )
    return F.when(F.size(words) > 0, F.split(joined, " ")).otherwise(words)


def _value_counts(ranked: Column) -> Column:
    """Return a map from each distinct value of a sorted array to its number of occurrences."""

    def build_count_map(ends: Column) -> Column:
        counts = F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        )
        return F.map_from_arrays(F.transform(ends, lambda end: ranked[end]), counts)

    run_ends = F.transform(
        ranked, lambda value, i: F.when(~value.eqNullSafe(F.get(ranked, i + 1)), i)
    )
    return with_value(F.array_compact(run_ends), build_count_map)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence: 0 for equal histograms, 1 for disjoint ones."""

    def bin_divergence(count: Column, expected: Column) -> Column:
        observed = count / total
        return sum(
            F.zeroifnull(p * F.log2(F.try_divide(2 * p, observed + expected)))
            for p in (observed, expected)
        )

    divergence = (
        F.aggregate(
            F.zip_with(counts, reference, bin_divergence),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts that are too short or repetitive, or whose character or word distribution is unlike prose.

    Histograms are only checked for texts of at least ``min_histogram_chars`` or ``min_histogram_words``. Even then, a
    sample of n items in k bins diverges from its source distribution by about (k - 1) / (8 n ln 2), so
    ``noise_allowance`` times that is added to the squared threshold. Each text is compared with the nearest reference,
    so a wrong or null ``lang`` is harmless. If ``lang`` has no reference, the word histogram check is skipped.
    """

    references: Mapping[str, LanguageReference] = field(
        default_factory=lambda: REFERENCES
    )
    max_class_distance: float = 0.16
    max_word_distance: float = 0.27
    min_histogram_chars: int = 300
    min_histogram_words: int = 50
    noise_allowance: float = 1.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add :data:`METRIC_COLUMNS` to each document. Rows are scored independently, so duplicates score the same.

        ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that contain a word and duplicate an
        earlier line, and ``n_repeat_words`` the words in any five-word window that occurs more than once. A null or
        empty text has counts of 0 and fails the base rules. A distance is null when its check is skipped. ``lang`` is
        optional. Long texts are not split, so a text's words and windows must fit in the memory of one task.
        """
        has_lang = "lang" in map(str.lower, docs.columns)
        passthrough_cols, restored_cols = set_aside(docs, *METRIC_COLUMNS)
        df = docs.select(
            *passthrough_cols,
            F.coalesce("text", F.lit("")).alias("text"),
            (F.col("lang") if has_lang else F.lit(None)).cast("string").alias("lang"),
        )
        text, words = F.col("text"), F.col("words")
        vocabulary = sorted(
            {word for reference in self.references.values() for word in reference.words}
        )
        common_words = F.filter(
            normalise_words(words), lambda word: word.isin(vocabulary)
        )
        df = evaluate_once(
            evaluate_once(df, split_words("text").alias("words")),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            count_character_classes(text).alias("classes"),
            F.length(text).alias("n_chars"),
            with_value(F.sort_array(common_words), _value_counts).alias("common"),
        )
        df = evaluate_once(
            df,
            self._class_distance().alias("class_distance"),
            self._nearest().alias("nearest"),
        )

        n_words = F.col("n_words")
        nearest = F.col("nearest")
        base_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        class_failed = self._beyond(
            F.col("class_distance"),
            self.max_class_distance,
            len(CHARACTER_CLASSES),
            "n_chars",
        )
        word_failed = self._beyond(
            nearest.distance, self.max_word_distance, nearest.n_listed, "n_words"
        )
        result_cols = {
            "base_failed": base_failed,
            "kept": ~(base_failed | class_failed | word_failed),
            "word_distance": nearest.distance,
            "nearest_lang": nearest.lang,
        }
        return df.withColumns(result_cols).select(*restored_cols, *METRIC_COLUMNS)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the rules, with their original columns."""
        input_cols = [name for name in docs.columns if name.lower() in ("text", "lang")]
        passthrough_cols, restored_cols = set_aside(docs)
        return (
            self.judge(docs.select(*passthrough_cols, *input_cols))
            .filter("kept")
            .select(*restored_cols)
        )

    def _class_distance(self) -> Column:
        references = _typed_literal(
            sorted({tuple(ref.classes) for ref in self.references.values()}),
            "array<array<double>>",
        )
        counts = F.col("classes")
        n_chars = F.col("n_chars")
        distances = F.transform(
            references,
            lambda frequencies: jensen_shannon_distance(counts, n_chars, frequencies),
        )
        return F.when(
            n_chars >= max(1, self.min_histogram_chars), F.array_min(distances)
        )

    def _nearest(self) -> Column:
        """Return the reference language with the closest common-word distribution, and its distance."""
        n_words = F.col("n_words")

        def append_oov_count(counts: Column) -> Column:
            return F.array_append(
                counts,
                F.aggregate(
                    counts, n_words, lambda remaining, count: remaining - count
                ),
            )

        def score_reference(reference: Column) -> Column:
            counts = F.transform(
                reference.words, lambda word: F.zeroifnull(F.col("common")[word])
            )
            distance = jensen_shannon_distance(
                with_value(counts, append_oov_count), n_words, reference.shares
            )
            fields = {
                "distance": distance,
                "lang": reference.lang,
                "n_listed": F.size(reference.words),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        histograms = [
            {
                "lang": lang,
                "words": list(reference.words),
                "shares": reference.word_histogram,
            }
            for lang, reference in self.references.items()
        ]
        references = _typed_literal(
            histograms,
            "array<struct<lang: string, words: array<string>, shares: array<double>>>",
        )
        is_comparable = F.col("lang").isNull() | F.col("lang").isin(
            list(self.references)
        )
        return F.when(
            is_comparable & (n_words >= max(1, self.min_histogram_words)),
            F.array_min(F.transform(references, score_reference)),
        )

    def _beyond(
        self,
        distance: Column,
        threshold: float,
        degrees_of_freedom: Column | int,
        size_col: str,
    ) -> Column:
        noise = F.try_divide(
            F.lit(self.noise_allowance / (8 * math.log(2))) * degrees_of_freedom,
            F.col(size_col),
        )
        return F.coalesce(distance > F.sqrt(threshold**2 + noise), F.lit(False))


def fit_reference(
    trusted_docs: DataFrame, n_common_words: int = 20
) -> LanguageReference:
    """Fit a reference for a new language from all given documents, which must be known prose in that language."""
    texts = trusted_docs.select(F.coalesce("text", F.lit("")).alias("text"))
    class_counts = (
        texts.select(F.posexplode(count_character_classes(F.col("text"))))
        .groupBy("pos")
        .sum("col")
        .orderBy("pos")
        .collect()
    )
    words = texts.select(F.explode(normalise_words(split_words("text"))).alias("word"))
    n_chars = sum(count for _, count in class_counts)
    n_words = words.count()
    if not n_words:
        raise ValueError("a reference cannot be fitted to texts without words")
    top_words = (
        words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .take(n_common_words)
    )
    return LanguageReference(
        [count / n_chars for _, count in class_counts],
        {word: n / n_words for word, n in top_words},
    )
