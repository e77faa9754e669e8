"""Small test corpora and brute-force reference implementations for the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from houselights.sources.literals import literal_table

COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "that",
    "it",
    "for",
    "was",
    "on",
    "with",
    "as",
    "by",
    "be",
)
SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ré", "sta", "thi", "vor", "zü")
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "shard",
    "rest",
    "node",
    "key",
    "size",
    "start",
    "words",
    "doc",
    "kept",
    "n_words",
    "spans",
    "count",
    "task",
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with realistic frequencies of English stop words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.3:
            word = rng.choices(COMMON_WORDS, [1 / rank for rank in range(1, 17)])[0]
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build null, empty, blank, tiny, periodic and very long texts, unusual whitespace, and null, extreme or duplicate IDs."""
    passage = generate_prose(1, 80)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "one  two\tthree",
        "one two three",
        "a" * 700,
        "ab " * 300,
        "\x00" * 150 + passage,
        passage.replace(" ", "\u00a0"),
        passage.replace(" ", "\n"),
        passage.upper(),
        passage,
        "é" * 70 + "日本語🙂" * 40,
        "è" + "é" * 69 + "日本語🙃" * 40,
        f"{generate_prose(2, 40)} {passage} {generate_prose(3, 40)} {passage}",
        generate_prose(4, 30_000) + " " + passage,
        "x" * 50_000,
    ]
    rows = [(10 + i, text) for i, text in enumerate(texts)]
    duplicate_row = (5, generate_prose(5, 60))
    unusual_ids = [
        (None, passage),
        (None, generate_prose(6, 60)),
        (None, None),
        (-(2**63), generate_prose(7, 60)),
        (2**62, generate_prose(7, 60)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (6, generate_prose(8, 50) + " z"),
        (6, generate_prose(8, 50) + " a"),
        *unusual_ids,
    ]


def make_skewed_documents(n: int) -> list[tuple]:
    """A third copies of one text, a third that quote one passage, and a third near copies or unrelated."""
    duplicate_text = generate_prose(1, 90)
    passage = generate_prose(2, 60)
    base = generate_prose(3, 150)
    text_factories = (
        lambda seed: duplicate_text,
        lambda seed: f"{generate_prose(seed, 30)} {passage} {generate_prose(-seed, 30 + seed % 7)[::-1]}",
        lambda seed: (
            apply_random_edits(base, seed, seed % 5)
            if seed % 2
            else generate_prose(seed, 100)
        ),
    )
    return [
        (doc_id, text_factories[doc_id % 3](100 + doc_id))
        for doc_id in random.Random(0).sample(range(n), n)
    ]


def documents(
    spark, rows: Iterable[Sequence], schema: str = "doc_id long, text string"
):
    return literal_table(spark, rows, schema).repartition(3)


def with_clashing_columns(df):
    edge_case_cols = ("map(1, 2) AS `odd.name`", "TIMESTAMP '2020-01-01' AS crawled")
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS), *edge_case_cols
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last. For documents, this is corpus order."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(
    sequences: Sequence[Sequence], window: int
) -> list[set[int]]:
    """Return, for each sequence, the positions covered by a window already seen in it or in an earlier sequence."""
    seen, repeated = set(), []
    for sequence in sequences:
        repeated.append(set())
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                repeated[-1].update(range(start, start + window))
            seen.add(sequence[start : start + window])
    return repeated


def brute_force_components(n: int, has_edge) -> tuple[list[int], list[int]]:
    """Return the degree of each of ``n`` nodes and the smallest node in its connected component."""
    degrees, labels = [0] * n, list(range(n))
    for a, b in combinations(range(n), 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if labels[a] != labels[b]:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return degrees, labels


@cache
def tokenizer(file: str) -> Tokenizer:
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    loaded.encode_special_tokens = True
    return loaded


def encode_token_ids(file: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, eos_id]
