"""Reference distributions of character classes and common words for typical prose in each language."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Regex character classes, most frequent first. Letters in caseless scripts count as lowercase. Characters that match
# none of these fall into an additional symbol class.
CHARACTER_CLASSES = {
    "lower": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\s\p{Z}",
    "upper": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:?'"()\-–—…‘’“”„«»¿¡。，、""",
    "digit": r"\p{N}",
}


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes (symbols last) and of its common words among all words."""

    classes: Sequence[float]
    words: Mapping[str, float]

    @property
    def word_histogram(self) -> list[float]:
        """Relative frequencies of the common words, followed by one bin for all other words."""
        return [*self.words.values(), max(0.0, 1 - sum(self.words.values()))]


# Approximate character class frequencies in Latin-script prose.
_LATIN_CLASS_SHARES = (0.785, 0.16, 0.02, 0.03, 0.004, 0.001)


def _build_latin_reference(*ranked_words: str) -> LanguageReference:
    """Build a reference with Zipf-distributed word frequencies: 6% for the top word, about 28% for the top twenty."""
    return LanguageReference(
        _LATIN_CLASS_SHARES,
        {word: 0.06 / rank**0.8 for rank, word in enumerate(ranked_words, 1)},
    )


# Twenty common words per language, in roughly descending order of frequency.
REFERENCES = {
    "en": _build_latin_reference(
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
        "at",
        "this",
        "are",
        "from",
    ),
    "fr": _build_latin_reference(
        "de",
        "la",
        "le",
        "et",
        "les",
        "des",
        "en",
        "un",
        "du",
        "une",
        "que",
        "est",
        "pour",
        "qui",
        "dans",
        "par",
        "pas",
        "au",
        "sur",
        "avec",
    ),
    "de": _build_latin_reference(
        "der",
        "die",
        "und",
        "in",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "des",
        "auf",
        "für",
        "ist",
        "im",
        "dem",
        "nicht",
        "ein",
        "eine",
        "als",
    ),
    "es": _build_latin_reference(
        "de",
        "la",
        "que",
        "el",
        "en",
        "y",
        "los",
        "se",
        "del",
        "las",
        "un",
        "por",
        "con",
        "no",
        "una",
        "su",
        "para",
        "es",
        "al",
        "lo",
    ),
}
