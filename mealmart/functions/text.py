"""Text comparison, normalization and tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

from mealmart.functions import ColumnOrName

WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]+"
WORD_START_PATTERN = r"(?<!\p{L})(?=\p{L})"
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def isin_ignore_case(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of ``values``, ignoring case but not whitespace."""
    return lower(text).isin([value.lower() for value in values])


def to_canonical_case(text: ColumnOrName, values: Sequence[str]) -> Column:
    """Return the case-insensitive match for the text in ``values``, or null if there is none."""
    return coalesce(*[when(isin_ignore_case(text, value), value) for value in values])


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from precomposed lowercase letters to their base letters."""
    base_letters = {}
    for letter in map(chr, range(0x80, 0x10000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and letter.isalpha() and letter == letter.lower():
            if all(unicodedata.category(mark).startswith("M") for mark in marks):
                base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents for comparing names, cities and search terms."""
    lowercased = lower(text)
    unaccented = regexp_replace(
        translate(lowercased, *_build_accent_table()), r"\p{M}+", ""
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowercased).otherwise(unaccented)


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize text into an array of normalized alphanumeric terms, keeping duplicates."""
    return regexp_extract_all(normalize_text(text), lit(TERM_PATTERN), 0)


def clean_label(label: ColumnOrName, default: str = "Unknown") -> Column:
    """Normalize whitespace in a category label and title-case each run of letters."""
    trimmed = trim(
        regexp_replace(coalesce(label, lit(default)), WHITESPACE_PATTERN, " ")
    )
    words = transform(
        split(trimmed, WORD_START_PATTERN),
        lambda word: concat(upper(left(word, lit(1))), lower(substr(word, lit(2)))),
    )
    return array_join(words, "")
