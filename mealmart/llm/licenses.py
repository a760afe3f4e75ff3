"""Detect licenses with a positional inverted index of rare words, using only Spark SQL functions.

The first pass computes the document frequency of each template word. Each template is then indexed
by the two highest-IDF words of its first key phrase, along with their offsets. The second pass
looks up every occurrence of those words. When both postings of a template imply the same start
position, its key phrases are verified and its remaining words are scored.

A matching notice always contains both indexed words, so the index causes no false negatives.
Neither pass shuffles document text, and the index size depends on the templates, not the corpus.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    concat,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mealmart.llm.expressions import (
    ascii_lower,
    evaluate_once,
    nested_literal,
    coalesce_empty,
)
from mealmart.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
MIN_SCORE = 0.7
# Maximum words inserted or deleted between the first key phrase and any other part of a notice.
MAX_DRIFT = 3
_TEMPLATE_TYPE = """array<struct<
    label string, is_base boolean,
    phrases array<struct<offset int, words array<string>>>,
    terms array<struct<offset int, word string, weight double>>>>"""


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _words_column() -> Column:
    return regexp_extract_all(ascii_lower(coalesce_empty("text")), lit(WORD_PATTERN), 0)


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` across all documents."""
    doc_terms = array_distinct(
        F.filter(_words_column(), lambda word: word.isin(vocabulary))
    )
    # Add an empty-string sentinel per document so the same aggregation yields the document count.
    exploded = docs.select(explode(concat(doc_terms, lit([""]))).alias("word"))
    doc_freq = defaultdict(int, exploded.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _compile_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    """Extract key phrases and IDF-weighted terms, with offsets relative to the first key phrase."""
    phrases = [
        (len(_split_words(template.text[: match.start()])), _split_words(match[1]))
        for match in re.finditer(r"\{(.*?)\}", template.text, re.DOTALL)
    ]
    if not phrases or not all(words for _, words in phrases):
        raise ValueError(
            f"A template of {template.label} needs key phrases with words in braces."
        )
    anchor = phrases[0][0]
    words = _split_words(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "is_base": template.is_base,
        "phrases": [
            {"offset": pos - anchor, "words": phrase} for pos, phrase in phrases
        ],
        "terms": [
            {"offset": pos - anchor, "word": word, "weight": idf[word] / total_idf}
            for pos, word in enumerate(words)
        ],
    }


def _build_postings(
    templates: Sequence[dict], idf: Mapping[str, float], rank: int
) -> dict[str, list]:
    """Build positional postings for each first key phrase's rarest (rank 0) or next rarest word."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        by_idf = sorted(
            enumerate(template["phrases"][0]["words"]), key=lambda w: -idf[w[1]]
        )
        offset, word = by_idf[min(rank, len(by_idf) - 1)]
        postings[word].append({"template": template_id, "offset": offset})
    return postings


def _find_candidates(
    words: Column, templates: Sequence[dict], idf: Mapping[str, float]
) -> Column:
    """Return (``place``, ``template``) structs where both postings imply the same start."""
    indexes = [_build_postings(templates, idf, rank) for rank in (0, 1)]
    indexed_words = sorted({*indexes[0], *indexes[1]})
    num_templates = len(templates)
    hit_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(indexed_words), pos))
    )

    def probe_index(positions: Column, index: dict) -> Column:
        """Return (position, template) pairs packed as integers for hash-based intersection."""
        postings = nested_literal(
            index, "map<string, array<struct<template long, offset long>>>"
        )

        def pack_candidates(pos: Column) -> Column:
            entries = coalesce(postings[words[pos]], array())
            return transform(
                entries, lambda p: (pos - p["offset"]) * num_templates + p["template"]
            )

        return flatten(transform(positions, pack_candidates))

    def unpack_candidate(packed: Column) -> Column:
        position = floor(packed / num_templates).cast("int")
        template_id = (packed % num_templates).cast("int")
        return struct(position.alias("place"), template_id.alias("template"))

    candidates = evaluate_once(
        hit_positions,
        lambda hits: array_intersect(*[probe_index(hits, i) for i in indexes]),
    )
    return transform(
        F.filter(sort_array(candidates), lambda packed: packed >= 0), unpack_candidate
    )


def _verify_candidate(words: Column, position: Column, template: Column) -> Column:
    """Return a match scored by IDF-weighted term coverage, or null if a key phrase is missing."""

    def matches_at(phrase: Column, start: Column) -> Column:
        is_equal = transform(
            phrase, lambda word, i: word.eqNullSafe(get(words, start + i))
        )
        return array_min(is_equal)

    def matches_near(phrase: Column, offset: Column) -> Column:
        starts = sequence(position + offset - MAX_DRIFT, position + offset + MAX_DRIFT)
        return exists(starts, lambda start: matches_at(phrase, start))

    def add_weight(total: Column, term: Column) -> Column:
        is_present = matches_near(array(term["word"]), term["offset"])
        return total + when(is_present, term["weight"]).otherwise(0.0)

    phrases = template["phrases"]
    has_phrases = matches_at(phrases[0]["words"], position) & forall(
        phrases, lambda phrase: matches_near(phrase["words"], phrase["offset"])
    )
    match = struct(
        position.alias("word"),
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        F.round(aggregate(template["terms"], lit(0.0), add_weight), 6).alias("score"),
    )
    return when(has_phrases, match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` for every row of ``docs``.

    Each match has ``word`` (the zero-based position of its first key phrase), ``label``,
    ``is_base`` and a ``score`` between ``min_score`` and 1. Matches are ordered by position, then
    by template, and may overlap. Words are runs of letters, digits and non-ASCII characters, with
    ASCII letters lowercased. Null or empty text yields no words and no matches. Duplicate rows and
    rows with a null id are scanned like any other.
    """
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    idf = compute_idf(docs, vocabulary)
    compiled = [_compile_template(template, idf) for template in templates]
    template_lookup = nested_literal(compiled, _TEMPLATE_TYPE)

    def scan(words: Column) -> Column:
        candidates = _find_candidates(words, compiled, idf)
        verified = transform(
            candidates,
            lambda c: _verify_candidate(words, c.place, template_lookup[c.template]),
        )
        matches = F.filter(verified, lambda match: match["score"] >= min_score)
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return docs.select("doc_id", inline(array(evaluate_once(_words_column(), scan))))
