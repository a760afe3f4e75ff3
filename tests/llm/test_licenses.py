from __future__ import annotations

import random
import re

import pytest

from mealmart.llm import queries
from mealmart.llm.license_templates import NOTICES, LicenseTemplate
from mealmart.llm.licenses import compute_idf, scan_licenses
from tests.llm.support import documents, make_edge_case_texts, table
from tests.support import collect_by_key, values

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_phrase_positions(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return len(words), [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]


def test_base_phrases_match_brute_force_search(spark):
    rng = random.Random(1)
    words = [
        *" ".join(PHRASES).split(),
        *PHRASES,
        "CC-BY",
        "licensé",
        "ALL\nRIGHTS_reserved",
    ]
    texts = make_edge_case_texts() + [
        " ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(200)
    ]
    texts.append("cc by " * 3000)
    for row in scan_licenses(documents(spark, texts)).collect():
        base_matches = [
            (match.word, match.label) for match in row.matches if match.is_base
        ]
        assert (row.n_words, base_matches) == reference_phrase_positions(
            texts[row.doc_id]
        )


def test_each_notice_matches_its_own_template(spark):
    texts = [f"Some words first. {notice.text.upper()} And more." for notice in NOTICES]
    for row in scan_licenses(documents(spark, texts)).collect():
        assert (NOTICES[row.doc_id].label, 1.0) in {
            (m.label, m.score) for m in row.matches
        }


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    # Synthetic license template.
    template = LicenseTemplate(
        "tea", "you may {drink this tea} at any hour of the day {without milk}"
    )
    texts = [
        "You may drink this tea at any hour of the day without milk.",
        "So: you may drink this tea at any single hour of the night, without milk.",
        "You may drink this tea at any hour of the day with milk.",
        "drink this tea x x x x x x without milk",
        "You may drink that tea at any hour of the day without milk.",
    ]
    matches = collect_by_key(
        scan_licenses(documents(spark, texts), [template]), "doc_id", "matches"
    )
    assert [(match.word, match.score) for match in matches[0]] == [(2, 1.0)]
    assert [match.word for match in matches[1]] == [3] and 0.8 < matches[1][0].score < 1
    assert matches[2] == matches[3] == matches[4] == []


def test_idf_uses_document_frequency(spark):
    idf = compute_idf(documents(spark, ["a b b b b", "a", None]), ["a", "b", "c"])
    assert 1 < idf["a"] < idf["b"] < idf["c"]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by")])
    assert values(scan_licenses(docs_df), "doc_id", "n_words") == [
        (1, 2),
        (1, 2),
        (None, 2),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "no braces")])


def test_query_matches_reference_on_sample_data(spark, medium_extract):
    rows_by_id = {
        row.doc_id: row for row in queries.license_scan(spark, medium_extract).collect()
    }
    for doc in table(medium_extract, "documents"):
        row, (n_words, matches) = rows_by_id[doc["doc_id"]], reference_phrase_positions(
            doc["text"]
        )
        starts = [pos for pos, _ in matches] or [None]
        labels = sorted(set(dict(matches).values()))
        assert row[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    detected_labels = {
        label for row in rows_by_id.values() for label in row.labels.split(",")
    }
    assert {"mit", "apache-2.0", "gpl-3.0", "cc-by-nc"} <= detected_labels
