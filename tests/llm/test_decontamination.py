from __future__ import annotations

import random
import re

import pytest

from mealmart.llm import decontamination, queries
from mealmart.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import documents, make_edge_case_texts, generate_text, table
from tests.support import collect_by_key, make_df, values

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = (
    "Which of the seven rivers of Oloma runs uphill in the third week of a dry winter?"
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(doc: list[str], item: list[str]):
    """Find overlaps by brute force, checking every sliding window at every alignment."""
    for offset in range(-len(item), len(doc)) if len(item) >= 8 else ():
        matches = [
            pos
            for pos, word in enumerate(item, offset)
            if 0 <= pos < len(doc) and doc[pos] == word
        ]
        windows = [
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        ]
        covered = [
            pos
            for window in windows
            if len(window) >= min(11, len(item))
            for pos in window
        ]
        if covered:
            yield min(covered), max(covered), min(covered) - offset


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 2])
def test_overlaps_match_brute_force_search(
    spark, large_tables, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(6)
    items = [
        generate_text(rng, length) for length in (5, 8, 10, 11, 12, 13, 14, 20, 40, 60)
    ]
    texts = []
    for _ in range(150):
        # Embed deliberately corrupted copies of the benchmark items.
        noise_rate, item_words = (
            rng.choice([0, 0.1, 0.2, 0.4]),
            rng.choice(items).split(),
        )
        leaked_text = " ".join(
            "other" if rng.random() < noise_rate else word for word in item_words
        )
        prefix, suffix = (generate_text(rng, rng.choice([0, 15])) for _ in range(2))
        texts.append(f"{prefix} {leaked_text} {suffix}")
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(tokenize_words(text), tokenize_words(item))
    ]
    input_dfs = documents(spark, texts), make_df(spark, ITEMS_SCHEMA, enumerate(items))
    assert len(expected) > 50 and sorted(values(find_overlaps(*input_dfs))) == sorted(
        expected
    )
    contaminated_ids = {overlap[0] for overlap in expected}
    assert (
        set(values(flag_contamination(*input_dfs).filter("contaminated"), "doc_id"))
        == contaminated_ids
    )
    assert (
        set(values(drop_contaminated(*input_dfs), "doc_id"))
        == set(range(len(texts))) - contaminated_ids
    )


def test_handles_edge_case_documents_and_items(spark):
    texts = make_edge_case_texts()
    reworded = QUESTION.upper().replace("SEVEN", "7").replace(" ", " -\n")
    rows = [*enumerate(texts), (50, f"{texts[-1]} {reworded}"), *[(51, QUESTION)] * 2]
    docs_df = documents(spark, [*rows, (None, QUESTION)])
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(4, QUESTION), (2, QUESTION), (3, None), (5, ""), (None, "x")],
    )
    flagged = values(
        flag_contamination(docs_df, items_df), "doc_id", "item_id", "first_word"
    )
    assert len(flagged) == len(rows) + 1
    contaminated = sorted((row for row in flagged if row[1]), key=str)
    assert contaminated == [(50, 2, 220_000), (51, 2, 0), (51, 2, 0), (None, 2, 0)]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        values(clean_df, "doc_id")
    ) == [*range(len(texts))]


def test_passage_shared_by_many_items_is_counted_once(spark, large_tables):
    rng = random.Random(7)
    items = [
        (n, f"{QUESTION} a{n} b{n} c{n} {generate_text(rng, 40)}")
        for n in range(300, 0, -1)
    ]
    docs_df = documents(
        spark, [*[f"see {QUESTION}"] * 50, dict(items)[77], generate_text(rng, 30)]
    )
    flagged_df = flag_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items)
    ).orderBy("doc_id")
    *shared_matches, full_match, no_match = values(
        flagged_df, "n_overlaps", "item_id", "last_word"
    )
    assert shared_matches == [(1, 1, 17)] * 50
    assert (full_match, no_match) == ((2, 77, 59), (0, None, None))


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    assert flag_contamination(documents(spark, []), items_df).count() == 0


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        SeedConfig(masks=("111111",))


def test_query_flags_documents_containing_benchmark_items(spark, medium_extract):
    items = [
        " ".join(tokenize_words(item["text"]))
        for item in table(medium_extract, "benchmark")
    ]
    texts = {
        d["doc_id"]: " ".join(tokenize_words(d["text"]))
        for d in table(medium_extract, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged_df = queries.benchmark_contamination(spark, medium_extract)
    assert (
        any(expected.values())
        and collect_by_key(flagged_df, "doc_id", "contaminated") == expected
    )
