from __future__ import annotations

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mealmart.llm import chat, queries, spotsigs
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_texts,
    table,
)


@pytest.fixture(scope="module")
def outputs(spark, medium_extract, tmp_path_factory) -> list[dict]:
    """Return the input documents followed by each stage's output, all keyed by doc_id."""
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, medium_extract, str(output_dir))
    tables = [table(medium_extract, "documents")]
    tables += [
        pq.read_table(stage_dir).to_pylist()
        for stage_dir in sorted(output_dir.iterdir())
    ]
    return [{row["doc_id"]: row for row in rows} for rows in tables]


def test_each_filter_drops_rows_without_modifying_the_rest(outputs):
    for before, after in pairwise(outputs[:-1]):
        assert 0.75 * len(before) < len(after) < len(before)
        assert all(row == before[doc_id] for doc_id, row in after.items())
    assert outputs[-1].keys() == outputs[-2].keys()
    assert all(len(row["ids"]) == row["n_tokens"] > 0 for row in outputs[-1].values())


def test_output_is_deduplicated_decontaminated_and_filtered(outputs, medium_extract):
    filtered_docs = outputs[-2]
    texts = [row["text"] for row in filtered_docs.values()]
    assert len(set(texts)) == len(texts)
    assert not any(
        item["text"] in text
        for item in table(medium_extract, "benchmark")
        for text in texts
    )
    labels = [
        row for row in table(medium_extract, "labels") if row["doc_id"] in filtered_docs
    ]
    assert sum(row["toxic"] or not row["quality"] for row in labels) < 0.06 * len(
        labels
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_extract, name, stage
):
    sample_rows = [
        (doc["doc_id"], doc["text"]) for doc in table(small_extract, "documents")[:20]
    ]
    rows = [
        *enumerate(make_edge_case_texts(), 900),
        *sample_rows,
        *sample_rows,
        (None, "x"),
    ]
    result_df = stage(spark, documents(spark, rows), small_extract)
    assert 10 < len(result_df.collect()) <= len(rows)
    assert name == "bpe" or result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert stage(spark, documents(spark, []), small_extract).collect() == []


def test_native_sql_operators_use_no_python_udfs(spark, small_extract, capsys):
    turns_df = queries.read_table(spark, small_extract, "conversations")
    docs_df = queries.read_table(spark, small_extract, "documents")
    queries.license_scan(spark, small_extract).explain()
    spotsigs.fingerprint(docs_df).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    chat.format_chats(chat.turns_to_messages(turns_df)).explain()
    assert re.findall("Python|Arrow|Pandas|Exchange", capsys.readouterr().out) == [
        "Exchange"
    ]
