"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from tests.support import make_df

SYLLABLES = "ba do fi gu ka le mo nu pa ri so tu ve wi zo".split()
COMMON_WORDS = "the of and a is to in was".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "?!",
    "Two Words",
    "It's  1,234.5 o'clock\n\n\tISN'T it?  ",
    "Ärger İstanbul \u212aelvin ΟΔΟΣ e\u0301 a\u00a0b\u2003c\x1cd\x85e \x00 ~ a~b",
    "世界你好 🙂👍🏽 \U00011de0 \u088f",
    "before<|endoftext|> after <|endoftext|><|startoftext|>",
    "a" * 3001,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label fingerprint ids shard node count seed item_id matches signatures".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_texts() -> list[str | None]:
    """Return the edge-case texts, followed by one text longer than a chunk."""
    return [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 220_000)]


def documents(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (id, text) pairs or plain texts numbered from 0.

    Includes ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    padded_rows = [pair + ("extra",) * len(CONFLICTING_COLUMNS) for pair in pairs]
    return make_df(spark, schema, padded_rows).coalesce(num_partitions)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            larger, smaller = sorted(
                (components[src], components[dst]), key=len, reverse=True
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in components.items()}
