"""Synthetic documents and pure Python reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from signalwatch.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "é ß 漢字 🙂 x y\x00z",
    "a " * 300,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random synthetic words of one to three syllables."""
    syllables = [c + v for c in "bdfgklmnprstvzñ" for v in ("a", "e", "i", "oun", "ü")]

    def id_to_word(word_id: int) -> str:
        quotient, remainder = divmod(word_id, len(syllables))
        return (id_to_word(quotient) if quotient else "") + syllables[remainder]

    return [id_to_word(rng.randrange(vocabulary)) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(3))
    return words


def make_documents(spark, texts, ids=None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_small_table(spark, rows, "doc_id long, text string")


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(query))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(word_ngrams(words, min(width, len(words))) if words else ())


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    return {
        (a, b): jaccard(sets[a], sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def reference_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
