from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from signalwatch.llm import queries
from signalwatch.llm.decontamination import mark_contamination
from signalwatch.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from signalwatch.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    get_executed_plan,
    random_words,
    run_duckdb_query,
    word_ngrams,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["n_words", "hit_words", "item_ids", "contaminated"]


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if width := min(len(split_normalized_words(item_text)), 13):
            item_ngrams = set(word_ngrams(split_normalized_words(item_text), width))
            for start, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + width))
                    matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000])
def test_finds_all_matches_regardless_of_benchmark_partitioning(spark, part_bytes):
    rng = random.Random(9)
    items = [(n, " ".join(random_words(rng, n))) for n in range(1, 30)]
    items += [
        (100 + n % 5, " ".join(random_words(rng, 6 + n, vocabulary=2)))
        for n in range(15)
    ]
    items += [(None, items[20][1]), (200, None), (201, "?!"), items[15]]
    texts = [
        " ".join(random_words(rng, rng.randrange(300), vocabulary=3)) for _ in range(20)
    ]
    for _ in range(150):
        excerpt = rng.choice(items[:29])[1].split()[rng.randrange(2) :][
            : rng.randrange(10, 30)
        ]
        padding = [random_words(rng, rng.choice([0, 5, 200])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ", ", "_\n"])
            .join(padding[0] + excerpt + padding[1])
            .title()
        )
    # An item split across two adjacent documents must not match either one.
    texts += [*items[12][1].split(" ", 1), *EDGE_CASE_TEXTS, *texts[20:25]]
    docs_df = make_documents(
        spark, texts, [None, 1, *range(len(texts) - 2)]
    ).withColumns({"found": F.lit(1), "more": F.lit(2), "n_words": F.lit("stale")})
    result_df = mark_contamination(
        docs_df, create_small_table(spark, items, ITEM_SCHEMA), part_bytes=part_bytes
    )
    assert result_df.columns == ["doc_id", "text", "found", "more", *RESULT_COLUMNS]
    actual = result_df.select("text", *RESULT_COLUMNS).collect()
    assert sorted(map(repr, (row.text for row in actual))) == sorted(map(repr, texts))
    assert [row[1:] for row in actual] == [
        reference_contamination(row.text, items) for row in actual
    ]


def test_flags_at_five_percent_overlap_and_fully_scans_long_texts(spark):
    item_text = " ".join(random_words(random.Random(10), 13))
    texts = ["x " * padding + item_text for padding in (247, 248, 500_000)]
    result_df = mark_contamination(
        make_documents(spark, texts),
        create_small_table(spark, [(1, item_text)], ITEM_SCHEMA),
    )
    assert "Exchange" not in get_executed_plan(result_df)
    actual = (
        result_df.orderBy("doc_id")
        .select(F.size("hit_words"), "contaminated")
        .collect()
    )
    assert actual == [(13, True), (13, False), (13, False)]


def test_empty_tables(spark):
    empty_benchmark_df = create_small_table(spark, [], ITEM_SCHEMA)
    benchmark_df = create_small_table(spark, [(1, "a")], ITEM_SCHEMA)
    result_df = mark_contamination(make_documents(spark, ["a b"]), empty_benchmark_df)
    assert result_df.select(*RESULT_COLUMNS).collect() == [(2, [], [], False)]
    assert mark_contamination(make_documents(spark, []), benchmark_df).collect() == []


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(sample_tables, BENCHMARK_CONTAMINATION_SQL)
    assert_same_rows(queries.benchmark_contamination(spark, sample_tables), expected)
