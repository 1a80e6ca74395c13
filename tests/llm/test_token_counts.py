from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalwatch.llm.settings import COUNTING_RANKS
from signalwatch.llm.token_counts import (
    BoundaryRule,
    count_tokens,
    concat_fields,
    split_prose_sections,
)
from signalwatch.llm.vocabulary import tokenizer_path
from signalwatch.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_words

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, a: int, b: int>>"
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return tokenizer_path(COUNTING_RANKS)


@pytest.fixture(scope="module")
def offsets_of():
    """Return a function giving token character offsets, using another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", [BoundaryRule.FIRST, BoundaryRule.LAST])
def test_counts_match_token_section_cross_join(spark, ranks, offsets_of, rule):
    rng = random.Random(12)
    texts = [" ".join(random_words(rng, rng.randrange(1, 60))) for _ in range(40)]
    texts += ["é ß 漢字 🙂 x y", "a <|endoftext|> b"]
    rows = [
        (
            n,
            text,
            [
                (str(k), *sorted(rng.choices(range(len(text) + 1), k=2)))
                for k in range(8)
            ],
        )
        for n, text in enumerate(texts)
    ]
    actual = count_tokens(
        create_small_table(spark, rows, SECTIONED_SCHEMA), "parts", ranks, rule
    ).collect()
    assert len(actual) == 8 * len(texts)
    for row in actual:
        spans = offsets_of(texts[row.doc_id])
        positions = [
            start if rule is BoundaryRule.FIRST else stop - 1 for start, stop in spans
        ]
        overlapping = [(a, b) for a, b in spans if max(a, row.start) < min(b, row.stop)]
        assert row.n_tokens == sum(row.start <= pos < row.stop for pos in positions)
        assert row.n_crossing == sum(
            a < row.start or b > row.stop for a, b in overlapping
        )
        assert row.doc_tokens == len(spans)


def test_token_spanning_two_fields_follows_boundary_rule(spark, ranks):
    fields_df = create_small_table(
        spark, [(1, "Hello", "world")], "doc_id long, title string, text string"
    )
    docs = concat_fields(fields_df, ["title", "text"], separator=" ")
    expected = {
        BoundaryRule.FIRST: [2, 0],
        BoundaryRule.LAST: [1, 1],
        BoundaryRule.SHARED: [7 / 6, 5 / 6],
    }
    for rule, counts in expected.items():
        actual = count_tokens(docs, "sections", ranks, rule).collect()
        assert [row.section for row in actual] == ["title", "text"]
        assert [row.n_tokens for row in actual] == pytest.approx(counts)


def test_section_counts_sum_to_total_for_edge_case_and_long_texts(
    spark, ranks, offsets_of
):
    long_text = ".\n".join(random_words(random.Random(13), 100_000))
    texts = [
        "One two. Three.\nFour\nfive",
        *EDGE_CASE_TEXTS,
        "no end",
        "end.\n",
        long_text,
        "x" * 200_000,
    ]
    texts += [
        "a" + "\n" * n_newlines + "b"
        for n_newlines in (1024, 1025, 1026, 2050, 1_100_000)
    ]
    docs = make_documents(spark, texts).withColumn("sections", F.lit("mine"))
    actual = count_tokens(
        docs, split_prose_sections("text"), ranks, BoundaryRule.SHARED
    ).toPandas()
    assert actual[actual["doc_id"] == 0]["stop"].tolist() == [9, 21, 25]
    totals = actual.groupby("doc_id")["n_tokens"].sum().tolist()
    assert totals == pytest.approx([len(offsets_of(text)) for text in texts])


def test_handles_invalid_sections_nulls_and_empty_input(spark, ranks):
    edge_cases = [("open", None, None), ("beyond", -5, 99), ("reversed", 3, 1), None]
    rows = [
        (1, "a b c", edge_cases),
        (None, "a b", None),
        (None, "a b", []),
        (2, None, edge_cases[:1]),
    ]
    actual = count_tokens(
        create_small_table(spark, rows, SECTIONED_SCHEMA), "parts", ranks
    )
    assert actual.select(
        "doc_id", "section", "start", "stop", "n_tokens"
    ).collect() == [
        (1, "open", 0, 5, 3),
        (1, "beyond", 0, 5, 3),
        (1, "reversed", 3, 3, 0),
        (1, None, 0, 5, 3),
        (None, None, 0, 3, 2),
        (None, None, 0, 3, 2),
        (2, "open", 0, 0, 0),
    ]
    assert (
        count_tokens(
            make_documents(spark, []), split_prose_sections("text"), ranks
        ).collect()
        == []
    )
