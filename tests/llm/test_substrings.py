from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalwatch.llm import queries, substrings
from signalwatch.llm.definitions import REPEATED_PASSAGE_REMOVAL_SQL
from signalwatch.llm.frames import BLOCK_BYTES
from signalwatch.llm.substrings import find_repeats, remove_repeats
from signalwatch.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    run_duckdb_query,
    word_ngrams,
    split_words,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate texts with nested copied passages, repetitive small-vocabulary texts and edge cases."""
    rng = random.Random(7)
    corpus = [random_words(rng, 150)]
    for _ in range(120):
        source = rng.choice(corpus)
        start = rng.randrange(60)
        passage = apply_random_edits(
            rng, source[start : start + rng.randrange(40, 200)], rng.randrange(2)
        )
        corpus.append(
            random_words(rng, rng.randrange(30, 60))
            + passage
            + random_words(rng, rng.randrange(30, 60))
        )
    corpus += [
        random_words(rng, rng.randrange(120), vocabulary=rng.choice([1, 2]))
        for _ in range(60)
    ]
    rng.shuffle(corpus)
    return [
        rng.choice([" ", "\n", " \t"]).join(words) for words in corpus
    ] + 2 * EDGE_CASE_TEXTS


def repeated_word_positions(texts, width) -> list[set[int]]:
    seen, covered = set(), []
    for text in texts:
        ngrams = word_ngrams(split_words(text), width)
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        covered.append({pos for start in starts for pos in range(start, start + width)})
        seen.update(ngrams)
    return covered


@pytest.mark.parametrize("width, anchor_words", [(50, 16), (12, 3), (9, 30)])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(
    spark, texts, width, anchor_words
):
    docs = make_documents(spark, texts).withColumn("spans", F.lit("mine"))
    actual = collect_by_id(remove_repeats(docs, width, anchor_words))
    for doc_id, removed in enumerate(repeated_word_positions(texts, width)):
        words = split_words(texts[doc_id])
        assert (actual[doc_id].n_words, actual[doc_id].n_removed) == (
            len(words),
            len(removed),
        )
        assert split_words(actual[doc_id].text) == [
            w for pos, w in enumerate(words) if pos not in removed
        ]


def test_repeat_offsets_match_source_text(spark, texts):
    covered = [set() for _ in texts]
    for doc_id, start, stop, source_id, source_start in find_repeats(
        make_documents(spark, texts)
    ).collect():
        assert source_id < doc_id and stop - start >= 50
        source_words = split_words(texts[source_id])[
            source_start : source_start + stop - start
        ]
        assert split_words(texts[doc_id])[start:stop] == source_words
        covered[doc_id].update(range(start, stop))
    assert covered == repeated_word_positions(texts, 50)


def test_long_duplicate_passage_yields_one_maximal_repeat(spark):
    words = random_words(random.Random(8), 200_000)
    docs = make_documents(spark, [" ".join(words), " ".join(["x", *words[7:-9], "y"])])
    assert find_repeats(docs).collect() == [(1, 1, 200_000 - 15, 0, 7)]


def test_extend_matches_compares_excerpts_in_bounded_batches(monkeypatch):
    text = " ".join(random_words(random.Random(9), 500))
    sizes = []
    chain = {"source_start": 0, "shift": 0, "seeds": [7], "excerpt": text.encode()}
    rows = pa.RecordBatch.from_pylist(
        [{"source_id": source_id, **chain} for source_id in range(1000)]
    )
    chains = pa.ListArray.from_arrays([0, 1000], rows.to_struct_array())
    batch = pa.record_batch({"doc_id": [1000], "text": [text], "chains": chains})
    monkeypatch.setattr(
        substrings, "Words", lambda array: sizes.append(array.nbytes) or Words(array)
    )
    _, starts, stops, source_ids, _ = substrings._extend_matches(batch, min_words=50)
    assert list(zip(starts, stops, source_ids)) == [
        (0, 500, source_id) for source_id in range(1000)
    ]
    assert max(sizes) < 2 * BLOCK_BYTES < sum(sizes)


def test_remove_repeats_preserves_whitespace_and_handles_edge_cases(spark):
    texts = ["a b c", "a b c", " x\n\na b c  y\tz ", "", "q r s", None]
    actual = remove_repeats(
        make_documents(spark, texts, [1, 1, 2, 2, None, 3]), min_words=3
    ).collect()
    assert sorted(actual) == [
        (1, "a b c", 3, 0),
        (2, " x\n\ny\tz ", 6, 3),
        (3, "", 0, 0),
    ]
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_repeated_passage_removal_matches_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(sample_tables, REPEATED_PASSAGE_REMOVAL_SQL)
    assert_same_rows(queries.repeated_passage_removal(spark, sample_tables), expected)
