from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalwatch.llm.fingerprints import MinHash, as_hex, with_fingerprints
from signalwatch.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    jaccard,
    get_executed_plan,
    random_words,
    shingle_set,
)


def estimate_similarities(spark, pairs, minhash):
    pairs_df = create_small_table(spark, pairs, "a string, b string")
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    return np.array([row[0] for row in pairs_df.select(similarity).collect()])


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=1024, bits=1), MinHash(bits=32)]
)
def test_estimates_are_unbiased_for_short_and_long_texts(spark, minhash):
    rng, pairs = random.Random(1), []
    for n_words in [12] * 150 + [60] * 150 + [1500] * 150:
        words = random_words(rng, n_words)
        n_shared = rng.randrange(2 * n_words // 3, n_words)
        pairs.append(
            (
                " ".join(words),
                " ".join(words[:n_shared] + random_words(rng, n_words - n_shared)),
            )
        )
    exact = [jaccard(shingle_set(a, 5), shingle_set(b, 5)) for a, b in pairs]
    errors = (estimate_similarities(spark, pairs, minhash) - exact).reshape(3, -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.01
    assert errors.std(axis=1).max() < 0.045


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left {n}", f"right {n}") for n in range(300)] + [
        ("", "word"),
        (None, "word"),
    ]
    assert estimate_similarities(spark, pairs, MinHash()).max() < 0.1


def test_handles_edge_case_texts_and_rows(spark):
    long_text = " ".join(random_words(random.Random(2), 300_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text]
    docs_df = make_documents(spark, texts).withColumn("fingerprint", F.lit("stale"))
    result_df = with_fingerprints(docs_df)
    actual = collect_by_id(result_df.withColumn("hex", as_hex("fingerprint")))
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    assert [actual[n].hex for n in range(3)] == ["0" * 256] * 3
    assert actual[3].hex == actual[4].hex != actual[5].hex
    assert actual[len(texts) - 1].hex == actual[len(texts) - 2].hex
    assert estimate_similarities(
        spark, [(None, ""), ("x", "X")], MinHash()
    ).tolist() == [1, 1]
    assert (
        with_fingerprints(make_documents(spark, ["a", "a"], [None, None]))
        .distinct()
        .count()
        == 1
    )
    assert with_fingerprints(make_documents(spark, [])).collect() == []


def test_fingerprint_size_must_be_multiple_of_64_bits():
    with pytest.raises(ValueError, match="whole longs"):
        MinHash(bins=10, bits=4)
