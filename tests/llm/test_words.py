from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalwatch.llm import arrays
from signalwatch.llm.frames import select_most_frequent, deduplicate_by_doc_id
from signalwatch.llm.words import Words
from tests.llm.support import make_documents, shingle_set, split_words

TEXTS = st.lists(st.none() | st.text("aAb é\n\x00", max_size=30), max_size=6)


@given(TEXTS, st.integers(0, 3))
def test_words_match_regex_split_on_sliced_arrays(texts, offset):
    words = Words(pa.array(texts, pa.string())[offset:])
    expected = [split_words(text) for text in texts[offset:]]
    assert words.counts.tolist() == list(map(len, expected))
    actual = words.spelled(np.arange(len(words.starts))).cast(pa.string()).to_pylist()
    assert actual == sum(expected, [])


@given(TEXTS, st.integers(1, 6))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, offsets = Words(pa.array(texts, pa.string()), lower=True).shingle_sets(
        width
    )
    hash_sets = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    reference_sets = [shingle_set(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, reference_sets)
    )
    assert actual == expected


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    variants += ["a" * n for n in range(1, 41)]
    assert len(set(Words(pa.array([" ".join(variants)])).hashes)) == len(variants)


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 12))
def test_sliding_minima(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert arrays.sliding_minima(np.array(values, np.int64), width).tolist() == expected


def test_deduplicate_keeps_one_row_per_doc_id(spark):
    docs = make_documents(spark, ["a", "b", None, "c", "c", "d"], [1, 1, 1, 2, 2, None])
    deduplicated_df = deduplicate_by_doc_id(
        docs.withColumn("rank", F.create_map(F.lit("k"), "text"))
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, "c"),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", "rank"]


def test_select_most_frequent_respects_size_limit(spark):
    counts = spark.range(10).selectExpr("id", "shiftleft(1, int(id div 2)) AS count")
    assert {
        row.id for row in select_most_frequent(counts, F.lit(10), 55).collect()
    } == {6, 7, 8, 9}
