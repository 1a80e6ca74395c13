from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalwatch.llm import arrays, queries
from signalwatch.llm.definitions import NEAR_DUPLICATE_CLASSES_SQL
from signalwatch.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from signalwatch.llm.jaccard.components import connected_components
from signalwatch.llm.jaccard.skipping import Tile
from signalwatch.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    make_documents,
    apply_random_edits,
    reference_components,
    random_words,
    shingle_set,
    run_duckdb_query,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Generate exact duplicates, near-duplicates around the threshold, chained edits and boilerplate."""
    rng = random.Random(4)
    base, boilerplate, revision = (
        random_words(rng, 100),
        random_words(rng, 30),
        random_words(rng, 120),
    )
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(80)]
    texts += [
        boilerplate + random_words(rng, rng.randrange(12), vocabulary=3)
        for _ in range(60)
    ]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(40)]
    texts += [random_words(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(60)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-(1 << 61), 1 << 61), len(texts)), texts))


def make_tile(sets: list[frozenset], rule: Similarity) -> Tile:
    counts = Counter(shingle for shingles in sets for shingle in shingles)
    shared = [
        sorted(shingle for shingle in shingles if counts[shingle] > 1)
        for shingles in sets
    ]
    sizes = np.array(list(map(len, sets)))
    offsets = arrays.counts_to_offsets(list(map(len, shared)))
    return Tile(sizes, np.array(sum(shared, []), np.int64), offsets, rule)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([30, 50, 80, 85, 100]),
)
def test_tile_emits_each_similar_pair_once_with_overlap(sets, threshold_pct):
    actual = [
        (min(member, neighbor), max(member, neighbor), overlap)
        for member, neighbors, overlaps in make_tile(
            sets, Similarity(1, threshold_pct)
        ).links()
        for neighbor, overlap in zip(neighbors, overlaps)
    ]
    expected = brute_force_similar_pairs(dict(enumerate(sets)), threshold_pct)
    assert sorted(actual) == [(a, b, len(sets[a] & sets[b])) for a, b in expected]


def test_near_duplicates_reuse_results_of_single_probe(monkeypatch):
    sets = [frozenset(range(100)) - {missing} for missing in range(-1, 30)]
    tile, probes = make_tile(sets, Similarity()), []
    original_probe = tile.candidates
    monkeypatch.setattr(
        tile,
        "candidates",
        lambda member: probes.append(member) or original_probe(member),
    )
    assert sum(len(neighbors) for _, neighbors, _ in tile.links()) == 31 * 30 // 2
    assert probes == [0]


@pytest.mark.parametrize(
    "rule, block_sets", [(Similarity(4, 85), 5), (Similarity(2, 60), 1024)]
)
def test_similarity_classes_match_brute_force(spark, corpus, rule, block_sets):
    sets = {
        doc_id: shingle_set(text, rule.shingle_words) for doc_id, text in corpus.items()
    }
    component_ids = reference_components(
        sets, brute_force_similar_pairs(sets, rule.percent)
    )
    docs_df = make_documents(spark, corpus.values(), corpus).withColumn(
        "set_id", F.lit("mine")
    )
    actual = similarity_classes(docs_df, rule, block_sets).collect()
    assert sorted(actual) == sorted(
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    sets = {doc_id: shingle_set(text, 5) for doc_id, text in corpus.items()}
    canonical_ids = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    pairs_df, members_df = similar_pairs(
        make_documents(spark, corpus.values(), corpus), block_sets=16
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 80
    )
    assert sorted(pairs_df.collect()) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    assert {row.doc_id: row.set_id for row in members_df.collect()} == {
        doc_id: canonical_ids.get(shingles, doc_id) for doc_id, shingles in sets.items()
    }


def test_handles_hot_shingles_large_clusters_and_long_texts(spark):
    rng = random.Random(5)
    base = " ".join(random_words(rng, 40))
    long_doc_words = random_words(rng, 200_000)
    texts = [f"{base} copy{n}" for n in range(4000)]
    texts += [f"{base} " + " ".join(random_words(rng, 40)) for _ in range(2000)]
    texts += [
        " ".join(long_doc_words),
        " ".join(apply_random_edits(rng, long_doc_words, 50)),
    ]
    actual = (
        similarity_classes(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0] * 4000 + [
        *range(4000, 6001),
        6000,
    ]


def test_deduplication_keeps_one_document_per_class_and_preserves_columns(spark):
    texts = ["a b", "A\nB", "a b", "c", "d", None, None, "e"]
    docs_df = make_documents(spark, texts, [2, 1, 2, 3, 3, 4, 5, None]).withColumn(
        "component_id", F.lit(9)
    )
    actual = sorted(drop_near_duplicates(docs_df).collect())
    assert actual == [(1, "A\nB", 9), (3, "d", 9), (4, None, 9), (5, None, 9)]


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []


def test_connected_components_maps_shuffled_chain_to_min_node(spark):
    nodes = random.Random(6).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    components_df = connected_components(
        create_small_table(spark, edges, "node long, parent long")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 40)] + [
        (101, 100)
    ]


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(sample_tables, NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(queries.near_duplicate_classes(spark, sample_tables), expected)
