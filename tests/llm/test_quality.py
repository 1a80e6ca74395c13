from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from signalwatch.llm import queries
from signalwatch.llm.quality import (
    QualitySettings,
    fit_bradley_terry,
    extract_document_features,
    fit_quality_model,
)
from signalwatch.sources.tables import read_table, create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_words
from tests.support import roc_auc

LABEL_SCHEMA = "doc_id long, quality int"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(18)
    weights = np.array([2.0, -0.01, 0.0])
    differences = rng.normal(size=(40_000, 3)) * [1, 100, 0]
    first_wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ weights))
    fitted = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), ridge=1e-6
    )
    np.testing.assert_allclose(fitted, weights, rtol=0.05)


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_tables, tmp_path
):
    scores = queries.quality_scores(spark, sample_tables).toPandas().set_index("doc_id")
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.index
    ]
    assert scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.7)).all()
    labels = pd.read_parquet(f"{sample_tables}/labels.parquet").join(scores, "doc_id")
    holdout = labels[labels["held_out"]]
    assert roc_auc(holdout["quality"], holdout["score"]) > 0.98
    assert (holdout["quality"] == holdout["predicted"]).mean() > 0.97

    labels.loc[holdout.index, "quality"] ^= 1
    labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    docs_df = (
        read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = (
        queries.quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    pd.testing.assert_frame_equal(rerun_scores.sort_index(), scores.sort_index())


def test_rejects_configured_fraction_of_corpus(spark, sample_tables):
    docs_df, labels_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    settings = QualitySettings(max_per_label=30, reject_share=0.4)
    model = fit_quality_model(extract_document_features(docs_df), labels_df, settings)
    rejection_rate = (
        model.score(docs_df).where("predicted = 0").count() / docs_df.count()
    )
    assert (
        rejection_rate
        == pytest.approx(model.reject_share)
        == pytest.approx(0.4, abs=0.02)
    )


def test_handles_edge_case_texts_rows_and_labels(spark):
    rng = random.Random(19)
    clean_texts = [
        " ".join(random_words(rng, rng.randrange(5, 200))) + "." for _ in range(30)
    ]
    # Deliberately corrupt copies of the clean texts to create synthetic negative examples.
    corrupted_texts = [text.upper().replace(" ", "!! ") for text in clean_texts]
    labels = [(n, int(n < 30)) for n in range(60)]
    labels += [(0, 1), (1, None), (None, 0), (60, 1), (999, 0)]
    texts = [
        *clean_texts,
        *corrupted_texts,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 200_000)),
        clean_texts[0],
        clean_texts[0],
    ]
    docs_df = make_documents(spark, texts, [*range(len(texts) - 2), 0, None])
    docs_df = docs_df.withColumns({"score": F.lit("stale"), "features": F.lit("mine")})
    scored_rows = (
        fit_quality_model(
            extract_document_features(docs_df),
            create_small_table(spark, labels, LABEL_SCHEMA),
        )
        .score(docs_df)
        .collect()
    )
    assert [row.predicted for row in scored_rows[:60]] == [1] * 30 + [0] * 30
    assert [row.score for row in scored_rows[60:63]] == [0, 0, 0]
    assert all(0 <= row.score <= 1 and row.features == "mine" for row in scored_rows)
    assert scored_rows[0].score == scored_rows[-1].score == scored_rows[-2].score


def test_accepts_all_non_blank_texts_without_preference_pairs(spark):
    docs_df, empty_df = make_documents(spark, ["a", "###", None]), make_documents(
        spark, []
    )
    labels_df = create_small_table(spark, [(0, 1)], LABEL_SCHEMA)
    scored_df = fit_quality_model(extract_document_features(docs_df), labels_df).score(
        docs_df
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0]
    assert (
        fit_quality_model(extract_document_features(empty_df), labels_df)
        .score(empty_df)
        .collect()
        == []
    )
