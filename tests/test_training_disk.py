"""Test that training limits on-disk copies of the features and deletes them after use."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalwatch.models.autoencoders import LinearTrainer
from signalwatch.models.sequence import fit_sequence_model
from signalwatch.plans import train
from signalwatch.runtime import shared_folder
from signalwatch.sources import files
from tests.test_models import make_epochs

EPOCHS, WIDTH = 3000, 200
COPY_BYTES = EPOCHS * WIDTH * 4


@pytest.fixture(scope="module")
def epochs(spark):
    matrix = np.random.default_rng(0).normal(size=(EPOCHS, WIDTH))
    labels = (matrix[:, 0] > 1).astype(np.int32)
    return make_epochs(spark, matrix, spoofed=labels, split=np.full(EPOCHS, "train"))


@pytest.fixture
def new_folders(spark) -> Callable[[], list[str]]:
    """Return a function listing tables and checkpoints the test added to the shared directory."""
    shared_dir = shared_folder(spark)
    preexisting = set(files.list_names(spark, shared_dir))
    return lambda: [
        f"{shared_dir}/{name}"
        for name in files.list_names(spark, shared_dir)
        if name not in preexisting and not name.endswith(".zip")
    ]


def feature_files(dirs: list[str]) -> list[Path]:
    parquet_files = (
        file for path in dirs for file in Path(urlparse(path).path).rglob("*.parquet")
    )
    return [file for file in parquet_files if "features" in pq.read_schema(file).names]


def test_sequence_model_fit_cleans_up_feature_files(spark, epochs, new_folders):
    model, _ = fit_sequence_model(
        epochs, list(map(str, range(WIDTH))), LinearTrainer(passes=1)
    )
    assert 0 < model.alarm_level < np.inf
    assert (
        sum(files.size_in_bytes(spark, path) for path in new_folders()) < COPY_BYTES / 4
    )


def test_scoring_keeps_scores_and_cleans_up_feature_files(
    detector, odd_log, new_folders
):
    scores = detector.score(odd_log)
    assert not feature_files(new_folders())
    assert scores.filter("confidence BETWEEN 0 AND 1").count() == scores.count() > 0
