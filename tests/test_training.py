"""Test the training jobs from raw log to saved model, evaluating on held-out epochs."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from signalwatch import cli
from signalwatch.operators.splits import split_epochs, with_split
from signalwatch.plans import score, train
from signalwatch.sources.tables import read_table
from tests import made_up
from tests.support import assert_same_rows, roc_auc, run_reference_sql

KEY = ["receiver_id", "time"]


@pytest.fixture(scope="module")
def epochs(odd_tables) -> pd.DataFrame:
    return run_reference_sql(odd_tables, "split_epoch_features").to_pandas()[
        [*KEY, "split", "spoofed"]
    ]


def collect_checked_scores(run, expected: pd.DataFrame) -> pd.DataFrame:
    """Return a run's scores after asserting that they cover exactly the expected epochs."""
    scores = run.read("scores").toPandas()
    assert_same_rows(scores[[*KEY, "spoofed"]], expected[[*KEY, "spoofed"]])
    return scores


def test_cli_trains_and_scores_raw_csv_logs(spark, tmp_path, capsys):
    def run_cli(*args) -> dict:
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    def write_csv(name: str, seed: int) -> pd.DataFrame:
        log = (
            made_up.make_log({1: 250}, seed)
            .sort_by("row_id")
            .to_pandas()
            .loc[:, "time":]
        )
        log.to_csv(
            tmp_path / name, index=False, header=[*made_up.HEADER.split(","), "spoofed"]
        )
        return log

    write_csv("train.csv", seed=8)
    holdout = write_csv("unseen.csv", seed=9)
    run_cli(
        "train",
        tmp_path / "train.csv",
        tmp_path / "model",
        "--rounds",
        64,
        "--trees",
        20,
    )
    options = ("--model", tmp_path / "model", "--single-file")
    report = run_cli("score", tmp_path / "unseen.csv", tmp_path / "out", *options)
    (output_file,) = (tmp_path / report["path"] / "predictions").glob("*.csv")
    predictions = pd.read_csv(output_file)
    is_spoofed = predictions.time.isin(holdout.time[holdout.spoofed == "1"])
    assert roc_auc(is_spoofed.astype(int), predictions.confidence) > 0.95


def test_training_without_spoofed_epochs_raises(odd_log, tmp_path):
    with pytest.raises(
        ValueError, match="validation has no spoofed epoch in the raw log"
    ):
        train.train_detector(odd_log.withColumn("spoofed", F.lit("0")), str(tmp_path))
    assert not list(tmp_path.iterdir())
