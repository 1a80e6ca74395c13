"""Batch scoring jobs. Read their output with ``sources.predictions.read_predictions``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from signalwatch.columns import LABEL
from signalwatch.models.detector import Detector
from signalwatch.operators.blending import blend_branch_scores, select_predictions
from signalwatch.operators.evaluation import filter_labelled
from signalwatch.operators.thresholds import tune
from signalwatch.plans.prepare import store_uploads
from signalwatch.runtime import materialize
from signalwatch.sources.logs import select_log_columns
from signalwatch.sources.predictions import write_predictions
from signalwatch.sources.runs import Run, publish
from signalwatch.sources.tables import archived_scores
from signalwatch.sources.uploads import lines_to_log


def _score_and_write(
    run: Run, log: DataFrame, detector: Detector, single_file: bool
) -> None:
    scores = run.write("scores", detector.score(log.drop(LABEL)))
    run.report |= {"detector": detector.name, "threshold": detector.threshold}
    write_predictions(
        run, select_predictions(scores, detector.threshold), single_file=single_file
    )


def score_log(
    log: DataFrame, detector: Detector, output: str, *, single_file: bool = False
) -> Run:
    """Publish a prediction for every epoch of a raw log, along with both branches' ``scores``."""
    with publish(log.sparkSession, output) as run:
        _score_and_write(run, select_log_columns(log), detector, single_file)
    return run


def score_uploads(
    uploads: DataFrame, detector: Detector, output: str, *, single_file: bool = False
) -> Run:
    """Like :func:`score_log`, for uploaded files. Malformed input is written to ``quarantine``."""
    with publish(uploads.sparkSession, output) as run:
        _score_and_write(
            run, lines_to_log(store_uploads(run, uploads)), detector, single_file
        )
    return run


def get_complete_scores(archive: DataFrame) -> DataFrame:
    """Return archived epochs that have both scores, deduplicated and materialized for reuse."""
    return materialize(archived_scores(archive, "probability", "recon_error"))


def label_archive(archive: DataFrame, output: str, *, single_file: bool = False) -> Run:
    """Blend archived scores, tune the threshold on labelled epochs, and predict for all epochs."""
    blended = blend_branch_scores(get_complete_scores(archive))
    threshold = tune(filter_labelled(blended))
    with publish(archive.sparkSession, output) as run:
        run.report["threshold"] = threshold
        write_predictions(
            run, select_predictions(blended, threshold), single_file=single_file
        )
    return run
