"""The training job, and the steps that it shares with the single-model jobs in ``experiments``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_FEATURES, EPOCH_KEY, LABEL
from signalwatch.defaults import (
    CLASSIFIER_WEIGHT,
    FOLDS,
    ROLLING_ROWS,
    SEED,
    TRAIN_FRACTION,
)
from signalwatch.errors import InsufficientData
from signalwatch.models.autoencoders import LinearTrainer, RecurrentTrainer
from signalwatch.models.booster import Booster, score_with_boosters
from signalwatch.models.boosting import BoostingSettings, Fit, fit_boosters
from signalwatch.models.detector import Detector
from signalwatch.models.forest import IsolationForest
from signalwatch.models.isolation import ForestSettings, fit_isolation_forest
from signalwatch.models.sequence import SequenceModel, fit_sequence_model
from signalwatch.operators import evaluation, splits
from signalwatch.operators.blending import (
    SCORE_TYPES,
    blend_branch_scores,
    confidence,
    with_predicted_label,
)
from signalwatch.operators.features import expand_feature_columns, to_single_precision
from signalwatch.operators.splits import TRAIN, VALIDATION, ClassBalance
from signalwatch.operators.thresholds import WEIGHT_PERCENTS, blend_weight_search, tune
from signalwatch.runtime import (
    run_concurrently,
    materialize,
    release_shuffles,
    scratch_tables,
    stored,
)
from signalwatch.sources.logs import select_log_columns
from signalwatch.sources.runs import Run, publish, collect_records

IS_TRAINING = f"split = '{TRAIN}'"
IS_VALIDATION = f"split = '{VALIDATION}'"
IS_GENUINE = f"{LABEL} = 0"
ROLLING_LENGTHS = (3, 5, 10)

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TrainingSettings:
    train_share: float = TRAIN_FRACTION
    folds: int = FOLDS
    fold_seed: int = SEED
    sequence: LinearTrainer | RecurrentTrainer = LinearTrainer()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    rolling_rows: int = ROLLING_ROWS
    classifier_weight: float = CLASSIFIER_WEIGHT


DEFAULTS = TrainingSettings()


class CrossValidation(NamedTuple):
    """The last fold's model and each epoch's out-of-fold probability."""

    booster: Booster
    scores: DataFrame


class RefitResult(NamedTuple):
    """The final tree models, and all epochs with their updated isolation scores."""

    forest: IsolationForest
    booster: Booster
    epochs: DataFrame


class ValidationResult(NamedTuple):
    """A detector's epochs, sequence model and validation scores before refitting."""

    epochs: DataFrame
    sequence_model: SequenceModel
    blended: DataFrame
    report: dict


def training_epochs(
    log: DataFrame,
    epoch_splits: DataFrame,
    rolling_rows: int = ROLLING_ROWS,
    store: Materializer = stored,
) -> DataFrame:
    """Materialize each epoch's key, split, label and ``features`` for reuse by all models."""
    epochs = store(splits.split_epoch_vectors(log, epoch_splits, rolling_rows))
    release_shuffles(log.sparkSession)
    return epochs


def positive_weight(epochs: DataFrame) -> float:
    """Return the training split's positive class weight. Raise if either class is missing."""
    balance = ClassBalance.of(epochs.filter(IS_TRAINING))
    if not balance.has_both:
        raise InsufficientData(
            f"training needs both classes, but has {balance.genuine} genuine "
            f"and {balance.spoofed} spoofed epochs"
        )
    return balance.positive_weight


def fit_and_score_isolation_forest(
    epochs: DataFrame, settings: TrainingSettings, fitted_on: str = IS_TRAINING
) -> tuple[IsolationForest, DataFrame]:
    """Fit an isolation forest on the genuine epochs matching ``fitted_on``, and score all epochs.

    Scores are computed lazily, since materializing them would copy all features.
    """
    forest = fit_isolation_forest(
        epochs.filter(fitted_on).filter(IS_GENUINE), settings.forest
    )
    return forest, forest.score(to_single_precision(epochs))


def with_folds(
    train_df: DataFrame, settings: TrainingSettings, store: Materializer = stored
) -> DataFrame:
    fold_assignments = splits.stratified_folds(
        train_df, settings.folds, settings.fold_seed
    )
    epochs_with_folds = store(
        train_df.join(fold_assignments.drop(LABEL), list(EPOCH_KEY))
    )
    release_shuffles(train_df.sparkSession)
    return epochs_with_folds


def held_out_scores(
    epochs_with_folds: DataFrame, boosters: dict[int, Booster]
) -> DataFrame:
    """Score each epoch with the classifier for its fold."""
    scores = score_with_boosters(epochs_with_folds, boosters, F.col("fold"))
    return scores.select(*EPOCH_KEY, LABEL, "fold", "probability")


def cross_validate(
    train_df: DataFrame, weight: float, settings: TrainingSettings
) -> CrossValidation:
    """Fit one classifier per fold, using the held-out fold for early stopping."""
    folds = range(1, settings.folds + 1)
    fit_specs = [Fit(weight, held_fold=fold, stop_early=True) for fold in folds]
    with scratch_tables(train_df.sparkSession) as store:
        epochs_with_folds = with_folds(train_df, settings, store)
        models = fit_boosters(epochs_with_folds, fit_specs, settings.boosting)
        boosters = {fold: model.booster for fold, model in zip(folds, models)}
        return CrossValidation(
            models[-1].booster, stored(held_out_scores(epochs_with_folds, boosters))
        )


def refit(epochs: DataFrame, weight: float, settings: TrainingSettings) -> RefitResult:
    """Refit the forest and classifier from scratch on both splits, without early stopping."""
    forest, scored = fit_and_score_isolation_forest(epochs, settings, fitted_on="true")
    (model,) = fit_boosters(scored, [Fit(weight)], settings.boosting)
    return RefitResult(forest, model.booster, scored)


def train_detector(
    log: DataFrame, model_folder: str, settings: TrainingSettings = DEFAULTS
) -> Run:
    """Train a detector on a raw labelled log and publish it for ``Detector.load``.

    The threshold is tuned on the validation split using models fitted only on the training split.
    The saved tree models are refitted on both splits. The run also contains the scored
    ``validation`` epochs, and reports split sizes, class weight and evaluation metrics.
    """
    spark = log.sparkSession
    log = select_log_columns(log, labelled=True)
    epoch_splits, audit = _split_and_audit(log, settings)
    with scratch_tables(spark) as store:
        epochs, weight = _build_epochs_and_weight(
            log, epoch_splits, settings.rolling_rows, store
        )
        trial, refit_result = run_concurrently(
            spark,
            partial(_fit_and_validate, epochs, weight, settings, store),
            partial(refit, epochs, weight, settings),
        )
    threshold = tune(trial.blended)
    detector = _detector(refit_result, trial, threshold, settings)
    validation = with_predicted_label(trial.blended, threshold).select(
        *EPOCH_KEY, LABEL, *SCORE_TYPES
    )
    with publish(spark, model_folder) as run:
        _write_release(run, detector, trial, validation)
        run.report["splits"] = audit
    return run


def tune_detector(
    log: DataFrame,
    model_folder: str,
    settings: TrainingSettings = DEFAULTS,
    rolling_lengths: Sequence[int] = ROLLING_LENGTHS,
    weight_percents: Sequence[int] = WEIGHT_PERCENTS,
) -> Run:
    """Train a detector with the rolling length and blend weight that maximise validation F1.

    Each length is a separate trial with its own features and models; ties go to the shortest. Only
    the best trial is refitted and saved. ``validation`` contains each trial's epochs scored at its
    best weight and threshold, which the report lists under ``lengths``.
    """
    spark, log = log.sparkSession, select_log_columns(log, labelled=True)
    epoch_splits, audit = _split_and_audit(log, settings)

    def run_trial(rolling_length: int) -> tuple[dict, ValidationResult]:
        trial = _fit_and_validate(
            *_build_epochs_and_weight(log, epoch_splits, rolling_length), settings
        )
        search_results = blend_weight_search(trial.blended, weight_percents)
        (best_blend,) = collect_records(
            search_results.filter("is_best").drop("is_best")
        )
        blended = trial.blended.withColumn(
            "confidence", confidence(best_blend["alpha_percent"] / 100)
        )
        return {"rolling_length": rolling_length, **best_blend}, trial._replace(
            blended=blended
        )

    trials = run_concurrently(
        spark, *(partial(run_trial, n) for n in sorted(set(rolling_lengths)))
    )
    best_params, best_trial = max(trials, key=lambda pair: pair[0]["f1"])
    settings = replace(
        settings,
        rolling_rows=best_params["rolling_length"],
        classifier_weight=best_params["alpha_percent"] / 100,
    )
    refit_result = refit(
        best_trial.epochs, best_trial.report["positive_weight"], settings
    )
    detector = _detector(refit_result, best_trial, best_params["threshold"], settings)
    comparison_dfs = (
        _build_comparison_scores(trial, params, chosen=params is best_params)
        for params, trial in trials
    )
    with publish(spark, model_folder) as run:
        _write_release(
            run, detector, best_trial, reduce(DataFrame.union, comparison_dfs)
        )
        run.report |= {"splits": audit, "lengths": [params for params, _ in trials]}
    return run


def _split_and_audit(
    log: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, dict]:
    epoch_splits = materialize(splits.split_epochs(log, settings.train_share))
    audit = {
        row.pop("split"): row
        for row in collect_records(splits.split_audit(epoch_splits))
    }
    _require_attack(audit[VALIDATION]["spoofed_raw_epochs"], "in the raw log")
    return epoch_splits, audit


def _build_epochs_and_weight(
    log: DataFrame,
    epoch_splits: DataFrame,
    rolling_rows: int,
    store: Materializer = stored,
) -> tuple[DataFrame, float]:
    epochs = training_epochs(log, epoch_splits, rolling_rows, store)
    _require_attack(
        ClassBalance.of(epochs.filter(IS_VALIDATION)).spoofed, "after cleaning"
    )
    return epochs, positive_weight(epochs)


def _fit_and_validate(
    epochs: DataFrame,
    weight: float,
    settings: TrainingSettings,
    store: Materializer = stored,
) -> ValidationResult:
    """Fit both branches on the training split, and blend their scores on the validation split."""

    def validate_classifier() -> tuple[list[dict], DataFrame]:
        _, scored = fit_and_score_isolation_forest(epochs, settings)
        booster, out_of_fold_scores = cross_validate(
            scored.filter(IS_TRAINING), weight, settings
        )
        fold_metrics = collect_records(
            evaluation.classifier_metrics(out_of_fold_scores), "fold"
        )
        return fold_metrics, store(booster.score(scored.filter(IS_VALIDATION)))

    genuine_epochs = epochs.filter(IS_TRAINING).filter(IS_GENUINE)
    (sequence_model, losses), (fold_metrics, classifier_scores) = run_concurrently(
        epochs.sparkSession,
        lambda: fit_sequence_model(genuine_epochs, EPOCH_FEATURES, settings.sequence),
        validate_classifier,
    )
    scores = materialize(sequence_model.score(classifier_scores))
    report = {
        "positive_weight": weight,
        "folds": fold_metrics,
        "sequence_losses": [loss._asdict() for loss in losses],
    }
    blended = blend_branch_scores(scores, classifier_weight=settings.classifier_weight)
    return ValidationResult(epochs, sequence_model, blended, report)


def _detector(
    refit_result: RefitResult,
    trial: ValidationResult,
    threshold: float,
    settings: TrainingSettings,
) -> Detector:
    return Detector(
        refit_result.forest,
        refit_result.booster,
        trial.sequence_model,
        threshold,
        rolling_rows=settings.rolling_rows,
        classifier_weight=settings.classifier_weight,
    )


def _write_release(
    run: Run, detector: Detector, trial: ValidationResult, validation: DataFrame
) -> None:
    (confusion_matrix,), class_metrics, *_ = run_concurrently(
        run.spark,
        lambda: collect_records(
            evaluation.confusion_matrix(trial.blended, detector.threshold)
        ),
        lambda: collect_records(
            evaluation.classification_report(trial.blended, detector.threshold)
        ),
        lambda: detector.write(run),
        lambda: run.write("validation", validation),
    )
    run.report |= {
        **trial.report,
        "validation": confusion_matrix,
        "classes": class_metrics,
    }


def _build_comparison_scores(
    trial: ValidationResult, params: dict, chosen: bool
) -> DataFrame:
    """Return a trial's validation scores with two features showing the rolling length's effect."""
    feature_cols = ("cn0_roll_std_mean", "real_pseudo_jump_mean")
    features = expand_feature_columns(trial.epochs.filter(IS_VALIDATION)).select(
        *EPOCH_KEY, *feature_cols
    )
    scores = with_predicted_label(trial.blended, params["threshold"]).join(
        features, list(EPOCH_KEY)
    )
    return scores.select(
        F.lit(params["rolling_length"]).alias("rolling_length"),
        *(*EPOCH_KEY, LABEL, *feature_cols, "probability", "recon_error"),
        F.lit(params["alpha_percent"]).alias("alpha_percent"),
        *("confidence", "threshold", "predicted"),
        F.lit(chosen).alias("chosen"),
    )


def _require_attack(spoofed_count: int, stage: str) -> None:
    if spoofed_count == 0:
        raise InsufficientData(
            f"validation has no spoofed epoch {stage}, so no threshold can be tuned"
        )
