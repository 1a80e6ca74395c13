"""Command-line interface: ``python -m signalwatch JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from signalwatch.defaults import CLASSIFIER_WEIGHT, ROLLING_ROWS, SEED
from signalwatch.models.autoencoders import LinearTrainer, RecurrentTrainer
from signalwatch.models.boosting import BoostingSettings
from signalwatch.models.detector import Detector, StoredDetector
from signalwatch.models.isolation import ForestSettings
from signalwatch.operators.series import JUMP_SIGNALS
from signalwatch.operators.thresholds import WEIGHT_PERCENTS
from signalwatch.plans import backtest, experiments, explore, prepare, score, train
from signalwatch.plans.incremental import EpochStore
from signalwatch.runtime import build_session, expiring_scratch
from signalwatch.sources.logs import ingest_csv, read_log
from signalwatch.sources.runs import Run
from signalwatch.sources.uploads import read_uploads
from signalwatch.streaming.alarms import AlarmEpisodes
from signalwatch.streaming.ingest import LatestMeasurements, UploadIngest
from signalwatch.streaming.monitors import CrossSatelliteStats, ReceiverHealth
from signalwatch.streaming.revisions import replay_late_lines
from signalwatch.streaming.scoring import EpochScoring
from signalwatch.streaming.tracks import TrackFeatures

_LOG_JOBS = {
    "explore": explore.explore_log,
    "clean": prepare.clean_log,
    "channel-features": prepare.build_channel_features,
    "epoch-features": prepare.build_epoch_features,
    "split": prepare.split_log,
    "split-features": prepare.build_split_features,
    "standardize": prepare.standardize_features,
}
_FITTING_JOBS = {
    "train": train.train_detector,
    "fit-sequence-model": experiments.fit_sequence_branch,
    "fit-forest": experiments.fit_forest,
    "fit-classifier": experiments.fit_classifier,
    "find-best-round": experiments.find_best_round,
    "cross-validate": experiments.cross_validate_classifier,
    "refit": experiments.refit_for_release,
    "hold-out-receivers": experiments.hold_out_receivers,
    "ablate-families": experiments.ablate_families,
    "backtest": backtest.walk_forward,
}
_STREAMS = {
    "ingest": UploadIngest,
    "latest": LatestMeasurements,
    "health": ReceiverHealth,
    "cross-satellite": CrossSatelliteStats,
    "tracks": TrackFeatures,
    "alarms": AlarmEpisodes,
    "score": EpochScoring,
}

Options = argparse.Namespace


def _read_input_log(
    spark: SparkSession, options: Options, labelled: bool = False
) -> DataFrame:
    read_options = {
        "file_format": options.format,
        "ingest_folder": options.ingest_folder,
    }
    return read_log(spark, options.input, labelled=labelled, **read_options)


def _run_log_job(spark: SparkSession, options: Options) -> Run:
    return _LOG_JOBS[options.job](_read_input_log(spark, options), options.output)


def _build_training_settings(options: Options) -> train.TrainingSettings:
    seed = options.seed
    sequence_trainer = LinearTrainer(seed=seed)
    if options.sequence_model == "recurrent":
        sequence_trainer = RecurrentTrainer(
            seed=seed,
            workers=options.workers,
            steps_per_average=options.steps_per_average,
        )
    boosting_settings = BoostingSettings(
        rounds=options.rounds,
        seed=seed,
        trees_at_once=options.trees_at_once,
        edge_epochs=options.edge_epochs,
        shard_epochs=options.shard_epochs,
    )
    return train.TrainingSettings(
        fold_seed=seed,
        sequence=sequence_trainer,
        forest=ForestSettings(options.trees, options.tree_sample_share, seed),
        boosting=boosting_settings,
        rolling_rows=options.rolling_rows,
        classifier_weight=options.classifier_weight,
    )


def _run_fitting_job(spark: SparkSession, options: Options) -> Run:
    log_df = _read_input_log(spark, options, labelled=True)
    return _FITTING_JOBS[options.job](
        log_df, options.output, _build_training_settings(options)
    )


def _run_tuning_job(spark: SparkSession, options: Options) -> Run:
    log_df = _read_input_log(spark, options, labelled=True)
    settings = _build_training_settings(options)
    param_grid = options.rolling_lengths, options.weight_percents
    return train.tune_detector(log_df, options.output, settings, *param_grid)


def _score(spark: SparkSession, options: Options) -> Run:
    """Label every epoch of a log with a saved detector."""
    detector = Detector.load(spark, options.model)
    log_df = _read_input_log(spark, options)
    return score.score_log(
        log_df, detector, options.output, single_file=options.single_file
    )


def _score_uploads(spark: SparkSession, options: Options) -> Run:
    """Label every epoch in a folder of uploaded CSV files with a saved detector."""
    detector = Detector.load(spark, options.model)
    uploads = read_uploads(spark, options.input)
    return score.score_uploads(
        uploads, detector, options.output, single_file=options.single_file
    )


def _ingest_uploads(spark: SparkSession, options: Options) -> Run:
    """Read a folder of uploaded CSV files into one raw table."""
    return prepare.ingest_uploads(read_uploads(spark, options.input), options.output)


def _ingest_csv(spark: SparkSession, options: Options) -> Run:
    return ingest_csv(spark, options.input, options.output)


def _find_jumps(spark: SparkSession, options: Options) -> Run:
    return explore.find_jumps(
        _read_input_log(spark, options), options.output, options.signals
    )


def _replay_late_records(spark: SparkSession, options: Options) -> Run:
    detector = Detector.load(spark, options.model)
    return replay_late_lines(
        spark.read.parquet(options.input), detector, options.output
    )


def _label_archive(spark: SparkSession, options: Options) -> Run:
    """Turn a Parquet table of stored scores into predictions at the tuned threshold."""
    return score.label_archive(spark.read.parquet(options.input), options.output)


def _import_detector(spark: SparkSession, options: Options) -> Run:
    """Check the four saved_* tables in a folder, and publish them as a model folder."""
    return StoredDetector.in_tables(spark, options.input).load().save(options.output)


def _merge_delivery(spark: SparkSession, options: Options) -> dict:
    """Merge a delivery of raw rows into a stored epoch feature table."""
    return EpochStore(spark, options.output).apply(spark.read.parquet(options.input))


def _run_streaming_job(spark: SparkSession, options: Options) -> dict:
    models = [Detector.load(spark, options.model)] if "model" in options else []
    job = _STREAMS[options.job.removeprefix("stream-")](spark, options.output, *models)
    job.start(
        options.input, options.files_per_batch, options.interval
    ).awaitTermination()
    return {"path": options.output}


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    log_args, fit_args, model_args, output_args, stream_args = parent_parsers
    log_args.add_argument(
        "--format", help="the log's format, if its name doesn't tell: csv, parquet"
    )
    log_args.add_argument(
        "--ingest-folder", help="keep a CSV log's parsed and quarantined lines here"
    )
    fit_args.add_argument(
        "--sequence-model", choices=("linear", "recurrent"), default="linear"
    )
    fit_args.add_argument(
        "--workers", type=int, help="of the recurrent model; by default by size"
    )
    fit_args.add_argument(
        "--steps-per-average", type=int, default=RecurrentTrainer.steps_per_average
    )
    fit_args.add_argument("--rolling-rows", type=int, default=ROLLING_ROWS)
    fit_args.add_argument("--classifier-weight", type=float, default=CLASSIFIER_WEIGHT)
    fit_args.add_argument(
        "--trees-at-once", type=int, default=BoostingSettings.trees_at_once
    )
    fit_args.add_argument(
        "--edge-epochs", type=int, default=BoostingSettings.edge_epochs
    )
    fit_args.add_argument(
        "--shard-epochs", type=int, default=BoostingSettings.shard_epochs
    )
    fit_args.add_argument("--rounds", type=int, default=BoostingSettings.rounds)
    fit_args.add_argument("--trees", type=int, default=ForestSettings.trees)
    fit_args.add_argument(
        "--tree-sample-share", type=float, default=ForestSettings.sample_share
    )
    fit_args.add_argument("--seed", type=int, default=SEED)
    model_args.add_argument(
        "--model", required=True, help="the folder of a trained detector"
    )
    output_args.add_argument(
        "--single-file", action="store_true", help="write one CSV file"
    )
    stream_args.add_argument("--files-per-batch", type=int, default=1000)
    stream_args.add_argument(
        "--interval", help='keep running, with a batch every "30 seconds" or so'
    )

    parser = argparse.ArgumentParser(
        prog="signalwatch", description="Detect spoofed signals."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, action: Callable, help_source: Callable, *parents
    ) -> argparse.ArgumentParser:
        summary = help_source.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.add_argument("input")
        command.add_argument("output")
        command.set_defaults(action=action)
        return command

    for name, job in _FITTING_JOBS.items():
        add_command(name, _run_fitting_job, job, log_args, fit_args)
    tune_parser = add_command(
        "tune", _run_tuning_job, train.tune_detector, log_args, fit_args
    )
    tune_parser.add_argument(
        "--rolling-lengths", type=int, nargs="+", default=train.ROLLING_LENGTHS
    )
    tune_parser.add_argument(
        "--weight-percents", type=int, nargs="+", default=WEIGHT_PERCENTS
    )
    add_command("score", _score, _score, log_args, model_args, output_args)
    add_command(
        "score-uploads", _score_uploads, _score_uploads, model_args, output_args
    )
    for name, job in _LOG_JOBS.items():
        add_command(name, _run_log_job, job, log_args)
    jumps_parser = add_command("jumps", _find_jumps, explore.find_jumps, log_args)
    jumps_parser.add_argument(
        "--signals", nargs="+", choices=JUMP_SIGNALS, default=JUMP_SIGNALS
    )
    add_command("ingest", _ingest_uploads, _ingest_uploads)
    add_command("ingest-csv", _ingest_csv, ingest_csv)
    add_command("label-archive", _label_archive, _label_archive)
    add_command("import-detector", _import_detector, _import_detector)
    add_command("merge-delivery", _merge_delivery, _merge_delivery)
    add_command(
        "replay-late-lines", _replay_late_records, replay_late_lines, model_args
    )
    for name, job in _STREAMS.items():
        add_command(
            f"stream-{name}",
            _run_streaming_job,
            job,
            stream_args,
            *([model_args] if job is EpochScoring else []),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its output path and report as JSON."""
    options = _build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    spark = build_session(options.master, spark_conf)
    with expiring_scratch(spark):
        result = options.action(spark, options)
    report = (
        {"path": result.path, **result.report} if isinstance(result, Run) else result
    )
    print(json.dumps(report, indent=2))
