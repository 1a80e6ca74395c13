"""Test that stored results are independent of row arrival order and job interruptions."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import pack_feature_statistics
from signalwatch.plans.incremental import EpochStore
from signalwatch.queries import streams
from signalwatch.sources import files
from signalwatch.sources.changes import ChangeTable
from signalwatch.sources.tables import create_small_table
from signalwatch.streaming.alarms import AlarmEpisodes
from signalwatch.streaming.history import IS_NEW, HistoryTable
from signalwatch.streaming.monitors import ReceiverHealth
from signalwatch.streaming.revisions import replay_late_lines
from signalwatch.streaming.scoring import EpochScoring
from signalwatch.streaming.tracks import TrackFeatures
from tests import made_up
from tests.brute_force import ReferenceDetector, read_upload
from tests.support import assert_same_rows, run_reference_sql


def fail_after_commit(monkeypatch, table_name: str) -> None:
    """Inject a job failure immediately after the next successful commit to the table."""
    write_bytes = files.write_bytes

    def write_then_fail(spark, path: str, content: bytes) -> None:
        write_bytes(spark, path, content)
        if f"/{table_name}/_commits/" in path:
            monkeypatch.undo()
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(files, "write_bytes", write_then_fail)


@pytest.mark.parametrize(
    ("job_type", "table", "name", "stopped_at"),
    [
        (ReceiverHealth, "field_log", "stream_receiver_health", "minutes"),
        (TrackFeatures, "field_log", "stream_track_features", "rows"),
        (AlarmEpisodes, "score_archive", "stream_alarm_episodes", "rows"),
    ],
)
def test_out_of_order_stream_recovers_after_failure(
    spark, odd_tables, tmp_path, monkeypatch, job_type, table, name, stopped_at
):
    rows = pq.read_table(f"{odd_tables}/{table}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream():
        job = job_type(spark, str(tmp_path / "job"))
        job.start(str(landing_dir), files_per_batch=1).awaitTermination()
        return job.read()

    pq.write_table(rows[40:], landing_dir / "first.parquet")
    run_stream()
    pq.write_table(rows[:40], landing_dir / "second.parquet")
    fail_after_commit(monkeypatch, stopped_at)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    expected = run_reference_sql(odd_tables, name)
    assert_same_rows(run_stream().select(*expected.column_names), expected)


def test_late_alarm_merges_two_episodes(spark, tmp_path):
    job = AlarmEpisodes(spark, str(tmp_path))

    def apply_and_collect(batch_no: int, *alarms: tuple[int, float]) -> list[tuple]:
        job.apply(
            create_small_table(
                spark, [(1, *alarm) for alarm in alarms], job.input_schema
            ),
            batch_no,
        )
        return sorted(row[1:] for row in job.read().collect())

    assert apply_and_collect(0, (100, 0.6), (140, 0.7), (120, 0.4)) == [
        (100, 100, 1, 0.6),
        (140, 140, 1, 0.7),
    ]
    assert apply_and_collect(1, (120, 0.9), (140, 0.7), (80, 0.5), (161, 0.5)) == [
        (80, 140, 4, 0.9),
        (161, 161, 1, 0.5),
    ]


def test_batch_reads_only_adjacent_history(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), ["key"], {"cell": "id DIV 10"})
    for batch_no, ids in enumerate(
        [range(50), [*range(50, 90), 95, 105], range(200, 3000), [111]]
    ):
        history.add(
            batch_no,
            create_small_table(spark, [(0, i) for i in ids], "key int, id int"),
        )
    context_df = history.around(3, depth=3)
    actual = sorted(row.id for row in context_df.collect())
    assert actual == [*range(80, 90), 95, 105, 111, *range(200, 210)]
    assert [row.id for row in context_df.where(IS_NEW).collect()] == [111]
    assert not any("/000000000-" in name for name in context_df.inputFiles())


def test_late_row_reads_only_its_bucket_after_compaction(spark, tmp_path, monkeypatch):
    history = HistoryTable(spark, str(tmp_path), ["key"], {"cell": "id DIV 100"})
    for batch_no in range(17):
        ids = spark.range(1000 * batch_no, 1000 * (batch_no + 1), numPartitions=1)
        history.add(batch_no, ids.selectExpr("id % 20 AS key", "id"))
        history.update_index(batch_no)
    input_files, original_read = [], ChangeTable.read

    def read_and_record_files(table, *args):
        df = original_read(table, *args)
        input_files.extend(map(Path, df.inputFiles()))
        return df

    monkeypatch.setattr(ChangeTable, "read", read_and_record_files)
    for name in ("rows", "index"):
        superseded = ChangeTable(spark, str(tmp_path / name)).superseded()
        assert len(superseded) == 16
        for directory in superseded:
            shutil.rmtree(directory)
    history.add(17, spark.sql("SELECT 7L AS key, 5550L AS id"))
    actual = sorted(row.id for row in history.around(17, depth=2).collect())
    assert actual == sorted([*range(5407, 5700, 20), 5550])
    assert {path.parts[-4] for path in input_files} == {"rows", "index"}
    assert len({path.parent.name for path in input_files}) == 1
    assert len({path.name for path in tmp_path.glob("rows/*/bucket=*")}) == 4


def test_streaming_ingest_cleans_uploads(spark, odd_tables, tmp_path):
    parsed = [read_upload(upload) for upload in made_up.make_uploads().to_pylist()]
    lines = [
        line | {"has_label": audit["has_label"]}
        for audit, accepted in parsed
        for line in accepted
    ]
    log = pa.Table.from_pylist(
        [line | {"row_id": row_id} for row_id, line in enumerate(lines)]
    )
    cleaned = run_reference_sql(
        made_up.write_tables(tmp_path, {"train_log": log}), "clean_measurements"
    )
    expected = []
    for row in cleaned.to_pylist():
        line = lines[row.pop("row_id")]
        label = row["spoofed"] if line["has_label"] else None
        line_key = {"file_id": line["file_id"], "line_no": line["line_no"]}
        expected.append({**line_key, **row, "spoofed": label})
    assert_same_rows(streams.stream_ingest_log_files(spark, odd_tables), expected)


def test_late_rows_update_only_affected_predictions(
    spark, odd_tables, detector, tmp_path
):
    log = pq.read_table(f"{odd_tables}/field_log.parquet")
    times = log["time"].to_numpy()
    longest_log_times = np.unique(times[log["receiver_id"].to_numpy() == 1])
    # The start of every log arrives late, followed by one epoch from the middle of the longest log.
    batches = np.select([times < -20, times == longest_log_times[70]], [1, 2], 0)
    job = EpochScoring(spark, str(tmp_path), detector)
    for batch_no in range(3):
        job.apply(spark.createDataFrame(log.filter(batches == batch_no)), batch_no)

    reference = ReferenceDetector(odd_tables)
    vectors = run_reference_sql(odd_tables, "live_feature_vectors")
    expected = reference.score(vectors, bounds=(0, reference.config["lstm_thresh"]))
    assert_same_rows(job.read(), expected[job.read().columns])
    (last_batch_dir,) = (tmp_path / "predictions").glob("000000002-*")
    assert 20 <= pq.read_table(last_batch_dir).num_rows < 60


def late_line_counts(measurements: pd.DataFrame, late_ids: set[int]) -> Counter:
    counts = Counter()
    for receiver, log in measurements.sort_values(["rx_time", "row_id"]).groupby(
        "receiver_id"
    ):
        times = sorted(set(log.time))
        for late in log[log.row_id.isin(late_ids)].itertuples():
            track = log[(log.prn == late.prn) | (log.row_id == late.row_id)]
            indices = map(
                times.index,
                track.time.iloc[list(track.row_id).index(late.row_id) :][:7],
            )
            affected_times = {
                time for i in indices for time in times[i * (i >= 20) : i + 20]
            }
            counts.update((receiver, time) for time in affected_times)
    return counts


def test_replaying_late_lines_updates_only_affected_epochs(
    spark, odd_tables, detector, tmp_path
):
    # Rows are in time order except for a few late lines, which get the highest row ids.
    log = pq.read_table(f"{odd_tables}/field_log.parquet").sort_by("time")
    is_late = np.isin(np.arange(len(log)), [60, 61, 500, 900]) | (
        log["time"].to_numpy() == -22
    )
    log = log.set_column(0, "row_id", pa.array(np.arange(len(log)) + 10_000 * is_late))
    run = replay_late_lines(spark.createDataFrame(log), detector, str(tmp_path / "out"))
    actual = (
        run.read("predictions")
        .toPandas()
        .set_index(["receiver_id", "time"])
        .sort_index()
    )

    reference = ReferenceDetector(odd_tables)
    config = made_up.make_detector_tables()["config"]
    for column, rows in {
        "old_confidence": log.filter(~is_late),
        "confidence": log,
    }.items():
        tables_dir = made_up.write_tables(
            tmp_path, {"field_log": rows, "saved_config": config}
        )
        bounds = (0, reference.config["lstm_thresh"])
        expected = reference.score(
            run_reference_sql(tables_dir, "live_feature_vectors"), bounds
        )
        assert list(actual[column].dropna()) == pytest.approx(list(expected.confidence))
    rows = clean(spark.createDataFrame(log)).toPandas()
    counts = late_line_counts(rows, set(log["row_id"].filter(is_late).to_pylist()))
    assert actual.late_lines[actual.late_lines > 0].to_dict() == counts
    unaffected = actual[actual.late_lines == 0]
    assert (
        0 < len(unaffected) <= run.report["untouched_epochs"]
        and run.report["inserted_epochs"] > 0
    )
    assert list(unaffected.old_confidence) == list(unaffected.confidence)


def test_batch_upsert_is_idempotent_and_skips_unaffected_receivers(
    spark, odd_tables, odd_log, tmp_path, monkeypatch
):
    is_late = "receiver_id = 3 AND time % 9 = 0"
    expected = run_reference_sql(odd_tables, "epoch_features")
    num_late_epochs = spark.createDataFrame(expected).where(is_late).count()
    first_counts = EpochStore(spark, str(tmp_path)).apply(
        odd_log.where(f"NOT ({is_late})")
    )
    assert first_counts == {
        "inserted_epochs": len(expected) - num_late_epochs,
        "updated_epochs": 0,
    }

    fail_after_commit(monkeypatch, "measurements")
    with pytest.raises(InterruptedError):
        EpochStore(spark, str(tmp_path)).apply(odd_log.where(is_late))
    store = EpochStore(spark, str(tmp_path))
    retry_counts = store.apply(odd_log.where(is_late))
    assert (
        retry_counts["inserted_epochs"] == num_late_epochs
        and retry_counts["updated_epochs"] > 0
    )
    (batch_dir,) = (tmp_path / "epoch_features").glob("000000002-*")
    assert pc.unique(pq.read_table(batch_dir)["receiver_id"]).to_pylist() == [3]

    assert store.apply(odd_log.where(is_late)) == {
        "inserted_epochs": 0,
        "updated_epochs": 0,
    }
    assert_same_rows(pack_feature_statistics(store.read()), expected)
