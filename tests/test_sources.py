"""Test reading logs and uploads, and publishing output."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalwatch.plans import prepare
from signalwatch.queries import preparation
from signalwatch.sources import files
from signalwatch.sources.changes import ChangeTable, keep_latest
from signalwatch.sources.logs import select_log_columns, ingest_csv, read_log
from signalwatch.sources.runs import latest_run, publish
from signalwatch.sources.tables import read_table, create_small_table
from signalwatch.sources.uploads import read_uploads
from tests import brute_force, made_up
from tests.made_up import HEADER
from tests.support import assert_same_rows, session_settings


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_upload_parsing_matches_reference_parser(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    uploads = pq.read_table(f"{tables_dir}/log_files.parquet").to_pylist()
    audits, lines = zip(*map(brute_force.read_upload, uploads))
    assert_same_rows(preparation.log_file_audit(spark, tables_dir), list(audits))
    assert_same_rows(preparation.ingest_log_files(spark, tables_dir), sum(lines, []))


def test_ingest_is_idempotent_and_records_quarantine_reasons(
    spark, odd_tables, tmp_path
):
    uploads = read_table(spark, odd_tables, "log_files")
    first_run = prepare.ingest_uploads(uploads, str(tmp_path))
    prepare.ingest_uploads(uploads, str(tmp_path))
    assert_same_rows(
        latest_run(spark, str(tmp_path)).read("raw_lines"), first_run.read("raw_lines")
    )
    assert {
        (row.reason, row.missing_columns)
        for row in first_run.read("quarantine").collect()
    } > {
        ("empty_file", ""),
        ("rejected_file", "tcd,time"),
        ("repeated_header", ""),
        ("bad_quote", ""),
        ("too_many_fields", ""),
        ("bad_time", ""),
    }


def test_uploads_get_file_id_by_name_and_receiver_id_from_path(spark, tmp_path):
    # Synthetic files; one contains a byte that isn't valid UTF-8.
    contents = {
        "rx7/b.csv": b"b\xff",
        "rx7/a.csv": b"a",
        "z.csv": b"z",
        "notes.txt": b"n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    actual = read_uploads(spark, str(tmp_path)).drop("file_name").collect()
    assert sorted(map(tuple, actual)) == [(0, 7, "a"), (1, 7, "b\ufffd"), (2, 0, "z")]


def test_raw_csv_log_preserves_line_order_across_files_and_splits(spark, tmp_path):
    for name, times in {"a.csv": range(500), "b.csv": range(500, 1500)}.items():
        lines = (f"{time},ch0{',1' * 13}" for time in times)
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        log = (
            read_log(spark, str(tmp_path), file_format="csv")
            .orderBy("row_id")
            .toPandas()
        )
    assert list(log.time) == list(range(1500))
    assert (
        log.row_id.is_unique and set(log.receiver_id) == {0} and set(log.cn0) == {"1"}
    )


def test_malformed_csv_lines_are_quarantined_without_shifting_columns(spark, tmp_path):
    # A synthetic log with deliberately malformed lines.
    valid = f"ch0,7{',1' * 11},40"
    malformed = {
        3: ("too_many_fields", f"2,ch0,7,1,5{',1' * 10},40"),
        4: ("bad_time", "receiver restarted"),
        5: ("repeated_header", HEADER),
        6: ("bad_quote", '3,"ch0'),
    }
    lines = [
        HEADER,
        f"1,{valid}",
        *(text for _, text in malformed.values()),
        "",
        f"4,{valid}",
        "5,ch1",
    ]
    (tmp_path / "log.csv").write_text("\r\n".join(lines))
    log = read_log(
        spark, str(tmp_path / "log.csv"), ingest_folder=str(tmp_path / "ingest")
    )
    accepted = log.orderBy("row_id").select("time", "cn0").collect()
    assert accepted == [(1, "40"), (4, "40"), (5, None)]
    run = latest_run(spark, str(tmp_path / "ingest"))
    quarantined = run.read("quarantine").collect()
    assert {
        row.line_no: (row.reason, row.line_text) for row in quarantined
    } == malformed
    assert run.report["accepted_lines"] == 3
    assert run.report["quarantined_lines"] == {
        reason: 1 for reason, _ in malformed.values()
    }
    with pytest.raises(ValueError, match="lacks the column.* spoofed"):
        read_log(spark, str(tmp_path / "log.csv"), labelled=True)


def test_csv_ingest_with_small_splits_matches_upload_parsing(spark, tmp_path):
    bodies = [
        body for body in made_up.make_uploads()["body"].to_pylist() if body is not None
    ]
    bodies += [
        f"{bom}{HEADER}\n7,ch0{eol}" for bom in ("", "\ufeff") for eol in ("\r", "\r\n")
    ]
    (tmp_path / "in").mkdir()
    for file_id, body in enumerate(bodies):
        (tmp_path / "in" / f"{file_id:02d}.csv").write_bytes(body.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        run = ingest_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    uploads = [
        {"file_id": n, "receiver_id": 0, "body": body} for n, body in enumerate(bodies)
    ]
    audits, lines = zip(*map(brute_force.read_upload, uploads))
    file_id = F.expr("bigint(substr(file_name, -6, 2))")
    accepted = (
        run.read("raw_lines").withColumn("file_id", file_id).drop("file_name", "row_id")
    )
    assert_same_rows(accepted, sum(lines, []))
    counts = dict(run.read("quarantine").groupBy(file_id).count().collect())
    assert all(
        counts.get(audit["file_id"], 0) == audit["quarantined_lines"]
        for audit in audits
    )


def test_error_lists_missing_columns(odd_log):
    with pytest.raises(ValueError, match="lacks the column.* tow, spoofed"):
        select_log_columns(odd_log.drop("tow", "spoofed"), labelled=True)


def test_column_selection_ignores_case_and_order(odd_log):
    upper_df = odd_log.selectExpr(
        *(f"{name} AS {name.upper()}" for name in odd_log.columns[::-1])
    )
    assert_same_rows(select_log_columns(upper_df), odd_log)


def test_cleaning_reports_row_counts(spark, odd_tables, odd_log, tmp_path):
    run = prepare.clean_log(odd_log, str(tmp_path))
    report = latest_run(spark, str(tmp_path)).report
    assert report["rows_in"] == odd_log.count()
    assert report["dropped_startup"] == odd_log.where("prn LIKE 'ch%'").count()
    assert report["rows_out"] == run.read("measurements").count()
    assert report["dropped_signal"] > 0


def test_interrupted_run_preserves_previous_output(spark, tmp_path):
    def publish_run(num_rows: int, interrupt: bool) -> None:
        with publish(spark, str(tmp_path)) as run:
            run.write("numbers", spark.range(num_rows))
            if interrupt:
                raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_run(1, interrupt=True)
    with pytest.raises(FileNotFoundError):
        latest_run(spark, str(tmp_path))
    publish_run(2, interrupt=False)
    with pytest.raises(InterruptedError):
        publish_run(3, interrupt=True)
    assert latest_run(spark, str(tmp_path)).read("numbers").count() == 2


def test_change_table_upserts_idempotently_and_compacts(spark, tmp_path):
    def open_table() -> ChangeTable:
        return ChangeTable(spark, str(tmp_path), keep_latest("key"), fan_in=2)

    expected = {}
    for batch_no in range(5):
        changes = {batch_no % 3: batch_no, 9: -batch_no}
        expected |= changes
        for rows in (changes.items(), [(9, 99)]):
            open_table().write(
                batch_no, create_small_table(spark, rows, "key int, value int")
            )
            stored = open_table().changes_since(batch_no)
            assert dict(stored.select("key", "value").collect()) == changes
    with pytest.raises(InterruptedError), files.committing(
        spark, str(tmp_path), "5-5-0"
    ) as path:
        create_small_table(
            spark, [(9, 99, 5)], "key int, value int, batch_no bigint"
        ).write.parquet(path)
        raise InterruptedError
    current = open_table().read()
    assert dict(current.select("key", "value").collect()) == expected
    assert len({Path(name).parent for name in current.inputFiles()}) == 2
