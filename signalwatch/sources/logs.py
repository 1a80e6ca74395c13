"""Read receiver logs from Parquet or CSV with headers into the schema shared by all jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import LABEL, MEASUREMENTS
from signalwatch.runtime import scratch_path, scratch_tables
from signalwatch.sources.csv_lines import (
    LINE_KEY,
    REQUIRED_COLUMNS,
    read_data_lines,
    with_parsed_fields,
)
from signalwatch.sources.runs import Run, publish
from signalwatch.sources.tables import read_table, require_columns

LOG_TYPES = {
    "row_id": "bigint",
    "receiver_id": "bigint",
    "received_at": "timestamp",
    "time": "bigint",
    **dict.fromkeys(("channel", *MEASUREMENTS), "string"),
}
LOG_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in LOG_TYPES.items())

_log = logging.getLogger(__name__)
_LINE_BITS = 36
_SMALL_LOG_SPLITS = 4


def read_log(
    spark: SparkSession,
    path: str,
    *,
    labelled: bool = False,
    file_format: str | None = None,
    ingest_folder: str | None = None,
) -> DataFrame:
    """Read a log file or folder. Defaults to CSV if the name contains ``.csv``, otherwise Parquet.

    CSV is ingested once by :func:`ingest_csv`. Pass ``ingest_folder`` to retain quarantined lines.
    Raises ``ValueError`` if no file has all required columns.
    """
    if file_format is None:
        file_format = (
            "csv"
            if ".csv" in path.rstrip("/").rpartition("/")[2].lower()
            else "parquet"
        )
    if file_format != "csv":
        return _repartition_if_small(
            select_log_columns(
                spark.read.format(file_format).load(path), labelled=labelled
            )
        )
    run = ingest_csv(
        spark, path, ingest_folder or scratch_path(spark), labelled=labelled
    )
    if not run.report["accepted_files"] and run.report["missing_columns"]:
        raise ValueError(
            f"the log lacks the column(s) {', '.join(run.report['missing_columns'])}"
        )
    if run.report["quarantined_lines"]:
        _log.warning(
            "lines of %s were set aside: %s", path, run.report["quarantined_lines"]
        )
    return _repartition_if_small(
        select_log_columns(run.read("raw_lines"), labelled=labelled)
    )


def ingest_csv(
    spark: SparkSession, path: str, output: str, *, labelled: bool = False
) -> Run:
    """Ingest CSV logs, publishing valid lines to ``raw_lines`` and the rest to ``quarantine``.

    Each file has its own header, and a malformed line never affects other lines. ID columns are
    optional for single-receiver logs: ``receiver_id`` defaults to 0 and ``row_id`` follows file name
    and line order. The report counts accepted lines, and quarantined lines by reason.
    """
    required_columns = (*REQUIRED_COLUMNS, *([LABEL] if labelled else []))
    columns = (*LOG_TYPES, LABEL)
    optional_columns = ("received_at", LABEL)
    defaults = {
        "row_id": F.expr(
            f"coalesce(row_id, shiftleft(file_id, {_LINE_BITS}) + line_no)"
        ),
        "receiver_id": F.expr("coalesce(receiver_id, 0)"),
        "received_at": F.col("received_at").try_cast("timestamp"),
    }
    with scratch_tables(spark) as store, publish(spark, output) as run:
        lines_df, layouts_df = read_data_lines(
            spark, path, columns, required_columns, store
        )
        header_summary = layouts_df.selectExpr(
            "count(DISTINCT file_name) FILTER (WHERE status = 'accepted') AS accepted",
            "collect_set(missing_columns) AS missing",
            *(
                f"max(places[{columns.index(name)}]) >= 0 AS {name}"
                for name in optional_columns
            ),
        ).first()
        parsed_df = with_parsed_fields(lines_df, columns, ids=("row_id", "receiver_id"))
        output_columns = [
            name
            for name in columns
            if name not in optional_columns or header_summary[name]
        ]
        valid_df = parsed_df.filter("problem IS NULL").withColumns(defaults)
        quarantined_df = parsed_df.filter("problem IS NOT NULL").selectExpr(
            "file_name",
            *LINE_KEY,
            "problem AS reason",
            "missing_columns",
            "line AS line_text",
        )
        raw_lines_df = valid_df.select("file_name", *LINE_KEY, *output_columns)
        run.write_all({"raw_lines": raw_lines_df, "quarantine": quarantined_df})
        run.report |= {
            "accepted_files": header_summary.accepted,
            "missing_columns": sorted(
                set(",".join(header_summary.missing).split(",")) - {""}
            ),
            "accepted_lines": run.read("raw_lines").count(),
            "quarantined_lines": dict(
                run.read("quarantine").groupBy("reason").count().collect()
            ),
        }
    return run


def read_log_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored log table for per-receiver track processing."""
    return _repartition_if_small(read_table(spark, folder, name))


def _repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small log by receiver so that parsing runs on all cores.

    This replaces the shuffle that track processing needs. A larger log already has enough splits
    and is cheaper to shuffle after parsing, when it is half the size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= min(_SMALL_LOG_SPLITS, parallelism // 2)
    return df.repartition(parallelism, "receiver_id") if is_small else df


def select_log_columns(df: DataFrame, *, labelled: bool = False) -> DataFrame:
    """Select and cast the log columns, ignoring case and order. Fails if a required one is missing.

    The label column is kept if present, and is required if ``labelled`` is true.
    """
    df = _normalize_column_names(df)
    required_columns = (
        "row_id",
        "receiver_id",
        *REQUIRED_COLUMNS,
        *([LABEL] if labelled else []),
    )
    require_columns(df, required_columns, "the log")
    column_types = LOG_TYPES | {LABEL: "string"}
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name} AS {column_types[name]}) AS {name}"
            for name in column_types
            if name in input_columns
        )
    )


def _normalize_column_names(df: DataFrame) -> DataFrame:
    renames = {
        name: name.strip().lower()
        for name in df.columns
        if name != name.strip().lower()
    }
    return df.withColumnsRenamed(renames) if renames else df
