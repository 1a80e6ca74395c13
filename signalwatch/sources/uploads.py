"""Read and parse uploaded CSV files, each stored as a ``body`` string with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import LABEL
from signalwatch.runtime import broadcast_if_small
from signalwatch.sources.csv_lines import (
    LINE_KEY,
    REQUIRED_COLUMNS,
    assign_file_ids,
    with_layout,
    with_parsed_fields,
)
from signalwatch.sources.tables import require_columns

UPLOAD_SCHEMA = "file_id bigint, receiver_id bigint, file_name string, body string"

_COLUMNS = (*REQUIRED_COLUMNS, LABEL)


def read_uploads(
    spark: SparkSession, path: str, receiver_pattern: str = r"/rx(\d+)/"
) -> DataFrame:
    """Read the CSV files under ``path`` into an upload table, assigning ``file_id`` in name order.

    ``receiver_pattern`` extracts the receiver ID from the file path. The ID is 0 if there is no match.
    """
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    files_df = files_df.withColumnRenamed("path", "file_name")
    receiver_id = F.regexp_extract("file_name", receiver_pattern, 1).try_cast("bigint")
    return files_df.join(
        broadcast_if_small(assign_file_ids(files_df)), "file_name"
    ).select(
        "file_id",
        F.coalesce(receiver_id, F.lit(0)).alias("receiver_id"),
        "file_name",
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse each upload into one row per data line, plus a file-level row with ``line_no`` 0.

    ``problem`` holds the reason a file or line is quarantined, and is null for valid rows.
    """
    require_columns(uploads_df, ("file_id", "receiver_id", "body"), "the upload table")
    text = F.regexp_replace(F.coalesce("body", F.lit("")), "^\ufeff", "")
    files_df = uploads_df.select(
        "file_id", "receiver_id", F.split(text, r"\r?\n").alias("lines")
    )
    header_line_no = F.expr("array_position(transform(lines, x -> x != ''), true)")
    files_df = files_df.withColumn("header_no", header_line_no)
    lines_df = (
        with_layout(
            files_df,
            F.expr("get(lines, int(header_no) - 1)"),
            _COLUMNS,
            REQUIRED_COLUMNS,
        )
        .selectExpr(
            "* EXCEPT (lines)",
            "posexplode(array_prepend(lines, NULL)) AS (line_no, line)",
        )
        .filter("line_no = 0 OR (line_no > header_no AND line != '')")
        .withColumn("line_no", F.col("line_no").cast("bigint"))
    )
    return with_parsed_fields(lines_df, _COLUMNS).drop("header_no")


def accepted_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid data lines as raw log rows."""
    return parsed_df.filter("line_no > 0 AND problem IS NULL").select(
        *LINE_KEY, "receiver_id", *_COLUMNS, *extra_columns
    )


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the quarantined rows with the reason and the original line text."""
    return parsed_df.filter("problem IS NOT NULL").selectExpr(
        *LINE_KEY,
        "receiver_id",
        "problem AS reason",
        "missing_columns",
        "line AS line_text",
    )


def file_audit(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's status and its total, accepted and quarantined data line counts."""
    return parsed_df.groupBy(
        "file_id", "receiver_id", "status", "missing_columns", "has_label"
    ).agg(
        F.expr("count_if(line_no > 0) AS data_lines"),
        F.expr("count_if(line_no > 0 AND problem IS NULL) AS accepted_lines"),
        F.expr("count_if(line_no > 0 AND problem IS NOT NULL) AS quarantined_lines"),
    )


def lines_to_log(lines_df: DataFrame) -> DataFrame:
    """Combine each receiver's files into one log, with a ``row_id`` ordered by file and line number."""
    return lines_df.withColumn("row_id", F.struct(*LINE_KEY)).drop(*LINE_KEY)
