"""Line-level parsing of CSV files with per-file headers.

Spark's CSV reader assumes one column order for all files, doesn't number lines, and shifts the
values of a line with too many fields, so lines are split with string functions instead. Malformed
files and lines never fail a job: they are flagged in the ``problem`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalwatch.columns import LABEL, MEASUREMENTS
from signalwatch.functions.parsing import parse_long
from signalwatch.functions.text import parse_sql_expressions
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.runtime import broadcast_if_small, materialize

REQUIRED_COLUMNS = ("time", "channel", *MEASUREMENTS)
LINE_KEY = ("file_id", "line_no")

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_VALID_CSV_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Limit the broadcast size, since each split's row includes its file's header.
_MAX_BROADCAST_SPLITS = 100_000


def with_layout(
    files_df: DataFrame,
    header: Column,
    columns: Sequence[str],
    required_columns: Sequence[str],
) -> DataFrame:
    """Add each file's ``status`` and column positions (``places``). Empty files have a null header."""
    required_sql, columns_sql = (
        ", ".join(map(repr, names)) for names in (sorted(required_columns), columns)
    )
    layout_exprs = parse_sql_expressions(
        width="size(names)",
        places=f"transform(array({columns_sql}), name -> int(array_position(names, name)) - 1)",
        has_label=f"array_contains(names, '{LABEL}')",
        missing_columns=f"""
            if(header IS NULL, '', array_join(array_except(array({required_sql}), names), ','))""",
    )
    status_sql = """
        CASE WHEN header IS NULL THEN 'empty'
             WHEN missing_columns != '' THEN 'rejected'
             ELSE 'accepted' END"""
    names = _fields(F.coalesce("header", F.lit("")))
    return (
        files_df.withColumn("header", header)
        .withColumn("names", F.transform(names, lambda name: F.lower(F.trim(name))))
        .withColumns(layout_exprs)
        .withColumn("status", F.expr(status_sql))
        .drop("names")
    )


def with_parsed_fields(
    lines_df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``line`` into ``columns`` using its file's layout, and flag errors in ``problem``.

    ``time`` and any ``ids`` present in the file must be integers. A null line marks a file-level row.
    """
    field_exprs = (
        f"nullif(get(fields, places[{position}]), '') AS {name}"
        for position, name in enumerate(columns)
    )
    error_reason = (
        F.when(F.expr("status = 'empty'"), "empty_file")
        .when(F.expr("status = 'rejected'"), "rejected_file")
        .when(F.expr("line IS NULL"), None)
        .when(F.expr("line = header"), "repeated_header")
        .when(
            F.col("line").contains('"') & ~F.col("line").rlike(_VALID_CSV_LINE),
            "bad_quote",
        )
        .when(F.expr("size(fields) > width"), "too_many_fields")
        .when(parse_long("time").isNull(), "bad_time")
    )
    for name in ids:
        is_present = F.col("places")[columns.index(name)] >= 0
        error_reason = error_reason.when(
            is_present & parse_long(name).isNull(), "bad_id"
        )
    return (
        # The generator blocks predicate pushdown, which would re-split the line for every filter.
        lines_df.withColumn("fields", F.explode(F.array(_fields(F.col("line")))))
        .selectExpr("*", *field_exprs)
        .withColumns(
            {
                "problem": error_reason,
                **{name: parse_long(name) for name in ("time", *ids)},
            }
        )
        .drop("header", "width", "places", "fields")
    )


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"^{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def assign_file_ids(files_df: DataFrame) -> DataFrame:
    """Assign a zero-based ``file_id`` to each distinct ``file_name``, ordered by name."""
    names_df = materialize(
        files_df.select("file_name", F.lit(0).alias("folder")).distinct()
    )
    numbered_df = BlockPartitioner(names_df, ["folder"], ["file_name"]).numbered()
    return numbered_df.selectExpr("file_name", "position AS file_id")


def read_data_lines(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    required_columns: Sequence[str],
    store: Callable,
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty data lines (with ``line_no`` and layout columns) and the file layouts.

    Files of any size are scanned once, in splits. Line numbers are derived from per-split counts.
    """
    scan_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "_metadata.file_size",
        "monotonically_increasing_id() AS serial",
        "octet_length(value) + 1 AS bytes",
        "make_valid_utf8(value) AS value",
    )
    scan_df = store(scan_df)
    file_window = Window.partitionBy("file_name")
    splits_df = scan_df.groupBy("file_name", "split", "file_size").agg(
        F.count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.max("serial").alias("last_serial"),
        F.expr(
            r"min(struct(serial, value)) FILTER (WHERE value NOT IN ('', '\r')) AS opening"
        ),
    )
    line_offset = F.sum("lines").over(file_window.orderBy("split")) - F.col(
        "last_serial"
    )
    first_line_sql = "if(opening IS NULL, NULL, struct(opening.serial + to_line_no AS no, opening.value))"
    # Without a trailing newline, a file is 1 byte smaller than counted, or 2 larger if it has a BOM.
    lacks_final_newline = (F.col("file_size") - F.sum("bytes").over(file_window)).isin(
        -1, 2
    )
    splits_df = splits_df.withColumn("to_line_no", line_offset).select(
        "file_name",
        "split",
        "to_line_no",
        F.min(F.expr(first_line_sql)).over(file_window).alias("opening"),
        F.when(lacks_final_newline, F.sum("lines").over(file_window)).alias(
            "open_line_no"
        ),
    )
    header = F.regexp_replace("opening.value", r"\r\z", "")
    splits_df = materialize(with_layout(splits_df, header, columns, required_columns))
    lookup_df = broadcast_if_small(
        splits_df.join(assign_file_ids(splits_df), "file_name"), _MAX_BROADCAST_SPLITS
    )
    strip_cr_sql = (
        r"if(line_no <=> open_line_no, value, regexp_replace(value, r'\r\z', ''))"
    )
    lines_df = (
        scan_df.join(lookup_df, ["file_name", "split"])
        .withColumn("line_no", F.expr("serial + to_line_no"))
        .withColumn(
            "line", F.expr(rf"if(endswith(value, '\r'), {strip_cr_sql}, value)")
        )
        .filter("line_no > opening.no AND line != ''")
    )
    layout_columns = (
        "file_name",
        "header",
        "width",
        "places",
        "has_label",
        "missing_columns",
        "status",
    )
    return lines_df.select(*LINE_KEY, "line", *layout_columns), splits_df.select(
        *layout_columns
    )
