"""Streaming ingestion jobs that store typed rows from uploads and the latest version of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL, MEASUREMENTS
from signalwatch.operators.cleaning import clean
from signalwatch.sources.changes import BATCH, ChangeTable
from signalwatch.sources.uploads import (
    UPLOAD_SCHEMA,
    accepted_lines,
    parse_uploads,
    select_quarantined_lines,
)
from signalwatch.streaming.job import StreamJob

_LINE_KEY = (*EPOCH_KEY, "channel")


class UploadIngest(StreamJob):
    """Parse and clean uploaded files. Rows from files without a label column get a null label."""

    input_schema = UPLOAD_SCHEMA
    arrival_order = ("file_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._measurements = ChangeTable(spark, f"{folder}/measurements")
        self._quarantine = ChangeTable(spark, f"{folder}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_uploads(batch_df)
        clean_df = clean(accepted_lines(parsed_df, "has_label"))
        clean_df = clean_df.withColumn(
            LABEL, F.expr(f"if(has_label, {LABEL}, NULL)")
        ).drop("has_label")
        self._measurements.write(batch_id, clean_df)
        self._quarantine.write(batch_id, select_quarantined_lines(parsed_df))

    def read(self) -> DataFrame:
        return self._measurements.read().drop(BATCH)

    def read_quarantine(self) -> DataFrame:
        return self._quarantine.read().drop(BATCH)


def _get_latest_lines(lines_df: DataFrame, *agg_exprs: str) -> DataFrame:
    latest_line_sql = (
        f"max_by(struct(row_id, {', '.join(MEASUREMENTS)}), row_id) AS line"
    )
    latest_df = lines_df.groupBy(*_LINE_KEY).agg(
        *map(F.expr, (latest_line_sql, *agg_exprs))
    )
    return latest_df.select(
        *("line.*" if name == "line" else name for name in latest_df.columns)
    )


def _merge_versions(rows: DataFrame) -> DataFrame:
    return _get_latest_lines(
        rows, "sum(versions) AS versions", f"max({BATCH}) AS {BATCH}"
    )


class LatestMeasurements(StreamJob):
    """Keep the latest raw line (by ``row_id``) and a version count per receiver, epoch and channel."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = ChangeTable(spark, f"{folder}/lines", _merge_versions)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.write(batch_id, _get_latest_lines(batch_df, "count(*) AS versions"))

    def read(self) -> DataFrame:
        return self._lines.read().drop(BATCH)
