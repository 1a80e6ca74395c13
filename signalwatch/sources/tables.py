"""Helpers for reading and validating tables and building small DataFrames from job results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalwatch.columns import EPOCH_KEY
from signalwatch.functions.parsing import is_finite


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def require_columns(
    df: DataFrame, columns: Iterable[str], table_description: str
) -> None:
    """Fail fast with ``ValueError`` if a required column is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"{table_description} lacks the column(s) {', '.join(missing)}"
        )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or report rows, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def archived_scores(archive_df: DataFrame, *score_columns: str) -> DataFrame:
    """Keep rows with finite scores and deduplicate by epoch. Assumes duplicates are exact copies."""
    require_columns(archive_df, (*EPOCH_KEY, *score_columns), "the score archive")
    for name in score_columns:
        archive_df = archive_df.where(is_finite(name))
    return archive_df.dropDuplicates(list(EPOCH_KEY))
