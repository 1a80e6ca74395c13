"""Test helpers for comparing results and querying Parquet tables with DuckDB."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from signalwatch.operators.blocks import BLOCK_ROWS_SETTING
from signalwatch.queries.sql import definition


def run_reference_sql(
    directory: str, query_name: str, log: str = "train_log"
) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in ``directory``."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(definition(query_name, log)))


def as_arrow(data) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data if isinstance(data, pa.Table) else pa.Table.from_pylist(data)


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-7) -> None:
    """Assert that column names, column order and rows match, ignoring row order."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    approx_cols = [
        f.name
        for f in scalar_fields
        if pa.types.is_floating(f.type) and f.name != "rx_time"
    ]
    exact_cols = [
        field.name for field in scalar_fields if field.name not in approx_cols
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + approx_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in exact_cols:
            assert left.to_pylist() == right.to_pylist(), name
            continue
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left) == pc.list_value_length(right), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null() == right.is_null(), name
        column_rtol = max(rtol, 2e-7) if left.type == pa.float32() else rtol
        np.testing.assert_allclose(
            left.to_numpy(), right.to_numpy(), column_rtol, atol, err_msg=name
        )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""

    def visit(node) -> list[set[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        children = (node.children().apply(n) for n in range(node.children().size()))
        shuffles = [columns for child in children for columns in visit(child)]
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        return shuffles

    return visit(df._jdf.queryExecution().executedPlan())


def override_block_rows(spark, block_rows: int):
    """Treat groups larger than ``block_rows`` as skewed, so that even small tables are split."""
    return session_settings(spark, {BLOCK_ROWS_SETTING: str(block_rows)})


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def f1_score(labels: pd.Series, predictions: pd.Series) -> float:
    return (
        2
        * ((labels == 1) & predictions).sum()
        / max((labels == 1).sum() + predictions.sum(), 1)
    )


def assert_rank_within(
    estimate: float, values: pd.Series, quantile: float, relative_error: float
) -> None:
    """Assert that the estimate's rank error is at most ``relative_error * len(values) + 1``."""
    tolerance = 1e-7 + 1e-9 * abs(estimate)
    assert (values < estimate - tolerance).sum() <= (quantile + relative_error) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= max(
        (quantile - relative_error) * len(values) - 1, 1
    )
