from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalwatch.operators.percentiles import exact_percentiles
from signalwatch.sources.tables import create_small_table

FRACTIONS = [0, 0.01, 0.5, 0.97, 0.99, 1]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.one_of(st.floats(-1e9, 1e9), st.sampled_from([0.0, 1.5])), min_size=1)
)
def test_percentiles_match_numpy_for_small_inputs(spark, values):
    actual = exact_percentiles(
        create_small_table(spark, zip(values), "x double"), "x", FRACTIONS
    )
    assert actual == pytest.approx(np.quantile(values, FRACTIONS), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize(
    "value", ["exp(hash(id) / 1e8)", "if(id % 3 = 0, 0, id)", "id % 100 DIV 97", "7"]
)
def test_percentiles_match_numpy_above_collect_limit(spark, value):
    df = spark.range(300_000, numPartitions=12).selectExpr(f"double({value}) AS x")
    actual = exact_percentiles(df, "x", FRACTIONS, max_gathered=20)
    assert actual == pytest.approx(np.quantile(df.toArrow()["x"], FRACTIONS), rel=1e-9)


def test_percentile_of_empty_input_is_none(spark):
    assert exact_percentiles(create_small_table(spark, [], "x double"), "x", [0.5]) == [
        None
    ]
