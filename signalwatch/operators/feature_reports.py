"""Reports on the epoch features: class separation, drift and correlation.

All functions expect one row per epoch with a ``features`` array of doubles.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_FEATURES, LABEL
from signalwatch.operators.percentiles import (
    approximate_percentiles,
    explode_percentiles,
)
from signalwatch.operators.scaling import (
    CONSTANT_TOLERANCE,
    Scaler,
    aggregate_by_feature,
    feature_moments,
)
from signalwatch.runtime import materialize
from signalwatch.sources.tables import create_small_table


def _feature_name() -> Column:
    return F.expr(f"array({', '.join(map(repr, EPOCH_FEATURES))})[position] AS feature")


def _feature_stats_by_group(
    vectors_df: DataFrame, group_filters: dict[str, str], stddev_func: str
) -> DataFrame:
    """Compute each feature's mean and standard deviation per named filter, even for empty input."""
    placeholder_df = vectors_df.sparkSession.sql(
        f"SELECT array_repeat(double(NULL), {len(EPOCH_FEATURES)}) AS features"
    )
    agg_exprs = [
        f"{function}(value) FILTER (WHERE {condition}) AS {group}_{statistic}"
        for group, condition in group_filters.items()
        for statistic, function in (("mean", "avg"), ("std", stddev_func))
    ]
    stats_df = aggregate_by_feature(
        vectors_df.unionByName(placeholder_df, allowMissingColumns=True), *agg_exprs
    )
    return stats_df.select(_feature_name(), "*").drop("position")


def class_separation(vectors_df: DataFrame) -> DataFrame:
    """Compute each feature's effect size: (spoofed mean - genuine mean) / pooled standard deviation."""
    class_filters = {"genuine": f"{LABEL} = 0", "spoofed": f"{LABEL} = 1"}
    pooled_std = F.expr(
        "sqrt((genuine_std * genuine_std + spoofed_std * spoofed_std) / 2)"
    )
    effect_size = F.when(
        pooled_std >= CONSTANT_TOLERANCE,
        F.expr("spoofed_mean - genuine_mean") / pooled_std,
    )
    return _feature_stats_by_group(vectors_df, class_filters, "stddev_samp").withColumn(
        "effect_size", effect_size
    )


def compute_drift(training_df: DataFrame, field_df: DataFrame) -> DataFrame:
    """Compute each feature's mean shift and spread in field data, in training standard deviations."""
    combined_df = training_df.selectExpr("features", "true AS is_training").unionByName(
        field_df.selectExpr("features", "false AS is_training")
    )
    scale_sql = f"if(train_std < {CONSTANT_TOLERANCE}, 1, train_std)"
    stats_df = _feature_stats_by_group(
        combined_df, {"train": "is_training", "field": "NOT is_training"}, "stddev_pop"
    )
    return stats_df.selectExpr(
        "*",
        f"(field_mean - train_mean) / {scale_sql} AS mean_shift",
        f"field_std / {scale_sql} AS std_ratio",
    )


def class_quantiles(
    vectors_df: DataFrame,
    percents: tuple[int, ...] = (1, 25, 50, 75, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate percentiles of each feature per class."""
    # Two sketches per feature, rather than twice the groups, keep the aggregation below the 128
    # groups at which Spark falls back to sort-based aggregation.
    sketches = [
        approximate_percentiles(
            f"if({LABEL} = {label}, value, NULL)", percents, accuracy
        )
        for label in (0, 1)
    ]
    class_sketches_df = (
        vectors_df.selectExpr(LABEL, "posexplode(features) AS (position, value)")
        .groupBy("position")
        .agg(F.array(*sketches).alias("sketches"))
        .select(_feature_name(), F.posexplode("sketches").alias(LABEL, "sketch"))
    )
    return explode_percentiles(class_sketches_df, "sketch")


def correlations(vectors_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair; null if either feature is constant."""
    vectors_df = materialize(vectors_df.select("features"))
    moments = feature_moments(vectors_df, len(EPOCH_FEATURES))
    nonconstant_index = {
        name: position
        for position, name in enumerate(EPOCH_FEATURES)
        if moments[position][1] >= CONSTANT_TOLERANCE
    }
    coefficients = {}
    if nonconstant_index:
        # Standardise first, or MLlib would treat microsecond-scale features as constant.
        scaled_df = Scaler.from_moments(EPOCH_FEATURES, moments).standardize(vectors_df)
        corr_df = Correlation.corr(
            scaled_df.select(array_to_vector("features").alias("z")), "z"
        )
        matrix = np.clip(corr_df.collect()[0][0].toArray(), -1, 1).tolist()
        coefficients = {
            (a, b): matrix[nonconstant_index[a]][nonconstant_index[b]]
            for a, b in combinations(sorted(nonconstant_index), 2)
        }
    return create_small_table(
        vectors_df.sparkSession,
        [
            (*pair, coefficients.get(pair))
            for pair in combinations(sorted(EPOCH_FEATURES), 2)
        ],
        "feature_a string, feature_b string, correlation double",
    )
