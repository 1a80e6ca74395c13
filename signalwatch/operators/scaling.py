"""Feature standardisation for the sequence model. The tree models use unscaled features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_FEATURES
from signalwatch.functions.text import double_sql
from signalwatch.sources.tables import create_small_table

CONSTANT_TOLERANCE = 1e-9


def aggregate_by_feature(vectors_df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Explode ``features`` and apply SQL aggregates to ``value``, grouped by array ``position``."""
    return (
        vectors_df.selectExpr("*", "posexplode(features) AS (position, value)")
        .groupBy("position")
        .agg(*map(F.expr, agg_exprs))
    )


def feature_moments(vectors_df: DataFrame, width: int) -> list[tuple[float, float]]:
    """Return each feature's mean and population standard deviation; both are 0 for empty input."""
    rows = aggregate_by_feature(vectors_df, "avg(value)", "stddev_pop(value)").collect()
    moments_by_position = {position: (mean, std) for position, mean, std in rows}
    return [moments_by_position.get(position, (0.0, 0.0)) for position in range(width)]


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores the mean and scale of each named feature."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, names: Sequence[str] = EPOCH_FEATURES
    ) -> Scaler:
        return cls.from_moments(names, feature_moments(vectors_df, len(names)))

    @classmethod
    def from_moments(
        cls, names: Sequence[str], moments: list[tuple[float, float]]
    ) -> Scaler:
        """Build a scaler from (mean, standard deviation) pairs.

        Constant features get scale 1 rather than being zeroed, so later changes stay detectable.
        """
        means, stds = zip(*moments)
        return cls(
            tuple(names),
            means,
            tuple(1.0 if std < CONSTANT_TOLERANCE else std for std in stds),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.names)), self.names, self.means, self.scales)
        schema = "position int, feature string, mean double, scale double"
        return create_small_table(spark, rows, schema).coalesce(1)

    def standardize(self, vectors_df: DataFrame) -> DataFrame:
        """Standardise ``features`` in double precision."""
        means_sql, scales_sql = (
            f"array({', '.join(map(double_sql, values))})"
            for values in (self.means, self.scales)
        )
        scaled_sql = (
            f"transform(features, (x, i) -> (x - {means_sql}[i]) / {scales_sql}[i])"
        )
        return vectors_df.withColumn("features", F.expr(scaled_sql))
