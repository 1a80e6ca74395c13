"""Exact percentiles of a whole table without a global sort or collecting it in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from signalwatch.functions.text import double_sql

_GRID_STEPS = 500
_SKETCH_ACCURACY = 10 * _GRID_STEPS
_GRID_SQL = "array({})".format(
    ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
)


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    fractions: Sequence[float],
    max_gathered: int = 100_000,
) -> list[float | None]:
    """Return linearly interpolated percentiles of a column of finite doubles; each is None if empty.

    Each pass sketches the values in a bracket around the target rank, then uses the sketch's error
    bound to narrow the bracket about 100x. Once at most ``max_gathered`` values remain, they are
    collected to the driver. Ten million rows take two passes and a hundred billion take four.
    """
    values_df = df.selectExpr(f"{value_col} AS value")
    brackets = [_Bracket(fraction) for fraction in fractions]
    while pending := [bracket for bracket in brackets if not bracket.settled]:
        bracket_stats = values_df.agg(
            *(bracket.probe(max_gathered) for bracket in pending)
        ).collect()[0]
        for bracket, stats in zip(pending, bracket_stats):
            bracket.narrow(stats)
    return [bracket.result for bracket in brackets]


@dataclass
class _Bracket:
    """Search bounds for one percentile. Values equal to a bound are counted but never collected."""

    fraction: float
    low: float = -math.inf
    high: float = math.inf
    most_inside: float = math.inf
    settled: bool = False
    result: float | None = None

    def probe(self, max_gathered: int) -> Column:
        low = double_sql(self.low)
        high = double_sql(self.high)
        in_range_sql = f"if(value > {low} AND value < {high}, value, NULL)"
        if self.most_inside <= max_gathered:
            agg_sql = f"sort_array(collect_list({in_range_sql})) AS gathered"
        else:
            agg_sql = f"percentile_approx({in_range_sql}, {_GRID_SQL}, {_SKETCH_ACCURACY}) AS grid"
        return F.expr(
            f"""struct(count(value) AS total, count_if(value <= {low}) AS below,
                       count({in_range_sql}) AS inside, {agg_sql})"""
        )

    def narrow(self, stats: Row) -> None:
        target_rank = (stats.total - 1) * self.fraction
        lower_rank = math.floor(target_rank) - stats.below
        upper_rank = math.ceil(target_rank) - stats.below
        if stats.total == 0:
            self.settled = True
        elif (
            "gathered" in stats
            or upper_rank < 0
            or lower_rank >= stats.inside
            or stats.inside == 0
        ):
            lower = self._value_at(lower_rank, stats)
            upper = self._value_at(upper_rank, stats)
            self.result, self.settled = (
                lower + (upper - lower) * (target_rank % 1),
                True,
            )
        else:
            start = max(
                math.floor((lower_rank - 1) / stats.inside * _GRID_STEPS) - 1, 0
            )
            stop = min(
                math.ceil((upper_rank + 2) / stats.inside * _GRID_STEPS) + 1,
                _GRID_STEPS,
            )
            if lower_rank >= 0:
                self.low = stats.grid[start]
            if upper_rank < stats.inside:
                self.high = stats.grid[stop]
            self.most_inside = (stop - start + 1) / _GRID_STEPS * stats.inside + 1

    def _value_at(self, rank: int, stats: Row) -> float:
        if rank < 0:
            return self.low
        return stats.gathered[rank] if rank < stats.inside else self.high


def approximate_percentiles(
    value_sql: str, percents: Sequence[int], accuracy: int
) -> Column:
    """Aggregate a SQL expression into a struct of percentile estimates for :func:`explode_percentiles`.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    fractions_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    return F.expr(
        f"""struct(count({value_sql}) AS n_epochs, map_from_arrays(
                array({", ".join(map(str, percents))}),
                percentile_approx({value_sql}, array({fractions_sql}), {accuracy})) AS estimates)"""
    )


def explode_percentiles(sketches_df: DataFrame, sketch_col: str) -> DataFrame:
    """Explode a sketch column into one row per percentile: ``pct``, ``n_epochs``, ``estimate``."""
    key_cols = [column for column in sketches_df.columns if column != sketch_col]
    return sketches_df.selectExpr(
        *key_cols,
        f"{sketch_col}.n_epochs",
        f"explode({sketch_col}.estimates) AS (pct, estimate)",
    ).select(*key_cols, "pct", "n_epochs", "estimate")
