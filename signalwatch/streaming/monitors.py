"""Running statistics. Each batch writes partial aggregates that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalwatch.columns import RECEIVER, SIGNALS
from signalwatch.functions import parsing
from signalwatch.operators.cleaning import audit_counts, clean, is_clean
from signalwatch.operators.cross_sections import RANGE_MEAN_PARTS, SECTION_KEY
from signalwatch.sources.changes import BATCH, ChangeTable
from signalwatch.streaming.job import StreamJob

_MINUTE_KEY = (*RECEIVER, "minute_start")
_RANGE_MEAN = " + ".join(RANGE_MEAN_PARTS.values())


def _merge_minutes(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in rows.columns
        if name not in (*_MINUTE_KEY, BATCH)
    )
    return rows.groupBy(*_MINUTE_KEY).agg(*sum_exprs, F.max(BATCH).alias(BATCH))


class ReceiverHealth(StreamJob):
    """Aggregate restarts, signal loss, idle channels and mean C/N0 per receiver and upload minute."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._minutes = ChangeTable(spark, f"{folder}/minutes", _merge_minutes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        minute_start = F.window("received_at", "1 minute").start
        cn0_sum = F.sum(F.when(is_clean(), parsing.number("cn0"))).alias("cn0_sum")
        by_minute = batch_df.withColumn("minute_start", minute_start).groupBy(
            *_MINUTE_KEY
        )
        self._minutes.write(batch_id, by_minute.agg(*audit_counts(), cn0_sum))

    def read(self) -> DataFrame:
        stats_df = self._minutes.read().withColumn(
            "cn0_mean", F.try_divide("cn0_sum", "rows_out")
        )
        return stats_df.drop("cn0_sum", BATCH)


def _merge_moments(rows: DataFrame) -> DataFrame:
    """Merge partial counts, means and sums of squared deviations.

    Raw sums of squares would suffer catastrophic cancellation for pseudoranges.
    """
    section_window = Window.partitionBy(*SECTION_KEY)
    pooled_means, agg_exprs = {}, []
    for name in SIGNALS:
        count_col = f"{name}_count"
        mean_col = f"{name}_mean"
        m2_col = f"{name}_spread"
        weighted_sum = F.sum(F.col(count_col) * F.col(mean_col)).over(section_window)
        pooled_means[f"{name}_pooled"] = F.try_divide(
            weighted_sum, F.sum(count_col).over(section_window)
        )
        agg_exprs += [
            f"sum({count_col}) AS {count_col}",
            f"max({name}_pooled) AS {mean_col}",
            f"sum({m2_col} + {count_col} * pow({mean_col} - {name}_pooled, 2)) AS {m2_col}",
        ]
    agg_exprs += ["sum(prn_count) AS prn_count", f"max({BATCH}) AS {BATCH}"]
    return (
        rows.withColumns(pooled_means)
        .groupBy(*SECTION_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


class CrossSatelliteStats(StreamJob):
    """Compute statistics for each cross-section, regardless of how its rows are split across batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._moments = ChangeTable(spark, f"{folder}/sections", _merge_moments)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        moment_exprs = ["count(prn) AS prn_count"]
        for name in SIGNALS:
            mean_sql = _RANGE_MEAN if name == "pseudorange_m" else f"avg({name})"
            moment_exprs += [
                f"count({name}) AS {name}_count",
                f"{mean_sql} AS {name}_mean",
                f"count({name}) * var_pop({name}) AS {name}_spread",
            ]
        by_section = clean(batch_df).filter("rx_time IS NOT NULL").groupBy(*SECTION_KEY)
        self._moments.write(batch_id, by_section.agg(*map(F.expr, moment_exprs)))

    def read(self) -> DataFrame:
        stat_exprs = []
        for name in SIGNALS:
            variance_sql = f"try_divide({name}_spread, {name}_count - 1)"
            stat_exprs += [
                f"{name}_mean AS {name}_mean_time",
                f"coalesce(sqrt({variance_sql}), 0) AS {name}_std_time",
            ]
        return self._moments.read().selectExpr(*SECTION_KEY, *stat_exprs, "prn_count")
