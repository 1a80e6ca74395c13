"""Exact, skew-tolerant window functions over groups of any size.

A Spark window processes each group in one task, and one receiver may account for a third of the
log. :class:`BlockPartitioner` splits large groups into consecutive blocks at boundaries sampled
from the data, so it makes no assumptions about clocks or ids. Windows run per block, and only a
little state is carried across boundaries: the last few rows, a running total, or a whole-group
aggregate. Small groups are not split, and without large groups the plan is that of a plain window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_ROWS_SETTING = "spark.signalwatch.blockRows"
BLOCK = "block_no"
LEAD_IN = "is_lead_in"

_MIN_BLOCK_ROWS = 1 << 15
_MAX_BLOCK_ROWS = 1 << 21
_BLOCKS_PER_CORE = 4
_SAMPLES_PER_BLOCK = 32
# Everything this module collects or broadcasts has at most two rows per boundary.
_MAX_BOUNDARIES = 1 << 18
_MAX_PUSHDOWN_KEYS = 1024


class BlockPartitioner:
    """Splits a DataFrame into blocks, grouped by ``keys`` and sorted by ``order_by``, nulls last.

    ``order_by`` must be unique within a group. The input is read more than once, so materialize it
    first if it is expensive. ``row_cost`` is the per-row cost relative to a SQL window, and scales
    down the block size. Every block except a group's last has at least ``least_rows`` rows.

    Methods that take ``df`` accept :attr:`rows` or any DataFrame derived from it that retains the
    keys, the sort columns and ``block_no``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        row_cost: int = 1,
        least_rows: int = 1,
    ):
        self.keys, self.order = list(keys), list(order_by)
        self.partition = self.keys
        self.rows = df
        self._cuts: DataFrame | None = None

        sizes = (
            df.groupBy(*keys)
            .count()
            .selectExpr("sum(count)", "max(count)")
            .collect()[0]
        )
        total_rows, max_group_rows = (size or 0 for size in sizes)
        limits = _BlockLimits.choose(df.sparkSession, total_rows, row_cost)
        self.tasks = limits.tasks
        if max_group_rows > limits.whole_group:
            self._cut(max(limits.block, least_rows), least_rows)

    def window(self, *within: str | Column) -> WindowSpec:
        """Return an ordered window partitioned by block and by any ``within`` columns."""
        return self._ordered(*self.partition, *within)

    def whole_and_cut(self) -> list[BlockPartitioner]:
        """Return a partitioner for the unsplit groups, then one for the split groups, if any."""
        if self._cuts is None:
            return [self]
        unsplit, split = copy(self), copy(self)
        split_keys_df = F.broadcast(self._cuts.select(*self.keys).distinct())
        unsplit.rows = self.rows.drop(BLOCK).join(split_keys_df, self.keys, "left_anti")
        unsplit.partition, unsplit._cuts = self.keys, None
        split.rows = self._only_cut(self.rows, self.keys)
        return [unsplit, split]

    def with_lead_in(self, lookback: int, within: Sequence[str] = ()) -> DataFrame:
        """Extend each block with copies of the preceding ``lookback`` rows, flagged as lead-in.

        With ``within``, each subgroup of a block gets its own preceding rows, however far back.
        """
        base_df = self.rows.withColumn(LEAD_IN, F.lit(False))
        if self._cuts is None:
            return base_df
        desc_window = Window.partitionBy(*self.partition, *within).orderBy(
            *map(F.desc_nulls_first, self.order)
        )
        tails_df = (
            self._only_cut(self.rows, self.keys)
            .withColumn("from_end", F.row_number().over(desc_window))
            .filter(F.col("from_end") <= lookback)
        )
        lookahead_window = self._ordered(*self.keys, *within).rowsBetween(1, lookback)
        lead_in_df = (
            tails_df.withColumn(
                "needed_by", F.collect_set(BLOCK).over(lookahead_window)
            )
            .withColumn(BLOCK, F.explode(F.array_remove("needed_by", F.col(BLOCK))))
            .drop("from_end", "needed_by")
        )
        return base_df.unionByName(lead_in_df.withColumn(LEAD_IN, F.lit(True)))

    def look_back(
        self,
        lookback: int,
        transform: Callable[[DataFrame], DataFrame],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform``, which may read ``lookback`` preceding rows over :meth:`window`.

        The result stays partitioned by block, so further windows need no shuffle.
        """
        df = self.with_lead_in(lookback, within).repartition(
            self.tasks, *self.partition
        )
        return transform(df).filter(~F.col(LEAD_IN)).drop(LEAD_IN)

    def with_previous(self, name: str) -> DataFrame:
        """Add ``previous_<name>``, the column's value in the previous row."""
        previous = F.lag(name).over(self.window())
        return self.look_back(1, lambda df: df.withColumn(f"previous_{name}", previous))

    def with_running_sums(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add running sums of non-null values from the start of the group to the current row."""
        return self._running(df, exprs, F.sum, lambda a, b: F.coalesce(a + b, a))

    def with_running_maxima(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add running maxima from the start of the group to the current row."""
        return self._running(df, exprs, F.max, F.greatest)

    def with_group_aggregates(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add aggregates over each row's whole group."""
        return self._aggregated(df, exprs, [], df)

    def with_peer_aggregates(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add aggregates of input columns over the group's rows that tie on the first sort column.

        Results are undefined where that column is null.
        """
        return self._aggregated(df, exprs, self.order[:1], self.rows)

    def numbered(self) -> DataFrame:
        """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
        df = self.with_running_sums(self.rows, {"position": F.lit(1)})
        df = self.with_group_aggregates(df, {"group_size": F.count("*")})
        return df.withColumn("position", F.col("position") - 1).drop(BLOCK)

    def _ordered(self, *partition_cols: str | Column) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, self.order)
        )

    def _cut(self, block_rows: int, least_rows: int) -> None:
        """Sample boundaries and number the blocks. Boundaries affect block sizes, never results."""
        columns = [*self.keys, *self.order]
        samples_per_block = max(min(_SAMPLES_PER_BLOCK, block_rows), least_rows)
        boundaries = (
            self.rows.select(*columns)
            .filter(F.xxhash64(*columns) % (block_rows // samples_per_block) == 0)
            .withColumn("before", F.row_number().over(self._ordered(*self.keys)) - 1)
            .filter(f"before > 0 AND before % {samples_per_block} = 0")
            .select(*columns)
            .limit(_MAX_BOUNDARIES)
            .toArrow()
        )
        if boundaries.num_rows == 0:
            return
        boundary_counts = Counter(
            zip(*(boundaries[key].to_pylist() for key in self.keys))
        )
        self._leading_keys = {group[0] for group in boundary_counts}
        self._cuts = self.rows.sparkSession.createDataFrame(boundaries)
        self.rows = self._with_block_numbers(max(boundary_counts.values()))
        self.partition = [*self.keys, BLOCK]

    def _with_block_numbers(self, max_boundaries: int) -> DataFrame:
        """Assign block numbers by binary search over each group's boundaries, in generated code."""
        sort_key = "struct({})".format(
            ", ".join(f"isnull({name}), {name}" for name in self.order)
        )
        boundaries_df = self._cuts.groupBy(*self.keys).agg(
            F.expr(f"sort_array(collect_list({sort_key})) AS cuts")
        )
        df = self.rows.join(F.broadcast(boundaries_df), self.keys, "left").withColumns(
            {"row_place": F.expr(sort_key), BLOCK: F.lit(0)}
        )
        for bit in reversed(range(max_boundaries.bit_length())):
            reached_boundary = f"get(cuts, {BLOCK} + {(1 << bit) - 1}) <= row_place"
            df = df.withColumn(
                BLOCK, F.expr(f"{BLOCK} + if({reached_boundary}, {1 << bit}, 0)")
            )
        return df.drop("cuts", "row_place")

    def _only_cut(self, df: DataFrame, join_keys: list[str]) -> DataFrame:
        """Return the rows that match a block boundary on ``join_keys``."""
        if len(self._leading_keys) <= _MAX_PUSHDOWN_KEYS:
            # Unlike the join, this filter is pushed down and skips other receivers' row groups.
            df = df.filter(F.col(self.keys[0]).isin(*self._leading_keys))
        return df.join(
            F.broadcast(self._cuts.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )

    def _running(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        agg_fn: Callable[[Column | str], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        running_window = self.window().rowsBetween(Window.unboundedPreceding, 0)
        block_agg_df = df.withColumns(
            {name: agg_fn(expr).over(running_window) for name, expr in exprs.items()}
        )
        if self._cuts is None:
            return block_agg_df
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = F.struct(
            *(agg_fn(name).over(preceding_blocks).alias(name) for name in exprs)
        )
        carryover_df = (
            self._only_cut(df, self.keys)
            .groupBy(*self.partition)
            .agg(*(agg_fn(expr).alias(name) for name, expr in exprs.items()))
            .select(*self.partition, carryover.alias("carried"))
        )
        return (
            block_agg_df.join(F.broadcast(carryover_df), self.partition, "left")
            .withColumns(
                {name: merge_fn(F.col(name), F.col("carried")[name]) for name in exprs}
            )
            .drop("carried")
        )

    def _aggregated(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        within: list[str],
        source_df: DataFrame,
    ) -> DataFrame:
        block_window = Window.partitionBy(*within, *self.partition)
        block_agg_df = df.withColumns(
            {name: expr.over(block_window) for name, expr in exprs.items()}
        )
        if self._cuts is None:
            return block_agg_df
        group_keys = [*self.keys, *within]
        group_agg_df = (
            self._only_cut(source_df, group_keys)
            .groupBy(*group_keys)
            .agg(
                F.struct(*(expr.alias(name) for name, expr in exprs.items())).alias(
                    "whole"
                )
            )
        )
        return (
            block_agg_df.join(F.broadcast(group_agg_df), group_keys, "left")
            .withColumns(
                {n: F.expr(f"if(whole IS NULL, {n}, whole.{n})") for n in exprs}
            )
            .drop("whole")
        )


class _BlockLimits(NamedTuple):
    """Maximum rows in an unsplit group, target rows per block, and number of tasks."""

    whole_group: int
    block: int
    tasks: int

    @classmethod
    def choose(
        cls, spark: SparkSession, total_rows: int, row_cost: int
    ) -> _BlockLimits:
        """Choose limits that split groups exceeding one core's share or the per-task maximum."""
        cores = spark.sparkContext.defaultParallelism

        def clamp(num_rows: int) -> int:
            return min(
                max(num_rows, _MIN_BLOCK_ROWS // row_cost), _MAX_BLOCK_ROWS // row_cost
            )

        split_threshold = clamp(total_rows // cores)
        block_rows = clamp(total_rows // cores // _BLOCKS_PER_CORE)
        tasks = max(cores, math.ceil(total_rows / block_rows))
        if override := spark.conf.get(BLOCK_ROWS_SETTING, None):
            split_threshold = block_rows = int(override)
        return cls(
            split_threshold,
            max(block_rows, 2 * total_rows // _MAX_BOUNDARIES),
            min(tasks, _MAX_BOUNDARIES),
        )
