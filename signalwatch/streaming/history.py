"""Ordered row history persisted across batches, for looking up the neighbours of late rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.functions.text import parse_sql_expressions
from signalwatch.operators.blocks import BLOCK, BlockPartitioner
from signalwatch.runtime import materialize
from signalwatch.sources.changes import BATCH, ChangeTable, MergeFunction, KeyFilter

IS_NEW = "is_new"

# The index gives no benefit over a full scan once a batch exceeds this fraction of the history.
_FULL_SCAN_THRESHOLD = 0.2


class HistoryTable:
    """A table of ordered rows, grouped by ``keys`` and bucketed into short ranges called cells.

    ``cell`` maps column names to non-null SQL expressions whose tuple is non-decreasing in row order.
    An index of the batches that wrote to each cell lets a batch read nearby rows without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        cell: Mapping[str, str],
        merge_fn: MergeFunction | None = None,
    ):
        self._keys, self._cell = list(keys), dict(cell)
        self._place = [*keys, *cell]
        self._rows = ChangeTable(
            spark, f"{folder}/rows", merge_fn, cluster_by=self._place
        )
        self._index = ChangeTable(spark, f"{folder}/index", cluster_by=self._place)

    def add(self, batch_id: int, df: DataFrame, grouped: bool = False) -> None:
        self._rows.write(
            batch_id, df.withColumns(parse_sql_expressions(**self._cell)), grouped
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop(BATCH, *self._cell)

    def around(self, batch_id: int, depth: int) -> DataFrame:
        """Return the latest batch's rows, flagged ``is_new``, and at least ``depth`` rows on each side."""
        if self._rows.newest_share() > _FULL_SCAN_THRESHOLD:
            df = self._rows.read()
        else:
            cells_df = materialize(self._cells_around(batch_id, depth))
            df = self._rows.read(
                KeyFilter(cells_df.drop("batches")), _collect_batch_ids(cells_df)
            )
        return df.withColumn(IS_NEW, F.col(BATCH) == batch_id).drop(BATCH, *self._cell)

    def with_peers(
        self, batch_id: int, match_columns: Sequence[str], primary_key: Sequence[str]
    ) -> DataFrame:
        """Return the latest batch's rows and earlier rows with the same cell and ``match_columns``.

        Intended for tables upserted by ``primary_key``. Only the matching earlier rows are merged,
        which avoids shuffling the batch or the rest of the history.
        """
        df = self._rows.changes_since(batch_id)
        if self._rows.newest_share() > _FULL_SCAN_THRESHOLD:
            earlier_batch_ids = range(batch_id)
        else:
            earlier_batch_ids = _collect_batch_ids(
                self._cells_around(batch_id, depth=0)
            ) - {batch_id}
        if earlier_batch_ids:
            affected_keys_df = df.select(
                *dict.fromkeys([*self._place, *match_columns])
            ).distinct()
            peers_df = self._rows.read(KeyFilter(affected_keys_df), earlier_batch_ids)
            df = df.unionByName(
                peers_df.join(df.select(*primary_key), list(primary_key), "left_anti")
            )
        return df.drop(BATCH, *self._cell)

    def update_index(self, batch_id: int) -> None:
        """Index any unindexed batches through ``batch_id``, which must be the latest batch."""
        if (first_unindexed_id := self._index.next_batch()) <= batch_id:
            unindexed_df = self._rows.changes_since(first_unindexed_id)
            entries_df = unindexed_df.groupBy(
                *self._place, F.col(BATCH).alias("writer")
            ).count()
            self._index.write(batch_id, entries_df)

    def _cells_around(self, batch_id: int, depth: int) -> DataFrame:
        self.update_index(batch_id)
        updated_cells_df = self._index.changes_since(batch_id).filter(
            F.col("writer") == batch_id
        )
        # Use the max as a lower bound: several batches may write the same row, so a sum could overcount.
        cells_df = (
            self._index.read(KeyFilter(updated_cells_df.select(*self._keys).distinct()))
            .groupBy(*self._place)
            .agg(
                F.max("count").alias("least_rows"),
                F.collect_set("writer").alias("batches"),
                F.expr(f"max(writer) = {batch_id} AS is_touched"),
            )
        )
        nearby_df = (
            self._within_reach(cells_df, depth)
            if depth
            else cells_df.filter("is_touched")
        )
        return nearby_df.select(*self._place, "batches")

    def _within_reach(self, cells_df: DataFrame, depth: int) -> DataFrame:
        """Return the cells that may be separated from an updated cell by fewer than ``depth`` rows."""
        forward_blocks = BlockPartitioner(
            materialize(cells_df), self._keys, list(self._cell)
        )
        offsets_df = forward_blocks.with_running_sums(
            forward_blocks.rows, {"stop": F.col("least_rows")}
        )
        prev_update_exprs = {"last_stop": F.expr("if(is_touched, stop, NULL)")}
        offsets_df = forward_blocks.with_running_maxima(
            offsets_df, prev_update_exprs
        ).drop(BLOCK)
        # A cell's negated start offset serves as its end offset in the reverse pass.
        reversed_df = offsets_df.withColumn("stop_back", F.expr("least_rows - stop"))
        reverse_blocks = BlockPartitioner(
            materialize(reversed_df), self._keys, ["stop_back"]
        )
        next_update_exprs = {
            "last_stop_back": F.expr("if(is_touched, stop_back, NULL)")
        }
        row_gap_sql = "least(stop - last_stop, stop_back - last_stop_back) - least_rows"
        offsets_df = reverse_blocks.with_running_maxima(
            reverse_blocks.rows, next_update_exprs
        )
        return offsets_df.filter(f"{row_gap_sql} < {depth}")


def _collect_batch_ids(cells_df: DataFrame) -> set[int]:
    return {
        row[0] for row in cells_df.select(F.explode("batches")).distinct().collect()
    }
