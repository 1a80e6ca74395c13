"""Incrementally update an epoch feature table, handling late-arriving and duplicate rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, RECEIVER, ROW_KEY
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import (
    expand_feature_columns,
    epoch_vectors,
    grouped_epoch_vectors,
)
from signalwatch.operators.membership import split_by_membership
from signalwatch.sources.changes import BATCH, ChangeTable, KeyFilter, keep_latest
from signalwatch.sources.logs import select_log_columns

_log = logging.getLogger(__name__)


def split_late_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return on-time and late rows. A row is late if its receiver already logged a later epoch."""
    partitioner = BlockPartitioner(log.select(*ROW_KEY), RECEIVER, ["row_id"])
    rows = partitioner.with_running_maxima(
        partitioner.rows, {"latest_time": F.col("time")}
    )
    late_rows, on_time_rows = split_by_membership(
        log, rows.filter("time < latest_time").select("row_id")
    )
    return on_time_rows, late_rows


class EpochStore:
    """A single-writer store that keeps ingested clean rows and their epoch features in one folder.

    A late row can affect distant epochs, because all of a receiver's rows without a fix share one
    cross-section. Receivers with new rows are therefore fully recomputed; the others are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = ChangeTable(spark, f"{folder}/measurements", cluster_by=RECEIVER)
        self._epochs = ChangeTable(
            spark, f"{folder}/epoch_features", _get_latest_epochs, cluster_by=EPOCH_KEY
        )

    def read(self) -> DataFrame:
        return expand_feature_columns(self._epochs.read().drop("is_inserted", BATCH))

    def apply(self, batch_df: DataFrame) -> dict[str, int]:
        """Merge a batch of raw rows and return the counts of inserted and updated epochs.

        Previously ingested rows are ignored, and any interrupted merge is completed.
        """
        batch_id = self._rows.next_batch()
        first_unmerged_id = self._epochs.next_batch()
        rows = clean(select_log_columns(batch_df))
        if batch_id:
            existing_rows = self._rows.read(matching=self._receivers(rows))
            rows = rows.join(existing_rows.select("row_id"), "row_id", "left_anti")
        self._rows.write(batch_id, rows)

        if first_unmerged_id:
            affected_receivers = self._receivers(
                self._rows.changes_since(first_unmerged_id)
            )
            computed_epochs = epoch_vectors(
                self._rows.read(matching=affected_receivers)
            )
            changes = _find_changed_epochs(
                computed_epochs, self._epochs.read(matching=affected_receivers)
            )
        else:
            computed_epochs = grouped_epoch_vectors(self._rows.read())
            changes = computed_epochs.withColumn("is_inserted", F.lit(True))
        self._epochs.write(batch_id, changes, grouped=not first_unmerged_id)
        counts = self._epochs.changes_since(batch_id).selectExpr(
            "count_if(is_inserted) AS inserted_epochs",
            "count_if(NOT is_inserted) AS updated_epochs",
        )
        report = counts.collect()[0].asDict()
        _log.info("merged delivery %d: %s", batch_id, report)
        return report

    @staticmethod
    def _receivers(df: DataFrame) -> KeyFilter:
        return KeyFilter(df.select(*RECEIVER).distinct())


def _get_latest_epochs(versions: DataFrame) -> DataFrame:
    """Return the latest version of each epoch. Only keys are shuffled to find superseded rows."""
    batches = versions.groupBy(*EPOCH_KEY).agg(F.collect_list(BATCH).alias("batches"))
    superseded_expr = f"explode(array_remove(batches, array_max(batches))) AS {BATCH}"
    _, latest = split_by_membership(
        versions, batches.selectExpr(superseded_expr, *EPOCH_KEY)
    )
    # Null join keys never match, so epochs with a null key column are deduplicated by grouping.
    has_complete_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in EPOCH_KEY))
    return latest.filter(has_complete_key).unionByName(
        keep_latest(*EPOCH_KEY)(versions.filter(~has_complete_key))
    )


def _find_changed_epochs(
    computed_epochs: DataFrame, stored_epochs: DataFrame
) -> DataFrame:
    """Return new or changed epochs. Stored epochs are reduced to 128-bit hashes for the join."""
    content_expr = f"struct({', '.join(name for name in computed_epochs.columns if name not in EPOCH_KEY)})"
    hash_expr = f"struct(xxhash64(0, {content_expr}), xxhash64(1, {content_expr}))"
    return (
        computed_epochs.join(
            stored_epochs.selectExpr(*EPOCH_KEY, f"{hash_expr} AS stored"),
            list(EPOCH_KEY),
            "left",
        )
        .filter(f"NOT {hash_expr} <=> stored")
        .withColumn("is_inserted", F.isnull("stored"))
        .drop("stored")
    )
