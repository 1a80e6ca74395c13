"""Split epochs into training and validation sets and cross-validation folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY, LABEL, RECEIVER
from signalwatch.defaults import FOLDS, ROLLING_ROWS, SEED, TRAIN_FRACTION
from signalwatch.functions import parsing
from signalwatch.operators.blocks import BlockPartitioner
from signalwatch.operators.cleaning import clean, is_clean
from signalwatch.operators.features import epoch_vectors
from signalwatch.runtime import broadcast_if_small, materialize

TRAIN, VALIDATION = "train", "validation"
SPLIT_LOG_KEY = ("receiver_id", "split")


def summarize_raw_epochs(log: DataFrame) -> DataFrame:
    """Return one row per raw epoch with its row counts and two labels.

    ``spoofed`` is 1 if any raw row is labelled as spoofed. ``clean_label`` is the same aggregate
    over the rows that pass cleaning, or null if there are none.
    """
    rows = log.select(
        *EPOCH_KEY, parsing.label(LABEL).alias("label"), is_clean().alias("is_clean")
    )
    return rows.groupBy(*EPOCH_KEY).agg(
        F.max("label").alias(LABEL),
        F.count("*").alias("n_rows"),
        F.sum("label").alias("spoofed_rows"),
        F.expr("max(if(is_clean, label, NULL)) AS clean_label"),
    )


def _is_in_train_share(train_share: float) -> Column:
    return F.col("position") < F.floor(F.col("group_size") * train_share)


def split_epochs(log: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Return the epoch summary with a chronological ``split``, stratified by receiver and class.

    Earlier epochs go to training and later ones to validation. Attacks are rare and long, so a
    single time cutoff would often leave the validation set without any.
    """
    return (
        BlockPartitioner(
            materialize(summarize_raw_epochs(log)), [*RECEIVER, LABEL], ["time"]
        )
        .numbered()
        .withColumn(
            "split",
            F.when(_is_in_train_share(train_share), TRAIN).otherwise(VALIDATION),
        )
        .drop("position", "group_size")
    )


def with_split(df: DataFrame, epoch_splits: DataFrame) -> DataFrame:
    """Add each epoch's ``split`` to its raw or clean rows.

    Validation epochs form consecutive runs, so they are joined as bitmasks of 64 epochs per join
    key. This avoids shuffling the log for up to about 100 million validation epochs.
    """
    time_bucket = F.expr("time >> 6 AS stretch")
    join_key = [*RECEIVER, "stretch"]
    validation = epoch_splits.filter(F.col("split") == VALIDATION).groupBy(
        *RECEIVER, time_bucket
    )
    bitmasks = validation.agg(F.expr("bit_or(shiftleft(1L, int(time & 63))) AS mask"))
    return (
        df.select("*", time_bucket)
        .join(broadcast_if_small(bitmasks), join_key, "left")
        .selectExpr(
            *df.columns,
            f"if(bit_get(mask, int(time & 63)) = 1, '{VALIDATION}', '{TRAIN}') AS split",
        )
    )


def split_epoch_vectors(
    log: DataFrame, epoch_splits: DataFrame, rolling_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Build epoch features within each split to prevent validation data leaking into training."""
    return epoch_vectors(
        with_split(clean(log), epoch_splits), SPLIT_LOG_KEY, rolling_rows
    )


def split_audit(epoch_splits: DataFrame) -> DataFrame:
    """Return each split's size before and after cleaning, and whether it has spoofed epochs."""
    count_exprs = {
        "raw_rows": "sum(n_rows)",
        "spoofed_rows": "sum(spoofed_rows)",
        "raw_epochs": "count(time)",
        "spoofed_raw_epochs": f"sum({LABEL})",
        "clean_epochs": "count(clean_label)",
        "spoofed_clean_epochs": "sum(clean_label)",
    }
    placeholder_rows = epoch_splits.sparkSession.sql(
        f"SELECT * FROM VALUES '{TRAIN}', '{VALIDATION}' AS names(split)"
    )
    return (
        epoch_splits.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            *(
                F.expr(f"coalesce({sql}, 0) AS {name}")
                for name, sql in count_exprs.items()
            )
        )
        .withColumn("has_spoofed", F.col("spoofed_clean_epochs") > 0)
    )


def naive_split_check(
    epoch_summary: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Count spoofed validation epochs per receiver under a time cutoff and a stratified split."""
    is_spoofed = F.col(LABEL) == 1
    spoofed_count = F.col("spoofed_epochs")
    return (
        BlockPartitioner(
            materialize(epoch_summary.select(*EPOCH_KEY, LABEL)), RECEIVER, ["time"]
        )
        .numbered()
        .groupBy(*RECEIVER)
        .agg(
            F.count("*").alias("n_epochs"),
            F.count_if(is_spoofed).alias("spoofed_epochs"),
            F.count_if(is_spoofed & ~_is_in_train_share(train_share)).alias(
                "naive_spoofed"
            ),
        )
        .withColumn(
            "stratified_spoofed", spoofed_count - F.floor(spoofed_count * train_share)
        )
        .withColumn("naive_fails", (spoofed_count > 0) & (F.col("naive_spoofed") == 0))
    )


def training_labels(epoch_splits: DataFrame) -> DataFrame:
    """Return keys and labels of training epochs that pass cleaning, without building features."""
    return epoch_splits.filter(
        f"split = '{TRAIN}' AND clean_label IS NOT NULL"
    ).selectExpr(*EPOCH_KEY, f"clean_label AS {LABEL}")


@dataclass(frozen=True)
class ClassBalance:
    """Epoch counts per class."""

    genuine: int
    spoofed: int

    @classmethod
    def of(cls, epochs: DataFrame) -> ClassBalance:
        counts = epochs.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)")
        return cls(*counts.collect()[0])

    @property
    def has_both(self) -> bool:
        return self.genuine > 0 and self.spoofed > 0

    @property
    def positive_weight(self) -> float:
        """The spoofed class weight that gives both classes the same total weight."""
        return self.genuine / max(self.spoofed, 1)


def with_class_weight(epochs: DataFrame) -> DataFrame:
    """Add ``weight``: 1 for genuine epochs and the positive class weight for spoofed epochs."""
    epochs = materialize(epochs)
    weight = ClassBalance.of(epochs).positive_weight
    return epochs.withColumn("weight", F.when(F.col(LABEL) == 1, weight).otherwise(1.0))


def stratified_folds(
    epochs: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each epoch's key, label and ``fold``, assigned round-robin per class in hash order."""
    hashed = epochs.select(
        *EPOCH_KEY, LABEL, F.xxhash64(F.lit(seed), *EPOCH_KEY).alias("draw")
    )
    return (
        BlockPartitioner(materialize(hashed), [LABEL], ["draw", *EPOCH_KEY])
        .numbered()
        .selectExpr(*EPOCH_KEY, LABEL, f"int(position % {num_folds} + 1) AS fold")
    )


def with_receiver_folds(epochs: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a ``fold`` grouped by receiver. Receivers are assigned round-robin in ID order."""
    receivers = epochs.select(*RECEIVER).distinct().withColumn("fleet", F.lit(0))
    receiver_folds = (
        BlockPartitioner(materialize(receivers), ["fleet"], RECEIVER)
        .numbered()
        .selectExpr(*RECEIVER, f"int(position % {num_folds} + 1) AS fold")
    )
    return epochs.join(broadcast_if_small(receiver_folds), list(RECEIVER))
