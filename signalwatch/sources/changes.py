"""Fault-tolerant, merge-on-read upserts on plain Parquet.

Each batch commits only its changed rows, and readers merge the rows for each key. Writes are
idempotent, and their cost scales with the batch size rather than the table size.

Tables that are read by key are *clustered*: each part is partitioned by a hash bucket of the first
clustering column and sorted by all clustering columns. Reads scan only the buckets of the requested
keys and skip row groups through predicate pushdown.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalwatch.runtime import MAX_BROADCAST_KEYS, materialize, shuffle_partitions
from signalwatch.sources import files

BATCH = "batch_no"

# Each part's bucket count is a power of two based on the shuffle partition count, up to this limit.
_MAX_BUCKETS = 1024
_MAX_PUSHDOWN_KEYS = 64
_LAYOUT_FILE = "_layout.json"

# Reduces rows from multiple batches to one row per key, preserving the columns. It must return the
# same result whether or not part of its input has already been merged.
MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest(*key_cols: str) -> MergeFunction:
    """Return a merge function that deduplicates by key, keeping the latest batch's row."""
    return _deduplicate_by("max_by", key_cols)


def keep_first(*key_cols: str) -> MergeFunction:
    """Return a merge function that deduplicates by key, keeping the earliest batch's row."""
    return _deduplicate_by("min_by", key_cols)


def _deduplicate_by(agg_func: str, key_cols: tuple[str, ...]) -> MergeFunction:
    def merge(df: DataFrame) -> DataFrame:
        value_cols = ", ".join(name for name in df.columns if name not in key_cols)
        deduped_df = df.groupBy(*key_cols).agg(
            F.expr(f"{agg_func}(struct({value_cols}), {BATCH}) AS kept")
        )
        return deduped_df.select(*key_cols, "kept.*")

    return merge


class _Part(NamedTuple):
    first: int
    last: int
    tier: int
    path: str


class KeyFilter:
    """Restricts a scan to a set of keys, using bucket pruning and predicate pushdown.

    The leading key columns must match the table's leading clustering columns.
    """

    def __init__(self, keys: DataFrame):
        keys, bucket_col = materialize(keys), keys.columns[0]
        min_max_exprs = (F.struct(F.min(name), F.max(name)) for name in keys.columns)
        bucket_stats = (
            keys.groupBy(_bucket(bucket_col, _MAX_BUCKETS))
            .agg(F.count("*"), *min_max_exprs)
            .collect()
        )
        self.buckets = {row[0] for row in bucket_stats}
        can_broadcast = sum(row[1] for row in bucket_stats) <= MAX_BROADCAST_KEYS
        self._keys = F.broadcast(keys) if can_broadcast else keys
        self._filter = F.lit(bool(bucket_stats))
        for name, ranges in zip(keys.columns, list(zip(*bucket_stats))[2:]):
            min_values, max_values = zip(*ranges)
            if min_values == max_values and len(min_values) <= _MAX_PUSHDOWN_KEYS:
                self._filter &= F.col(name).isin(*min_values)
            else:
                self._filter &= F.col(name).between(min(min_values), max(max_values))

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(self._filter).join(self._keys, self._keys.columns, "left_semi")


def _bucket(col_name: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col_name).cast("string")), F.lit(buckets))


class ChangeTable:
    """A single-writer table of numbered batches. It is append-only unless ``merge`` is given.

    Whenever a tier accumulates ``fan_in`` parts, they are compacted into one part in the next tier,
    so the number of parts to read grows logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: MergeFunction | None = None,
        fan_in: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        self._merge = merge or (lambda df: df)
        self._own_parts: list[_Part] | None = None
        self._cluster_by = list(cluster_by)
        self._layouts: dict[_Part, dict] = {}

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 if nothing is committed."""
        return max((part.last + 1 for part in self._parts()), default=0)

    def newest_share(self) -> float:
        """Return the fraction of the table's bytes in the latest batch, or 0 once compacted."""
        parts = self._parts()
        sizes = [files.size_in_bytes(self._spark, part.path) for part in parts]
        return 0.0 if parts[-1].tier else sizes[-1] / sum(sizes)

    def write(self, batch_no: int, changes: DataFrame, grouped: bool = False) -> None:
        """Commit a batch, skipping it if it has already been committed.

        Set ``grouped`` to skip the shuffle when the input is already mostly partitioned by the
        first clustering column. This affects only the number of output files.
        """
        if batch_no < self.next_batch():
            return
        batch_df = changes.selectExpr("*", f"{batch_no}L AS {BATCH}")
        self._commit(batch_no, batch_no, 0, batch_df, grouped)
        candidates = self._parts()[-self._fan_in :]
        while (
            len(candidates) == self._fan_in
            and candidates[0].tier == candidates[-1].tier
        ):
            self._commit(
                candidates[0].first,
                batch_no,
                candidates[0].tier + 1,
                self._merge(self._scan(candidates)),
            )
            candidates = self._parts()[-self._fan_in :]

    def changes_since(self, batch_no: int) -> DataFrame:
        """Return the unmerged rows from ``batch_no`` and all later batches."""
        recent_parts = [part for part in self._parts() if part.last >= batch_no]
        return self._scan(recent_parts).filter(f"{BATCH} >= {batch_no}")

    def read(
        self, matching: KeyFilter | None = None, batches: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows with their ``batch_no``, optionally filtered by ``matching``.

        If the batches containing those rows are known, pass ``batches`` to skip unrelated parts.
        """
        parts = self._parts()
        if batches is not None:
            selected_parts = [
                p
                for p in parts
                if any(p.first <= batch_no <= p.last for batch_no in batches)
            ]
            parts = selected_parts or parts[-1:]
        df = self._scan(parts, matching)
        return self._merge(df) if len(parts) > 1 else df

    def superseded(self) -> list[str]:
        """List part directories superseded by compaction, safe to delete once no query reads them."""
        active_paths = {part.path for part in self._parts()}
        existing_names = set(files.list_names(self._spark, self._folder))
        committed_names = existing_names.intersection(
            files.list_committed(self._spark, self._folder)
        )
        return sorted(
            {f"{self._folder}/{name}" for name in committed_names} - active_paths
        )

    def _commit(
        self,
        first_batch: int,
        last_batch: int,
        tier: int,
        df: DataFrame,
        grouped: bool = False,
    ) -> None:
        retained_parts = [part for part in self._parts() if part.last < first_batch]
        self._own_parts = None
        with files.committing(
            self._spark, self._folder, f"{first_batch:09d}-{last_batch:09d}-{tier}"
        ) as path:
            self._write_part(df, path, grouped)
        self._own_parts = [*retained_parts, _Part(first_batch, last_batch, tier, path)]

    def _write_part(self, df: DataFrame, path: str, grouped: bool) -> None:
        layout = {"schema": df.schema.jsonValue()}
        if self._cluster_by:
            buckets = 1 << (shuffle_partitions(self._spark) - 1).bit_length()
            layout["buckets"] = min(buckets, _MAX_BUCKETS)
            df = df.withColumn(
                "bucket", _bucket(self._cluster_by[0], layout["buckets"])
            )
            if not grouped:
                # Rebalance to split a bucket skewed by a hot key across multiple tasks.
                df = df.hint("rebalance", "bucket")
            df = df.sortWithinPartitions("bucket", *self._cluster_by)
            df.write.partitionBy("bucket").parquet(path, compression="zstd")
        else:
            df.write.parquet(path)
        files.write_bytes(
            self._spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout).encode()
        )

    def _layout(self, part: _Part) -> dict:
        if part not in self._layouts:
            content = files.read_bytes(self._spark, f"{part.path}/{_LAYOUT_FILE}")
            self._layouts[part] = json.loads(content)
        return self._layouts[part]

    def _parts(self) -> list[_Part]:
        """Return the active parts, oldest first. The writer caches them to avoid a file listing."""
        if self._own_parts is not None:
            return self._own_parts
        committed_parts = (
            _Part(*map(int, name.split("-")[:3]), f"{self._folder}/{name}")
            for name in files.list_committed(self._spark, self._folder)
        )
        parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
            if not parts or part.first > parts[-1].last:
                parts.append(part)
        return parts

    def _scan(self, parts: list[_Part], matching: KeyFilter | None = None) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"{self._folder} holds no committed batch")
        paths = [path for part in parts for path in self._folders(part, matching)]
        reader = self._spark.read.schema(
            StructType.fromJson(self._layout(parts[-1])["schema"])
        )
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return df if matching is None else matching.narrow(df)

    def _folders(self, part: _Part, matching: KeyFilter | None) -> list[str]:
        if matching is None or not (buckets := self._layout(part).get("buckets")):
            return [part.path]
        bucket_dirs = {
            f"bucket={bucket_id % buckets}" for bucket_id in matching.buckets
        }
        existing_dirs = bucket_dirs.intersection(
            files.list_names(self._spark, part.path)
        )
        return [f"{part.path}/{name}" for name in sorted(existing_dirs)]
