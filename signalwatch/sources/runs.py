"""Atomic publishing of job output.

An output folder contains numbered runs, and the latest committed run is the current output. A
successful rerun supersedes it atomically; an interrupted rerun leaves it unchanged.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalwatch.runtime import run_concurrently
from signalwatch.sources import files

_log = logging.getLogger(__name__)
_REPORT_FILE = "report.json"


@dataclass
class Run:
    """A single job run: a folder of named Parquet tables and a report of summary metrics."""

    spark: SparkSession
    path: str
    report: dict = field(default_factory=dict)
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(f"{self.path}/{name}", partitionBy=list(partition_by))
        self._schemas[name] = df.schema
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def read(self, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        schema = self._schemas.get(name)
        if schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def collect_records(summary_df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a small DataFrame (e.g. one row per fold or class) as sorted dicts for a report."""
    records = [row.asDict() for row in summary_df.collect()]
    return sorted(records, key=lambda row: [row[name] for name in order_by])


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[Run]:
    """Yield a new run and commit it as the folder's current output if the block succeeds."""
    run_number = len(files.list_committed(spark, folder)) + 1
    with files.committing(spark, folder, f"run-{run_number:06d}") as path:
        run = Run(spark, path)
        yield run
        files.write_bytes(
            spark, f"{path}/{_REPORT_FILE}", json.dumps(run.report, indent=2).encode()
        )
    _log.info("published %s: %s", path, json.dumps(run.report))


def latest_run(spark: SparkSession, folder: str) -> Run:
    """Return the latest committed run in ``folder``."""
    run_names = files.list_committed(spark, folder)
    if not run_names:
        raise FileNotFoundError(f"{folder} holds no completed run")
    path = f"{folder}/{run_names[-1]}"
    return Run(
        spark, path, json.loads(files.read_bytes(spark, f"{path}/{_REPORT_FILE}"))
    )
