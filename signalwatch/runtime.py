"""Spark session utilities for shared scratch space, checkpointing and package distribution."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_KEYS = 2_000_000

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()
_pending_cleanup: list[list[str]] = []


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any session."""
    builder = SparkSession.builder.appName("signalwatch").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Capturing the Python call site costs several JVM round trips per column.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A single streaming micro-batch compiles more classes than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may leave the setting out. It gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        f"set {CHECKPOINT_SETTING} to a folder the cluster shares"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="signalwatch-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    path = _unique_path(spark)
    for cleanup_paths in _pending_cleanup:
        cleanup_paths.append(path)
    return path


def _unique_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/signalwatch-{uuid.uuid4().hex}"


@contextmanager
def expiring_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories that this process created within the context."""
    _pending_cleanup.append([])
    try:
        yield
    finally:
        for path in _pending_cleanup.pop():
            files.remove_folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Unlike :func:`materialize`, this lets downstream reads use column pruning.
    """
    path = path or scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`stored` wrapper that writes to a temporary directory, deleted on exit.

    Any result needed after the context exits must be materialized inside it.
    """
    scratch_dir = scratch_path(spark)
    try:
        yield lambda rows: stored(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        files.remove_folder(spark, scratch_dir)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark deletes unreferenced shuffle files.

    Spark only detects them during garbage collection, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint a narrow table of join keys and add a broadcast hint if within the row limit."""
    keys = materialize(keys)
    return (
        F.broadcast(keys) if keys.count() <= (max_rows or MAX_BROADCAST_KEYS) else keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it came from an archive that spark-submit distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{_unique_path(spark)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
