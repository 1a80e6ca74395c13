"""Helpers for locating and reading tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from signalwatch.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return f"{directory}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a local file or URI. Callers broadcast the content, so executors don't need the file."""
    return (
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    ).decode()
