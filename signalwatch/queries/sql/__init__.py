"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Tests compare each query against the SQL file of the same name. Within a file, ``{name}`` expands to
another file as a subquery, ``{log}`` to the input log, and ``{name:other}`` to a subquery evaluated
on a different log.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PLACEHOLDER = re.compile(r"\{(\w+)(?::(\w+))?\}")


def has_definition(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def definition(name: str, log: str = "train_log") -> str:
    """Render a self-contained SQL statement. Source tables must be registered under their names."""

    def expand_placeholder(match: re.Match) -> str:
        ref_name = log if match[1] == "log" else match[1]
        return (
            f"({definition(ref_name, match[2] or log)})"
            if has_definition(ref_name)
            else ref_name
        )

    return _PLACEHOLDER.sub(
        expand_placeholder, (files(__name__) / f"{name}.sql").read_text()
    )
