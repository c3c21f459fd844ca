"""DuckDB SQL that states what a query returns, kept beside each query's code.

Each ``NAME.sql`` file in a package folder is a self-contained statement over
the tables registered as views under their own names; it uses the same
defaults as the Spark job of that name and is used to test it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map each query name to its SQL text."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
