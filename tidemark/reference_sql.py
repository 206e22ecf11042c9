"""Plain-SQL statements of what some queries return, for checking the Spark plans.

Each ``<name>.sql`` file beside an operator states one query's result over
the tables as views under their own names.  ``{other}`` inside a file
includes ``other.sql`` as a subquery; ``{other@rows}`` includes it with
the feed table ``feed_events`` replaced by the relation ``rows``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """The SQL text of ``name``, with its includes expanded."""
    files = _files()
    text = files[name].read_text()

    def expand(m: re.Match) -> str:
        inner, rows = m.group(1), m.group(2)
        if inner not in files:
            return m.group(0)
        sql = reference_sql(inner)
        return re.sub(r"\bfeed_events\b", rows, sql) if rows else sql

    return re.sub(r"\{([a-z_]+)(?:@([a-z_]+))?\}", expand, text)


def available() -> list[str]:
    return sorted(n for n in _files() if n != "record_checks")
