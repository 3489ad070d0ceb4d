"""Expected-result SQL for queries whose result SQL can state exactly.

Each ``sql/<name>.sql`` file is DuckDB SQL over views named after the tables.
A file may embed another file's statement with the token ``@<name>`` (for
example ``@marketing_mart``), so shared relations are written in one place.
Tests run each statement next to the Spark job of the same name and compare.
"""

from __future__ import annotations

import re
from importlib import resources

TOKEN = re.compile(r"@([a-z0-9_]+)")

#: Jobs whose result must equal another file's statement: refreshes and streams
#: equal a full build over all rows.
ALIASES = {
    "marketing_mart_build": "marketing_mart",
    "mart_incremental_refresh": "marketing_mart",
    "mart_stream_refresh": "marketing_mart",
    "activity_upsert_by_batch_keys": "user_activity_dim",
    "activity_stream_refresh": "user_activity_dim",
    "user_activity_from_buckets": "user_activity_dim",
    "attributed_plays_stream": "closest_challenge_per_play",
}

#: Files that only hold shared relations and are not a job of their own.
SHARED = {"marketing_mart"}


def _raw(name: str) -> str:
    return resources.files("spark_marts").joinpath("sql", f"{name}.sql").read_text()


def _expand(sql: str) -> str:
    return TOKEN.sub(lambda m: "\n" + _expand(_raw(m.group(1))) + "\n", sql)


def sql_for(name: str) -> str:
    """The expected-result SQL of one job."""
    return _expand(_raw(ALIASES.get(name, name)))


def all_sql() -> dict[str, str]:
    """Expected-result SQL of every job that has one, keyed by job name."""
    folder = resources.files("spark_marts").joinpath("sql")
    files = {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    names = (files - SHARED) | set(ALIASES)
    return {n: sql_for(n) for n in sorted(names)}
