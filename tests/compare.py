"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ["geo_dictionary", "campaign_updates", "country_report", "detailed_report",
          "network2_report", "login_events", "song_played", "challenge_opened",
          "network2_currencies", "exchange_rates", "geo_dictionary_new"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, repr(norm(v))))
    return out


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)):
        return Decimal(a) == Decimal(b)
    return norm(a) == norm(b)


def assert_same_bag(spark_rows, duck: list[tuple], label: str = "") -> None:
    left = sorted([tuple(r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(r) for r in duck], key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} Spark rows vs {len(right)} DuckDB rows"
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"{label}: width differs"
        for j, (u, v) in enumerate(zip(x, y)):
            assert same(u, v), f"{label}: row {i} column {j}: {u!r} != {v!r}\n{x}\n{y}"
