"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from ticktally.plans.reference import reference_sql

TABLES = ("text_lines", "metric_points", "series_registry", "reporter_settings")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("s", v) if v is not None else ("null",)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches_reference(df, folder: str, job: str):
    cols, expected = duck_rows(folder, reference_sql(job))
    assert df.columns == list(cols), (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(expected)
    if got != want:
        found, known = set(got), set(want)
        missing = [r for r in want if r not in found][:5]
        extra = [r for r in got if r not in known][:5]
        raise AssertionError(
            f"{job}: {len(got)} rows vs {len(want)} expected; "
            f"missing {missing}; unexpected {extra}")
