"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("weather_responses", "weather_fetches", "locations", "fleet_vehicles", "fleet_files", "quality_results")


def _norm(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def assert_matches(df, sql: str, data_dir: str) -> int:
    """Assert equal multisets of rows over the SQL's columns; returns the row count."""
    cols, expected = duck_rows(sql, data_dir)
    got = spark_rows(df, cols)
    e, g = Counter(expected), Counter(got)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, f"{len(expected)} expected, {len(got)} got; missing {missing}; extra {extra}"
    return len(expected)
