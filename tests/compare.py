"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

# Columns whose values depend on the clock of the run, not on the data.
CLOCK_COLUMNS = ("_processed_at", "_dbt_updated_at", "duracao_s")
TABLES = ("bus_positions", "reading_stops", "turnstile_taps", "bike_telemetry", "trips",
          "passenger_counts", "vehicles", "stops", "timetable", "weather_readings", "holidays")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def _sort_key(t: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in t)


def normalized(cols: list[str], rows: list[tuple], ignore=CLOCK_COLUMNS) -> list[tuple]:
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    out = [tuple(_norm(r[i]) for i in keep) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(x: tuple, y: tuple) -> bool:
    return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))


def assert_same(spark_df, tables_dir: str, sql: str, ignore=CLOCK_COLUMNS) -> None:
    """Rows of ``spark_df`` equal those of ``sql`` as multisets, by column name."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert [c for c in s_cols if c not in ignore] == [c for c in d_cols if c not in ignore], \
        (s_cols, d_cols)
    a, b = normalized(s_cols, s_rows, ignore), normalized(d_cols, d_rows, ignore)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    mismatched = [(x, y) for x, y in zip(a, b) if not rows_match(x, y)]
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[:3]}"
