"""Row-for-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "legacy_rides", "modern_rides", "station_list", "station_feed", "weather_daily",
    "census_tracts", "taxi_zones", "route_legs", "directions",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e6 else float(f"{f:.9e}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(cols, rows, keep):
    idx = [cols.index(c) for c in keep]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def differences(spark_df, tables_dir: str, sql: str, ignore=()) -> list[str]:
    """Human-readable differences between the Spark frame and the SQL result (empty if equal)."""
    cols, drows = duckdb_rows(tables_dir, sql)
    scols = spark_df.columns
    keep = [c for c in scols if c not in ignore]
    missing = [c for c in keep if c not in cols]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    srows = [tuple(r) for r in spark_df.collect()]
    a = normalised(scols, srows, keep)
    b = normalised(cols, drows, keep)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    diffs = []
    for x, y in zip(a, b):
        if x != y:
            diffs.append(f"spark {x} != sql {y}")
            if len(diffs) >= 5:
                break
    return diffs
