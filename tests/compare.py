"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from geotrends.sources.schemas import TABLES


def _norm(v, digits: int | None = None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{digits}g}") if digits else f
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    return v


def normalize(rows) -> list:
    """Rows as tuples of plain values, sorted by a coarse form so that rows differing
    only in the last bits of a float sort alike."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(tuple(_norm(x, 6) for x in r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in list(TABLES) + ["customer"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return ""
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_duck = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_spark}\nonly duckdb: {only_duck}"
