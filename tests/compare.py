"""Row comparison between a Spark query and its reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def diff(spark_rows, duck: list[tuple], limit: int = 5) -> list[str]:
    a = Counter(tuple(norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(norm(x) for x in r) for r in duck)
    out = []
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if only_a or only_b:
        out.append(f"spark-only {len(only_a)} rows, sql-only {len(only_b)} rows")
        out += ["  spark: " + repr(r)[:300] for r in sorted(only_a, key=repr)[:limit]]
        out += ["  sql:   " + repr(r)[:300] for r in sorted(only_b, key=repr)[:limit]]
    return out
