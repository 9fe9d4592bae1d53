"""Compare a Spark job's result with its reference SQL run in DuckDB.

The landed tables of a folder are registered in DuckDB as views under their
table names; both results are brought to plain Python values and compared as
multisets of rows, with a relative tolerance on floating-point values.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "county_gazetteer", "domain_nodes", "indicator_list", "indicator_meta",
    "obs_cells", "slice_log", "responses", "registry_prev", "series_cells", "recheck_responses",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """``None`` when both results hold the same rows, else a short report."""
    (sc, sr), (dc, dr) = spark_result, duck_result
    if list(sc) != list(dc):
        return f"columns differ: spark {sc} sql {dc}"
    a, b = Counter(sr), Counter(dr)
    if a == b:
        return None
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    return (
        f"rows spark {len(sr)} sql {len(dr)}; only in spark {len(only_s)}: {sorted(only_s, key=repr)[:limit]}; "
        f"only in sql {len(only_d)}: {sorted(only_d, key=repr)[:limit]}"
    )
