"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime

import duckdb

EXPORTS = ("waitlist", "enrolments", "vacancies", "status_updates", "school_units", "school_contacts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v, parse_json: bool = False):
    """A hashable, order-insensitive-for-maps form of one value."""
    if v is None:
        return None
    if parse_json and isinstance(v, str):
        return norm(json.loads(v))
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime) and v.tzinfo:
        return v.astimezone().replace(tzinfo=None)  # as Spark returns them: local time without a zone
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    return Counter(tuple(norm(r[c], c in json_cols) for c in cols) for r in df.collect()), cols


def duck_rows(con, sql: str, cols, json_cols=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == list(cols), f"columns differ: {names} vs {cols}"
    out = Counter()
    for row in res.fetchall():
        out[tuple(norm(v, c in json_cols) for v, c in zip(row, names))] += 1
    return out


def assert_same(df, con, sql: str, json_cols=()):
    got, cols = spark_rows(df, json_cols)
    want = duck_rows(con, sql, cols, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
