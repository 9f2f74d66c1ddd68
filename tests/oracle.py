"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["log_lines", "order_messages", "user_order", "api_responses", "index_queue",
          "cell_mutations", "column_families", "doc_changes", "kv_writes", "search_requests",
          "service_logs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 5)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v) for v in r))
    return out


def _duck_value(v, is_map):
    if isinstance(v, dict):
        if is_map:
            if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
                return {k: _duck_value(x, is_map) for k, x in zip(v["key"], v["value"])}
            return {k: _duck_value(x, is_map) for k, x in v.items()}
        return tuple(_duck_value(x, is_map) for x in v.values())
    if isinstance(v, list):
        return [_duck_value(x, is_map) for x in v]
    return v


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    maps = ["MAP(" in str(d[1]).upper() for d in res.description]
    out = []
    for r in res.fetchall():
        out.append(tuple(_norm(_duck_value(v, m)) for v, m in zip(r, maps)))
    return cols, out


def assert_same(df, con, sql, *, columns_only=False):
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if columns_only:
        return
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(expected)}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}")
