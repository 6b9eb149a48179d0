"""Compare a job's DataFrame with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ["topic_records", "outgoing_events", "committed_offsets", "broker_registrations",
          "partition_state", "consumer_launches"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        v = v if v.tzinfo else v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def assert_matches(df, sql: str, tables_dir: str) -> int:
    res = duck(tables_dir).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    want = sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=_order)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_order)
    assert got == want
    return len(got)
