"""Order-insensitive comparison of Spark results with DuckDB reference results."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("topic_records", "hit_requests", "known_topics", "topic_requests", "group_commits")


def canon(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    return v


def spark_rows(df):
    return Counter(tuple(canon(x) for x in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(canon(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:limit]}")
