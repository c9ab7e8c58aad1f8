"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["filelist", "prompts", "relationships", "participants", "asset_registry", "remote_objects",
          "metadata_docs", "local_files", "done_shards", "key_lists"]


def duck(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(list(v))
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(a, b) -> bool:
    return sorted(a, key=key) == sorted(b, key=key)
