"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["access_lines", "ip_ranges", "payment_msgs", "profile_cells", "profile_puts", "staff_lines",
          "product_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values, columns, want):
    idx = [columns.index(c) for c in want]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in values), key=_key)


def assert_same(spark_df, con, sql: str, ignore: tuple[str, ...] = ()):
    cols = [c for c in spark_df.columns if c not in ignore]
    got = rows_of([tuple(r) for r in spark_df.collect()], spark_df.columns, cols)
    rel = con.sql(sql)
    want = rows_of(rel.fetchall(), rel.columns, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} != duckdb {w}"
