"""Comparison helpers: a Spark report against DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from carelens.sources.schema import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} "
            f"({len(got)} vs {len(expected)} rows)"
        )
    return got
