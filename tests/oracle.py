"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def oracle_rows(base: str, sql: str):
    con = duck(base)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches(df, base: str, sql: str, ordered_by: list[str] | None = None):
    """Same columns and the same multiset of rows as the SQL returns."""
    cols, expected = oracle_rows(base, sql)
    assert df.columns == list(cols), (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = normalise(got), normalise(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        keys = [tuple(row[i] for i in idx) for row in got]

        def k(t):
            return tuple((x is not None, x) for x in t)
        assert keys == sorted(keys, key=k), "rows are not in the promised order"
