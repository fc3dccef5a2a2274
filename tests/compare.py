"""Comparison of a Spark result with rows from DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def _sort_key(row, float_cols):
    return tuple("" if i in float_cols or v is None else str(v) for i, v in enumerate(row))


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
                     ordered: bool = False) -> None:
    cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    float_cols = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() in ("double", "float")}
    if not ordered:
        got.sort(key=lambda r: _sort_key(r, float_cols))
        want.sort(key=lambda r: _sort_key(r, float_cols))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
