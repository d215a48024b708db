"""Comparison helpers for tests: DataFrames against DuckDB results, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in _flat(row))


def _flat(v):
    if isinstance(v, tuple):
        out = []
        for x in v:
            out.extend(_flat(x))
        return out
    return [v]


def _close(a, b) -> bool:
    fa, fb = _flat(a), _flat(b)
    if len(fa) != len(fb):
        return False
    for x, y in zip(fa, fb):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_multiset(a: list[tuple], b: list[tuple]) -> None:
    """Equal as multisets; floats compare with a relative tolerance of 1e-9."""
    exact_a, exact_b = Counter(a), Counter(b)
    only_a, only_b = exact_a - exact_b, exact_b - exact_a
    if not only_a and not only_b:
        return
    left = sorted(only_a.elements(), key=_sort_key)
    right = sorted(only_b.elements(), key=_sort_key)
    assert len(left) == len(right), (
        f"{len(left)} rows only on the left, e.g. {left[:3]}; {len(right)} only on the right, e.g. {right[:3]}"
    )
    for x, y in zip(left, right):
        assert _close(x, y), f"rows differ: {x} vs {y}"


def assert_same_rows(df, folder: str, sql: str) -> None:
    cols, got = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_multiset(rows_of(df), [tuple(normalise(x) for x in r) for r in got])


def assert_same_frames(a, b) -> None:
    assert_same_multiset(rows_of(a), rows_of(b))
