"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, (int,)):
        return (2, float(v))
    return (6, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns=None):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    if columns is None:
        return names, data
    idx = [names.index(c) for c in columns]
    return columns, [tuple(r[i] for i in idx) for r in data]


def assert_same_rows(spark_rows, duck_rows, max_report=5):
    """Equal as multisets, floats compared with a tight tolerance."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=lambda r: tuple(_norm(v) for v in r))
    b = sorted(duck_rows, key=lambda r: tuple(_norm(v) for v in r))
    bad = [(x, y) for x, y in zip(a, b) if not _close(list(x), list(y))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:max_report]}"


def assert_matches_sql(df, con, sql, ordered=False):
    cols = df.columns
    s_rows = rows_of_spark(df, cols)
    _, d_rows = rows_of_duck(con, sql, cols)
    if ordered:
        assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
        bad = [(x, y) for x, y in zip(s_rows, d_rows) if not _close(list(x), list(y))]
        assert not bad, f"{len(bad)} differing rows, e.g. {bad[:5]}"
    else:
        assert_same_rows(s_rows, d_rows)
