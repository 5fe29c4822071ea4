"""Bucketed global windows against brute force, at several bucket widths."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabflow.operators import windows
from cabflow.operators.windows import ordered_lag, rolling_time_mean

BASE = dt.datetime(2015, 1, 1)


def _frame(spark, rows):
    data = [(BASE + dt.timedelta(seconds=s), v, k) for s, v, k in rows]
    return spark.createDataFrame(data, "ts timestamp_ntz, v double, k int")


def _brute_mean(rows, width, offset):
    out = []
    for s, _, k in rows:
        vals = [v for s2, v, _ in rows if s - width <= s2 <= s - offset and v is not None]
        out.append((s, k, sum(vals) / len(vals) if vals else None))
    return sorted(out, key=lambda r: (r[0], r[1]))


def _got_mean(df, col):
    rows = df.collect()
    return sorted(((int((r["ts"] - BASE).total_seconds()), r["k"], r[col]) for r in rows),
                  key=lambda r: (r[0], r[1]))


def _close(a, b):
    return all(x[:2] == y[:2] and ((x[2] is None and y[2] is None)
               or (x[2] is not None and y[2] is not None and abs(x[2] - y[2]) < 1e-9))
               for x, y in zip(a, b)) and len(a) == len(b)


def test_rolling_example(spark):
    rows = [(0, 1.0, 0), (10800, 2.0, 1), (10800, 3.0, 2), (10801, 7.0, 3)]
    got = _got_mean(rolling_time_mean(_frame(spark, rows), "ts", "v", "m"), "m")
    assert [r[2] for r in got] == [1.0, 2.0, 2.0, 4.0]
    prior = _got_mean(rolling_time_mean(_frame(spark, rows), "ts", "v", "m",
                                        exclude_current_second=True), "m")
    assert [r[2] for r in prior] == [None, 1.0, 1.0, 2.5]


@pytest.mark.parametrize("bucket", [60, 3600, 7200, 86400])
@pytest.mark.parametrize("exclude", [False, True])
def test_rolling_equals_brute_force(spark, bucket, exclude):
    rng = random.Random(bucket + int(exclude))
    rows = []
    for k in range(300):
        s = rng.choice([rng.randrange(0, 40000), rng.randrange(90000, 95000)])
        v = None if rng.random() < 0.1 else round(rng.uniform(0, 20), 2)
        rows.append((s, v, k))
    rows += [(rows[0][0], rows[0][1], 1000), (rows[1][0], 5.0, 1001)]  # same-second rows
    got = _got_mean(rolling_time_mean(_frame(spark, rows), "ts", "v", "m", width_seconds=10800,
                                      exclude_current_second=exclude, bucket_seconds=bucket), "m")
    assert _close(got, _brute_mean(rows, 10800, 1 if exclude else 0))


def test_rolling_fixed_point_is_exact(spark):
    rows = [(0, 1.23, 0), (1, 1.24, 1), (2, 1.24, 2), (3, 1.237, 3)]
    got = _got_mean(rolling_time_mean(_frame(spark, rows), "ts", "v", "m", scale=1000.0), "m")
    assert got[1][2] == (1230 + 1240) / 2000


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_lag_equals_brute_force(spark, bucket):
    rng = random.Random(bucket)
    rows = []
    for k in range(200):
        s = rng.choice([rng.randrange(0, 5000), rng.randrange(200000, 201000)])  # empty gap
        v = None if rng.random() < 0.1 else float(rng.randrange(0, 50))
        rows.append((s, v, k))
    rows.append((rows[5][0], rows[5][1], rows[5][2]))  # an exact repeat
    df = _frame(spark, rows)
    got = ordered_lag(df, "ts", ["v", "k"], "v", "p", default=0.0,
                      bucket_seconds=bucket).collect()
    ordered = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or 0), r[2]))
    expected = {}
    for i, r in enumerate(ordered):
        expected.setdefault(r, []).append(0.0 if i == 0 else ordered[i - 1][1])
    actual = {}
    for r in got:
        key = (int((r["ts"] - BASE).total_seconds()), r["v"], r["k"])
        actual.setdefault(key, []).append(r["p"])
    assert {k: sorted(v, key=lambda x: (x is None, x)) for k, v in actual.items()} == \
        {k: sorted(v, key=lambda x: (x is None, x)) for k, v in expected.items()}


@pytest.mark.parametrize("numeric", [True, False])
def test_lag_of_a_crowded_second_is_cut_into_parts(spark, monkeypatch, numeric):
    monkeypatch.setattr(windows, "BUSY_BUCKET_ROWS", 200)
    rng = random.Random(4)
    crowd = [(f"2015-01-01 00:00:0{rng.choice('00000001')}", rng.choice([None, float("nan"), -5.0, *range(60)]), i)
             for i in range(3000)]
    rows = [(t, None if v is None else float(v), i) for t, v, i in crowd] + [("2015-01-01 09:00:00", 1.0, -1)]
    df = spark.createDataFrame(rows, "t string, v double, i int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    order = ["v", "i"] if numeric else ["name", "i"]
    df = df.withColumn("name", F.lpad(F.col("v").cast("string"), 5, "0"))
    got = {r["i"]: r["before"] for r in windows.ordered_lag(df, "t", order, "i", "before", default=-9).collect()}
    ordered = [r["i"] for r in df.coalesce(1).orderBy("t", *order).collect()]
    assert got == dict(zip(ordered, [-9, *ordered]))
    if numeric:
        placed = windows._split_busy_buckets(df.withColumn("_b", F.floor(windows.epoch_seconds("t") / 600)), "t", {"v"}, 600)
        assert placed.groupBy("_b", "_part").count().agg(F.max("count")).first()[0] < 300
