"""Edge cases of the column functions, the join back and the summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.functions import (hour_of_day, is_weekend, iso_day_of_week,
                               month_key, round_half_even, safe_ratio, time_range, tip_label,
                               trip_fingerprint)
from cabflow.plans.scoring import join_labels, summarise_predictions


def test_calendar(spark):
    days = [dt.datetime(2015, 1, 3), dt.datetime(2015, 1, 4), dt.datetime(2015, 1, 5, 23)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    rows = df.select(iso_day_of_week("ts").alias("d"), hour_of_day("ts").alias("h"),
                     month_key("ts").alias("m")).collect()
    assert [r["d"] for r in rows] == [6, 7, 1]
    assert [r["h"] for r in rows] == [0, 0, 23]
    assert {r["m"] for r in rows} == {201501}
    flags = df.select(is_weekend(iso_day_of_week("ts")).alias("w")).collect()
    assert [r["w"] for r in flags] == [1, 1, 0]


def test_labels_and_ratio(spark):
    df = spark.createDataFrame([(2.0, 10.0), (2.01, 10.0), (1.0, 0.0), (None, 5.0)],
                               "tip double, fare double")
    rows = df.select(tip_label("tip", "fare").alias("t"),
                     safe_ratio("tip", "fare").alias("r")).collect()
    assert [r["t"] for r in rows] == [0, 1, 0, 0]
    assert rows[2]["r"] is None and rows[3]["r"] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25, 0.125, -0.0001)], "a double, b double, c double")
    r = df.select(round_half_even("a", 1).alias("a"), round_half_even("b", 2).alias("b"),
                  round_half_even("c", 2).alias("c")).first()
    assert r["a"] == 0.2 and r["b"] == 0.12
    assert str(r["c"]) == "0.0"


def test_between_keeps_first_second_of_end_date(spark):
    ts = [dt.datetime(2015, 3, 1, 0, 0, 0), dt.datetime(2015, 3, 1, 0, 0, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    kept = df.where(time_range("ts", "2015-01-01", "2015-03-01")).collect()
    assert [r["ts"] for r in kept] == ts[:1]


def test_fingerprint_null_markers(spark):
    ts = dt.datetime(2015, 1, 1)
    df = spark.createDataFrame([(ts, None, 1.0), (ts, 0.0, 1.0), (ts, None, 1.0)],
                               "pickup_datetime timestamp_ntz, trip_distance float, "
                               "fare_amount float")
    ids = [r["id"] for r in df.select(trip_fingerprint().alias("id")).collect()]
    assert None not in ids
    assert ids[0] == ids[2] and ids[0] != ids[1]


def test_identical_trips_join_four_times(spark):
    ts = dt.datetime(2015, 1, 1, 3)
    trips = spark.createDataFrame([(ts, 1.5, 10.0, 3.0)] * 2,
                                  "pickup_datetime timestamp_ntz, trip_distance float, "
                                  "fare_amount float, tip_amount float")
    preds = trips.select(trip_fingerprint().alias("trip_id"),
                         F.lit(0.7).cast("float").alias("tip_probability"))
    joined = join_labels(preds, trips).collect()
    assert len(joined) == 4 and all(r["actual"] == 1 for r in joined)


def test_summary_of_no_predictions(spark):
    empty = spark.createDataFrame([], "trip_id long, tip_probability float")
    r = summarise_predictions(empty).first()
    assert r["total"] == 0 and r["predicted_positive"] == 0
    assert r["avg_prob"] is None and r["positive_rate"] is None
