"""Streaming jobs: equal to their batch counterparts under splits, restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cabflow.plans import feature_store, ingest, scoring
from cabflow.streaming import feature_view, feeds
from cabflow.streaming import ingest as stream_ingest
from cabflow.streaming import scoring as stream_scoring
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tests.conftest import data_dir, duck


def _split_feed(spark, tables_dir, folder, parts=3):
    """Write the trip table as several files, in pickup-hour groups, to act as arrivals."""
    trips = spark.read.parquet(f"{tables_dir}/taxi_trips.parquet")
    for i in range(parts):
        (trips.where(F.pmod(F.hour("pickup_datetime"), F.lit(parts)) == i)
         .coalesce(1).write.parquet(f"{folder}/part{i}"))
    return trips.schema


def test_feature_view_equals_batch_states(spark):
    d = data_dir("sf0.01")
    got = feature_view.incremental_feature_view(spark, d)
    assert_matches_sql(got, duck(d), feature_store.AGG_STATE_BUILD_SQL)


def test_feature_view_split_restart_and_replay(spark):
    d = data_dir("odd")
    work = tempfile.mkdtemp(prefix="cabflow-stream-")
    schema = _split_feed(spark, d, f"{work}/staged", 3)
    feed_dir = f"{work}/feed"
    os.makedirs(feed_dir)
    states, ck = f"{work}/states", f"{work}/ck"

    def arrive(i):
        src = f"{work}/staged/part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(feed_dir, f"p{i}-{name}"))

    arrive(0)
    arrive(1)
    feature_view.maintain_states(feeds.trip_feed(spark, feed_dir, schema, 1), states, ck)
    arrive(2)
    feature_view.maintain_states(feeds.trip_feed(spark, feed_dir, schema, 1), states, ck)
    batches = {r[0] for r in spark.read.parquet(states).select("batch_id").distinct().collect()}
    assert len(batches) == 3
    # Replaying batch 1 must replace its own states, not add to them.
    replay = spark.read.parquet(f"{work}/staged/part1")
    feature_view.append_states(replay, 1, states)
    got = feature_view.stored_states(spark, states)
    assert_matches_sql(got, duck(d), feature_store.AGG_STATE_BUILD_SQL)


def test_trip_ingest_quarantines_nulls(spark):
    d = data_dir("odd")
    accepted = ingest.trip_ingest(spark, d)
    assert_matches_sql(accepted, duck(d), ingest.TRIP_INGEST_SQL)


def test_trip_ingest_rerun_writes_once(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="cabflow-load-")
    batch = spark.read.parquet(f"{d}/taxi_trips.parquet")
    ingest.load_trips(batch, f"{work}/t", f"{work}/q", "load_a")
    ingest.load_trips(batch, f"{work}/t", f"{work}/q", "load_a")
    loaded = ingest.read_trip_table(spark, f"{work}/t").count()
    quarantined = spark.read.parquet(f"{work}/q").count()
    assert loaded + quarantined == batch.count()


def test_streaming_ingest_equals_batch_load(spark):
    d = data_dir("odd")
    got = stream_ingest.streaming_trip_ingest(spark, d)
    assert_matches_sql(got, duck(d), ingest.TRIP_INGEST_SQL)


def test_streaming_scoring_equals_batch_scoring(spark):
    d = data_dir("sf0.01")
    cols = ["trip_id", "pickup_datetime", "tip_probability"]
    streamed = rows_of_spark(stream_scoring.streaming_trip_scoring(spark, d), cols)
    batch = rows_of_spark(scoring.batch_scoring(spark, d), cols)
    assert_same_rows(streamed, batch)


def test_time_range_read_prunes_months(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="cabflow-prune-")
    batch = spark.read.parquet(f"{d}/taxi_trips.parquet")
    ingest.load_trips(batch, f"{work}/t", f"{work}/q", "load_a")
    df = ingest.read_trips_between(spark, f"{work}/t", "2015-02-01", "2015-02-28 23:59:59")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan and "201502" in plan
    expected = batch.where(
        (F.col("pickup_datetime") >= F.lit("2015-02-01").cast("timestamp_ntz"))
        & (F.col("pickup_datetime") <= F.lit("2015-02-28 23:59:59").cast("timestamp_ntz")))
    accepted, _ = ingest.validate_trips(expected)
    assert df.count() == accepted.count()


def test_streaming_scoring_restart_neither_loses_nor_repeats(spark):
    d = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="cabflow-score-")
    schema = _split_feed(spark, d, f"{work}/staged", 3)
    feed_dir = f"{work}/feed"
    os.makedirs(feed_dir)
    model = scoring.tip_model(spark, d)
    preds, ck = f"{work}/preds", f"{work}/ck"

    def arrive(i):
        src = f"{work}/staged/part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(feed_dir, f"p{i}-{name}"))

    arrive(0)
    stream_scoring.score_stream(feeds.trip_feed(spark, feed_dir, schema, 1), model, preds, ck)
    arrive(1)
    arrive(2)
    stream_scoring.score_stream(feeds.trip_feed(spark, feed_dir, schema, 1), model, preds, ck)
    cols = ["trip_id", "pickup_datetime", "tip_probability"]
    streamed = rows_of_spark(scoring.read_predictions(spark, preds), cols)
    batch = rows_of_spark(scoring.batch_scoring(spark, d), cols)
    assert_same_rows(streamed, batch)


def test_streaming_ingest_restart_and_quarantine(spark):
    d = data_dir("odd")
    work = tempfile.mkdtemp(prefix="cabflow-ingest-")
    schema = _split_feed(spark, d, f"{work}/staged", 3)
    feed_dir = f"{work}/feed"
    os.makedirs(feed_dir)
    trips_path, quarantine, ck = f"{work}/trips", f"{work}/quarantine", f"{work}/ck"

    def arrive(i):
        src = f"{work}/staged/part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(feed_dir, f"p{i}-{name}"))

    arrive(0)
    arrive(1)
    stream_ingest.ingest_stream(feeds.trip_feed(spark, feed_dir, schema, 1), trips_path,
                                quarantine, ck)
    arrive(2)
    stream_ingest.ingest_stream(feeds.trip_feed(spark, feed_dir, schema, 1), trips_path,
                                quarantine, ck)
    loaded = ingest.read_trip_table(spark, trips_path)
    assert_matches_sql(loaded, duck(d), ingest.TRIP_INGEST_SQL)
    total = spark.read.parquet(f"{d}/taxi_trips.parquet").count()
    assert loaded.count() + spark.read.parquet(quarantine).count() == total


def test_states_of_a_feed_without_trips_are_empty(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/taxi_trips.parquet").limit(0).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    assert feature_view.incremental_feature_view(spark, str(tmp_path)).count() == 0
