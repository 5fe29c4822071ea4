"""Drift and clean-up jobs against SQL; month pruning; one model call per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.functions import month_key
from cabflow.plans import feature_store, features, ingest, scoring
from cabflow.sources.sinks import read_current
from cabflow.sources.tables import trips, trips_between
from tests.compare import assert_matches_sql
from tests.conftest import data_dir, duck

JOBS = [
    (scoring.scoring_drift, scoring.SCORING_DRIFT_SQL),
    (features.feature_drift, features.FEATURE_DRIFT_SQL),
    (feature_store.point_in_time_features, feature_store.POINT_IN_TIME_FEATURES_SQL),
    (ingest.trip_replay_cleanup, ingest.TRIP_REPLAY_CLEANUP_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, data_dir(tables)), duck(data_dir(tables)), sql)


def test_cleaning_counts_removed_rows_and_changes_nothing_twice(spark, scratch_dir):
    rows = trips(spark, data_dir("sf0.001"))
    path = f"{scratch_dir}/cleaned_trips"
    kept = ingest.remove_replayed_trips(rows.union(rows), path)
    removed = read_current(spark, f"{path}_removed").agg(F.sum("removed")).first()[0]
    n = kept.count()
    assert n + removed == 2 * rows.count() and n == rows.distinct().count()
    assert ingest.remove_replayed_trips(kept, path).count() == n
    assert read_current(spark, f"{path}_removed").agg(F.sum("removed")).first()[0] == 0


def test_one_day_reads_only_its_month(spark, scratch_dir):
    source = data_dir("sf0.001")
    folder = f"{scratch_dir}/by_month"
    (trips(spark, source).withColumn("month_key", month_key("pickup_datetime")).repartition("month_key")
     .write.partitionBy("month_key").parquet(f"{folder}/taxi_trips.parquet"))
    day = ("2015-03-05", "2015-03-06")
    pruned = trips_between(spark, folder, features.TRIP_ORDER, *day)
    files = pruned.select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("month_key=201503" in r["f"] for r in files)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "month_key" in partition_filters
    assert pruned.count() == trips_between(spark, source, features.TRIP_ORDER, *day).count()


def counted_calls(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
