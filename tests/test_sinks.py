"""Typed table declaration, by-name binding and versioned replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.sources.sinks import (bind_by_name, create_table, current_version, read_current,
                                   replace_table, split_valid)
from cabflow.sources.tables import PREDICTION_SCHEMA, TRIP_SCHEMA
from tests.conftest import data_dir


def test_create_table_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/declared_predictions"
    create_table(spark, path, PREDICTION_SCHEMA)
    create_table(spark, path, PREDICTION_SCHEMA)
    df = spark.read.parquet(path)
    assert df.count() == 0
    assert [f.name for f in df.schema.fields] == [f.name for f in PREDICTION_SCHEMA.fields]


def test_bind_by_name_reorders_and_rejects_missing(spark):
    df = spark.createDataFrame([(2, 1)], "b int, a int")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    row = bind_by_name(df, schema).first()
    assert (row["a"], row["b"]) == (1, 2)
    with pytest.raises(ValueError):
        bind_by_name(df.drop("a"), schema)


def test_split_valid_names_first_null_column(spark):
    d = spark.read.parquet(f"{data_dir('odd')}/taxi_trips.parquet")
    accepted, quarantined = split_valid(d, TRIP_SCHEMA)
    assert accepted.count() + quarantined.count() == d.count()
    names = {r[0] for r in quarantined.select("null_column").distinct().collect()}
    assert names <= {f.name for f in TRIP_SCHEMA.fields}
    first = quarantined.where(F.col("null_column") == "trip_distance").first()
    assert first is None or first["trip_distance"] is None


def test_replace_keeps_previous_version_readable(spark, scratch_dir):
    path = f"{scratch_dir}/replaced"
    replace_table(spark.range(3), path)
    v1 = current_version(spark, path)
    replace_table(spark.range(5), path)
    assert current_version(spark, path) > v1
    assert read_current(spark, path).count() == 5
    assert spark.read.parquet(f"{path}/version={v1}").count() == 3


def test_failed_replacement_keeps_old_version(spark, scratch_dir):
    path = f"{scratch_dir}/replace_fails"
    replace_table(spark.range(4), path)
    before = current_version(spark, path)
    broken = spark.range(10).withColumn(
        "x", F.when(F.col("id") == 7, F.raise_error(F.lit("write interrupted for the test")))
        .otherwise(F.col("id")))
    with pytest.raises(Exception):
        replace_table(broken, path)
    assert current_version(spark, path) == before
    assert read_current(spark, path).count() == 4


def test_scoring_rerun_replaces_and_new_run_appends(spark, scratch_dir):
    from cabflow.plans.scoring import read_predictions, run_batch_scoring

    d = data_dir("sf0.001")
    path = f"{scratch_dir}/predictions_rerun"
    first = run_batch_scoring(spark, d, path, run_id="run_a").count()
    run_batch_scoring(spark, d, path, run_id="run_a")
    assert read_predictions(spark, path).count() == first
    run_batch_scoring(spark, d, path, run_id="run_b")
    assert read_predictions(spark, path).count() == 2 * first
    months = {r[0] for r in spark.read.parquet(path).select("month_key").distinct().collect()}
    assert months <= {201501, 201502, 201503, 201504, 201505, 201506}
