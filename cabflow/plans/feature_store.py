"""Hourly tip feature store: build, merge and compact partial states.

The state table holds partial aggregates per (load batch, hour, weekday).
Jobs here build states from trips, finalise stored states into the feature
table, and compact the state table in place (as a new version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import hour_of_day, iso_day_of_week, round_half_even
from cabflow.operators import aggstate
from cabflow.session import new_work_dir
from cabflow.sources.sinks import read_current, replace_table
from cabflow.sources.tables import states, trips


def agg_state_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storable partial tip aggregates per pickup hour and ISO weekday of all trips."""
    return aggstate.build_states(trips(spark, tables_dir, ["pickup_datetime", "tip_amount"]))


AGG_STATE_BUILD_SQL = """
SELECT CAST(hour(pickup_datetime) AS SMALLINT) AS hour_of_day,
       CAST(isodow(pickup_datetime) AS SMALLINT) AS day_of_week,
       coalesce(sum(CAST(tip_amount AS DOUBLE)), 0) AS tip_sum,
       count(tip_amount) AS tip_count, count(*) AS trip_count
FROM taxi_trips GROUP BY 1, 2
"""


def hourly_tip_rollup_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalised mean tip and trip count per pickup zone, hour and ISO weekday."""
    t = trips(spark, tables_dir, ["pickup_datetime", "tip_amount", "pickup_zone_id"])
    built = aggstate.build_states(t, extra_keys=["pickup_zone_id"])
    mean = F.try_divide(F.col("tip_sum"), F.col("tip_count").cast("double"))
    return built.select("pickup_zone_id", *aggstate.KEYS,
                        round_half_even(mean, 3).alias("avg_tip"), "trip_count")


HOURLY_TIP_ROLLUP_BY_ZONE_SQL = """
SELECT pickup_zone_id, CAST(hour(pickup_datetime) AS SMALLINT) AS hour_of_day,
       CAST(isodow(pickup_datetime) AS SMALLINT) AS day_of_week,
       round_even(sum(CAST(tip_amount AS DOUBLE)) / nullif(CAST(count(tip_amount) AS DOUBLE), 0)
                  * 1000, 0) / 1000 AS avg_tip,
       count(*) AS trip_count
FROM taxi_trips GROUP BY 1, 2, 3
"""


def agg_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalised mean tip and trip count per key from the stored states."""
    return aggstate.merge_states(states(spark, tables_dir))


AGG_STATE_MERGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM tip_feature_states)
SELECT hour_of_day, day_of_week,
       round_even(sum(tip_sum) / nullif(CAST(sum(tip_count) AS DOUBLE), 0) * 1000, 0) / 1000
           AS avg_tip,
       CAST(sum(trip_count) AS BIGINT) AS trip_count
FROM s GROUP BY 1, 2
"""


def hourly_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table from stored states plus the states of all trips, by (hour, weekday)."""
    stored = aggstate.distinct_states(states(spark, tables_dir)).drop("batch_id")
    fresh = aggstate.build_states(trips(spark, tables_dir, ["pickup_datetime", "tip_amount"]))
    merged = aggstate.finalise(aggstate.fold_states(stored.unionByName(fresh)))
    return merged.orderBy("hour_of_day", "day_of_week")


HOURLY_FEATURE_STORE_SQL = """
WITH s AS (SELECT DISTINCT * FROM tip_feature_states),
all_states AS (
  SELECT hour_of_day, day_of_week, tip_sum, tip_count, trip_count FROM s
  UNION ALL
  SELECT CAST(hour(pickup_datetime) AS SMALLINT), CAST(isodow(pickup_datetime) AS SMALLINT),
         coalesce(sum(CAST(tip_amount AS DOUBLE)), 0), count(tip_amount), count(*)
  FROM taxi_trips GROUP BY 1, 2)
SELECT hour_of_day, day_of_week,
       round_even(sum(tip_sum) / nullif(CAST(sum(tip_count) AS DOUBLE), 0) * 1000, 0) / 1000
           AS avg_tip,
       CAST(sum(trip_count) AS BIGINT) AS trip_count
FROM all_states GROUP BY 1, 2 ORDER BY 1, 2
"""


def compact_state_table(stored: DataFrame, table_path: str) -> DataFrame:
    """Write the compacted states as the new version of the table at ``table_path``.

    The previous version stays readable until the new one is committed, so a
    failed compaction leaves the old table in place.
    """
    replace_table(aggstate.compact_states(stored), table_path,
                  sort_cols=aggstate.KEYS)
    return read_current(stored.sparkSession, table_path)


def agg_state_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the stored states to one row per key, replacing a copy of the state table."""
    path = new_work_dir(spark, "tip_feature_states")
    return compact_state_table(states(spark, tables_dir), path).select(
        *aggstate.KEYS, "tip_sum", "tip_count", "trip_count", "max_batch_id")


AGG_STATE_COMPACT_SQL = """
WITH s AS (SELECT DISTINCT * FROM tip_feature_states)
SELECT hour_of_day, day_of_week, sum(tip_sum) AS tip_sum,
       CAST(sum(tip_count) AS BIGINT) AS tip_count,
       CAST(sum(trip_count) AS BIGINT) AS trip_count,
       (SELECT max(batch_id) FROM tip_feature_states) AS max_batch_id
FROM s GROUP BY 1, 2
"""


def read_feature_states(spark: SparkSession, compacted_path: str,
                        later_states: DataFrame) -> DataFrame:
    """States a reader merges after a compaction: folded rows plus later batches."""
    return aggstate.live_states(read_current(spark, compacted_path), later_states)


def finalised_after_compaction(spark: SparkSession, compacted_path: str,
                               later_states: DataFrame) -> DataFrame:
    live = read_feature_states(spark, compacted_path, later_states)
    return aggstate.finalise(aggstate.fold_states(live)).orderBy("hour_of_day", "day_of_week")


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the mean tip and trip count its hour and weekday had before its day.

    Earlier trips are folded to one row per hour and day, so the running
    totals cover days and not trips.
    """
    keys = ["hour_of_day", "day_of_week"]
    t = (trips(spark, tables_dir, ["pickup_datetime", "fare_amount", "tip_amount"])
         .withColumn("hour_of_day", hour_of_day("pickup_datetime").cast("int"))
         .withColumn("day_of_week", iso_day_of_week("pickup_datetime").cast("int"))
         .withColumn("day", F.col("pickup_datetime").cast("date")))
    days = t.groupBy(*keys, "day").agg(F.sum(F.col("tip_amount").cast("double")).alias("tip_sum"),
                                       F.count("tip_amount").alias("tip_count"), F.count("*").alias("trip_count"))
    stored = (aggstate.distinct_states(states(spark, tables_dir)).groupBy(*[F.col(k).cast("int").alias(k) for k in keys])
              .agg(*[F.sum(c).alias(f"stored_{c}") for c in ("tip_sum", "tip_count", "trip_count")]))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) + F.coalesce(F.col(f"stored_{c}"), F.lit(0))
    history = days.join(stored, keys, "left").select(
        *keys, "day", F.try_divide(total("tip_sum"), total("tip_count")).cast("double").alias("avg_tip_before"),
        total("trip_count").cast("long").alias("trip_count_before"))
    return t.join(history, [*keys, "day"]).select("pickup_datetime", "fare_amount", "tip_amount", *keys,
                                                  "avg_tip_before", "trip_count_before")


POINT_IN_TIME_FEATURES_SQL = """
WITH t AS (
  SELECT pickup_datetime, fare_amount, tip_amount, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
         CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, CAST(pickup_datetime AS DATE) AS day
  FROM taxi_trips),
s AS (
  SELECT hour_of_day, day_of_week, DATE '0001-01-01' AS day, tip_sum, tip_count, trip_count
  FROM (SELECT DISTINCT * FROM tip_feature_states)
  UNION ALL
  SELECT hour_of_day, day_of_week, day, CAST(tip_amount AS DOUBLE), CASE WHEN tip_amount IS NULL THEN 0 ELSE 1 END, 1
  FROM t),
h AS (
  SELECT d.hour_of_day, d.day_of_week, d.day, sum(s.tip_sum) AS tips, sum(s.tip_count) AS n, sum(s.trip_count) AS trips
  FROM (SELECT DISTINCT hour_of_day, day_of_week, day FROM t) d
  LEFT JOIN s ON s.hour_of_day = d.hour_of_day AND s.day_of_week = d.day_of_week AND s.day < d.day
  GROUP BY ALL)
SELECT pickup_datetime, fare_amount, tip_amount, hour_of_day, day_of_week,
       tips / nullif(n, 0) AS avg_tip_before, CAST(coalesce(trips, 0) AS BIGINT) AS trip_count_before
FROM t JOIN h USING (hour_of_day, day_of_week, day)
"""
