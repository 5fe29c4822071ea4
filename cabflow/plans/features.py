"""Trip feature jobs: calendar keys, tip ratio and label, rolling tip means,
previous-trip distance, the model feature table and the training set.

Every job reads the trip table and returns a DataFrame.  Spark does not push
comparisons of zone-free timestamps to Parquet, so time filters skip whole months
where the table is partitioned by month; the global windows run per time bucket
(see ``cabflow.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import (epoch_seconds, hour_of_day, is_weekend, iso_day_of_week,
                               month_key, ntz_literal, round_half_even, safe_ratio,
                               tip_label, trip_fingerprint)
from cabflow.operators.windows import Lag, Rolling, ordered_lag, rolling_time_mean, time_windows
from cabflow.operators.metrics import ks_distance
from cabflow.sources.tables import trips, trips_between, zones

TRIP_ORDER = ["pickup_datetime", "trip_distance", "fare_amount", "tip_amount",
              "passenger_count"]
FEATURE_NAMES = ["hour_of_day", "day_of_week", "is_weekend", "trip_distance",
                 "passenger_count", "fare_amount"]
ROLLING_WIDTH_SECONDS = 10800


def with_calendar(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add hour_of_day, day_of_week (ISO) and is_weekend."""
    return (df.withColumn("hour_of_day", hour_of_day(ts))
              .withColumn("day_of_week", iso_day_of_week(ts))
              .withColumn("is_weekend", is_weekend("day_of_week")))


def calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and partition keys of every trip, out-of-span pickups included."""
    t = trips(spark, tables_dir, ["pickup_datetime"])
    return with_calendar(t).select(
        "pickup_datetime", "hour_of_day", "day_of_week", "is_weekend",
        month_key("pickup_datetime").alias("month_key"),
        epoch_seconds("pickup_datetime").alias("epoch_seconds"))


CALENDAR_KEYS_SQL = """
SELECT pickup_datetime,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month_key,
       date_diff('second', TIMESTAMP '1970-01-01 00:00:00', pickup_datetime) AS epoch_seconds
FROM taxi_trips
"""


def time_features(spark: SparkSession, tables_dir: str, start: str = "2015-01-01") -> DataFrame:
    """Calendar, tip-ratio and label features of every positive-fare trip from ``start``."""
    t = trips_between(spark, tables_dir, ["pickup_datetime", "trip_distance", "fare_amount", "tip_amount"],
                      start).where(F.col("fare_amount") > 0)
    ratio = safe_ratio("tip_amount", "fare_amount")
    return with_calendar(t).select(
        "pickup_datetime", "hour_of_day", "day_of_week", "is_weekend",
        "trip_distance", "fare_amount", "tip_amount",
        round_half_even(ratio, 3).alias("tip_ratio"),
        tip_label("tip_amount", "fare_amount").alias("target"))


TIME_FEATURES_SQL = """
SELECT pickup_datetime,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       trip_distance, fare_amount, tip_amount,
       round_even(CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) * 1000, 0) / 1000
           AS tip_ratio,
       CASE WHEN CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) > 0.2
            THEN 1 ELSE 0 END AS target
FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND fare_amount > 0
"""


def rolling_tip_features(spark: SparkSession, tables_dir: str,
                         start: str = "2015-01-15 00:00:00",
                         end: str = "2015-01-15 06:00:00") -> DataFrame:
    """Trailing 3-hour mean of cent-rounded tips over trips picked up in [start, end].

    Only the rows in the range feed the window.  Tips are rounded before the
    mean, and the mean is taken in exact cents.
    """
    t = (trips_between(spark, tables_dir, ["pickup_datetime", "fare_amount", "tip_amount"], start, end)
         .withColumn("tip_amount", round_half_even("tip_amount", 2)))
    out = rolling_time_mean(t, "pickup_datetime", "tip_amount", "rolling_avg_tip_3h",
                            width_seconds=ROLLING_WIDTH_SECONDS, scale=100.0)
    return out.select("pickup_datetime", "fare_amount", "tip_amount",
                      round_half_even("rolling_avg_tip_3h", 3).alias("rolling_avg_tip_3h"))


ROLLING_TIP_FEATURES_SQL = """
WITH base AS (
  SELECT pickup_datetime, fare_amount,
         round_even(CAST(tip_amount AS DOUBLE) * 100, 0) / 100 AS tip_amount,
         CAST(round_even(CAST(tip_amount AS DOUBLE) * 100, 0) AS BIGINT) AS tip_cents,
         date_diff('second', TIMESTAMP '1970-01-01 00:00:00', pickup_datetime) AS t
  FROM taxi_trips
  WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00'
                            AND TIMESTAMP '2015-01-15 06:00:00')
SELECT pickup_datetime, fare_amount, tip_amount,
       round_even(CAST(sum(tip_cents) OVER w AS DOUBLE)
                  / (CAST(count(tip_cents) OVER w AS DOUBLE) * 100) * 1000, 0) / 1000
           AS rolling_avg_tip_3h
FROM base
WINDOW w AS (ORDER BY t RANGE BETWEEN 10800 PRECEDING AND CURRENT ROW)
"""


def rolling_tip_avg_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3-hour mean tip of every trip over the whole table."""
    t = trips(spark, tables_dir, ["pickup_datetime", "tip_amount"])
    out = rolling_time_mean(t, "pickup_datetime", "tip_amount", "rolling_avg_tip_3h",
                            width_seconds=ROLLING_WIDTH_SECONDS)
    return out.select("pickup_datetime", "tip_amount",
                      round_half_even("rolling_avg_tip_3h", 3).alias("rolling_avg_tip_3h"))


ROLLING_TIP_AVG_ALL_SQL = """
SELECT pickup_datetime, tip_amount,
       round_even(avg(CAST(tip_amount AS DOUBLE)) OVER (
           ORDER BY date_diff('second', TIMESTAMP '1970-01-01 00:00:00', pickup_datetime)
           RANGE BETWEEN 10800 PRECEDING AND CURRENT ROW) * 1000, 0) / 1000
           AS rolling_avg_tip_3h
FROM taxi_trips
"""


def rolling_tip_avg_leak_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3-hour mean tip that leaves out the trip's own second."""
    t = trips(spark, tables_dir, ["pickup_datetime", "tip_amount"])
    out = rolling_time_mean(t, "pickup_datetime", "tip_amount", "rolling_avg_tip_3h_prior",
                            width_seconds=ROLLING_WIDTH_SECONDS, exclude_current_second=True)
    return out.select("pickup_datetime", "tip_amount",
                      round_half_even("rolling_avg_tip_3h_prior", 3)
                      .alias("rolling_avg_tip_3h_prior"))


ROLLING_TIP_AVG_LEAK_FREE_SQL = """
SELECT pickup_datetime, tip_amount,
       round_even(avg(CAST(tip_amount AS DOUBLE)) OVER (
           ORDER BY date_diff('second', TIMESTAMP '1970-01-01 00:00:00', pickup_datetime)
           RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) * 1000, 0) / 1000
           AS rolling_avg_tip_3h_prior
FROM taxi_trips
"""


def _previous_distance(df: DataFrame, order_cols: list[str]) -> DataFrame:
    out = ordered_lag(df, "pickup_datetime", order_cols, "trip_distance",
                      "prev_trip_distance", default=0)
    return out.withColumn("prev_trip_distance", round_half_even("prev_trip_distance", 2))


def previous_trip_features(spark: SparkSession, tables_dir: str,
                           start: str = "2015-01-01", end: str = "2015-01-02") -> DataFrame:
    """Previous trip's distance, in trip order, for trips picked up in [start, end)."""
    t = trips_between(spark, tables_dir, TRIP_ORDER, start, end, end_inclusive=False)
    return _previous_distance(t, TRIP_ORDER).select(
        "pickup_datetime", "trip_distance", "prev_trip_distance")


PREVIOUS_TRIP_FEATURES_SQL = """
SELECT pickup_datetime, trip_distance,
       round_even(CAST(lag(trip_distance, 1, 0) OVER (
           ORDER BY pickup_datetime NULLS FIRST, trip_distance NULLS FIRST,
                    fare_amount NULLS FIRST, tip_amount NULLS FIRST,
                    passenger_count NULLS FIRST) AS DOUBLE) * 100, 0) / 100
           AS prev_trip_distance
FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2015-01-02 00:00:00'
"""


def previous_trip_distance_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous trip's distance in global trip order, for every trip."""
    t = trips(spark, tables_dir, TRIP_ORDER)
    return _previous_distance(t, TRIP_ORDER).select(
        "pickup_datetime", "trip_distance", "fare_amount", "prev_trip_distance")


PREVIOUS_TRIP_DISTANCE_ALL_SQL = """
SELECT pickup_datetime, trip_distance, fare_amount,
       round_even(CAST(lag(trip_distance, 1, 0) OVER (
           ORDER BY pickup_datetime NULLS FIRST, trip_distance NULLS FIRST,
                    fare_amount NULLS FIRST, tip_amount NULLS FIRST,
                    passenger_count NULLS FIRST) AS DOUBLE) * 100, 0) / 100
           AS prev_trip_distance
FROM taxi_trips
"""


def rounded_trips(df: DataFrame) -> DataFrame:
    """Replace distance and fare by their 2-decimal roundings, as model features use them."""
    return (df.withColumn("trip_distance", round_half_even("trip_distance", 2))
              .withColumn("fare_amount", round_half_even("fare_amount", 2)))


def feature_table(spark: SparkSession, tables_dir: str, start: str = "2015-01-01",
                  end: str = "2015-03-01") -> DataFrame:
    """Model features with rolling tip and previous distance for positive-fare trips.

    Trips picked up in [start, end] (a date end keeps its first second) whose
    rounded fare is positive feed both windows; no row cap.
    """
    t = trips_between(spark, tables_dir, TRIP_ORDER, start, end)
    t = rounded_trips(t).where(F.col("fare_amount") > 0)
    t = time_windows(
        t, "pickup_datetime",
        rollings=[Rolling("tip_amount", "rolling_avg_tip_3h", ROLLING_WIDTH_SECONDS)],
        lags=[Lag("trip_distance", "prev_trip_distance", TRIP_ORDER, 0)])
    t = t.withColumn("prev_trip_distance", round_half_even("prev_trip_distance", 2))
    return with_calendar(t).select(
        "hour_of_day", "day_of_week", "is_weekend", "trip_distance", "passenger_count",
        "fare_amount", round_half_even("rolling_avg_tip_3h", 3).alias("rolling_avg_tip_3h"),
        "prev_trip_distance", tip_label("tip_amount", "fare_amount").alias("target"))


FEATURE_TABLE_SQL = """
WITH base AS (
  SELECT pickup_datetime,
         round_even(CAST(trip_distance AS DOUBLE) * 100, 0) / 100 AS trip_distance,
         passenger_count,
         round_even(CAST(fare_amount AS DOUBLE) * 100, 0) / 100 AS fare_amount,
         tip_amount
  FROM taxi_trips
  WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-01 00:00:00'
                            AND TIMESTAMP '2015-03-01 00:00:00')
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       trip_distance, passenger_count, fare_amount,
       round_even(avg(CAST(tip_amount AS DOUBLE)) OVER (
           ORDER BY date_diff('second', TIMESTAMP '1970-01-01 00:00:00', pickup_datetime)
           RANGE BETWEEN 10800 PRECEDING AND CURRENT ROW) * 1000, 0) / 1000
           AS rolling_avg_tip_3h,
       round_even(lag(trip_distance, 1, 0) OVER (
           ORDER BY pickup_datetime NULLS FIRST, trip_distance NULLS FIRST,
                    fare_amount NULLS FIRST, tip_amount NULLS FIRST,
                    passenger_count NULLS FIRST) * 100, 0) / 100 AS prev_trip_distance,
       CASE WHEN CAST(tip_amount AS DOUBLE) / fare_amount > 0.2 THEN 1 ELSE 0 END AS target
FROM base
WHERE fare_amount > 0
"""


def training_set(spark: SparkSession, tables_dir: str, start: str = "2015-01-01",
                 end: str = "2015-05-01", max_fare: float = 200.0) -> DataFrame:
    """Six model features and the tip label for trips with 0 < rounded fare < max_fare.

    Pickups in [start, end], a date end keeping its first second.  Columns in
    model order, then ``target``.
    """
    t = trips_between(spark, tables_dir, TRIP_ORDER, start, end)
    t = rounded_trips(t).where((F.col("fare_amount") > 0) & (F.col("fare_amount") < max_fare))
    return with_calendar(t).select(
        "hour_of_day", "day_of_week", "is_weekend", "trip_distance",
        F.col("passenger_count").cast("float").alias("passenger_count"), "fare_amount",
        tip_label("tip_amount", "fare_amount").alias("target"))


TRAINING_SET_SQL = """
WITH base AS (
  SELECT pickup_datetime,
         round_even(CAST(trip_distance AS DOUBLE) * 100, 0) / 100 AS trip_distance,
         CAST(passenger_count AS FLOAT) AS passenger_count,
         round_even(CAST(fare_amount AS DOUBLE) * 100, 0) / 100 AS fare_amount,
         tip_amount
  FROM taxi_trips
  WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-01 00:00:00'
                            AND TIMESTAMP '2015-05-01 00:00:00')
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       trip_distance, passenger_count, fare_amount,
       CASE WHEN CAST(tip_amount AS DOUBLE) / fare_amount > 0.2 THEN 1 ELSE 0 END AS target
FROM base
WHERE fare_amount > 0 AND fare_amount < 200
"""


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positive labels and their share in the training set."""
    ts = training_set(spark, tables_dir)
    return (ts.agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum("target"), F.lit(0)).cast("long").alias("positives"))
              .withColumn("positive_share",
                          F.try_divide(F.col("positives").cast("double"),
                                       F.col("rows").cast("double"))))


LABEL_BALANCE_SQL = f"""
WITH ts AS ({TRAINING_SET_SQL})
SELECT count(*) AS rows, CAST(coalesce(sum(target), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(target), 0) AS DOUBLE) / nullif(count(*), 0) AS positive_share
FROM ts
"""


def trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup zone's name, borough and type (NULL when unknown)."""
    t = trips(spark, tables_dir, ["pickup_datetime", "pickup_zone_id", "fare_amount",
                                  "tip_amount"])
    z = zones(spark, tables_dir, ["zone_id", "zone_name", "borough", "zone_type"])
    joined = t.join(z, t["pickup_zone_id"] == z["zone_id"], "left")
    return joined.select("pickup_datetime", "pickup_zone_id", "fare_amount", "tip_amount",
                         "zone_name", "borough", "zone_type")


TRIPS_WITH_ZONES_SQL = """
SELECT t.pickup_datetime, t.pickup_zone_id, t.fare_amount, t.tip_amount,
       z.zone_name, z.borough, z.zone_type
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pickup_zone_id = z.zone_id
"""


def trip_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its 64-bit fingerprint of (pickup, distance, fare)."""
    t = trips(spark, tables_dir, ["pickup_datetime", "trip_distance", "fare_amount"])
    return t.withColumn("trip_id", trip_fingerprint())


def feature_drift(spark: SparkSession, tables_dir: str, start: str = "2015-01-01", split: str = "2015-05-01",
                  end: str = "2015-06-30", max_fare: float = 200.0) -> DataFrame:
    """How far each model feature of trips after ``split`` strays from that of the training trips.

    The measure is the Kolmogorov-Smirnov distance of the stored, unrounded
    values: 0 for equal distributions, 1 for ranges that do not overlap.
    """
    fare = round_half_even("fare_amount", 2)
    t = with_calendar(trips_between(spark, tables_dir, TRIP_ORDER, start, end).where((fare > 0) & (fare < max_fare)))
    values = (t.withColumn("later", F.col("pickup_datetime") > ntz_literal(split))
              .select("later", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                                   for c in FEATURE_NAMES])).alias("f"))
              .select("later", "f.feature", "f.value"))
    names = spark.createDataFrame([(c,) for c in FEATURE_NAMES], "feature string")
    return (names.join(ks_distance(values, "feature", "value", "later"), "feature", "left")
            .select("feature", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("train_rows", "later_rows")],
                    "ks_distance"))


FEATURE_DRIFT_SQL = """
WITH t AS (
  SELECT *, pickup_datetime > TIMESTAMP '2015-05-01 00:00:00' AS later
  FROM taxi_trips
  WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2015-06-30 00:00:00'
    AND round_even(CAST(fare_amount AS DOUBLE) * 100, 0) / 100 > 0
    AND round_even(CAST(fare_amount AS DOUBLE) * 100, 0) / 100 < 200),
v AS (
  SELECT 'hour_of_day' AS feature, CAST(hour(pickup_datetime) AS DOUBLE) AS x, later FROM t
  UNION ALL SELECT 'day_of_week', isodow(pickup_datetime), later FROM t
  UNION ALL SELECT 'is_weekend', CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END, later FROM t
  UNION ALL SELECT 'trip_distance', trip_distance, later FROM t
  UNION ALL SELECT 'passenger_count', passenger_count, later FROM t
  UNION ALL SELECT 'fare_amount', fare_amount, later FROM t),
c AS (
  SELECT feature, x,
         sum(count(*) FILTER (WHERE NOT later)) OVER (PARTITION BY feature ORDER BY x) AS a,
         sum(count(*) FILTER (WHERE later)) OVER (PARTITION BY feature ORDER BY x) AS b
  FROM v WHERE x IS NOT NULL GROUP BY feature, x)
SELECT feature, CAST(max(a) AS BIGINT) AS train_rows, CAST(max(b) AS BIGINT) AS later_rows, max(gap) AS ks_distance
FROM (SELECT *, abs(a / nullif(max(a) OVER (PARTITION BY feature), 0)
                    - b / nullif(max(b) OVER (PARTITION BY feature), 0)) AS gap FROM c)
GROUP BY feature
"""
