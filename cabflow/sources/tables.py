"""Table names, declared schemas and scans.

Each table is a Parquet dataset below a tables folder.  Scans are lazy: a
``select`` or ``where`` on the returned DataFrame reaches the Parquet reader
as a pruned read schema and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.calendar import time_range

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
STATES = "tip_feature_states"
TREES = "tip_model_trees"

# Trip fact table: 13 stored columns, all declared non-null.
TRIP_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.TimestampNTZType(), False),
    T.StructField("dropoff_datetime", T.TimestampNTZType(), False),
    T.StructField("passenger_count", T.ShortType(), False),
    T.StructField("trip_distance", T.FloatType(), False),
    T.StructField("pickup_lon", T.FloatType(), False),
    T.StructField("pickup_lat", T.FloatType(), False),
    T.StructField("dropoff_lon", T.FloatType(), False),
    T.StructField("dropoff_lat", T.FloatType(), False),
    T.StructField("fare_amount", T.FloatType(), False),
    T.StructField("tip_amount", T.FloatType(), False),
    T.StructField("total_amount", T.FloatType(), False),
    T.StructField("pickup_zone_id", T.IntegerType(), False),
    T.StructField("dropoff_zone_id", T.IntegerType(), False),
])

# Zone dimension with a 384-float embedding column carrying the vector index.
ZONE_EMBEDDING_DIM = 384
ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType(), False),
    T.StructField("zone_name", T.StringType(), False),
    T.StructField("borough", T.StringType(), False),
    T.StructField("zone_type", T.StringType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType(), True), False),
])

# Stored partial aggregates of the hourly tip feature, one row per batch and key.
STATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("hour_of_day", T.ShortType(), False),
    T.StructField("day_of_week", T.ShortType(), False),
    T.StructField("tip_sum", T.DoubleType(), False),
    T.StructField("tip_count", T.LongType(), False),
    T.StructField("trip_count", T.LongType(), False),
])

# Boosted-tree models, one row per node.
TREE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), False),
    T.StructField("tree_id", T.IntegerType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), True),
    T.StructField("threshold", T.FloatType(), True),
    T.StructField("left", T.IntegerType(), True),
    T.StructField("right", T.IntegerType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("weight", T.DoubleType(), False),
])

# Scored trips.
PREDICTION_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType(), False),
    T.StructField("pickup_datetime", T.TimestampNTZType(), False),
    T.StructField("tip_probability", T.FloatType(), True),
    T.StructField("predicted_at", T.TimestampType(), False),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one table; ``columns`` prunes the Parquet read schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def trips(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, TRIPS, columns)


def trips_between(spark: SparkSession, tables_dir: str, columns: list[str], start: str | None = None,
                  end: str | None = None, end_inclusive: bool = True) -> DataFrame:
    """Trips picked up in a time range.

    Parquet cannot skip data by a zone-free timestamp.  Where the table is
    partitioned by ``month_key``, the range's months are filtered as well, so
    the folders of all others are never read.
    """
    df = read_table(spark, tables_dir, TRIPS)
    wanted = time_range("pickup_datetime", start, end, end_inclusive)
    if "month_key" in df.columns:
        month = lambda day: F.lit(int(day[0:4]) * 100 + int(day[5:7]))
        if start is not None:
            wanted = wanted & (F.col("month_key") >= month(start))
        if end is not None:
            wanted = wanted & (F.col("month_key") <= month(end))
    return df.where(wanted).select(*columns)


def zones(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, ZONES, columns)


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATES)


def model_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TREES)
