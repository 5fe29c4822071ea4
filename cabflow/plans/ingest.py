"""Trip loads: bind to the declared schema, quarantine rows with a NULL,
and append accepted rows to the month-partitioned trips table.

The table is partitioned by ``month_key`` and then by the load's id.  A
rerun of the same load replaces only that load's partitions, so a load
stopped midway and rerun leaves the batch written once.  Within a month,
rows are range-partitioned and sorted by pickup time, so Parquet row-group
statistics skip time ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import month_key, month_keys_between, time_range
from cabflow.session import new_work_dir
from cabflow.sources.sinks import read_batches, read_current, replace_table, split_valid, stored, write_batch
from cabflow.sources.tables import TRIP_SCHEMA, trips

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]


def validate_trips(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted with month_key, quarantined with null_column)."""
    accepted, quarantined = split_valid(batch, TRIP_SCHEMA)
    return accepted.withColumn("month_key", month_key("pickup_datetime")), quarantined


def write_trip_batch(batch: DataFrame, trips_path: str, quarantine_path: str,
                     batch_col: str, batch_id) -> None:
    accepted, quarantined = validate_trips(batch)
    write_batch(accepted, trips_path, ["month_key"], batch_col, batch_id,
                sort_cols=["pickup_datetime"])
    write_batch(quarantined, quarantine_path, [], batch_col, batch_id)


def load_trips(batch: DataFrame, trips_path: str, quarantine_path: str, load_id: str) -> DataFrame:
    """Validate and append one load batch; return the accepted rows of this load.

    The caller names the load: a rerun under the same id replaces the earlier
    attempt, and new data needs a new id.
    """
    write_trip_batch(batch, trips_path, quarantine_path, "load_id", load_id)
    spark = batch.sparkSession
    return (read_batches(spark, trips_path, TRIP_SCHEMA, "month_key int, load_id string").where(F.col("load_id") == F.lit(load_id))
            .select(*TRIP_COLUMNS, "month_key"))


def read_trip_table(spark: SparkSession, trips_path: str) -> DataFrame:
    """The loaded trips, declared columns plus month_key."""
    return read_batches(spark, trips_path, TRIP_SCHEMA, "month_key int").select(*TRIP_COLUMNS, "month_key")


def read_trips_between(spark: SparkSession, trips_path: str, start: str, end: str,
                       end_inclusive: bool = True) -> DataFrame:
    """Loaded trips picked up in a time range, reading only the months it touches.

    A timestamp filter alone does not prune ``month_key`` partitions, so the
    month keys of the range are added as a partition filter.
    """
    keys = month_keys_between(start, end)
    df = read_batches(spark, trips_path, TRIP_SCHEMA, "month_key int")
    return (df.where(F.col("month_key").isin(keys)
                     & time_range("pickup_datetime", start, end, end_inclusive))
            .select(*TRIP_COLUMNS, "month_key"))


def trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trip table as one batch into a fresh month-partitioned trips table."""
    work = new_work_dir(spark, "trip_ingest")
    return load_trips(trips(spark, tables_dir), f"{work}/taxi_trips", f"{work}/quarantine",
                      "initial_load")


TRIP_INGEST_SQL = """
SELECT *, CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month_key
FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND pickup_lon IS NOT NULL
  AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
  AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL AND total_amount IS NOT NULL
  AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
"""


def remove_replayed_trips(rows: DataFrame, trips_path: str) -> DataFrame:
    """Replace the trips table by ``rows`` with each distinct row once; return the new table.

    Rows are copies when all columns are equal, NULL included.  The number of
    rows removed per pickup month is kept beside the table, in ``<path>_removed``.
    A run that fails leaves the old table current.
    """
    spark = rows.sparkSession
    counted = stored(rows.groupBy(*TRIP_COLUMNS).agg((F.count("*") - 1).alias("removed"))
                     .withColumn("month_key", month_key("pickup_datetime")), "distinct_trips")
    removed = counted.groupBy("month_key").agg(F.sum("removed").alias("removed"))
    replace_table(removed, f"{trips_path}_removed")
    replace_table(counted.select(*TRIP_COLUMNS, "month_key"), trips_path,
                  sort_cols=["month_key", "pickup_datetime"], partition_cols=["month_key"])
    return read_current(spark, trips_path).select(*TRIP_COLUMNS)


def trip_replay_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips without the copies that replayed load batches left."""
    return remove_replayed_trips(trips(spark, tables_dir), f"{new_work_dir(spark, 'replay_cleanup')}/taxi_trips")


TRIP_REPLAY_CLEANUP_SQL = "SELECT DISTINCT * FROM taxi_trips"
