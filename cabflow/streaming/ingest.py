"""Continuous trip ingest with the batch load's validation.

Each micro-batch is validated like a batch load and appended under its
batch id; late rows go to their own pickup month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.ingest import read_trip_table, write_trip_batch
from cabflow.session import new_work_dir
from cabflow.streaming.feeds import run_until_caught_up, table_feed


def ingest_stream(stream: DataFrame, trips_path: str, quarantine_path: str,
                  checkpoint: str) -> None:
    run_until_caught_up(
        stream,
        lambda df, bid: write_trip_batch(df, trips_path, quarantine_path, "batch_id", int(bid)),
        checkpoint)


def streaming_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the trip feed into a fresh month-partitioned trips table; return its rows."""
    work = new_work_dir(spark, "streaming_trip_ingest")
    ingest_stream(table_feed(spark, tables_dir), f"{work}/taxi_trips", f"{work}/quarantine",
                  f"{work}/checkpoint")
    return read_trip_table(spark, f"{work}/taxi_trips")
