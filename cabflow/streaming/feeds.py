"""Streaming reads of the trip feed and exactly-once micro-batch writes.

Every streaming job here uses ``foreachBatch`` and writes each micro-batch
under its own ``batch_id`` partition with dynamic partition overwrite.  The
checkpoint records which batches are committed; a batch that was written but
not committed is replayed with the same id and content, and its rewrite
replaces exactly its own partitions.  A stop and restart therefore neither
loses nor repeats rows, with no state store and no watermark: late rows are
written like any other row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow.sources.tables import TRIPS, table_path


def file_pattern(path: str) -> str:
    """A glob matching exactly one file, for file stream sources (which need a pattern or folder)."""
    return path if path.endswith("]") else f"{path[:-1]}[{path[-1]}]"


def trip_feed(spark: SparkSession, source: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw trips from a folder (or file pattern) of Parquet files, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None):
    """The trip table of a tables folder read as a feed."""
    path = table_path(tables_dir, TRIPS)
    schema = spark.read.parquet(path).schema
    return trip_feed(spark, file_pattern(path), schema, max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
