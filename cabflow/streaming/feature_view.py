"""Incrementally maintained hourly tip states.

Each micro-batch of arriving trips is aggregated into partial states per
(hour, weekday), stored as that batch's own states.  Merging the stored
states equals aggregating the whole feed, however it was split into
batches; late trips simply add to their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators import aggstate
from cabflow.session import new_work_dir
from cabflow.sources.sinks import read_batches, write_batch
from cabflow.sources.tables import STATE_SCHEMA
from cabflow.streaming.feeds import run_until_caught_up, table_feed


def append_states(batch: DataFrame, batch_id: int, states_path: str) -> None:
    """Store one micro-batch's states under its batch id (a replay replaces them)."""
    write_batch(aggstate.build_states(batch), states_path, [], "batch_id", int(batch_id))


def maintain_states(stream: DataFrame, states_path: str, checkpoint: str) -> None:
    run_until_caught_up(stream, lambda df, bid: append_states(df, bid, states_path), checkpoint)


def stored_states(spark: SparkSession, states_path: str) -> DataFrame:
    """All stored states folded to one row per (hour_of_day, day_of_week); none before the first trip."""
    declared = T.StructType([f for f in STATE_SCHEMA.fields if f.name != "batch_id"])
    return aggstate.fold_states(read_batches(spark, states_path, declared, "batch_id long")).select(
        F.col("hour_of_day").cast("smallint"), F.col("day_of_week").cast("smallint"),
        "tip_sum", F.col("tip_count").cast("long"), F.col("trip_count").cast("long"))


def incremental_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the trip feed into per-batch states; return the folded states."""
    work = new_work_dir(spark, "incremental_feature_view")
    maintain_states(table_feed(spark, tables_dir), f"{work}/states", f"{work}/checkpoint")
    return stored_states(spark, f"{work}/states")
