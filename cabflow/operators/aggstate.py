"""Mergeable partial aggregates of the hourly tip feature.

A state row holds, for one (hour_of_day, day_of_week) key and one load
batch, the sum of non-NULL tips, their count and the trip count.  States
merge by column-wise sums, so any split of the trips gives the same merged
result; the mean is taken only at the end, never as a mean of means.

Batches are identified by ``batch_id``.  An exact repeat of a state row is a
replayed batch and counts once.  Compaction folds all states into one row
per key and records the highest batch it folded; readers then add only
states of later batches, so a replay of an already folded batch is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import as_double, hour_of_day, iso_day_of_week, round_half_even

KEYS = ["hour_of_day", "day_of_week"]
STATE_KEY = ["batch_id"] + KEYS


def build_states(trips: DataFrame, ts: str = "pickup_datetime",
                 value: str = "tip_amount", extra_keys: list[str] | None = None) -> DataFrame:
    """One state per key present in ``trips``; every input row counts.

    ``extra_keys`` adds grouping columns (such as the pickup zone).  The
    aggregation is partial on the map side, so a hot key reaches the shuffle
    as one row per task.
    """
    extra = list(extra_keys or [])
    keyed = trips.select(hour_of_day(ts).cast("smallint").alias("hour_of_day"),
                         iso_day_of_week(ts).cast("smallint").alias("day_of_week"),
                         *extra, as_double(value).alias("_v"))
    return keyed.groupBy(*KEYS, *extra).agg(
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias("tip_sum"),
        F.count("_v").alias("tip_count"),
        F.count(F.lit(1)).alias("trip_count"))


def distinct_states(states: DataFrame) -> DataFrame:
    """Drop replayed copies: one row per (batch_id, hour_of_day, day_of_week).

    A compacted table counts as one batch, the highest that it folded.
    """
    if "batch_id" not in states.columns:
        states = states.withColumnRenamed("max_batch_id", "batch_id")
    return states.dropDuplicates(STATE_KEY)


def fold_states(states: DataFrame) -> DataFrame:
    """Column-wise sums per key, without finalising."""
    return states.groupBy(*KEYS).agg(
        F.sum("tip_sum").alias("tip_sum"),
        F.sum("tip_count").alias("tip_count"),
        F.sum("trip_count").alias("trip_count"))


def finalise(folded: DataFrame, decimals: int = 3) -> DataFrame:
    """Weighted mean tip (NULL when no tip was counted) and the trip count per key."""
    mean = F.try_divide(F.col("tip_sum"), F.col("tip_count").cast("double"))
    return folded.select(*KEYS, round_half_even(mean, decimals).alias("avg_tip"),
                         F.col("trip_count").cast("long").alias("trip_count"))


def merge_states(states: DataFrame) -> DataFrame:
    """Finalised feature table from stored states (replays counted once)."""
    return finalise(fold_states(distinct_states(states)))


def compact_states(states: DataFrame) -> DataFrame:
    """One unfinalised row per key plus ``max_batch_id``, the highest batch folded.

    ``max_batch_id`` is the maximum over the whole input and is the same on
    every row; it is taken over the folded table, which has at most one row
    per key.
    """
    distinct = distinct_states(states)
    folded = distinct.groupBy(*KEYS).agg(
        F.sum("tip_sum").alias("tip_sum"), F.sum("tip_count").alias("tip_count"),
        F.sum("trip_count").alias("trip_count"), F.max("batch_id").alias("_max_batch"))
    return (folded.withColumn("max_batch_id", F.max("_max_batch").over(Window.partitionBy()))
                  .drop("_max_batch"))


def live_states(compacted: DataFrame, later_states: DataFrame) -> DataFrame:
    """States a reader merges: the compacted rows plus later batches only.

    A replay of a batch at or below the compaction's ``max_batch_id`` is not
    counted again.  The watermark is one number, read once and pushed into
    the scan of the later states as a filter.
    """
    watermark = compacted.agg(F.max("max_batch_id")).first()[0]
    newer = distinct_states(later_states)
    if watermark is not None:
        newer = newer.where(F.col("batch_id") > F.lit(watermark))
    cols = KEYS + ["tip_sum", "tip_count", "trip_count"]
    return compacted.select(*cols).unionByName(newer.select(*cols))
