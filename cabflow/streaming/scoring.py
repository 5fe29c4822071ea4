"""Continuous scoring: predictions appended as trips arrive.

The model is resolved once when the stream starts; every micro-batch is
filtered and scored exactly as batch scoring does and appended to the
month-partitioned prediction table under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import month_key, round_half_even, time_range, trip_fingerprint
from cabflow.operators.trees import TreeModel
from cabflow.plans.scoring import (MODEL_NAME, SCORING_END, SCORING_START, read_predictions,
                                   score_trips, tip_model)
from cabflow.session import new_work_dir
from cabflow.sources.sinks import write_batch
from cabflow.streaming.feeds import run_until_caught_up, table_feed


def score_batch(batch: DataFrame, model: TreeModel, start: str, end: str) -> DataFrame:
    t = batch.where(time_range("pickup_datetime", start, end) & (F.col("fare_amount") > 0))
    return score_trips(t, model).select(
        trip_fingerprint().alias("trip_id"), "pickup_datetime",
        round_half_even("tip_probability", 4).cast("float").alias("tip_probability"),
        F.current_timestamp().alias("predicted_at"))


def score_stream(stream: DataFrame, model: TreeModel, predictions_path: str, checkpoint: str,
                 start: str = SCORING_START, end: str = SCORING_END) -> None:
    def process(df: DataFrame, batch_id: int) -> None:
        preds = score_batch(df, model, start, end)
        write_batch(preds.withColumn("month_key", month_key("pickup_datetime")),
                    predictions_path, ["month_key"], "batch_id", int(batch_id),
                    sort_cols=["pickup_datetime", "trip_id"])

    run_until_caught_up(stream, process, checkpoint)


def streaming_trip_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the trip feed into a fresh prediction table; return the predictions."""
    work = new_work_dir(spark, "streaming_trip_scoring")
    model = tip_model(spark, tables_dir, MODEL_NAME)
    score_stream(table_feed(spark, tables_dir), model, f"{work}/predictions",
                 f"{work}/checkpoint")
    return read_predictions(spark, f"{work}/predictions")
