"""Upkeep of stored predictions: a month scored anew, and probabilities corrected to true rates."""

from __future__ import annotations

from calendar import monthrange

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import scoring
from cabflow.session import new_work_dir
from cabflow.sources.sinks import (current_version, read_batches, read_current, read_version, replace_table, stored,
                                   write_version)
from cabflow.sources.tables import PREDICTION_SCHEMA

PREDICTION_COLUMNS = [f.name for f in PREDICTION_SCHEMA.fields]
REPLACED_SCHEMA = "month_key int, version long, runs array<string>"


def _replaced_months(spark: SparkSession, table_path: str) -> list:
    """One row per month that was scored anew: its version, and the runs that it replaces."""
    if current_version(spark, f"{table_path}_replaced") is None:
        return []
    return read_current(spark, f"{table_path}_replaced").collect()


def current_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """The prediction table as it stands, with replaced months read from their newest version.

    Runs added to a month after it was replaced count as well.
    """
    rows = read_batches(spark, table_path, PREDICTION_SCHEMA, "month_key int, run_id string")
    months = _replaced_months(spark, table_path)
    for month in months:
        rows = rows.where((F.col("month_key") != month["month_key"]) | ~F.col("run_id").isin(month["runs"]))
    rows = rows.select(PREDICTION_COLUMNS)
    for month in months:
        rows = rows.unionByName(read_version(spark, f"{table_path}_months", month["version"], PREDICTION_SCHEMA))
    return rows


def backfill_month(spark: SparkSession, tables_dir: str, table_path: str, year: int, month: int,
                   model_name: str) -> None:
    """Score one month's trips with another model and replace that month's predictions.

    Only the month's trips are read and only its predictions are written.  They
    become visible at once, when they are complete; until then readers see
    the old ones.  A rerun replaces the month again.
    """
    key = year * 100 + month
    first, last = f"{year}-{month:02}-01", f"{year}-{month:02}-{monthrange(year, month)[1]} 23:59:59.999999"
    fresh = scoring.prediction_rows(spark, tables_dir, scoring.tip_model(spark, tables_dir, model_name),
                                    max(first, scoring.SCORING_START), min(last, scoring.SCORING_END))
    version = write_version(fresh.sortWithinPartitions("pickup_datetime", "trip_id"), f"{table_path}_months")
    runs = (read_batches(spark, table_path, PREDICTION_SCHEMA, "month_key int, run_id string")
            .where(F.col("month_key") == key).select("run_id").distinct().collect())
    others = [tuple(r) for r in _replaced_months(spark, table_path) if r["month_key"] != key]
    replace_table(spark.createDataFrame([*others, (key, version, [r["run_id"] for r in runs])], REPLACED_SCHEMA),
                  f"{table_path}_replaced")


def prediction_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction table after May 2015 was scored anew with the earlier model."""
    table_path = f"{new_work_dir(spark, 'prediction_backfill')}/taxi_predictions"
    scoring.run_batch_scoring(spark, tables_dir, table_path)
    backfill_month(spark, tables_dir, table_path, 2015, 5, "tip_classifier_v0")
    return current_predictions(spark, table_path)


def recalibrate(joined: DataFrame, correction_path: str) -> DataFrame:
    """Actual and corrected rate of every stored probability; the correction is saved for later scoring.

    The correction is the never-falling function with the least squared error
    over all rows of ``joined(tip_probability, actual)``.  Rows are first
    added up per probability: probabilities are stored with four decimals, so
    at most 10,001 sums reach the fit, however many trips there are.
    """
    rates = stored(joined.where(F.col("tip_probability").isNotNull()).groupBy("tip_probability")
                   .agg(F.count(F.lit(1)).alias("trips"), F.avg(F.col("actual").cast("double")).alias("actual_positive_rate"))
                   .withColumn("probability", F.col("tip_probability").cast("double")), "probability_rates")
    correction = IsotonicRegression(featuresCol="probability", labelCol="actual_positive_rate", weightCol="trips",
                                    predictionCol="calibrated_probability").fit(rates)
    correction.save(correction_path)
    return correction.transform(rates).select("tip_probability", "trips", "actual_positive_rate",
                                              "calibrated_probability")


def probability_recalibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correction of the stored tip probabilities, saved under the model's name."""
    return recalibrate(scoring.prediction_label_join(spark, tables_dir),
                       f"{new_work_dir(spark, 'corrections')}/{scoring.MODEL_NAME}")
