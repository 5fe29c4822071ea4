"""Tip-model scoring jobs: logits in a query, top trips, batch predictions,
prediction summary, the join back to trips and calibration.

Scoring is a map-only stage (see ``cabflow.operators.trees``).  Batch
predictions go to a table partitioned by pickup month and run id; a rerun
with the same run id replaces its own partitions, so a stopped run that is
restarted writes each trip once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import (month_key, round_half_even, sigmoid, tip_label,
                               trip_fingerprint)
from cabflow.operators.trees import FEATURES, TreeModel, load_model, logit, with_model_features
from cabflow.plans.features import TRIP_ORDER
from cabflow.session import new_work_dir
from cabflow.sources.sinks import read_batches, write_batch
from cabflow.sources.tables import PREDICTION_SCHEMA, model_nodes, trips, trips_between

MODEL_NAME = "tip_classifier"
SCORING_START = "2015-01-01"
SCORING_END = "2015-06-30"


def tip_model(spark: SparkSession, tables_dir: str, name: str = MODEL_NAME) -> TreeModel:
    return load_model(model_nodes(spark, tables_dir), name)


def register_model(spark: SparkSession, store: str | None = None, name: str | None = None,
                   path: str | None = None, function_name: str | None = None) -> str:
    """Make a stored model callable from SQL; returns the SQL function name.

    The model is resolved by name through the store's manifest or directly
    by path.  The function takes the six features in model order and
    returns the logit, e.g. ``SELECT tip_classifier(hour, weekday, weekend,
    distance, passengers, fare)``.
    """
    from cabflow.operators.model_store import resolve_model
    from cabflow.operators.trees import register_sql_function

    nodes = resolve_model(spark, store, name=name, path=path)
    model_name = name or nodes.select("model_name").first()[0]
    return register_sql_function(spark, load_model(nodes, model_name), function_name)


def score(df: DataFrame, model: TreeModel, columns: list[str] | None = None) -> DataFrame:
    """Add ``logit`` and ``tip_probability``; NULL when a feature is NULL."""
    return (df.withColumn("logit", logit(model, columns or FEATURES))
              .withColumn("tip_probability", sigmoid("logit")))


def score_trips(df: DataFrame, model: TreeModel) -> DataFrame:
    """Score raw trips: calendar features from the pickup, stored amounts unrounded."""
    return score(with_model_features(df), model)


def trip_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw logit and tip probability of every trip under the stored model."""
    t = trips(spark, tables_dir, ["pickup_datetime", "trip_distance", "passenger_count",
                                  "fare_amount"])
    return score_trips(t, tip_model(spark, tables_dir)).select(
        "pickup_datetime", "trip_distance", "passenger_count", "fare_amount", "logit",
        "tip_probability")


def _display(df: DataFrame) -> DataFrame:
    return df.select(
        "pickup_datetime",
        round_half_even("trip_distance", 1).alias("distance"),
        round_half_even("fare_amount", 2).alias("fare"),
        round_half_even("tip_amount", 2).alias("tip"),
        round_half_even("tip_probability", 3).alias("tip_probability"),
        tip_label("tip_amount", "fare_amount").alias("actual"))


def _trip_order():
    return [F.col(c).asc_nulls_first() for c in TRIP_ORDER]


def score_one_trip(spark: SparkSession, tables_dir: str, start: str = "2015-01-15") -> DataFrame:
    """The first positive-fare trip from ``start`` in trip order, scored."""
    t = trips_between(spark, tables_dir, TRIP_ORDER, start).where(F.col("fare_amount") > 0)
    first = t.orderBy(*_trip_order()).limit(1)
    return _display(score_trips(first, tip_model(spark, tables_dir)))


def top_scored_trips(spark: SparkSession, tables_dir: str, start: str = "2015-01-15",
                     end: str = "2015-01-16", k: int = 10) -> DataFrame:
    """The ``k`` positive-fare trips in [start, end] with the highest rounded probability."""
    t = trips_between(spark, tables_dir, TRIP_ORDER, start, end).where(F.col("fare_amount") > 0)
    keyed = (score_trips(t, tip_model(spark, tables_dir))
             .where(F.col("tip_probability").isNotNull())
             .withColumn("_p3", round_half_even("tip_probability", 3)))
    top = keyed.orderBy(F.col("_p3").desc(), *_trip_order()).limit(k)
    return _display(top)


def prediction_rows(spark: SparkSession, tables_dir: str, model: TreeModel,
                    start: str = SCORING_START, end: str = SCORING_END) -> DataFrame:
    """Predictions of positive-fare trips in [start, end]: key, time, rounded float probability.

    Trips are put in the table's range partitions before they are scored:
    Spark samples rows to find the ranges, and would score those twice.
    """
    t = (trips_between(spark, tables_dir, ["pickup_datetime", "trip_distance", "passenger_count", "fare_amount"],
                       start, end).where(F.col("fare_amount") > 0)
         .repartitionByRange("pickup_datetime", trip_fingerprint()))
    scored = score_trips(t, model)
    return scored.select(
        trip_fingerprint().alias("trip_id"), "pickup_datetime",
        round_half_even("tip_probability", 4).cast("float").alias("tip_probability"),
        F.current_timestamp().alias("predicted_at"))


def write_predictions(predictions: DataFrame, table_path: str, run_id: str) -> None:
    """Append range-partitioned predictions under ``run_id``, by month, sorted by time and key."""
    write_batch(predictions.withColumn("month_key", month_key("pickup_datetime")),
                table_path, ["month_key"], "run_id", run_id,
                sort_cols=["pickup_datetime", "trip_id"], repartition=False)


def read_predictions(spark: SparkSession, table_path: str, run_id: str | None = None) -> DataFrame:
    """Rows as one run, or all runs, wrote them."""
    df = read_batches(spark, table_path, PREDICTION_SCHEMA, "month_key int, run_id string")
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    return df.select("trip_id", "pickup_datetime", "tip_probability", "predicted_at")


def run_batch_scoring(spark: SparkSession, tables_dir: str, table_path: str,
                      model_name: str = MODEL_NAME, start: str = SCORING_START,
                      end: str = SCORING_END, run_id: str | None = None) -> DataFrame:
    """Score and write one run; returns the rows written by that run."""
    run = run_id or f"{model_name}_{start}_{end}"
    model = tip_model(spark, tables_dir, model_name)
    write_predictions(prediction_rows(spark, tables_dir, model, start, end), table_path, run)
    return read_predictions(spark, table_path, run)


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every positive-fare trip of the scoring range into a fresh prediction table."""
    return run_batch_scoring(spark, tables_dir, new_work_dir(spark, "taxi_predictions"))


def summarise_predictions(preds: DataFrame) -> DataFrame:
    """Total, mean probability, and the count and share predicted positive."""
    p = F.col("tip_probability").cast("double")
    agg = preds.agg(F.count(F.lit(1)).alias("total"),
                    F.avg(p).alias("_avg"),
                    F.count(F.when(p > 0.5, 1)).alias("predicted_positive"))
    return agg.select(
        "total", round_half_even("_avg", 3).alias("avg_prob"), "predicted_positive",
        round_half_even(F.try_divide(F.col("predicted_positive").cast("double"),
                                     F.col("total").cast("double")), 3).alias("positive_rate"))


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarise_predictions(batch_scoring(spark, tables_dir))


def join_labels(preds: DataFrame, trip_rows: DataFrame) -> DataFrame:
    """Pair every prediction with every positive-fare trip whose fingerprint matches."""
    t = (trip_rows.where(F.col("fare_amount") > 0)
         .withColumn("trip_id", trip_fingerprint())
         .select("trip_id", "pickup_datetime", "trip_distance", "fare_amount",
                 tip_label("tip_amount", "fare_amount").alias("actual")))
    p = preds.select("trip_id", "tip_probability")
    return t.join(p, "trip_id", "inner").select(
        "pickup_datetime", "trip_distance", "fare_amount", "tip_probability", "actual")


def prediction_label_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = batch_scoring(spark, tables_dir)
    # Only trips inside the scored range can have a prediction.
    return join_labels(preds, trips_between(
        spark, tables_dir, ["pickup_datetime", "trip_distance", "fare_amount", "tip_amount"],
        SCORING_START, SCORING_END))


def calibrate(joined: DataFrame) -> DataFrame:
    """Trips and actual positive rate per probability bucket of width 0.1."""
    bucketed = joined.withColumn("prob_bucket", round_half_even("tip_probability", 1))
    return (bucketed.groupBy("prob_bucket")
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_half_even(F.avg(F.col("actual").cast("double")), 3)
                 .alias("actual_positive_rate"))
            .orderBy(F.col("prob_bucket").asc_nulls_last()))


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibrate(prediction_label_join(spark, tables_dir))


def daily_drift(joined: DataFrame) -> DataFrame:
    """Mean predicted probability and actual positive rate per pickup day; unscored rows are left out."""
    return (joined.where(F.col("tip_probability").isNotNull())
            .groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("tip_probability").cast("double")).alias("avg_probability"),
                 F.avg(F.col("actual").cast("double")).alias("actual_positive_rate")))


def scoring_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored predictions drift away from what happened, day by day."""
    return daily_drift(prediction_label_join(spark, tables_dir))


def duck_scored(input_sql: str, model: str = MODEL_NAME, feature_sql: str | None = None) -> str:
    """DuckDB CTEs ending in ``scored``: the input rows with logit and probability.

    The trees are walked node by node with a recursive CTE, independently of
    the compiled CASE expressions used by the Spark jobs.
    """
    feats = feature_sql or """
      CAST(hour(pickup_datetime) AS FLOAT), CAST(isodow(pickup_datetime) AS FLOAT),
      CAST(CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS FLOAT),
      CAST(trip_distance AS FLOAT), CAST(passenger_count AS FLOAT),
      CAST(fare_amount AS FLOAT)"""
    return f"""
WITH RECURSIVE
src AS (SELECT row_number() OVER () AS rid, s.* FROM ({input_sql}) s),
feats AS (
  SELECT rid, [{feats}] AS f
  FROM src
  WHERE trip_distance IS NOT NULL AND passenger_count IS NOT NULL AND fare_amount IS NOT NULL),
m AS (SELECT DISTINCT tree_id, node_id, feature, threshold, "left" AS l, "right" AS r,
             value, weight
      FROM tip_model_trees WHERE model_name = '{model}'),
walk(rid, tree_id, node_id) AS (
  SELECT feats.rid, t.tree_id, 0 FROM feats, (SELECT DISTINCT tree_id FROM m) t
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN n.threshold IS NULL THEN NULL
              WHEN fe.f[n.feature + 1] <= n.threshold THEN n.l ELSE n.r END
  FROM walk w JOIN m n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
       JOIN feats fe ON fe.rid = w.rid
  WHERE n.feature IS NOT NULL),
logits AS (
  SELECT w.rid,
         CASE WHEN count(n.value) = (SELECT count(DISTINCT tree_id) FROM m)
              THEN sum(n.weight * n.value) END AS logit
  FROM walk w JOIN m n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.rid),
scored AS (
  SELECT src.*, logits.logit, 1 / (1 + exp(-logits.logit)) AS tip_probability
  FROM src LEFT JOIN logits USING (rid))
"""


_TRIP_ORDER_SQL = ("pickup_datetime NULLS FIRST, trip_distance NULLS FIRST, "
                   "fare_amount NULLS FIRST, tip_amount NULLS FIRST, passenger_count NULLS FIRST")

_DISPLAY_SQL = """
SELECT pickup_datetime,
       round_even(CAST(trip_distance AS DOUBLE) * 10, 0) / 10 AS distance,
       round_even(CAST(fare_amount AS DOUBLE) * 100, 0) / 100 AS fare,
       round_even(CAST(tip_amount AS DOUBLE) * 100, 0) / 100 AS tip,
       round_even(tip_probability * 1000, 0) / 1000 AS tip_probability,
       CASE WHEN CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) > 0.2
            THEN 1 ELSE 0 END AS actual
FROM scored"""

TRIP_LOGITS_SQL = duck_scored("SELECT * FROM taxi_trips") + """
SELECT pickup_datetime, trip_distance, passenger_count, fare_amount, logit, tip_probability
FROM scored"""

SCORE_ONE_TRIP_SQL = duck_scored(f"""
SELECT * FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-15 00:00:00' AND fare_amount > 0
ORDER BY {_TRIP_ORDER_SQL} LIMIT 1""") + _DISPLAY_SQL

TOP_SCORED_TRIPS_SQL = duck_scored("""
SELECT * FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00'
                          AND TIMESTAMP '2015-01-16 00:00:00'
  AND fare_amount > 0""") + _DISPLAY_SQL + f"""
WHERE tip_probability IS NOT NULL
ORDER BY round_even(tip_probability * 1000, 0) DESC, {_TRIP_ORDER_SQL}
LIMIT 10"""

_PREDICTIONS_SQL = duck_scored("""
SELECT * FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-01 00:00:00'
                          AND TIMESTAMP '2015-06-30 00:00:00'
  AND fare_amount > 0""") + """,
preds AS (
  SELECT pickup_datetime, trip_distance, fare_amount,
         CAST(round_even(tip_probability * 10000, 0) / 10000 AS FLOAT) AS tip_probability
  FROM scored)"""

PREDICTION_SUMMARY_SQL = _PREDICTIONS_SQL + """
SELECT count(*) AS total,
       round_even(avg(CAST(tip_probability AS DOUBLE)) * 1000, 0) / 1000 AS avg_prob,
       count(*) FILTER (WHERE tip_probability > 0.5) AS predicted_positive,
       round_even(CAST(count(*) FILTER (WHERE tip_probability > 0.5) AS DOUBLE)
                  / nullif(count(*), 0) * 1000, 0) / 1000 AS positive_rate
FROM preds"""

_JOINED_SQL = """,
joined AS (
  SELECT t.pickup_datetime, t.trip_distance, t.fare_amount, p.tip_probability,
         CASE WHEN CAST(t.tip_amount AS DOUBLE) / CAST(t.fare_amount AS DOUBLE) > 0.2
              THEN 1 ELSE 0 END AS actual
  FROM taxi_trips t JOIN preds p
    ON t.pickup_datetime = p.pickup_datetime
   AND t.trip_distance IS NOT DISTINCT FROM p.trip_distance
   AND t.fare_amount IS NOT DISTINCT FROM p.fare_amount
  WHERE t.fare_amount > 0)"""

PREDICTION_LABEL_JOIN_SQL = _PREDICTIONS_SQL + _JOINED_SQL + """
SELECT * FROM joined"""

CALIBRATION_TABLE_SQL = _PREDICTIONS_SQL + _JOINED_SQL + """
SELECT round_even(CAST(tip_probability AS DOUBLE) * 10, 0) / 10 AS prob_bucket,
       count(*) AS trips,
       round_even(avg(CAST(actual AS DOUBLE)) * 1000, 0) / 1000 AS actual_positive_rate
FROM joined GROUP BY 1 ORDER BY 1 NULLS LAST"""

SCORING_DRIFT_SQL = _PREDICTIONS_SQL + _JOINED_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       avg(CAST(tip_probability AS DOUBLE)) AS avg_probability,
       avg(CAST(actual AS DOUBLE)) AS actual_positive_rate
FROM joined WHERE tip_probability IS NOT NULL GROUP BY 1"""
