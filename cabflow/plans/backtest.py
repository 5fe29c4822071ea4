"""How the tip classifier does on trips later than those it learned from.

Training and test rows are always split by time, so no model is measured on
trips from the period it was fitted on.  Models are fitted side by side: the
jobs of one fit are short, and those of the others fill the cluster meanwhile.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import month_key, ntz_literal, round_half_even, sigmoid, tip_label
from cabflow.operators import gbt
from cabflow.operators.metrics import binary_metrics
from cabflow.operators.trees import FEATURES, TreeModel, logit
from cabflow.operators.windows import Lag, Rolling, time_windows
from cabflow.plans.features import ROLLING_WIDTH_SECONDS, TRIP_ORDER, rounded_trips, with_calendar
from cabflow.sources.sinks import stored
from cabflow.sources.tables import trips, trips_between, zones

FIRST_PICKUP, LAST_PICKUP = "2015-01-01", "2015-06-30"
TESTED_MONTHS = [201502, 201503, 201504, 201505, 201506]
TRAINED_UNTIL = "2015-05-01 00:00:00"
# Fixed, since no trips are held back from a fit to stop it early.
ROUNDS = 24
FEATURE_SETS = {
    "base": FEATURES,
    "windows": FEATURES + ["rolling_avg_tip_3h_prior", "prev_trip_distance"],
    "zone": FEATURES + ["airport_pickup"],
}


def labelled(trips_read: DataFrame, max_fare: float = 200.0) -> DataFrame:
    """Trips under the training set's fare rule, with its features and label beside their own columns."""
    t = rounded_trips(trips_read).where((F.col("fare_amount") > 0) & (F.col("fare_amount") < max_fare))
    return with_calendar(t).withColumn("target", tip_label("tip_amount", "fare_amount"))


def fitted_models(train: dict[object, tuple[DataFrame, list[str]]], rounds: int = ROUNDS) -> dict[object, TreeModel]:
    """A model per entry of ``train`` (rows, features), fitted side by side."""
    def fit(entry):
        name, (rows, features) = entry
        return name, gbt.boost(gbt.start_boosting(rows, features), rounds).model(str(name))

    with ThreadPool(len(train)) as pool:
        return dict(pool.map(fit, train.items()))


def measured(tests: dict[object, tuple[DataFrame, TreeModel, list[str]]], group: str) -> DataFrame:
    """Accuracy and exact AUC of each model on its test rows, by the entry's name."""
    scored = None
    for name, (rows, model, features) in tests.items():
        own = rows.select(F.lit(name).alias(group), "target", sigmoid(logit(model, features)).alias("probability"))
        scored = own if scored is None else scored.unionByName(own)
    return binary_metrics(scored, "probability", "target", threshold=0.5, group_cols=[group])


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month from February to June: a model of all earlier months, tested on that month.

    Returns month_key, train_rows, test_rows, test_positives, accuracy and
    roc_auc.  Rows with a NULL feature are left out.  A month without trips has
    no accuracy, and one without both classes no AUC.
    """
    rows = labelled(trips_between(spark, tables_dir, TRIP_ORDER, FIRST_PICKUP, LAST_PICKUP)).dropna(subset=FEATURES)
    rows = stored(rows.select(month_key("pickup_datetime").alias("month_key"), *FEATURES, "target"), "backtest_trips")
    models = fitted_models({m: (rows.where(F.col("month_key") < m), FEATURES) for m in TESTED_MONTHS})
    metrics = measured({m: (rows.where(F.col("month_key") == m), models[m], FEATURES) for m in TESTED_MONTHS}, "month_key")
    months = spark.createDataFrame([(m,) for m in TESTED_MONTHS], "tested int")
    now = F.col("month_key") == F.col("tested")
    counts = (months.join(rows.groupBy("month_key").agg(F.count("*").alias("rows"), F.sum("target").alias("positives")),
                          F.col("month_key") <= F.col("tested"), "left")
              .groupBy("tested").agg(*[F.coalesce(F.sum(F.when(wanted, F.col(c))), F.lit(0)).cast("long").alias(name)
                                       for name, wanted, c in [("train_rows", ~now, "rows"), ("test_rows", now, "rows"),
                                                               ("test_positives", now, "positives")]]))
    return (counts.withColumnRenamed("tested", "month_key").join(metrics, "month_key", "left")
            .select("month_key", "train_rows", "test_rows", "test_positives", "accuracy", "roc_auc"))


def feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and AUC on later trips with and without the engineered features.

    ``windows`` adds the tips of the three hours before and the previous trip's
    distance, ``zone`` whether the trip starts at an airport.  Every set sees
    the same rows: those with no NULL in any feature.  Trips up to May 1st train.
    """
    airports = zones(spark, tables_dir, ["zone_id", "zone_type"]).where(F.col("zone_type") == "Airport")
    windows = time_windows(
        trips(spark, tables_dir, [*TRIP_ORDER, "pickup_zone_id"]), "pickup_datetime",
        rollings=[Rolling("tip_amount", "rolling_avg_tip_3h_prior", ROLLING_WIDTH_SECONDS, exclude_current_second=True)],
        lags=[Lag("trip_distance", "prev_trip_distance", TRIP_ORDER, 0)])
    rows = (windows.where(F.col("pickup_datetime").between(ntz_literal(FIRST_PICKUP), ntz_literal(LAST_PICKUP)))
            .withColumn("rolling_avg_tip_3h_prior", round_half_even("rolling_avg_tip_3h_prior", 3))
            .withColumn("prev_trip_distance", round_half_even("prev_trip_distance", 2))
            .join(airports.select(F.col("zone_id").alias("pickup_zone_id"), F.lit(1).alias("airport_pickup")),
                  "pickup_zone_id", "left").fillna(0, ["airport_pickup"]))
    used = list(dict.fromkeys(f for features in FEATURE_SETS.values() for f in features))
    later = F.col("pickup_datetime") > ntz_literal(TRAINED_UNTIL)
    rows = stored(labelled(rows).dropna(subset=used).select(later.alias("later"), *used, "target"), "compared_trips")
    train, test = rows.where(~F.col("later")), rows.where("later")
    models = fitted_models({name: (train, features) for name, features in FEATURE_SETS.items()})
    metrics = measured({name: (test, models[name], features) for name, features in FEATURE_SETS.items()}, "feature_set")
    sizes = (train.count(), test.count())
    names = spark.createDataFrame([(name, *sizes) for name in FEATURE_SETS],
                                  "feature_set string, train_rows long, test_rows long")
    return (names.join(metrics, "feature_set", "left")
            .select("feature_set", "train_rows", "test_rows", "accuracy", "roc_auc"))
