"""Why a trip got its tip score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import round_half_even
from cabflow.operators.shapley import explain
from cabflow.operators.trees import FEATURES, with_model_features
from cabflow.plans.scoring import tip_model
from cabflow.sources.tables import trips, trips_between

STORED = ["pickup_datetime", "trip_distance", "passenger_count", "fare_amount"]


def score_explanation(spark: SparkSession, tables_dir: str, start: str = "2015-01-01", end: str = "2015-05-01",
                      max_fare: float = 200.0) -> DataFrame:
    """Every trip with the model's mean logit and how far each feature moved the trip's from it.

    The mean is taken over the trips that the training set selects.
    """
    fare = round_half_even("fare_amount", 2)
    background = trips_between(spark, tables_dir, STORED, start, end).where((fare > 0) & (fare < max_fare))
    found = explain(with_model_features(trips(spark, tables_dir, STORED)), with_model_features(background),
                    tip_model(spark, tables_dir))
    return found.select("pickup_datetime", "trip_distance", "passenger_count", "fare_amount", "base_logit",
                        *[F.col(f"{f}_effect") for f in FEATURES])
