"""Months scored anew, and probabilities corrected to true rates."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from cabflow.functions import month_key
from cabflow.plans import prediction_upkeep as upkeep
from cabflow.plans import scoring
from tests.conftest import data_dir

JOINED = "tip_probability float, actual int"


def test_correction_equals_its_definition(spark, scratch_dir):
    rng = np.random.default_rng(3)
    rows = [(float(p) / 40, int(rng.random() < p / 60)) for p in rng.integers(0, 40, 300)] + [(None, 1)]
    out = upkeep.recalibrate(spark.createDataFrame(rows, JOINED), f"{scratch_dir}/correction").orderBy("tip_probability").collect()
    n = np.array([r["trips"] for r in out])
    rate = np.array([r["actual_positive_rate"] for r in out])
    mean = lambda j, k: (n[j:k + 1] * rate[j:k + 1]).sum() / n[j:k + 1].sum()
    # The highest over all starts of the lowest mean over all ends.
    best = [max(min(mean(j, k) for k in range(i, len(n))) for j in range(i + 1)) for i in range(len(n))]
    assert n.sum() == 300
    assert np.allclose([r["calibrated_probability"] for r in out], best, atol=1e-12)
    assert IsotonicRegressionModel.load(f"{scratch_dir}/correction").predict(1.0) == out[-1]["calibrated_probability"]


def test_correction_pools_falling_rates(spark, scratch_dir):
    rows = spark.createDataFrame([(0.1, 1), (0.2, 0), (0.3, 1)], JOINED)
    out = upkeep.recalibrate(rows, f"{scratch_dir}/pooled").orderBy("tip_probability").collect()
    assert [r["calibrated_probability"] for r in out] == [0.5, 0.5, 1.0]
    assert upkeep.recalibrate(rows.where("false"), f"{scratch_dir}/none").count() == 0


def test_backfill_replaces_one_month(spark, scratch_dir):
    source, table = data_dir("sf0.001"), f"{scratch_dir}/backfilled"
    rows = lambda df: sorted(map(str, df.collect()))
    may = month_key("pickup_datetime") == 201505
    before = scoring.run_batch_scoring(spark, source, table)
    assert rows(upkeep.current_predictions(spark, table)) == rows(before)
    for _ in range(2):
        upkeep.backfill_month(spark, source, table, 2015, 5, "tip_classifier_v0")
        after = upkeep.current_predictions(spark, table)
        assert rows(after.where(~may)) == rows(before.where(~may))
        other = scoring.prediction_rows(spark, source, scoring.tip_model(spark, source, "tip_classifier_v0"))
        assert rows(after.where(may).drop("predicted_at")) == rows(other.where(may).drop("predicted_at"))
    scoring.write_predictions(before.where(may).withColumn("predicted_at", F.current_timestamp()), table, "later")
    assert upkeep.current_predictions(spark, table).where(may).count() == 2 * before.where(may).count()
