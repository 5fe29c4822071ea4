"""Score explanations against all orders of the features, on made-up rows."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.operators.shapley import explain, open_patterns
from cabflow.operators.trees import FlatModel, Tree, TreeModel, logit, with_model_features
from cabflow.plans.explanations import score_explanation
from cabflow.plans.scoring import tip_model
from cabflow.sources.tables import trips
from tests.conftest import data_dir

NAMES = ["a", "b", "c"]
MODEL = TreeModel("m", [
    Tree(0, 0.5, {0: (0, 2.0, 1, 2, None), 1: (1, 5.0, 3, 4, None), 2: (0, 4.0, 5, 6, None),
                  **{i: (None, None, None, None, float(i)) for i in (3, 4, 5, 6)}}),
    Tree(1, 1.0, {0: (2, 1.0, 1, 2, None), 1: (None, None, None, None, -2.0), 2: (None, None, None, None, 3.0)}),
])


def test_leaves_are_looked_at_once_for_rows_that_no_split_tells_apart():
    x = np.random.default_rng(3).uniform(0, 8, (5000, 3)).astype(np.float32)
    cells = [(len(pattern), len(cell)) for _, pattern, cell in open_patterns(FlatModel(MODEL, 3), x)]
    assert cells == [(6, 5000), (2, 5000)]


def test_effects_equal_the_mean_over_all_orders(spark):
    draw = np.random.default_rng(2)
    rows, background = (draw.integers(0, 8, (n, 3)).astype(np.float32) for n in (12, 9))
    table = lambda x: spark.createDataFrame([tuple(map(float, r)) for r in x], "a float, b float, c float")
    gone = spark.createDataFrame([(None, 1.0, 1.0)], "a float, b float, c float")
    found = explain(table(rows).unionByName(gone), table(background).unionByName(gone), MODEL, NAMES).collect()
    flat = FlatModel(MODEL, 3)

    def mean(row, known):
        mixed = background.copy()
        mixed[:, list(known)] = row[list(known)]
        return flat.tree_values(mixed).sum(1).mean()

    for row, got in zip(rows, found):
        effects = np.zeros(3)
        for order in permutations(range(3)):
            for i, f in enumerate(order):
                effects[f] += (mean(row, order[:i + 1]) - mean(row, order[:i])) / 6
        assert [got[f"{n}_effect"] for n in NAMES] == pytest.approx(effects.tolist(), abs=1e-12)
        assert got["base_logit"] == pytest.approx(mean(row, ()))
    assert found[-1]["a_effect"] is None and found[-1]["base_logit"] is not None
    assert explain(table(rows), gone, MODEL, NAMES).where("base_logit is null and a_effect is null").count() == len(rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_base_and_effects_add_up_to_the_logit(spark, tables):
    explained = score_explanation(spark, data_dir(tables))
    model = tip_model(spark, data_dir(tables))
    total = sum((F.col(c) for c in explained.columns if c.endswith("_effect")), F.col("base_logit"))
    rows = with_model_features(explained).select(total.alias("total"), logit(model).alias("logit")).collect()
    assert len(rows) == trips(spark, data_dir(tables)).count()
    assert all(r["total"] is None or abs(r["total"] - r["logit"]) < 1e-9 for r in rows)
    if tables == "sf0.001":  # the other table's model lacks leaves
        assert all(r["total"] is not None or r["logit"] is None for r in rows)
