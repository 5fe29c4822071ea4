"""Boosting that goes on from an earlier fit, leaf masks, and tests on later trips."""

from __future__ import annotations

import numpy as np
import pytest
from cabflow.operators.trees import FlatModel, Tree, TreeModel
from cabflow.plans.features import training_set
from tests.conftest import data_dir

FEATURES = ["hour_of_day", "trip_distance", "fare_amount"]


@pytest.fixture(scope="module")
def rows(spark):
    return training_set(spark, data_dir("sf0.001")).dropna().persist()


def test_leaf_masks_equal_walking(spark):
    draw = np.random.default_rng(4)

    def grown(nodes, depth):
        own = len(nodes)
        nodes[own] = (None, None, None, None, float(draw.normal()))
        if depth and draw.random() < 0.9:
            f, t = int(draw.integers(0, 3)), float(np.float32(draw.integers(0, 9)))
            nodes[own] = ()
            left, right = grown(nodes, depth - 1), grown(nodes, depth - 1)
            nodes[own] = (f, t, left if draw.random() < 0.97 else None, right, None)
        return own

    trees = [Tree(i, 0.3, {}) for i in range(40)]
    for t in trees:
        grown(t.nodes, 6)
    flat = FlatModel(TreeModel("m", trees), 3)
    x = draw.integers(-1, 11, (500, 3)).astype(np.float32)
    assert flat.masks is not None
    assert np.array_equal(flat.tree_values(x), flat._walked(x), equal_nan=True)
