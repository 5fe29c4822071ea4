"""Written tables stay readable when a write is empty or unfinished; distances and models have no special sizes."""

from __future__ import annotations

import pytest
from cabflow.operators.trees import load_model, logit
from cabflow.plans import scoring, zones
from cabflow.sources.sinks import read_current, replace_table, write_version
from cabflow.sources.tables import TREE_SCHEMA, ZONE_SCHEMA
from tests.conftest import data_dir


def test_summary_without_predictions(spark, scratch_dir):
    preds = scoring.run_batch_scoring(spark, data_dir("sf0.001"), f"{scratch_dir}/no_predictions",
                                      start="2031-01-01", end="2031-01-02")
    row = scoring.summarise_predictions(preds).first()
    assert (row["total"], row["predicted_positive"], row["avg_prob"]) == (0, 0, None)


def test_replacing_with_an_empty_table(spark, scratch_dir):
    path = f"{scratch_dir}/emptied"
    replace_table(spark.range(3), path)
    replace_table(spark.range(0), path)
    assert read_current(spark, path).count() == 0


def test_unpublished_version_is_invisible(spark, scratch_dir):
    path = f"{scratch_dir}/unpublished"
    replace_table(spark.range(3), path)
    write_version(spark.range(9), path)
    assert read_current(spark, path).count() == 3


def test_zone_load_keeps_rejected_rows(spark, scratch_dir):
    rows = [(1, "A", "b", "t", [1.0, 0.0]), (2, "B", "b", "t", [1.0]), (3, None, "b", "t", [1.0, 0.0])]
    schema = ZONE_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">")
    path = f"{scratch_dir}/loaded_zones"
    accepted, _ = zones.load_zones(spark.createDataFrame(rows, schema), path, dim=2)
    assert [r["zone_id"] for r in accepted.collect()] == [1]
    stored = read_current(spark, f"{path}_quarantine")
    assert {(r["zone_id"], r["reason"]) for r in stored.collect()} == {(2, "length"), (3, "null")}


def _chain(depth: int, loop: bool = False):
    """A tree that sends small values of feature 3 ever deeper."""
    rows = []
    for i in range(depth):
        rows.append(("deep", 0, 2 * i, 3, float(depth - i), 0 if loop and i == depth - 1 else 2 * i + 2, 2 * i + 1,
                     None, 1.0))
        rows.append(("deep", 0, 2 * i + 1, None, None, None, None, float(i), 1.0))
    return rows + [("deep", 0, 2 * depth, None, None, None, None, -1.0, 1.0)]


def test_cyclic_tree_is_refused(spark):
    nodes = spark.createDataFrame(_chain(3, loop=True), TREE_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">"))
    with pytest.raises(ValueError):
        logit(load_model(nodes, "deep"))
