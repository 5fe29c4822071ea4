"""Laws of the aggregate-state table: merging, compaction, later batches and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.operators import aggstate
from cabflow.plans import feature_store as fs
from cabflow.sources.sinks import read_current
from cabflow.sources.tables import states
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_example(spark):
    rows = [(1, 0, 1, 1.0, 1, 1), (2, 0, 1, 11.0, 3, 3)]
    df = spark.createDataFrame(rows, "batch_id long, hour_of_day smallint, day_of_week smallint, "
                                     "tip_sum double, tip_count long, trip_count long")
    r = aggstate.merge_states(df).first()
    assert r["avg_tip"] == 3.0 and r["trip_count"] == 4


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_compaction_laws(spark, scratch_dir, tables):
    d = data_dir(tables)
    stored = states(spark, d)
    path = f"{scratch_dir}/compact_{tables}"
    compacted = fs.compact_state_table(stored, path)
    cols = aggstate.KEYS + ["tip_sum", "tip_count", "trip_count"]
    assert _rows(aggstate.finalise(aggstate.fold_states(compacted.select(*cols)))) == \
        _rows(aggstate.merge_states(stored))
    assert _rows(aggstate.merge_states(compacted)) == _rows(aggstate.merge_states(stored))
    again = fs.compact_state_table(read_current(spark, path), path)
    assert _rows(again) == _rows(compacted)
    watermark = compacted.first()["max_batch_id"]

    later = (stored.where(F.col("batch_id") == watermark)
             .withColumn("batch_id", F.col("batch_id") + 1000))
    replay = stored.where(F.col("batch_id") <= watermark)
    merged = fs.finalised_after_compaction(spark, path, later.unionByName(replay))
    expected = aggstate.merge_states(stored.unionByName(later))
    assert _rows(merged) == _rows(expected)
