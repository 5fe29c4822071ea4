"""Feature-store and scoring jobs against their SQL statements."""

from __future__ import annotations

import pytest

from cabflow.plans import feature_store as fs
from cabflow.plans import scoring as sc
from tests.compare import assert_matches_sql
from tests.conftest import data_dir, duck

CASES = [
    (fs.agg_state_build, fs.AGG_STATE_BUILD_SQL, False),
    (fs.agg_state_merge, fs.AGG_STATE_MERGE_SQL, False),
    (fs.hourly_feature_store, fs.HOURLY_FEATURE_STORE_SQL, True),
    (fs.agg_state_compact, fs.AGG_STATE_COMPACT_SQL, False),
    (fs.hourly_tip_rollup_by_zone, fs.HOURLY_TIP_ROLLUP_BY_ZONE_SQL, False),
    (sc.trip_logits, sc.TRIP_LOGITS_SQL, False),
    (sc.score_one_trip, sc.SCORE_ONE_TRIP_SQL, False),
    (sc.top_scored_trips, sc.TOP_SCORED_TRIPS_SQL, True),
    (sc.prediction_summary, sc.PREDICTION_SUMMARY_SQL, False),
    (sc.prediction_label_join, sc.PREDICTION_LABEL_JOIN_SQL, False),
    (sc.calibration_table, sc.CALIBRATION_TABLE_SQL, True),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql, ordered):
    d = data_dir(tables)
    assert_matches_sql(job(spark, d), duck(d), sql, ordered=ordered)
