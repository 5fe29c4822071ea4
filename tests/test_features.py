"""Trip feature jobs against their SQL statements, on the regular and odd tables."""

from __future__ import annotations

import pytest

from cabflow.plans import features as fx
from tests.compare import assert_matches_sql
from tests.conftest import data_dir, duck

CASES = [
    (fx.calendar_keys, fx.CALENDAR_KEYS_SQL),
    (fx.time_features, fx.TIME_FEATURES_SQL),
    (fx.rolling_tip_features, fx.ROLLING_TIP_FEATURES_SQL),
    (fx.rolling_tip_avg_all, fx.ROLLING_TIP_AVG_ALL_SQL),
    (fx.rolling_tip_avg_leak_free, fx.ROLLING_TIP_AVG_LEAK_FREE_SQL),
    (fx.previous_trip_features, fx.PREVIOUS_TRIP_FEATURES_SQL),
    (fx.previous_trip_distance_all, fx.PREVIOUS_TRIP_DISTANCE_ALL_SQL),
    (fx.feature_table, fx.FEATURE_TABLE_SQL),
    (fx.training_set, fx.TRAINING_SET_SQL),
    (fx.label_balance, fx.LABEL_BALANCE_SQL),
    (fx.trips_with_zones, fx.TRIPS_WITH_ZONES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    d = data_dir(tables)
    assert_matches_sql(job(spark, d), duck(d), sql)
