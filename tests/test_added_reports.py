"""Feed reconciliation, coverage, mode drift and reporting lag reports, against DuckDB statements and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farebox.plans import quality as q
from tests.conftest import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("job,sql", [(q.mode_dimension_drift_job, q.MODE_DIMENSION_DRIFT_SQL),
                                     (q.feed_station_coverage_job, q.FEED_STATION_COVERAGE_SQL),
                                     (q.reconcile_feed_vs_stations_job, q.RECONCILE_FEED_VS_STATIONS_SQL),
                                     (q.operator_ridership_anomalies_job, q.OPERATOR_RIDERSHIP_ANOMALIES_SQL)],
                         ids=["mode_dimension_drift", "feed_station_coverage", "reconcile_feed_vs_stations",
                              "operator_ridership_anomalies"])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


def test_reporting_lag_within_rank_bounds(spark, odd):
    got = {(r.operator_id, r.year, r.month): r for r in q.reporting_lag_job(spark, odd).collect()}
    lags = duckdb_rows("""
        SELECT operator_id, year(date), month(date),
               (epoch_us(reported_at) - (date_diff('day', DATE '1970-01-01', date) + 1) * 86400000000) / 3.6e9
        FROM (SELECT DISTINCT * FROM station_entries)""", odd)
    groups: dict = {}
    for op, y, m, h in lags:
        groups.setdefault((op, y, m), []).append(h)
    assert set(got) == set(groups)
    for key, hs in groups.items():
        xs = np.sort(np.array(hs))
        n = len(xs)
        row = got[key]
        assert row.rows == n and math.isclose(row.max_lag_hours, xs[-1], rel_tol=1e-9)
        for value, p in ((row.median_lag_hours, 0.5), (row.p95_lag_hours, 0.95)):
            lo = xs[max(0, math.floor(n * (p - 0.01)) - 1)]
            hi = xs[min(n - 1, math.ceil(n * (p + 0.01)))]
            assert lo - 1e-9 <= value <= hi + 1e-9


def test_anomaly_needs_history_and_spread(spark):
    import datetime as dt

    # Eight made-up Mondays of steady counts, then a spike and a repeat of the usual value.
    mondays = [dt.date(2021, 1, 4) + dt.timedelta(weeks=i) for i in range(10)]
    values = [100, 104, 98, 101, 99, 103, 97, 102, 400, 101]
    df = spark.createDataFrame([(1, "bus", d, float(v)) for d, v in zip(mondays, values)],
                               "operator_id bigint, transport_type string, date date, ridership double")
    got = q.ridership_anomalies(df).collect()
    assert [(r.date, r.ridership) for r in got] == [(mondays[8], 400.0)]
    assert got[0].baseline_median == 100.5
