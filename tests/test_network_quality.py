"""Per-operator, per-station and data-quality reports, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from farebox.plans import network as n
from farebox.plans import quality as q
from farebox.plans import stations as s
from tests.conftest import assert_matches_sql

CASES = [
    (n.operator_yearly_by_mode_job, n.OPERATOR_YEARLY_BY_MODE_SQL),
    (n.station_peak_days_job, n.STATION_PEAK_DAYS_SQL),
    (n.top_stations_per_mode_year_job, n.TOP_STATIONS_PER_MODE_YEAR_SQL),
    (n.operator_mode_share_job, n.OPERATOR_MODE_SHARE_SQL),
    (n.station_weekday_weekend_job, n.STATION_WEEKDAY_WEEKEND_SQL),
    (n.station_yoy_change_job, n.STATION_YOY_CHANGE_SQL),
    (n.operator_box_outliers_job, n.OPERATOR_BOX_OUTLIERS_SQL),
    (n.operator_kpis_job, n.OPERATOR_KPIS_SQL),
    (n.operator_month_matrix_job, n.OPERATOR_MONTH_MATRIX_SQL),
    (n.operator_daily_from_stations_job, n.OPERATOR_DAILY_FROM_STATIONS_SQL),
    (n.station_mode_changes_job, n.STATION_MODE_CHANGES_SQL),
    (q.clean_station_entries_job, s.CLEAN_STATION_ENTRIES_SQL),
    (q.clean_rejects_summary_job, s.REJECT_SUMMARY_SQL),
    (q.drop_null_rows_job, q.DROP_NULL_ROWS_SQL),
    (q.dedupe_exact_rows_job, q.DEDUPE_EXACT_ROWS_SQL),
    (q.normalize_mode_text_job, q.NORMALIZE_MODE_TEXT_SQL),
    (q.orphan_station_entries_job, q.ORPHAN_STATION_ENTRIES_SQL),
    (q.late_arrival_report_job, q.LATE_ARRIVAL_REPORT_SQL),
    (q.correction_history_job, q.CORRECTION_HISTORY_SQL),
    (q.feed_coverage_gaps_job, q.FEED_COVERAGE_GAPS_SQL),
    (q.constraint_violations_job, q.CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)
