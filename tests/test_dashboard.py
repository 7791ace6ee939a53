"""The dashboard questions over clean station rows, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from farebox.plans import dashboard as d
from farebox.plans import stations as s
from tests.conftest import assert_matches_sql

CASES = [
    (s.clean_rows, s.CLEAN_STATION_ENTRIES_SQL),
    (d.yearly_by_mode_job, d.YEARLY_BY_MODE_SQL),
    (d.total_riders_job, d.TOTAL_RIDERS_SQL),
    (d.avg_daily_riders_job, d.AVG_DAILY_RIDERS_SQL),
    (d.daily_trend_job, d.DAILY_TREND_SQL),
    (d.weekday_weekend_avg_job, d.WEEKDAY_WEEKEND_AVG_SQL),
    (d.box_stats_job, d.BOX_STATS_SQL),
    (d.box_outliers_job, d.BOX_OUTLIERS_SQL),
    (d.monthly_totals_job, d.MONTHLY_TOTALS_SQL),
    (d.mode_share_job, d.MODE_SHARE_SQL),
    (d.peak_row_job, d.PEAK_ROW_SQL),
    (d.top_mode_job, d.TOP_MODE_SQL),
    (d.browse_rows_job, d.BROWSE_ROWS_SQL),
    (d.year_month_matrix_job, d.YEAR_MONTH_MATRIX_SQL),
    (d.kpi_report_text_job, d.KPI_REPORT_TEXT_SQL),
    (d.filter_selection_job, d.FILTER_SELECTION_SQL),
    (d.search_mode_job, d.SEARCH_MODE_SQL),
    (d.filter_date_range_job, d.FILTER_DATE_RANGE_SQL),
    (d.avg_by_month_job, d.AVG_BY_MONTH_SQL),
    (d.yoy_change_job, d.YOY_CHANGE_SQL),
    (d.distinct_years_modes_job, d.DISTINCT_YEARS_MODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)
