"""Loading: fingerprints, decisions, inserts, reloads, upserts and the replay, against DuckDB statements."""

from __future__ import annotations

import pytest

from farebox.plans import loading as ld
from farebox.plans import schedule
from tests.conftest import assert_matches_sql

CASES = [
    (ld.table_fingerprint_job, ld.TABLE_FINGERPRINT_SQL),
    (ld.load_decision_job, ld.LOAD_DECISION_SQL),
    (ld.operator_load_decisions_job, ld.OPERATOR_LOAD_DECISIONS_SQL),
    (ld.incremental_delta_job, ld.INCREMENTAL_DELTA_SQL),
    (ld.insert_new_daily_rows_job, ld.INSERT_NEW_DAILY_ROWS_SQL),
    (ld.full_reload_daily_job, ld.FULL_RELOAD_DAILY_SQL),
    (ld.load_daily_tables_job, ld.LOAD_DAILY_TABLES_SQL),
    (ld.table_row_counts_job, ld.TABLE_ROW_COUNTS_SQL),
    (ld.refresh_all_tables_job, ld.REFRESH_ALL_TABLES_SQL),
    (ld.upsert_yearly_totals_job, ld.UPSERT_YEARLY_TOTALS_SQL),
    (schedule.replay_fetch_loads_job, ld.FULL_RELOAD_DAILY_SQL),
    (ld.kpi_summary_job, ld.KPI_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)
