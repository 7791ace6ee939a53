"""Feed landing, parsing and both conform policies, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from farebox.plans import feeds as f
from tests.conftest import assert_matches_sql

CASES = [
    (f.ingest_wide_feed_job, f.INGEST_WIDE_FEED_SQL),
    (f.ingest_terminal_feed_job, f.INGEST_TERMINAL_FEED_SQL),
    (f.parse_feed_dates_job, f.PARSE_FEED_DATES_SQL),
    (f.cast_counts_lenient_job, f.CAST_COUNTS_LENIENT_SQL),
    (f.cast_counts_strict_job, f.CAST_COUNTS_STRICT_SQL),
    (f.unpivot_wide_feed_job, f.UNPIVOT_WIDE_FEED_SQL),
    (f.union_feeds_job, f.UNION_FEEDS_SQL),
    (f.terminal_row_total_job, f.TERMINAL_ROW_TOTAL_SQL),
    (f.conform_strict_job, f.CONFORM_STRICT_SQL),
    (f.conform_lenient_job, f.CONFORM_LENIENT_SQL),
    (f.first_wins_by_key_job, f.FIRST_WINS_BY_KEY_SQL),
    (f.yearly_per_feed_job, f.YEARLY_PER_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)
