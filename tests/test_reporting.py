"""Reporting completeness, late changes and value history, against DuckDB and rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import reporting as r
from farebox.sources.feeds import TERMINAL_LANDED_SCHEMA, WIDE_LANDED_SCHEMA
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (r.late_report_impact_job, r.LATE_REPORT_IMPACT_SQL),
    (r.station_reporting_completeness_job, r.STATION_REPORTING_COMPLETENESS_SQL),
    (r.feed_value_history_job, r.FEED_VALUE_HISTORY_SQL),
], ids=["late_report_impact", "station_reporting_completeness", "feed_value_history"])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


def test_late_reports_change_totals(spark):
    day = dt.date(2021, 3, 1)
    rows = [(1, day, 30.0, dt.datetime(2021, 3, 2)), (1, day, 10.0, dt.datetime(2021, 3, 9)),
            (1, day + dt.timedelta(1), 60.0, dt.datetime(2021, 3, 9, 23))]
    clean = spark.createDataFrame(rows, "operator_id long, date date, ridership double, reported_at timestamp")
    assert [tuple(x) for x in r.late_report_impact(clean).collect()] == [(1, day, 2, 1, 90.0, 100.0, 5.0, 10.0, 10.0)]


def test_open_stations_that_reported(spark):
    first, last = dt.date(2021, 1, 30), dt.date(2021, 2, 2)
    stations = spark.createDataFrame([(1, 7, dt.date(2000, 1, 1), None), (2, 7, dt.date(2021, 1, 31), dt.date(2021, 2, 1)),
                                      (3, 7, None, None)],
                                     "station_id long, operator_id long, opened_on date, closed_on date")
    reports = [(1, dt.date(2021, 1, 31)), (1, dt.date(2021, 1, 31)), (2, dt.date(2021, 2, 1)), (9, first), (1, last)]
    entries = spark.createDataFrame(reports, "station_id long, date date")
    got = sorted(map(tuple, r.reporting_completeness(entries, stations, first, last).collect()))
    assert got == [(7, dt.date(2021, 1, 1), 2, 3, 1, 0.25, 0.0), (7, dt.date(2021, 2, 1), 2, 2, 1, 0.5, 0.0)]


def test_a_value_that_returns_is_a_new_version(spark):
    def at(hour):
        return dt.datetime(2021, 1, 2, hour)

    counts = [(1, "5", "1", 1), (2, "5.0", "1", 2), (3, "6", "1", 3), (4, "7", "1", 3), (5, "5", None, 4), (6, "5", "1", 5)]
    wide = spark.createDataFrame([(p, 7, "2021-01-01", s, b, at(h)) for p, s, b, h in counts], WIDE_LANDED_SCHEMA)
    terminal = spark.createDataFrame([(1, 7, "2021-01-01T12:00:00.000", "1", "1", "ferry", at(1)),
                                      (2, 7, "2021-01-01T00:00:00.000", "2", "1", "ferry", at(2))], TERMINAL_LANDED_SCHEMA)
    got = sorted(tuple(x)[2:] for x in r.feed_value_history(wide, terminal).collect())
    assert got == [("bus", 1, 1.0, at(1), None), ("ferry", 1, 3.0, at(2), None), ("subway", 1, 5.0, at(1), at(3)),
                   ("subway", 2, 7.0, at(3), at(5)), ("subway", 3, 5.0, at(5), None)]
