"""Forecasts on series made up for the test, and their error on the stored feeds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from farebox.plans import feeds, forecasting
from farebox.plans.stations import clean_rows

FIRST = dt.date(2023, 1, 2)
SCHEMA = "operator_id bigint, transport_type string, date date, ridership double"


def series(operator, values):
    return [(operator, "bus", FIRST + dt.timedelta(days=i), float(v)) for i, v in enumerate(values) if v is not None]


def weeks(spark, rows):
    found = {}
    for x in forecasting.forecast_week(spark.createDataFrame(rows, SCHEMA)).orderBy("date").collect():
        found.setdefault((x.operator_id, x.part), []).append((x.actual, x.forecast))
    return found


def test_made_up_series(spark):
    pattern = [100, 110, 120, 130, 140, 50, 40]
    noisy = [v + (10 if week % 2 else -10) for week in range(20) for v in pattern]
    grown = [v + 100 * week for week in range(12) for v in pattern]
    gap = [*pattern, *pattern[:2], None, *pattern[3:]]
    found = weeks(spark, [*series(1, noisy), *series(2, grown), *series(3, gap), *series(4, [5]), *series(5, [-8] * 9), *series(6, [3, 4])])
    # Where weeks alternate, the average of an even number of them is best; where they grow, the last alone.
    assert [f for _, f in found[1, "test"]] == pattern and [f for _, f in found[1, "next"]] == pattern
    assert [f for _, f in found[2, "next"]] == grown[-7:] and [a for a, _ in found[2, "test"]] == grown[-7:]
    assert [f for _, f in found[2, "test"]] == grown[-14:-7]
    assert found[3, "test"][2] == (None, 120) and found[3, "next"][2] == (None, 120)
    assert found[4, "test"] == [(None, None)] * 6 + [(5, None)]
    assert [f for _, f in found[4, "next"]] == [5] * 7
    assert all(f == 0 for part in ("test", "next") for _, f in found[5, part])
    assert [f for _, f in found[6, "next"]] == [3.5] * 5 + [3, 4]
    assert all(len(x) == 7 for x in found.values()) and len(found) == 12


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_no_worse_than_repeating_the_week_before(spark, data_dir, scale):
    history = feeds.first_wins(feeds.strict_rows(spark, f"{data_dir}/{scale}")).checkpoint()
    forecasts = forecasting.forecast_week(history)
    error = forecasting.forecast_error(forecasts, history).first()
    # The smallest feeds have no series that counts.
    assert (error.days or scale == "sf0.001") and (error.forecast_error or 0) <= (error.repeated_error or 0)
    rows = forecasts.collect()
    assert len(rows) == 14 * history.select(*forecasting.SERIES).distinct().count()
    assert all(x.forecast is None or 0 <= x.forecast < math.inf for x in rows)


def test_missing_days_of_made_up_stations(spark):
    pattern = [100, 110, 120, 130, 140, 50, 40]
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    gone = {dt.date(2023, 1, 20), dt.date(2023, 2, 15)}
    rows = [(1, day, float(pattern[i % 7])) for i, day in enumerate(days) if day not in gone]
    rows += [(2, dt.date(2023, 3, 15), 9.0), (3, dt.date(2023, 3, 15), 9.0), (3, dt.date(2023, 3, 17), -5.0)]
    table = spark.createDataFrame(rows, "station_id bigint, date date, ridership double")
    found = {(x.station_id, x.date): (x.part, x.actual, x.estimate) for x in forecasting.estimate_missing_days(table).collect()}
    assert found == {
        (1, dt.date(2023, 1, 15)): ("test", 100.0, 100.0),
        (1, dt.date(2023, 1, 20)): ("missing", None, 50.0),
        (1, dt.date(2023, 2, 15)): ("missing", None, 130.0),
        (2, dt.date(2023, 3, 15)): ("test", 9.0, None),
        (3, dt.date(2023, 3, 15)): ("test", 9.0, 0.0),
        (3, dt.date(2023, 3, 16)): ("missing", None, 2.0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_no_worse_than_the_neighbouring_weeks(spark, data_dir, scale):
    clean = clean_rows(spark, f"{data_dir}/{scale}")
    error = forecasting.estimate_error(forecasting.estimate_missing_days(clean), clean).first()
    print(error)
    assert error.days and error.estimate_error <= error.neighbour_error


def test_missing_days_in_tasks_of_bounded_size(spark, tiny, monkeypatch):
    clean = clean_rows(spark, tiny)
    whole = sorted(forecasting.estimate_missing_days(clean).collect(), key=lambda x: (x.station_id, x.date))
    monkeypatch.setattr(forecasting, "ROWS_PER_TASK", 1000)
    cut = forecasting.estimate_missing_days(clean)
    # One exchange by station serves every window.
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(station_id" in plan and f", {1 + clean.count() // 1000})" in plan
    assert sorted(cut.collect(), key=lambda x: (x.station_id, x.date)) == whole
