"""Answers from stored summaries against the station rows themselves."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.plans import dashboard, summaries
from farebox.plans.stations import clean_rows
from tests.conftest import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_summary_matches_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(summaries.dashboard_summary_job(spark, root), summaries.DASHBOARD_SUMMARY_SQL, root)


def test_dashboard_questions_from_the_summary(spark, odd):
    rows, summary = clean_rows(spark, odd), summaries.dashboard_summary_job(spark, odd)
    yearly = summaries.summary_level(summary, "year", "transport_type")
    assert_same_rows(yearly.select("year", "transport_type", "total_ridership").collect(), dashboard.yearly_by_mode(rows).collect())
    whole = summaries.summary_level(summary)
    assert_same_rows(whole.select("total_ridership", "rows").collect(), dashboard.total_riders(rows).collect())
    # Any selection of years and modes is a filter on one level.
    chosen = (F.col("year").isin(2021, 2023)) & F.col("transport_type").isin("subway", "ferry")
    picked = rows.withColumn("year", F.year("date")).filter(chosen)
    assert_same_rows(yearly.filter(chosen).agg(F.sum("total_ridership"), F.sum("rows")).collect(),
                     picked.agg(F.sum("ridership"), F.count("*")).collect())


def test_quartiles_of_periods_are_within_a_percent_of_rank(spark):
    made = np.random.default_rng(4)
    first = dt.date(2023, 1, 30)
    rows = [(mode, first + dt.timedelta(days=int(day)), float(v)) for mode, values in
            (("bus", made.lognormal(8, 1, 30_000)), ("ferry", made.integers(0, 9, 3000)), ("tram", [7.0]))
            for v, day in zip(values, made.integers(0, 40, len(values)))]
    table = spark.createDataFrame([*rows, ("bus", first, None), ("bus", first, math.nan)], "transport_type string, date date, ridership double")
    periods = [(first, first), (first, dt.date(2023, 3, 10)), (dt.date(2023, 2, 1), dt.date(2023, 2, 28)), (dt.date(2022, 1, 1), dt.date(2022, 1, 2))]
    found = summaries.period_box_stats(summaries.daily_sketches(table), spark.createDataFrame(periods, "period_start date, period_end date"))
    found = {(x.period_start, x.period_end, x.transport_type): x for x in found.collect()}
    groups = 0
    for start, end in periods:
        for mode in ("bus", "ferry", "tram"):
            values = sorted(v for m, day, v in rows if m == mode and start <= day <= end)
            if not values:
                assert (start, end, mode) not in found
                continue
            x, n, groups = found[start, end, mode], len(values), groups + 1
            assert (x.n, x.min, x.max) == (n, values[0], values[-1])
            for p, value in ((0.25, x.q1), (0.5, x.median), (0.75, x.q3)):
                low, high = (min(max(i, 1), n) for i in (math.floor(n * (p - 0.01) + 0.5), math.ceil(n * (p + 0.01) + 0.5)))
                assert values[low - 1] <= value <= values[high - 1]
    assert len(found) == groups


def test_calendar_periods():
    periods = summaries.calendar_periods(dt.date(2020, 1, 1), dt.date(2021, 12, 31))
    assert len(periods) == 27 and (dt.date(2020, 2, 1), dt.date(2020, 2, 29)) in periods
    assert (dt.date(2021, 1, 1), dt.date(2021, 12, 31)) in periods and periods[-1] == (dt.date(2020, 1, 1), dt.date(2021, 12, 31))
