"""Strict and lenient conforming, cleaning and text rules on small rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.dates import day_type, is_late, parse_feed_timestamp
from farebox.functions.numbers import to_number_lenient, to_number_strict
from farebox.functions.text import normalize_mode
from farebox.operators import cleaning
from farebox.plans import dashboard, feeds, loading
from farebox.sources import feeds as landing
from tests.conftest import assert_same_rows

WIDE = [  # _pos, date, subway, bus
    (1, "2019-12-31T00:00:00.000", "900", "90"), (2, "2020-01-01T00:00:00.000", "1000", "400"),
    (3, "2020-01-01T00:00:00.000", "1000", "400"), (4, "2020-01-04T00:00:00.000", "500", "200"),
    (5, "2020-01-04T00:00:00.000", "550", "250"), (6, "2020-01-05T00:00:00.000", "450", None),
    (7, "2020-02-29T00:00:00.000", "600", "300"), (8, "2024-12-31T00:00:00.000", "1000", "500"),
    (9, "2025-01-01T00:00:00.000", "700", "350")]
TERMINAL = [  # _pos, date, whitehall, stgeorge
    (1, "2019-12-31T00:00:00.000", "5", "5"), (2, "2020-01-01T00:00:00.000", "30", "20"),
    (3, "2020-01-01T00:00:00.000", "30", "20"), (4, "2020-01-04T00:00:00.000", "10", None),
    (5, "2020-01-05T00:00:00.000", None, None), (6, "2020-02-29T00:00:00.000", "15", "10"),
    (7, "2024-12-31T00:00:00.000", "40", "35"), (8, "2024-12-31T00:00:00.000", "35", "40")]
FETCHED = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)


@pytest.fixture()
def feeds_small(spark):
    wide = spark.createDataFrame([(p, 1, d, s, b, FETCHED) for p, d, s, b in WIDE],
                                 "_pos long, operator_id long, date string, subways_total_estimated_ridership string,"
                                 " buses_total_estimated_ridersip string, fetched_at timestamp")
    # Upstream header spelling: spaces and capitals, normalized on landing.
    terminal = spark.createDataFrame([(p, 1, d, w, s, FETCHED) for p, d, w, s in TERMINAL],
                                     "_pos long, operator_id long, Date string, ` Whitehall Terminal` string,"
                                     " `StGeorge Terminal` string, fetched_at timestamp")
    return landing.land_wide_feed(wide), landing.land_terminal_feed(terminal)


def _loaded(rows):
    daily = loading.incoming_daily(rows)
    return daily.withColumn("ridership", F.col("ridership").cast("double"))


def test_strict_and_lenient_give_their_documented_answers(spark, feeds_small):
    wide, terminal = feeds_small
    strict, lenient = feeds.conform_strict(wide, terminal), feeds.conform_lenient(wide, terminal)
    assert strict.count() == 14 and lenient.count() == 15
    s_daily, l_daily = _loaded(strict), _loaded(lenient)
    assert s_daily.count() == 11 and l_daily.count() == 13
    yearly = {(r.year, r.transport_type): r.total_ridership for r in dashboard.yearly_by_mode(s_daily).collect()}
    assert yearly[(2020, "subway")] == 2100 and yearly[(2020, "bus")] == 900 and yearly[(2020, "ferry")] == 75
    assert {(r.year, r.transport_type): r.total_ridership
            for r in dashboard.yearly_by_mode(l_daily).collect()}[(2020, "ferry")] == 85
    assert dashboard.total_riders(s_daily).first().total == 4650
    assert dashboard.avg_daily_riders(s_daily).first().avg_daily == 1162.5
    assert dashboard.avg_daily_riders(l_daily).first().avg_daily == 932
    peak = dashboard.peak_row(s_daily, "operator_id").first()
    assert (peak.date, peak.transport_type, peak.ridership) == (dt.date(2020, 1, 1), "subway", 1000.0)
    assert dashboard.top_mode(s_daily).first().top_mode == "subway"
    share = {r.transport_type: round(r.percent, 4) for r in dashboard.mode_share(s_daily).collect()}
    assert share == {"subway": 66.6667, "bus": 30.1075, "ferry": 3.2258}
    weekend = {r.transport_type: r.avg_ridership for r in dashboard.weekday_weekend_avg(l_daily).collect()
               if r.day_type == "Weekend"}
    assert weekend["subway"] == 550 and weekend["bus"] == 250 and round(weekend["ferry"], 6) == 11.666667


def test_empty_selection_gives_zero_figures(spark, feeds_small):
    rows = _loaded(feeds.conform_strict(*feeds_small))
    none = cleaning.filter_selection(rows, years=[], modes=None)
    k = dashboard.kpi_figures(none, "operator_id").first()
    assert (k.total, k.avg_daily, k.peak_date, k.top_mode, k.rows) == (0.0, 0.0, None, "N/A", 0)
    text = dashboard.kpi_report_text(none, "operator_id").first()
    assert (text.total_text, text.avg_text, text.peak_day_text, text.top_mode_text, text.rows_text) == \
           ("0.00B", "0.00M", "—", "N/A", "0")
    assert cleaning.filter_selection(rows, years=[2020, 2024], modes=["subway", "bus", "ferry"]).count() == 11


def test_search_patterns(spark):
    df = spark.createDataFrame([("bus",), ("subway",), ("ferry",)], "transport_type string")
    pick = lambda p: sorted(r.transport_type for r in cleaning.search_mode(df, p).collect())
    assert pick("BUS") == ["bus"] and pick("^s.b") == ["subway"] and len(pick("")) == 3


def test_mode_text_and_counts(spark):
    df = spark.createDataFrame([("\t Bus\n",), ("\xa0Light Rail　",), (None,), ("bad",), ("123.0",), ("NaN",)],
                               "s string")
    got = df.select(normalize_mode("s").alias("m"), to_number_lenient("s").alias("n")).collect()
    assert [r.m for r in got[:3]] == ["bus", "light rail", None]
    assert [r.n for r in got[3:]] == [None, 123.0, None]
    with pytest.raises(Exception, match="not a number"):
        df.select(to_number_strict("s")).collect()


def test_feed_dates_and_day_rules(spark):
    df = spark.createDataFrame([("2020-03-01T07:30:00.000",), ("2020-02-29",), (None,)], "d string")
    got = df.select(parse_feed_timestamp("d").alias("t")).collect()
    assert got[0].t == dt.datetime(2020, 3, 1, 7, 30) and got[1].t == dt.datetime(2020, 2, 29) and got[2].t is None
    with pytest.raises(Exception, match="unreadable feed date"):
        spark.createDataFrame([("03/01/2020",)], "d string").select(parse_feed_timestamp("d")).collect()
    days = spark.createDataFrame([(dt.date(2020, 1, 4),), (dt.date(2020, 1, 6),)], "d date")
    assert [r.t for r in days.select(day_type("d").alias("t")).collect()] == ["Weekend", "Weekday"]
    late = spark.createDataFrame([(dt.date(2020, 1, 1), dt.datetime(2020, 1, 8, 23, 59, tzinfo=dt.timezone.utc)),
                                  (dt.date(2020, 1, 1), dt.datetime(2020, 1, 9, 0, 0, tzinfo=dt.timezone.utc))],
                                 "d date, r timestamp")
    assert [r.l for r in late.select(is_late("d", "r").alias("l")).collect()] == [False, True]


def test_colliding_header_names_fail(spark):
    df = spark.createDataFrame([(1, 1, "a", "b")], "_pos long, operator_id long, Date string, ` date` string")
    with pytest.raises(ValueError):
        landing.land_wide_feed(df)


def test_exact_copies_and_nan(spark):
    rows = [(1, 1.0), (1, 1.0), (2, float("nan")), (2, float("nan")), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    assert_same_rows(cleaning.drop_exact_duplicates(df).collect(), [(1, 1.0), (2, float("nan")), (3, None)])
    assert cleaning.drop_null_rows(df).count() == 2
