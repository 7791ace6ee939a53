"""Station cleaning against a plain-Python brute force on generated feeds."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.plans import stations
from tests.conftest import assert_same_rows

# Mode spellings made up for the test: case, outer white space of several kinds, inner spaces, too long.
MODES = [None, "bus", " Bus\t", "\xa0SUBWAY\n", "Light Rail", "light_rail", "x" * 21, "  " + "y" * 20 + " ", ""]
DAYS = [dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2022, 6, 5), dt.date(2024, 12, 31), dt.date(2025, 1, 1)]
VALUES = [None, float("nan"), 0.0, -3.0, 12.0, 12.5, 9_999_999_999.0, 1e10, -1e10]
TIMES = [dt.datetime(2020, 1, 2, h, tzinfo=dt.timezone.utc) for h in (0, 0, 5, 9)]

report = st.tuples(st.integers(1, 3), st.sampled_from(DAYS), st.sampled_from(MODES), st.sampled_from(VALUES),
                   st.sampled_from(TIMES))


def feed_rows(reports, copies):
    rows = []
    for i, (station, day, mode, value, at) in enumerate(reports):
        row = (1000 + i, station, 7, day, mode, value, at)
        rows.extend([row] * (1 + copies[i % len(copies)]))
    return rows


def norm(mode):
    return None if mode is None else mode.strip().lower()


def valid(row):
    _, _, _, day, mode, value, _ = row
    m = norm(mode)
    return (m is not None and len(m) <= 20 and value is not None and not math.isnan(value)
            and abs(value) < 1e10 and dt.date(2020, 1, 1) <= day <= dt.date(2024, 12, 31))


def brute_clean(rows):
    best = {}
    for row in set(rows):
        if valid(row):
            key = (row[1], row[3])
            if key not in best or (row[6], row[0]) < (best[key][6], best[key][0]):
                best[key] = row
    return [(r[0], r[1], r[2], r[3], r[3].year, norm(r[4]), r[5], r[6].replace(tzinfo=None))
            for r in best.values()]


def brute_reasons(rows):
    counts = {}
    distinct = set(rows)
    winners = {(r[0], r[1], r[3]) for r in brute_clean(rows)}
    for row in distinct:
        extra = rows.count(row) - 1
        if extra:
            counts["repeat"] = counts.get("repeat", 0) + extra
        m, v = norm(row[4]), row[5]
        if m is None:
            reason = "null_mode"
        elif len(m) > 20:
            reason = "long_mode"
        elif v is None or math.isnan(v) or abs(v) >= 1e10:
            reason = "bad_ridership"
        elif not dt.date(2020, 1, 1) <= row[3] <= dt.date(2024, 12, 31):
            reason = "out_of_range_date"
        else:
            reason = "kept" if (row[0], row[1], row[3]) in winners else "superseded"
        counts[reason] = counts.get(reason, 0) + 1
    return list(counts.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reports=st.lists(report, min_size=1, max_size=25), copies=st.lists(st.integers(0, 2), min_size=1, max_size=5))
def test_clean_rows_and_reasons_match_brute_force(spark, reports, copies):
    rows = feed_rows(reports, copies)
    df = spark.createDataFrame(rows, "record_id bigint, station_id bigint, operator_id bigint, date date, "
                                     "transport_type string, ridership double, reported_at timestamp")
    got = [tuple(r) for r in stations.clean_station_entries(df).collect()]
    got = [(*r[:7], r[7]) for r in got]
    assert_same_rows(got, brute_clean(rows))
    assert_same_rows([tuple(r) for r in stations.reject_summary(df).collect()], brute_reasons(rows))
