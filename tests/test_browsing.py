"""Pages of the raw-data view, record days, proposed modes and the renamed feed field."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from farebox.plans import browsing, quality, records
from farebox.plans.stations import clean_rows
from farebox.sources import feeds
from tests.conftest import assert_matches_sql

CASES = [(browsing.browse_page_index_job, browsing.BROWSE_PAGE_INDEX_SQL), (records.busiest_day_since_job, records.BUSIEST_DAY_SINCE_SQL),
         (quality.match_misspelt_modes_job, quality.MATCH_MISSPELT_MODES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


def test_reading_on_from_page_to_page(spark, tiny, scratch):
    rows = clean_rows(spark, tiny)
    browsing.write_pages(rows, scratch, 700)
    expected = sorted(((x.date, x.station_id) for x in rows.collect()), key=lambda x: (-x[0].toordinal(), x[1]))
    read, last = [], (dt.date(2100, 1, 1), 0)
    for page in range(1, 4):
        found = [(x.date, x.station_id) for x in browsing.page_after(spark, scratch, *last, 700).collect()]
        assert found == [(x.date, x.station_id) for x in browsing.open_page(spark, scratch, page).collect()]
        read, last = read + found, found[-1]
    assert read == expected[:2100]
    # From the middle of a page on, and from a row that isn't there.
    assert [(x.date, x.station_id) for x in browsing.page_after(spark, scratch, *expected[650], 700).collect()] == expected[651:1351]
    assert browsing.page_after(spark, scratch, dt.date(1999, 1, 1), 0, 700).collect() == []
    plan = browsing.open_page(spark, scratch, 2)._jdf.queryExecution().toString()
    assert "EqualTo(page,2)" in plan


def test_days_since_as_busy(spark):
    counts = [5, 3, 4, 4, 6]
    rows = [(1, "bus", dt.date(2020, 3, 1 + i), float(v)) for i, v in enumerate(counts)] + [(2, "bus", dt.date(2020, 3, 9), 1.0)]
    rows += [(1, "ferry", dt.date(2020, 1, 1), 9.0), (1, "ferry", dt.date(2020, 3, 1), 9.0)]
    table = spark.createDataFrame(rows, "operator_id bigint, transport_type string, date date, ridership double")
    found = {(x.operator_id, x.transport_type, x.date.day, x.date.month): x.days_since for x in records.busiest_day_since(table).collect()}
    assert [found[1, "bus", 1 + i, 3] for i in range(5)] == [None, 1, 2, 1, None]
    assert found[2, "bus", 9, 3] is None and found[1, "ferry", 1, 3] == 60 and len(found) == 8


def test_proposed_modes(spark):
    # Made-up spellings.
    spelt = ["subwy", " SUBWY\t", "light rail", "cable car", "bus", "tran", "ba", "bas", None, "trus"]
    entries = spark.createDataFrame([(x,) for x in spelt], "transport_type string")
    types = spark.createDataFrame([(i, x) for i, x in enumerate(["subway", "bus", "light_rail", "tram", "truss", "trum"])],
                                  "transport_type_id int, transport_type string")
    found = {x.transport_type: (x.rows, x.distance, x.proposal) for x in quality.match_misspelt_modes(entries, types).collect()}
    assert found == {"subwy": (2, 1, "subway"), "light rail": (1, 1, "light_rail"), "cable car": (1, 7, None), "tran": (1, 1, "tram"),
                     "ba": (1, 2, None), "bas": (1, 1, "bus"), "trus": (1, 1, None)}


def test_renamed_field(spark, scratch):
    old, new = "buses_total_estimated_ridersip", "buses_total_estimated_ridership"
    lines = [{"_pos": 1, "operator_id": 7, "date": "2022-01-01", old: "05"}, {"_pos": 2, "operator_id": 7, new: "6 "},
             {"_pos": 3, "operator_id": 7, old: "1", new: "2", "subways_total_estimated_ridership": "3.0"}, {"_pos": 4, "operator_id": 7}]
    spark.createDataFrame([(json.dumps(x),) for x in lines], "value string").write.text(f"{scratch}/feed")
    rows = sorted(map(tuple, feeds.read_renamed_wide_json(spark, f"{scratch}/feed").collect()))
    assert rows == [(1, 7, "2022-01-01", None, "05"), (2, 7, None, None, "6 "), (3, 7, None, "3.0", "2"), (4, 7, None, None, None)]


def test_pages_are_stored_with_one_sort(spark, tiny, scratch, monkeypatch):
    stored = {}
    write = browsing.write_parquet
    monkeypatch.setattr(browsing, "write_parquet", lambda df, path: (stored.update({path.rsplit("/", 1)[1]: df}), write(df, path)))
    browsing.write_pages(clean_rows(spark, tiny), scratch)
    plans = {name: df._jdf.queryExecution().executedPlan().toString() for name, df in stored.items()}
    assert plans["rows"].count("Sort [") == 1 and plans["rows"].count("Exchange rangepartitioning") == 1
    assert "Sort" not in plans["index"]
