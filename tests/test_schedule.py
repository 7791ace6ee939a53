"""The ledger of scheduled loads: hand-made runs, a stop halfway, and the stored feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.plans import feeds, schedule
from farebox.sources import tables
from tests.conftest import assert_matches_sql, assert_same_rows

WIDE = ("_pos bigint, operator_id bigint, date string, subways_total_estimated_ridership string, "
        "buses_total_estimated_ridersip string, fetched_at timestamp")
TERMINAL = ("_pos bigint, operator_id bigint, date string, whitehall_terminal string, stgeorge_terminal string, "
            "transport_type string, fetched_at timestamp")


def fetched(day):
    return dt.datetime(2020, 3, day, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def landed(spark):
    """Made-up records: a late copy, a revision, a day without new input, and one outside the years."""
    wide = [(1, 7, "2019-12-31", "9", "9", fetched(1)), (2, 7, "2020-03-01", "10", "20", fetched(2)),
            (3, 7, "2020-03-01", "10", "20", fetched(3)), (4, 7, "2020-03-01", "11", "20", fetched(4)),
            (5, 7, "2020-03-04", "30", "40", fetched(5))]
    ferry = [(1, 7, "2020-03-04", "1", "2", "ferry", fetched(5)), (2, 7, "2020-03-05", "1", None, "ferry", fetched(6))]
    return spark.createDataFrame(wide, WIDE), spark.createDataFrame(ferry, TERMINAL)


LEDGER = [(1, "full", 0, 0, 0), (2, "incremental", 2, 2, 2), (3, "skip", 2, 0, 2), (4, "incremental", 4, 0, 2),
          (5, "incremental", 7, 3, 5), (6, "skip", 7, 0, 5)]


def ledger_rows(ledger):
    columns = ("fetch_day", "decision", "input_rows", "rows_added", "stored_rows")
    return [(x[0].day, *x[1:]) for x in ledger.select(*columns).orderBy("fetch_day").collect()]


@pytest.mark.parametrize("block_days", [1, 4, 1000])
def test_ledger_and_stored_rows(spark, landed, scratch, block_days):
    ledger = schedule.run_scheduled_loads(*landed, scratch, block_days)
    assert ledger_rows(ledger) == LEDGER
    assert {x.fetch_day.day for x in ledger.filter("folder is not null").collect()} == {2, 5}
    rows = {(x.date.day, x.transport_type): (x.ridership, x.loaded_on.day) for x in schedule.loaded_rows(spark, scratch).collect()}
    # The revised count of the fourth waits, as stored rows stay.
    assert rows == {(1, "subway"): (Decimal(10), 2), (1, "bus"): (Decimal(20), 2), (4, "subway"): (Decimal(30), 5),
                    (4, "bus"): (Decimal(40), 5), (4, "ferry"): (Decimal(3), 5)}


@pytest.mark.parametrize("table", ["daily", "ledger"])
def test_goes_on_after_a_stop(spark, landed, scratch, monkeypatch, table):
    writes = []

    def stopped(rows, path, **options):
        writes.append(path)
        if len([x for x in writes if f"/{table}" in x]) == 2:
            raise RuntimeError("stopped in the second block")
        write(rows, path, **options)

    write = tables.write_parquet
    monkeypatch.setattr(tables, "write_parquet", stopped)
    with pytest.raises(RuntimeError):
        schedule.run_scheduled_loads(*landed, scratch, 2)
    monkeypatch.undo()
    assert ledger_rows(schedule.load_ledger(spark, scratch)) == LEDGER[:2]
    assert schedule.loaded_rows(spark, scratch).count() == 2
    assert ledger_rows(schedule.run_scheduled_loads(*landed, scratch, 2)) == LEDGER
    assert schedule.loaded_rows(spark, scratch).count() == 5
    # Nothing is left to do.
    schedule.run_scheduled_loads(*landed, scratch, 2)
    assert schedule.load_ledger(spark, scratch).count() == 6


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_stored_feeds(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(schedule.replay_load_ledger_job(spark, root), schedule.REPLAY_LOAD_LEDGER_SQL, root)


def test_stored_rows_are_the_first_that_landed(spark, tiny, scratch):
    schedule.run_scheduled_loads(feeds.wide_feed(spark, tiny), feeds.terminal_feed(spark, tiny), scratch)
    first = feeds.first_wins(feeds.strict_rows(spark, tiny)).select("operator_id", "date", "transport_type", "ridership")
    assert_same_rows(schedule.loaded_rows(spark, scratch).select(*first.columns).collect(), first.collect())


def test_no_records(spark, landed, scratch):
    empty = [x.filter("false") for x in landed]
    assert schedule.run_scheduled_loads(*empty, scratch).collect() == []
    assert schedule.loaded_rows(spark, scratch).collect() == []
