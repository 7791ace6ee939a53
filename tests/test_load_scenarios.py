"""Load scenarios on small tables the tests build: decisions, idempotence, failure and replay."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.plans import loading as ld
from farebox.plans import reporting, schedule
from farebox.plans.warehouse import Warehouse
from tests.conftest import assert_matches_sql, assert_same_rows

D = dt.date


def incoming(spark, rows):
    df = spark.createDataFrame(
        [(op, d, m, float(r), p) for op, d, m, r, p in rows],
        "operator_id bigint, date date, transport_type string, ridership double, _pos bigint")
    return ld.incoming_daily(df.withColumn("year", F.year("date")))


BASE = [(1, D(2020, 1, 1), "subway", 1000, 1), (1, D(2020, 1, 1), "bus", 400, 2),
        (1, D(2020, 1, 1), "ferry", 50, 3), (1, D(2020, 1, 4), "subway", 500, 4),
        (1, D(2020, 1, 4), "subway", 550, 5),  # key conflict: the first landed row wins
        (1, D(2020, 1, 4), "bus", 200, 6), (1, D(2024, 12, 31), "ferry", 75, 7)]


def daily_rows(wh):
    return sorted((r.operator_id, r.date, r.transport_type, r.ridership) for r in wh.daily().collect())


def test_first_run_is_full_then_unchanged_is_skipped(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = ld.load_daily(wh, incoming(spark, BASE))
    assert first["decision"] == "full" and first["row_count"] == 6
    assert (1, D(2020, 1, 4), "subway", Decimal("500.00")) in daily_rows(wh)
    again = ld.load_daily(wh, incoming(spark, BASE))
    assert again["decision"] == "skip" and again["version"] == first["version"]


def test_new_day_is_incremental_and_keeps_edited_old_value(spark, scratch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE))
    grown = BASE + [(1, D(2024, 6, 3), m, 10, 10 + i) for i, m in enumerate(["subway", "bus", "ferry"])]
    grown = [(op, d, m, (999 if (d, m) == (D(2020, 1, 1), "bus") else r), p) for op, d, m, r, p in grown]
    state = ld.load_daily(wh, incoming(spark, grown))
    assert state["decision"] == "incremental" and state["rows_added"] == 3 and state["row_count"] == 9
    recomputed = ld.table_fingerprint(wh.daily()).first()
    assert (recomputed["row_count"], recomputed["fingerprint"]) == (state["row_count"], state["fingerprint"])
    rows = daily_rows(wh)
    assert (1, D(2020, 1, 1), "bus", Decimal("400.00")) in rows
    assert {(d, m) for _, d, m, _ in rows} >= {(D(2024, 6, 3), m) for m in ["subway", "bus", "ferry"]}
    # The same input again writes nothing, although the table keeps the older value.
    again = ld.load_daily(wh, incoming(spark, grown))
    assert again["decision"] == "skip" and again["version"] == state["version"]
    assert daily_rows(wh) == rows and wh.ledger().count() == 2


def test_edit_with_same_row_count_is_full_and_removed_mode_leaves_dimension(spark, scratch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE))
    edited = [(op, d, m, (401 if m == "bus" and d == D(2020, 1, 1) else r), p) for op, d, m, r, p in BASE]
    state = ld.load_daily(wh, incoming(spark, edited))
    assert state["decision"] == "full"
    assert (1, D(2020, 1, 1), "bus", Decimal("401.00")) in daily_rows(wh)
    no_ferry = [row for row in BASE if row[2] != "ferry"]
    state = ld.load_daily(wh, incoming(spark, no_ferry))
    assert state["decision"] == "full"
    assert all(m != "ferry" for _, _, m, _ in daily_rows(wh))
    assert "ferry" in {r.transport_type for r in wh.transport_types().collect()}
    assert all(r.transport_type != "ferry" for r in wh.yearly().collect())


def test_incremental_equals_full_for_append_only_input(spark, scratch):
    inc_wh, full_wh = Warehouse(spark, scratch + "/a"), Warehouse(spark, scratch + "/b")
    ld.load_daily(inc_wh, incoming(spark, BASE[:3]))
    ld.load_daily(inc_wh, incoming(spark, BASE))
    ld.load_daily(full_wh, incoming(spark, BASE))
    assert daily_rows(inc_wh) == daily_rows(full_wh)
    assert sorted(inc_wh.yearly().collect()) == sorted(full_wh.yearly().collect())


def test_failure_before_ledger_keeps_previous_version(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE))
    before = daily_rows(wh)
    edited = [(op, d, m, r + 1, p) for op, d, m, r, p in BASE]

    def broken_commit(**_):
        raise RuntimeError("stopped before the ledger row")

    monkeypatch.setattr(wh, "commit", broken_commit)
    with pytest.raises(RuntimeError):
        ld.load_daily(wh, incoming(spark, edited))
    monkeypatch.undo()
    assert daily_rows(wh) == before
    state = ld.load_daily(wh, incoming(spark, edited))
    assert state["decision"] == "full" and daily_rows(wh) != before


def test_yearly_totals_equal_daily_totals(spark, scratch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE))
    by_year = {(r.year, r.transport_type): r.total_ridership for r in wh.yearly().collect()}
    daily = wh.daily().groupBy("year", "transport_type").agg(F.sum("ridership").alias("t")).collect()
    assert by_year == {(r.year, r.transport_type): r.t for r in daily}


def _feed(spark, rows):
    """A small wide feed: (pos, operator, date text, subway, bus, fetched day)."""
    return spark.createDataFrame(
        [(p, op, d, s, b, dt.datetime(2020, 1, f, 12, tzinfo=dt.timezone.utc)) for p, op, d, s, b, f in rows],
        "_pos bigint, operator_id bigint, date string, subways_total_estimated_ridership string, "
        "buses_total_estimated_ridersip string, fetched_at timestamp")


def _terminal(spark, rows):
    return spark.createDataFrame(
        [(p, op, d, w, s, "ferry", dt.datetime(2020, 1, f, 12, tzinfo=dt.timezone.utc)) for p, op, d, w, s, f in rows],
        "_pos bigint, operator_id bigint, date string, whitehall_terminal string, stgeorge_terminal string, "
        "transport_type string, fetched_at timestamp")


WIDE = [(1, 7, "2019-12-30", "5", "5", 1),              # outside the years: nothing stored yet
        (2, 7, "2020-01-01T00:00:00.000", "100", "40", 2),
        (3, 7, "2020-01-01T00:00:00.000", "100", "40", 3),  # re-delivery: input unchanged
        (4, 7, "2020-01-02", "110", None, 4),            # a missing count drops the record
        (5, 7, "2020-01-02", "111", "41", 5),
        (6, 8, "2020-01-02", "7", "3", 7)]
TERMINAL = [(1, 7, "2020-01-01T00:00:00.000", "10", "12", 2), (2, 7, "2020-01-01T12:00:00.000", "1", "1", 6)]


def _brute_force(spark, wide, terminal, scratch):
    """Run the full load once per fetch day on the records fetched by then."""
    wh = Warehouse(spark, scratch)
    days = sorted({r[5] for r in WIDE} | {r[5] for r in TERMINAL})
    for day in days:
        bound = dt.datetime(2020, 1, day, 23, 59, tzinfo=dt.timezone.utc)
        w = wide.filter(F.col("fetched_at") <= F.lit(bound))
        t = terminal.filter(F.col("fetched_at") <= F.lit(bound))
        from farebox.plans.feeds import conform_strict
        ld.load_daily(wh, ld.incoming_daily(conform_strict(w, t)))
    return wh


def test_scheduled_loads_match_a_load_per_fetch_day(spark, scratch):
    wide, terminal = _feed(spark, WIDE), _terminal(spark, TERMINAL)
    schedule.run_scheduled_loads(wide, terminal, scratch + "/runs", 2)
    loaded = schedule.loaded_rows(spark, scratch + "/runs").select("operator_id", "date", "transport_type", "ridership")
    assert sorted(map(tuple, loaded.collect())) == daily_rows(_brute_force(spark, wide, terminal, scratch + "/brute"))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_upsert_transport_types_matches_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(ld.upsert_transport_types_job(spark, root), ld.UPSERT_TRANSPORT_TYPES_SQL, root)


def test_second_mode_upsert_adds_nothing(spark):
    types = spark.createDataFrame([(1, "subway"), (2, "bus")], "transport_type_id int, transport_type string")
    modes = spark.createDataFrame([("tram",), ("bus",), (None,), ("aerial tramway",)], "transport_type string")
    once = ld.upsert_modes(types, modes)
    assert_same_rows(once.collect(), [(1, "subway"), (2, "bus"), (3, "aerial tramway"), (4, "tram")])
    assert_same_rows(ld.upsert_modes(once, modes).collect(), once.collect())


def test_unreadable_feed_writes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE))
    before, rows_before = wh.latest(), daily_rows(wh)
    # A feed whose date text cannot be read fails while the incoming rows are computed.
    bad = spark.createDataFrame([(1, "03/01/2020", "subway", 5.0, 1)],
                                "operator_id bigint, date string, transport_type string, ridership double, _pos bigint")
    from farebox.functions.dates import day_of, parse_feed_timestamp
    rows = bad.withColumn("date", day_of(parse_feed_timestamp("date"))).withColumn("year", F.year("date"))
    with pytest.raises(Exception, match="unreadable feed date"):
        ld.load_daily(wh, ld.incoming_daily(rows), force="full")
    after = wh.latest()
    assert after["version"] == before["version"] and daily_rows(wh) == rows_before
    assert len(wh.ledger().collect()) == 1


def test_insert_reports_offered_and_inserted_and_reruns_add_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE[:3]))
    first = ld.load_daily(wh, incoming(spark, BASE), force="incremental")
    assert (first["incoming_rows"], first["rows_added"]) == (6, 3)
    again = ld.load_daily(wh, incoming(spark, BASE), force="incremental")
    assert again["rows_added"] == 0 and again["row_count"] == 6


def test_adding_totals_keeps_all_null_groups_null(spark):
    schema = "operator_id bigint, year int, transport_type string, total_ridership decimal(15,2)"
    old = spark.createDataFrame([(1, 2020, "bus", Decimal("10.50")), (1, 2020, "ferry", None),
                                 (1, 2021, "bus", None)], schema)
    delta = spark.createDataFrame([(1, 2020, "bus", Decimal("0.25")), (1, 2020, "ferry", None),
                                   (1, 2021, "bus", Decimal("3.00")), (2, 2020, "tram", Decimal("1.00"))], schema)
    got = sorted(tuple(r) for r in ld.add_totals(old, delta).collect())
    assert got == [(1, 2020, "bus", Decimal("10.75")), (1, 2020, "ferry", None), (1, 2021, "bus", Decimal("3.00")),
                   (2, 2020, "tram", Decimal("1.00"))]


def parquet_files(folder):
    return glob.glob(f"{folder}/**/*.parquet", recursive=True)


def test_loads_take_a_stored_table_over_without_copying_it(spark, scratch):
    stored = incoming(spark, BASE).drop("_pos")
    stored.coalesce(1).write.parquet(f"{scratch}/stored")
    wh = Warehouse(spark, f"{scratch}/wh")
    ld.take_over(wh, f"{scratch}/stored", spark.createDataFrame([(1, "bus")], "transport_type_id int, transport_type string"))
    before = parquet_files(f"{scratch}/stored")
    assert not parquet_files(f"{scratch}/wh/daily") and wh.daily().count() == 6
    new = (2, D(2024, 6, 3), "bus", 10, 10)
    # As the stored table is small too, it would be gathered with the new row.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ld, "GATHER_UP_TO", 1)
        state = ld.load_daily(wh, incoming(spark, [*BASE, new]))
    assert state["rows_added"] == 1 and state["row_count"] == 7 and wh.daily().count() == 7
    assert len(parquet_files(f"{scratch}/wh/daily")) == 1 and parquet_files(f"{scratch}/stored") == before


def test_many_loads_leave_few_folders(spark, scratch):
    wh, rows = Warehouse(spark, scratch), []
    for day in range(1, 13):
        rows += [(1, D(2023, 1, day), mode, day, 2 * day + i) for i, mode in enumerate(["bus", "subway"])]
        state = ld.load_daily(wh, incoming(spark, rows))
        assert len(state["daily_folders"]) <= 3 and state["row_count"] == 2 * day
        assert [x[1].day for x in daily_rows(wh)] == [x for x in range(1, day + 1) for _ in range(2)]
    assert ld.load_daily(wh, incoming(spark, rows))["decision"] == "skip"


def test_revised_values_are_taken_over_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    ld.load_daily(wh, incoming(spark, BASE))
    new = incoming(spark, [(1, D(2020, 1, 1), "subway", 1001, 1), (1, D(2020, 1, 1), "bus", 400, 2), (2, D(2021, 5, 1), "tram", 7, 3)])
    log = sorted(map(tuple, ld.merge_revisions(wh, new).collect()))
    assert log == [(1, D(2020, 1, 1), "subway", "revised", Decimal(1000), Decimal(1001)),
                   (2, D(2021, 5, 1), "tram", "added", None, Decimal(7))]
    rows, state = daily_rows(wh), wh.latest()
    assert (1, D(2020, 1, 1), "subway", Decimal(1001)) in rows and len(rows) == 7 == state["row_count"]
    assert sorted(map(tuple, wh.yearly().collect())) == sorted(map(tuple, ld.yearly_totals(wh.daily()).collect()))
    assert "tram" in {x.transport_type for x in wh.transport_types().collect()}
    assert ld.merge_revisions(wh, new).collect() == [] and wh.latest()["version"] == state["version"]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_feed_revisions_match_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(reporting.merge_feed_revisions_job(spark, root), reporting.MERGE_FEED_REVISIONS_SQL, root)
