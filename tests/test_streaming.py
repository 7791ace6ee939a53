"""Streaming jobs: final results against DuckDB, and the same results across batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.streaming import jobs as sj
from farebox.streaming import stations as st
from tests.conftest import assert_matches_sql, assert_same_rows, duckdb_rows

CASES = [
    (sj.stream_ingest_station_entries_job, sj.STREAM_INGEST_STATION_ENTRIES_SQL),
    (sj.stream_dedupe_entries_job, sj.STREAM_DEDUPE_ENTRIES_SQL),
    (sj.stream_late_quarantine_job, sj.STREAM_LATE_QUARANTINE_SQL),
    (sj.stream_upsert_station_daily_job, sj.STREAM_UPSERT_STATION_DAILY_SQL),
    (sj.stream_yearly_rollup_job, sj.STREAM_YEARLY_ROLLUP_SQL),
    (sj.stream_daily_totals_job, sj.STREAM_DAILY_TOTALS_SQL),
    (sj.stream_feed_landing_job, sj.STREAM_FEED_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


@pytest.fixture(scope="module")
def split_feed(spark, odd, tmp_path_factory):
    """The odd station feed cut into six files, read one file per batch."""
    folder = str(tmp_path_factory.mktemp("split") / "entries")
    spark.read.parquet(f"{odd}/station_entries.parquet").repartition(6).write.parquet(folder)
    return folder


class StoppingStream(st.StationDayStream):
    """Fails once in the batch ``fail_at``: before writing ``fail_table``, or right after it if ``after``."""

    fail_at, fail_table, after = None, "reports", False

    def process_batch(self, batch, batch_id):
        self.batch_id = batch_id
        super().process_batch(batch, batch_id)

    def _append(self, rows, table):
        stop = self.batch_id == self.fail_at and table == self.fail_table
        if self.after or not stop:
            super()._append(rows, table)
        if stop:
            raise RuntimeError(f"stopped at batch {self.batch_id}")


@pytest.mark.parametrize("keep,sql,table,after", [
    ("earliest", sj.STREAM_INGEST_STATION_ENTRIES_SQL, "reports", False),
    ("earliest", sj.STREAM_INGEST_STATION_ENTRIES_SQL, "reports", True),
    ("latest", sj.STREAM_YEARLY_ROLLUP_SQL, "totals", False),
    ("latest", sj.STREAM_YEARLY_ROLLUP_SQL, "totals", True),
    ("earliest", sj.STREAM_DAILY_TOTALS_SQL, "totals", True),
])
def test_restart_after_failure_gives_the_same_result(spark, odd, split_feed, scratch, keep, sql, table, after):
    daily = sql == sj.STREAM_DAILY_TOTALS_SQL
    job = StoppingStream(spark, scratch, keep=keep, totals=table == "totals", only_on_time_days=8 if daily else None)
    job.fail_at, job.fail_table, job.after = 3, table, after
    with pytest.raises(Exception):
        job.run(st.read_station_stream(spark, split_feed, max_files_per_trigger=1))
    job.fail_at = None
    job.run(st.read_station_stream(spark, split_feed, max_files_per_trigger=1))
    result = job.read()
    if daily:
        result = job.daily_totals().select("date", "transport_type", "total_ridership", "stations")
    elif table == "totals":
        result = job.daily_totals().groupBy("year", "transport_type").agg(F.sum("total_ridership"))
    assert_same_rows(result.collect(), duckdb_rows(sql, odd))


def test_dedupe_across_batches_and_restart(spark, odd, split_feed, scratch):
    out, ck = f"{scratch}/distinct", f"{scratch}/ck"
    st.dedupe_to(st.read_station_stream(spark, split_feed, max_files_per_trigger=2), out, ck)
    st.dedupe_to(st.read_station_stream(spark, split_feed, max_files_per_trigger=2), out, ck)
    got = spark.read.schema(st.ENTRY_SCHEMA).parquet(out)
    assert_same_rows(got.collect(), duckdb_rows(sj.STREAM_DEDUPE_ENTRIES_SQL, odd))


def test_continuous_run_picks_up_new_files(spark, odd, scratch):
    import os

    src = f"{scratch}/source"
    entries = spark.read.parquet(f"{odd}/station_entries.parquet")
    entries.orderBy("record_id", "reported_at").limit(500).write.parquet(f"{src}/part-a")
    stream = st.read_station_stream(spark, f"{src}/*")
    q = st.dedupe_to(stream, f"{scratch}/out", f"{scratch}/ck", every="1 second")
    try:
        q.processAllAvailable()
        first = spark.read.schema(st.ENTRY_SCHEMA).parquet(f"{scratch}/out").count()
        # The same reports delivered again: nothing new passes.
        entries.orderBy("record_id", "reported_at").limit(500).write.parquet(f"{src}/part-b")
        q.processAllAvailable()
        assert spark.read.schema(st.ENTRY_SCHEMA).parquet(f"{scratch}/out").count() == first
        assert os.path.isdir(f"{scratch}/ck")
    finally:
        q.stop()


def test_quarantine_holds_every_invalid_report_once(spark, odd, split_feed, scratch):
    from farebox.plans.stations import WHITESPACE_SQL

    # The second run goes on where the first one ended, and finds nothing new.
    for _ in range(2):
        st.quarantine_to(st.read_station_stream(spark, split_feed, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").groupBy("reason").count().collect()
    expected = duckdb_rows(f"""
        SELECT reason, count(*) FROM (
          SELECT CASE WHEN m IS NULL THEN 'null_mode' WHEN length(m) > 20 THEN 'long_mode'
                      WHEN ridership IS NULL OR isnan(ridership) OR abs(ridership) >= 1e10 THEN 'bad_ridership'
                      WHEN date NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN 'out_of_range_date'
                 END AS reason
          FROM (SELECT *, lower(trim(transport_type, {WHITESPACE_SQL})) AS m FROM station_entries))
        WHERE reason IS NOT NULL GROUP BY reason""", odd)
    assert_same_rows([tuple(r) for r in got], expected)


def _reports(spark, rows):
    """Made-up reports of one day: (record, station, mode, riders, hour reported)."""
    import datetime as dt

    return spark.createDataFrame(
        [(r, s, 7, dt.date(2021, 1, 1), mode, riders, dt.datetime(2021, 1, 2, hour)) for r, s, mode, riders, hour in rows],
        st.ENTRY_SCHEMA)


def test_quarantine_keeps_the_landed_text(spark, scratch):
    rows = [(1, 1, "  Light Rail ", None, 1), (2, 1, " BUS", float("nan"), 1), (3, 1, " BUS", 4.0, 1)]
    _reports(spark, rows).write.parquet(f"{scratch}/source")
    st.quarantine_to(st.read_station_stream(spark, f"{scratch}/source"), f"{scratch}/out", f"{scratch}/ck")
    got = sorted((x.record_id, x.transport_type, x.reason) for x in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, "  Light Rail ", "bad_ridership"), (2, " BUS", "bad_ridership")]


def test_corrections_move_riders_between_modes(spark, scratch):
    job = st.StationDayStream(spark, scratch, keep="latest", totals=True)
    assert job.daily_totals().collect() == [] and job.read().collect() == []
    batches = [[(1, 1, "bus", 5.0, 1), (2, 2, "bus", 7.0, 1)], [(3, 1, "tram", 6.0, 2), (4, 2, "bus", 9.0, 0)], [(5, 2, "tram", 8.0, 3)]]
    totals = []
    for number, rows in enumerate(batches):
        job.process_batch(_reports(spark, rows), number)
        totals.append({x.transport_type: (x.total_ridership, x.stations) for x in job.daily_totals().collect()})
    assert totals == [{"bus": (12.0, 2)}, {"bus": (7.0, 1), "tram": (6.0, 1)}, {"tram": (14.0, 2)}]
