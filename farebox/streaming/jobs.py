"""The streaming jobs run over the feeds stored under a root folder.

Each job streams the stored table from the start into a new folder under
the session's work folder, catches up, stops, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_run_folder
from farebox.sources import tables
from farebox.streaming import feeds as feed_stream
from farebox.streaming import stations as st

LATE_AFTER_DAYS = 8


def _entries(spark: SparkSession, root: str, max_files_per_trigger=None) -> DataFrame:
    return st.read_station_stream(spark, tables.table_path(root, tables.STATION_ENTRIES), max_files_per_trigger)


def stream_ingest_station_entries(spark: SparkSession, source: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Stream the station feed at ``source`` into the clean station-day table under ``out``, and the rest into a quarantine."""
    job = st.StationDayStream(spark, out, keep="earliest")
    job.run(st.read_station_stream(spark, source, max_files_per_trigger))
    st.quarantine_to(st.read_station_stream(spark, source, max_files_per_trigger), f"{out}/quarantine", f"{out}/_checkpoint_quarantine")
    return job.read()


def stream_upsert_station_daily(spark: SparkSession, source: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Stream the station feed into a station-day table where a later valid report wins."""
    job = st.StationDayStream(spark, out, keep="latest")
    job.run(st.read_station_stream(spark, source, max_files_per_trigger))
    return job.read()


def stream_yearly_rollup(spark: SparkSession, source: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Yearly totals per mode kept current after every batch of the latest-wins station-day table."""
    job = st.StationDayStream(spark, out, keep="latest", totals=True)
    job.run(st.read_station_stream(spark, source, max_files_per_trigger))
    return job.daily_totals().groupBy("year", "transport_type").agg(F.sum("total_ridership").alias("total_ridership"))


def stream_daily_totals(spark: SparkSession, source: str, out: str, max_files_per_trigger=None,
                        after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Daily totals per mode of the earliest on-time valid report per station and day."""
    job = st.StationDayStream(spark, out, keep="earliest", totals=True, only_on_time_days=after_days)
    job.run(st.read_station_stream(spark, source, max_files_per_trigger))
    return job.daily_totals().select("date", "transport_type", "total_ridership", "stations")


def stream_dedupe_entries(spark: SparkSession, source: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Each distinct station report passed on once."""
    st.dedupe_to(st.read_station_stream(spark, source, max_files_per_trigger), f"{out}/distinct",
                 f"{out}/_checkpoint")
    return spark.read.schema(st.ENTRY_SCHEMA).parquet(f"{out}/distinct")


def stream_late_quarantine(spark: SparkSession, source: str, out: str, max_files_per_trigger=None,
                           after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Every distinct report that arrived after the lateness bound, written to a quarantine table."""
    st.late_reports_to(st.read_station_stream(spark, source, max_files_per_trigger), f"{out}/late",
                       f"{out}/_checkpoint", after_days)
    return spark.read.schema(st.ENTRY_SCHEMA).parquet(f"{out}/late")


def stream_feed_landing(spark: SparkSession, wide_source: str, terminal_source: str, out: str,
                        max_files_per_trigger=None) -> DataFrame:
    """Land both feeds' records continuously into one raw landing table."""
    wide_schema = spark.read.parquet(wide_source).schema
    terminal_schema = spark.read.parquet(terminal_source).schema
    stream = feed_stream.landed_feeds_stream(
        feed_stream.read_feed_stream(spark, wide_source, wide_schema, max_files_per_trigger),
        feed_stream.read_feed_stream(spark, terminal_source, terminal_schema, max_files_per_trigger))
    feed_stream.land_feeds_to(stream, f"{out}/landing", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/landing").select(*stream.columns)


# ---------------------------------------------------------------- jobs over stored tables

def _station_job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(spark, tables.table_path(root, tables.STATION_ENTRIES), new_run_folder(spark, fn.__name__))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__doc__} Runs over the station feed stored under ``root``."
    return job


stream_ingest_station_entries_job = _station_job(stream_ingest_station_entries)
stream_upsert_station_daily_job = _station_job(stream_upsert_station_daily)
stream_yearly_rollup_job = _station_job(stream_yearly_rollup)
stream_daily_totals_job = _station_job(stream_daily_totals)
stream_dedupe_entries_job = _station_job(stream_dedupe_entries)
stream_late_quarantine_job = _station_job(stream_late_quarantine)


def stream_feed_landing_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_feed_landing(spark, tables.table_path(root, tables.WIDE_FEED),
                               tables.table_path(root, tables.TERMINAL_FEED), new_run_folder(spark, "feed-landing"))


# ---------------------------------------------------------------- DuckDB statements of the final results

def _sql():
    from farebox.plans import feeds as feed_plans
    from farebox.plans import quality, stations

    ws = stations.WHITESPACE_SQL
    valid = f"""
WITH _n AS (
  SELECT DISTINCT record_id, station_id, operator_id, date, lower(trim(transport_type, {ws})) AS transport_type,
         ridership, reported_at FROM station_entries
),
_v AS (
  SELECT * FROM _n WHERE transport_type IS NOT NULL AND length(transport_type) <= 20 AND ridership IS NOT NULL
    AND NOT isnan(ridership) AND abs(ridership) < 1e10 AND date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
)
"""
    late = "epoch_us(reported_at) >= (date_diff('day', DATE '1970-01-01', date) + 8) * 86400000000"
    latest = valid + """
, latest AS (
  SELECT record_id, station_id, operator_id, date, year(date)::INTEGER AS year, transport_type, ridership,
         reported_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY reported_at DESC, record_id DESC) AS rn
    FROM _v) WHERE rn = 1
)
"""
    return {
        "ingest": stations.CLEAN_STATION_ENTRIES_SQL,
        "dedupe": quality.DEDUPE_EXACT_ROWS_SQL,
        "late": f"SELECT DISTINCT * FROM station_entries WHERE {late}",
        "upsert": latest + "SELECT * FROM latest",
        "yearly": latest + "SELECT year, transport_type, sum(ridership) AS total_ridership FROM latest GROUP BY ALL",
        "daily": valid + f"""
, _w AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY reported_at, record_id) AS rn
    FROM _v WHERE NOT ({late})) WHERE rn = 1)
SELECT date, transport_type, sum(ridership) AS total_ridership, count(*)::BIGINT AS stations
FROM _w GROUP BY ALL""",
        "landing": feed_plans.UNION_FEEDS_SQL,
    }


_STATEMENTS = _sql()
STREAM_INGEST_STATION_ENTRIES_SQL = _STATEMENTS["ingest"]
STREAM_DEDUPE_ENTRIES_SQL = _STATEMENTS["dedupe"]
STREAM_LATE_QUARANTINE_SQL = _STATEMENTS["late"]
STREAM_UPSERT_STATION_DAILY_SQL = _STATEMENTS["upsert"]
STREAM_YEARLY_ROLLUP_SQL = _STATEMENTS["yearly"]
STREAM_DAILY_TOTALS_SQL = _STATEMENTS["daily"]
STREAM_FEED_LANDING_SQL = _STATEMENTS["landing"]
