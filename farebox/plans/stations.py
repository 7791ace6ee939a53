"""Cleaning the station-level daily feed into trusted station-day rows.

A station report is *valid* when its normalized mode is present and at most
20 characters long, its ridership is present, not NaN and below 1e10 in
absolute value, and its service day lies in the kept years.  Per station and
day the valid report with the earliest ``reported_at`` wins (ties to the
smaller ``record_id``).  Exact re-deliveries share a ``record_id`` and all
values, so they never change which report wins.  Negative counts, unknown
stations and unknown modes are kept: they are reported by the constraint
check, not silently dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.text import WHITESPACE, normalize_mode
from farebox.operators.cleaning import first_per_rare_key
from farebox.sources import tables
from farebox.sources.materialized import materialized
from farebox.sources.tables import write_parquet

FIRST_DAY = dt.date(2020, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)
MAX_MODE_LENGTH = 20
MAX_ABS_RIDERSHIP = 1e10

CLEAN_COLUMNS = ("record_id", "station_id", "operator_id", "date", "year", "transport_type", "ridership", "reported_at")
STATION_KEY = ("station_id", "date")

# Reasons a landed station row does not reach the clean table, in the order
# they are tested.
REJECT_REASONS = ("repeat", "null_mode", "long_mode", "bad_ridership", "out_of_range_date", "superseded")


def valid_mode(mode: Column) -> Column:
    return mode.isNotNull() & (F.length(mode) <= MAX_MODE_LENGTH)


def valid_ridership(r: Column) -> Column:
    return r.isNotNull() & ~F.isnan(r) & (F.abs(r) < F.lit(MAX_ABS_RIDERSHIP))


def in_day_range(d: Column, first=FIRST_DAY, last=LAST_DAY) -> Column:
    return d.between(F.lit(first), F.lit(last))


def earliest_report_order() -> list[Column]:
    return [F.col("reported_at").asc(), F.col("record_id").asc()]


def latest_report_order() -> list[Column]:
    return [F.col("reported_at").desc(), F.col("record_id").desc()]


def with_normalized_mode(entries: DataFrame) -> DataFrame:
    return entries.withColumn("transport_type", normalize_mode("transport_type"))


def valid_reports(entries: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Reports with a normalized mode that pass every validity rule.

    The day range and the ridership test come first so that they reach the
    Parquet scan as pushed filters.
    """
    kept = entries.filter(in_day_range(F.col("date"), first, last) & valid_ridership(F.col("ridership")))
    norm = with_normalized_mode(kept)
    return norm.filter(valid_mode(F.col("transport_type")))


def clean_station_entries(entries: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """One trusted row per (station_id, date): the earliest valid report.

    The day range and ridership tests reach the Parquet scan as pushed
    filters.  The mode is normalized once, and its test orders the window
    instead of filtering before it: a report with an unusable mode sorts
    last in its station-day, wins only when no valid report exists, and is
    then dropped.  (As a filter, Catalyst would inline the normalization
    into every predicate and evaluate it several times per row.)

    Output columns: record_id, station_id, operator_id, date, year,
    transport_type, ridership, reported_at.
    """
    kept = entries.filter(in_day_range(F.col("date"), first, last) & valid_ridership(F.col("ridership")))
    norm = with_normalized_mode(kept).withColumn("year", F.year("date"))
    usable = valid_mode(F.col("transport_type"))
    # With the year first, rows come out in the order in which a table in folders by year is written.
    winners = first_per_rare_key(norm, ("year", *STATION_KEY), [usable.desc(), *earliest_report_order()])
    return winners.filter(usable).select(*CLEAN_COLUMNS)


def classify_station_rows(entries: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Every distinct landed row with the reason it is rejected, or 'kept'.

    Exact copies are folded first (a map-side combined aggregation over all
    columns); ``copies`` counts the landed rows a distinct row stands for,
    and all but one of them are repeats.  Output: the landed columns, the
    normalized mode as ``mode``, ``copies`` and ``reason``.
    """
    distinct = entries.groupBy(*entries.columns).agg(F.count(F.lit(1)).alias("copies"))
    mode = F.col("mode")
    r = F.col("ridership")
    first_fail = (F.when(mode.isNull(), "null_mode")
                   .when(F.length(mode) > MAX_MODE_LENGTH, "long_mode")
                   .when(~valid_ridership(r), "bad_ridership")
                   .when(~in_day_range(F.col("date"), first, last), "out_of_range_date"))
    checked = distinct.withColumn("mode", normalize_mode("transport_type")).withColumn("_fail", first_fail)
    w = Window.partitionBy(*STATION_KEY, F.col("_fail").isNull()).orderBy(*earliest_report_order())
    ranked = checked.withColumn("_rank", F.row_number().over(w))
    reason = (F.when(F.col("_fail").isNotNull(), F.col("_fail"))
               .when(F.col("_rank") == 1, F.lit("kept"))
               .otherwise(F.lit("superseded")))
    return ranked.withColumn("reason", reason).drop("_fail", "_rank")


def reject_summary(entries: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Landed station rows per reason; the counts add up to all landed rows."""
    classified = classify_station_rows(entries, first, last)
    per_reason = classified.groupBy("reason").agg(F.sum(F.lit(1)).alias("rows"))
    repeats = classified.agg(F.sum(F.col("copies") - 1).alias("rows")).select(F.lit("repeat").alias("reason"), "rows")
    both = per_reason.unionByName(repeats)
    return both.filter(F.col("rows") > 0).select("reason", F.col("rows").cast("long"))


def clean_station_entries_to(entries: DataFrame, out: str, first=FIRST_DAY, last=LAST_DAY) -> dict[str, str]:
    """Write the clean table (partitioned by year) and the quarantine of the rest.

    The quarantine holds one row per rejected distinct report with its
    reason and ``rows``, the landed rows it stands for (extra copies are
    listed under 'repeat').  Returns the two folders written.
    """
    # Both tables come from one classification, kept for the two writes.
    classified = classify_station_rows(entries, first, last).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_clean_and_quarantine(classified, out)
    finally:
        classified.unpersist()


def _write_clean_and_quarantine(classified: DataFrame, out: str) -> dict[str, str]:
    kept = (classified.filter(F.col("reason") == "kept")
                      .select("record_id", "station_id", "operator_id", "date", F.year("date").alias("year"),
                              F.col("mode").alias("transport_type"), "ridership", "reported_at"))
    rejected = classified.filter(F.col("reason") != "kept").withColumn("rows", F.lit(1).cast("long"))
    repeats = (classified.filter(F.col("copies") > 1)
                         .withColumn("reason", F.lit("repeat"))
                         .withColumn("rows", (F.col("copies") - 1).cast("long")))
    quarantine = rejected.unionByName(repeats).select(*tables.STATION_ENTRY_COLUMNS, "reason", "rows")
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    write_parquet(kept, clean_path, partition_by=["year"])
    write_parquet(quarantine, quarantine_path, partition_by=["reason"])
    return {"clean": clean_path, "quarantine": quarantine_path}


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table written by :func:`clean_station_entries_to`; filters on year prune folders."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


# Bump when the cleaning rules change, so earlier materializations are not reused.
CLEAN_RULES_VERSION = "clean-station-days-1"


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """The clean station-day rows of the station feed stored under ``root``.

    The clean table is derived once per state of the feed's files and kept
    in the work folder, partitioned by year; every question then reads it
    (with year pruning) instead of shuffling the whole feed again.
    """
    source = tables.table_path(root, tables.STATION_ENTRIES)
    folder = materialized(spark, "clean-station-days", [source], CLEAN_RULES_VERSION,
                          lambda: clean_station_entries(tables.station_entries(spark, root)), ["year"])
    return read_clean_table(spark, folder)


# DuckDB SQL stating the clean rows over a view named station_entries.
WHITESPACE_SQL = "'" + WHITESPACE.replace("'", "''") + "'"
CLEAN_ROWS_SQL = f"""
WITH _norm AS (
  SELECT record_id, station_id, operator_id, date,
         lower(trim(transport_type, {WHITESPACE_SQL})) AS transport_type, ridership, reported_at
  FROM station_entries
),
_valid AS (
  SELECT * FROM _norm
  WHERE transport_type IS NOT NULL AND length(transport_type) <= 20
    AND ridership IS NOT NULL AND NOT isnan(ridership) AND abs(ridership) < 1e10
    AND date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
),
clean AS (
  SELECT record_id, station_id, operator_id, date, CAST(year(date) AS INTEGER) AS year,
         transport_type, ridership, reported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY reported_at, record_id) AS _rn
        FROM _valid) WHERE _rn = 1
)
"""

CLEAN_STATION_ENTRIES_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

REJECT_SUMMARY_SQL = f"""
WITH _distinct AS (
  SELECT record_id, station_id, operator_id, date, transport_type, ridership, reported_at,
         count(*) AS copies
  FROM station_entries GROUP BY ALL
),
_checked AS (
  SELECT *, lower(trim(transport_type, {WHITESPACE_SQL})) AS mode FROM _distinct
),
_fail AS (
  SELECT *, CASE
      WHEN mode IS NULL THEN 'null_mode'
      WHEN length(mode) > 20 THEN 'long_mode'
      WHEN ridership IS NULL OR isnan(ridership) OR abs(ridership) >= 1e10 THEN 'bad_ridership'
      WHEN date NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN 'out_of_range_date'
    END AS fail
  FROM _checked
),
_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date, fail IS NULL ORDER BY reported_at, record_id) AS rn
  FROM _fail
),
_reasons AS (
  SELECT CASE WHEN fail IS NOT NULL THEN fail WHEN rn = 1 THEN 'kept' ELSE 'superseded' END AS reason,
         copies FROM _ranked
)
SELECT reason, CAST(rows AS BIGINT) AS rows FROM (
  SELECT reason, count(*) AS rows FROM _reasons GROUP BY reason
  UNION ALL
  SELECT 'repeat', sum(copies - 1) FROM _reasons
) WHERE rows > 0
"""
