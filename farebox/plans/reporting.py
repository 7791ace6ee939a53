"""How completely and how soon operators report, and what the feeds said at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_of, is_late, parse_feed_timestamp
from farebox.functions.numbers import percent_of, round_half_up
from farebox.plans import feeds as feed_plans
from farebox.plans import loading
from farebox.plans.stations import CLEAN_ROWS_SQL, FIRST_DAY, LAST_DAY, clean_rows
from farebox.session import new_run_folder
from farebox.sources import tables


def late_report_impact(clean: DataFrame, after_days: int = 8) -> DataFrame:
    """Per operator and month, how much late reports change the daily totals.

    A day's on-time total leaves out the rows reported at or after 00:00 UTC of the
    ``after_days``-th day after it; the change is what they add.
    """
    late = is_late("date", "reported_at", after_days)
    days = clean.groupBy("operator_id", "date").agg(
        F.sum("ridership").alias("final"),
        F.coalesce(F.sum(F.when(~late, F.col("ridership"))), F.lit(0.0)).alias("on_time"),
        F.count_if(late).alias("late"))
    change = F.when(F.col("late") > 0, F.abs(F.col("final") - F.col("on_time"))).otherwise(0.0)
    return (days.withColumn("change", change)
                .groupBy("operator_id", F.trunc("date", "month").alias("month"))
                .agg(F.count("*").alias("days"), F.count_if(F.col("late") > 0).alias("late_days"),
                     F.sum("on_time").alias("on_time_riders"), F.sum("final").alias("final_riders"),
                     F.avg("change").alias("avg_daily_change"), F.max("change").alias("max_daily_change"),
                     F.sum("change").alias("_changes"))
                .withColumn("change_pct", percent_of("_changes", "final_riders")).drop("_changes"))


def reporting_completeness(entries: DataFrame, stations: DataFrame, first: dt.date = FIRST_DAY,
                           last: dt.date = LAST_DAY) -> DataFrame:
    """Per operator and month, the share of its open stations that reported on each day.

    Open stations are a running sum of openings less closings over the operator's
    calendar, so stations are not multiplied by the days they were open.
    """
    after = last + dt.timedelta(days=1)
    listed = stations.filter(F.col("opened_on").isNotNull()).select(
        "station_id", "operator_id", F.greatest("opened_on", F.lit(first)).alias("start"),
        F.least("closed_on", F.lit(after)).alias("end")).filter(F.col("start") < F.col("end")).distinct()

    def counts(rows, date, opened, reported):
        return rows.select("operator_id", date.alias("date"), F.lit(opened).alias("opened"), F.lit(reported).alias("reported"))

    calendar = F.explode(F.sequence(F.lit(first), F.lit(last)))
    reports = entries.select("station_id", "date").filter(F.col("date").between(first, last)).distinct()
    present = listed.join(reports, "station_id").filter((F.col("date") >= F.col("start")) & (F.col("date") < F.col("end")))
    changes = (counts(listed, F.col("start"), 1, 0).union(counts(listed, F.col("end"), -1, 0))
               .union(counts(listed.select("operator_id").distinct(), calendar, 0, 0))
               .union(counts(present, F.col("date"), 0, 1)))
    so_far = Window.partitionBy("operator_id").orderBy("date")
    days = (changes.groupBy("operator_id", "date").agg(F.sum("opened").alias("opened"), F.sum("reported").alias("reported"))
                   .withColumn("open", F.sum("opened").over(so_far)).filter((F.col("open") > 0) & (F.col("date") <= last)))
    share = F.col("reported") / F.col("open")
    return days.groupBy("operator_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("open").alias("open_station_days"),
        F.sum("reported").alias("reported_station_days"), F.avg(share).alias("avg_share"), F.min(share).alias("min_share"))


def feed_value_history(wide: DataFrame, terminal: DataFrame) -> DataFrame:
    """Every value published per operator, day and mode, with the time it held.

    A value holds from the fetch that brought it until one that brought another;
    of several records fetched at the same time the last landed counts.  Terminal
    records with a time of day are partial counts and left out.
    """
    stamp = parse_feed_timestamp("date")
    whole_days = terminal.filter(stamp == day_of(stamp).cast("timestamp_ntz"))
    values = feed_plans.conform_strict(wide, whole_days, dedupe=False, carry=["fetched_at"])
    in_order = Window.partitionBy(*feed_plans.DAILY_KEY).orderBy("fetched_at", "_pos")
    last_fetched = values.withColumn("_next", F.lead(F.struct("fetched_at")).over(in_order)).filter(
        F.col("_next").isNull() | ~F.col("_next.fetched_at").eqNullSafe(F.col("fetched_at")))
    versions = last_fetched.withColumn("_before", F.lag("ridership").over(in_order)).filter(
        ~F.col("_before").eqNullSafe(F.col("ridership")))
    return versions.select(*feed_plans.DAILY_KEY, F.row_number().over(in_order).alias("version"), "ridership",
                           F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"))


def late_report_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return late_report_impact(clean_rows(spark, root))


def station_reporting_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return reporting_completeness(tables.station_entries(spark, root), tables.read_table(spark, root, tables.STATIONS))


def feed_value_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of the stored feeds' values to a new table and read it back."""
    out = new_run_folder(spark, "feed-value-history")
    tables.write_parquet(feed_value_history(feed_plans.wide_feed(spark, root), feed_plans.terminal_feed(spark, root)), out)
    return spark.read.parquet(out)


def merge_feed_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored daily table up to the feeds' latest values; returns the log of changes."""
    history = feed_value_history(feed_plans.wide_feed(spark, root), feed_plans.terminal_feed(spark, root))
    latest = history.filter("valid_to is null").withColumn("ridership", round_half_up("ridership"))
    return loading.merge_revisions(loading.stored_warehouse(spark, root, "revisions"), latest)


# ---------------------------------------------------------------- DuckDB statements of the same reports

LATE_REPORT_IMPACT_SQL = CLEAN_ROWS_SQL + """
, _r AS (SELECT *, epoch_us(reported_at) >= (date - DATE '1970-01-01' + 8) * 86400000000 AS late FROM clean),
_d AS (
  SELECT operator_id, date, sum(ridership) AS final, coalesce(sum(ridership) FILTER (NOT late), 0) AS on_time,
         bool_or(late) AS late
  FROM _r GROUP BY ALL
),
_c AS (SELECT *, CASE WHEN late THEN abs(final - on_time) ELSE 0 END AS change FROM _d)
SELECT operator_id, date_trunc('month', date)::DATE AS month, count(*) AS days, count(*) FILTER (late) AS late_days,
       sum(on_time) AS on_time_riders, sum(final) AS final_riders, avg(change) AS avg_daily_change,
       max(change) AS max_daily_change, 100 * sum(change) / nullif(sum(final), 0) AS change_pct
FROM _c GROUP BY operator_id, month"""

STATION_REPORTING_COMPLETENESS_SQL = """
WITH _days AS (SELECT unnest(range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS date),
_open AS (
  SELECT s.operator_id, d.date, s.station_id
  FROM (SELECT DISTINCT station_id, operator_id, opened_on, closed_on FROM stations) s
  JOIN _days d ON d.date >= s.opened_on AND (s.closed_on IS NULL OR d.date < s.closed_on)
),
_d AS (
  SELECT operator_id, date, count(*) AS open, count(r.station_id) AS reported
  FROM _open LEFT JOIN (SELECT DISTINCT station_id, date FROM station_entries) r USING (station_id, date)
  GROUP BY operator_id, date
)
SELECT operator_id, date_trunc('month', date)::DATE AS month, count(*) AS days, sum(open) AS open_station_days,
       sum(reported) AS reported_station_days, avg(reported / open) AS avg_share, min(reported / open) AS min_share
FROM _d GROUP BY operator_id, month"""

FEED_VALUE_HISTORY_SQL = """
WITH _records AS (
  SELECT operator_id, _pos, fetched_at, left(date, 10)::DATE AS date,
         unnest(['subway', 'bus']) AS transport_type,
         unnest([subways_total_estimated_ridership, buses_total_estimated_ridersip])::DOUBLE AS ridership
  FROM wide_feed
  WHERE subways_total_estimated_ridership IS NOT NULL AND buses_total_estimated_ridersip IS NOT NULL
  UNION ALL
  SELECT operator_id, _pos, fetched_at, left(date, 10)::DATE, 'ferry',
         nullif(whitehall_terminal, '')::DOUBLE + nullif(stgeorge_terminal, '')::DOUBLE
  FROM terminal_feed WHERE length(date) = 10 OR date LIKE '%T00:00:00.000'
),
_last AS (
  SELECT * FROM _records WHERE ridership IS NOT NULL AND year(date) BETWEEN 2020 AND 2024
  QUALIFY row_number() OVER (PARTITION BY operator_id, date, transport_type, fetched_at ORDER BY _pos DESC) = 1
),
_changed AS (
  SELECT * FROM _last
  QUALIFY lag(ridership) OVER (PARTITION BY operator_id, date, transport_type ORDER BY fetched_at)
          IS DISTINCT FROM ridership
)
SELECT operator_id, date, transport_type, row_number() OVER w AS version, ridership, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM _changed WINDOW w AS (PARTITION BY operator_id, date, transport_type ORDER BY fetched_at)"""


MERGE_FEED_REVISIONS_SQL = f"""
WITH _latest AS (
  SELECT operator_id, date, transport_type, round(ridership::DECIMAL(38,8), 2)::DECIMAL(12,2) AS ridership
  FROM ({FEED_VALUE_HISTORY_SQL}) WHERE valid_to IS NULL
)
SELECT n.operator_id, n.date, n.transport_type, CASE WHEN o.operator_id IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.ridership AS old_ridership, n.ridership AS new_ridership
FROM _latest n LEFT JOIN daily_ridership o USING (operator_id, date, transport_type)
WHERE o.operator_id IS NULL OR o.ridership IS DISTINCT FROM n.ridership"""
