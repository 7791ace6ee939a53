"""Small stored summaries that answer the dashboard's questions without reading the station rows again."""

from __future__ import annotations

import datetime as dt
from itertools import chain, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.stations import CLEAN_ROWS_SQL, FIRST_DAY, LAST_DAY, clean_rows
from farebox.sources.materialized import written

LEVEL_COLUMNS = ("operator_id", "year", "month", "transport_type")
# Items that a sketch keeps: the ranks of its quantiles are off by about 0.3% of the rows.
SKETCH_ITEMS = 1000


def dashboard_summary(clean: DataFrame) -> DataFrame:
    """Riders, rows and days for every combination of operator, year, month and mode, and for all of each.

    A null stands for all values of its column.  Rows are first added up per
    operator, day and mode, so only these sums take part in all levels.
    """
    days = clean.groupBy("operator_id", "date", "transport_type").agg(F.sum("ridership").alias("riders"), F.count("*").alias("rows"))
    days = days.withColumns({"year": F.year("date"), "month": F.month("date")})
    return days.cube(*LEVEL_COLUMNS).agg(
        F.sum("riders").alias("total_ridership"), F.sum("rows").alias("rows"), F.count_distinct("date").alias("days"),
        (F.sum("riders") / F.count_distinct("date")).alias("avg_daily"))


def summary_level(summary: DataFrame, *kept: str) -> DataFrame:
    """The rows of a summary that tell the values of ``kept`` apart, and all others together."""
    for column in LEVEL_COLUMNS:
        summary = summary.filter(F.col(column).isNotNull() if column in kept else F.col(column).isNull())
    return summary.drop(*(x for x in LEVEL_COLUMNS if x not in kept))


def daily_sketches(clean: DataFrame) -> DataFrame:
    """One row per mode and day: how many values, the least and largest, and a sketch of their quantiles."""
    v = F.col("ridership").cast("double")
    return clean.filter(v.isNotNull() & ~F.isnan(v)).groupBy("transport_type", "date").agg(
        F.count("*").alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.kll_sketch_agg_double(v, SKETCH_ITEMS).alias("sketch"))


def period_box_stats(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Quartiles per mode of each of ``periods`` (period_start, period_end), both days included.

    n, min and max are exact; the quartiles' ranks are off by less than 1% of n.
    """
    days = periods.distinct().withColumn("date", F.explode(F.sequence("period_start", "period_end")))
    merged = sketches.join(days, "date").groupBy("period_start", "period_end", "transport_type").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in
                 (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("period_start", "period_end", "transport_type", "n", "min", *quartiles, "max")


def calendar_periods(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """All calendar months and years from the year of ``first`` to that of ``last``, and the whole span."""
    starts = [dt.date(year, month, 1) for year in range(first.year, last.year + 1) for month in range(1, 13)]
    ends = [x - dt.timedelta(days=1) for x in [*starts[1:], dt.date(last.year + 1, 1, 1)]]
    return [*zip(starts, ends), *zip(starts[::12], ends[11::12]), (first, last)]


def dashboard_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary of the clean station rows."""
    return written(dashboard_summary(clean_rows(spark, root)), "dashboard-summary")


def period_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of every month, every year, all years and one chosen range, from stored daily sketches."""
    sketches = written(daily_sketches(clean_rows(spark, root)), "daily-sketches")
    periods = [*calendar_periods(FIRST_DAY, LAST_DAY), (dt.date(2022, 3, 10), dt.date(2022, 8, 20))]
    return period_box_stats(sketches, spark.createDataFrame(periods, "period_start date, period_end date"))


DASHBOARD_SUMMARY_SQL = CLEAN_ROWS_SQL + "\nUNION ALL\n".join(
    f"""SELECT {', '.join(f'{x}::{kind} AS {x}' if x in kept else f'NULL::{kind} AS {x}' for x, kind in
                          zip(LEVEL_COLUMNS, ('BIGINT', 'INTEGER', 'INTEGER', 'VARCHAR')))},
       sum(ridership) AS total_ridership, count(*) AS rows, count(DISTINCT date) AS days,
       sum(ridership) / count(DISTINCT date) AS avg_daily
FROM (SELECT operator_id, year(date) AS year, month(date) AS month, transport_type, ridership, date FROM clean)
{f"GROUP BY {', '.join(kept)}" if kept else 'HAVING count(*) > 0'}"""
    for kept in chain.from_iterable(combinations(LEVEL_COLUMNS, n) for n in range(len(LEVEL_COLUMNS) + 1)))
