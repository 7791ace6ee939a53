"""Record days: since when no day had been as busy."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from farebox.plans import feeds as feed_plans


def _last_as_busy(days: pd.DataFrame) -> pd.DataFrame:
    """One series' days, each with the latest earlier one that had at least as many riders."""
    days = days.sort_values("date", ignore_index=True)
    found, busier = [], []  # Of the days so far, those that no later one has outdone.
    for date, riders in zip(days["date"], days["ridership"]):
        while busier and busier[-1][1] < riders:
            busier.pop()
        found.append(busier[-1][0] if busier else None)
        busier.append((date, riders))
    return days.assign(last_as_busy=found)


def busiest_day_since(daily: DataFrame) -> DataFrame:
    """Every day's riders per operator and mode, with the last day that was as busy and how long ago that was.

    ``daily`` has one row per (operator_id, transport_type, date), ridership not null;
    a series has no more rows than its calendar has days.  Both are null for a record.
    """
    series = daily.select("operator_id", "transport_type", "date", "ridership").groupBy("operator_id", "transport_type")
    found = series.applyInPandas(_last_as_busy, "operator_id bigint, transport_type string, date date, ridership double, last_as_busy date")
    return found.selectExpr("*", "date_diff(date, last_as_busy) AS days_since")


def busiest_day_since_job(spark: SparkSession, root: str) -> DataFrame:
    return busiest_day_since(feed_plans.first_wins(feed_plans.strict_rows(spark, root)))


BUSIEST_DAY_SINCE_SQL = feed_plans.STRICT_FIRST_WINS_SQL + """
, _b AS (
  SELECT operator_id, transport_type, date, ridership,
         (SELECT max(e.date) FROM first_wins e WHERE e.operator_id = f.operator_id AND e.transport_type = f.transport_type
            AND e.date < f.date AND e.ridership >= f.ridership) AS last_as_busy
  FROM first_wins f
)
SELECT *, (date - last_as_busy)::INTEGER AS days_since FROM _b"""
