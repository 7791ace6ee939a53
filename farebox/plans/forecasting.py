"""Forecast each operator's riders per mode for the coming week, and estimate the days that stations missed.

Riders follow the day of the week, so a day is forecast from the same weekday of the
weeks before.  How many weeks to average is fitted per series: the choice that would
have been best over the two months before the forecast week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans import feeds as feed_plans
from farebox.plans.stations import clean_rows
from farebox.session import new_run_folder
from farebox.sources.tables import write_parquet

SERIES = ("operator_id", "transport_type")
WEEKS = (1, 2, 3, 4, 6, 8, 12)
FITTED_DAYS = 56
LEVEL_DAYS = 56
NEAR_DAYS = 28
TEST_DAY = 15
ROWS_PER_TASK = 500_000


def forecast_week(history: DataFrame) -> DataFrame:
    """Forecasts of two weeks per series of ``history`` (operator_id, transport_type, date, ridership).

    Part 'test' is the week up to the series' latest day, forecast from the days before
    it and given with the actual riders; part 'next' is the week after that day.  Days
    without the same weekday in the weeks before take the average of the last two months,
    or of all days.  Only the test days of a series without earlier rows have no forecast.
    """
    history = history.filter(F.col("ridership").isNotNull() & ~F.isnan("ridership")).select(*SERIES, "date", "ridership")
    last = history.groupBy(*SERIES).agg(F.max("date").alias("last"))
    days = last.select("*", F.explode(F.sequence(F.date_sub("last", 6), F.date_add("last", 7))).alias("date"))
    rows = history.join(days.drop("last"), [*SERIES, "date"], "full").join(last, list(SERIES))
    rows = rows.withColumns({"day": F.unix_date("date"), "ago": F.date_diff("last", "date")})
    weekday = Window.partitionBy(*SERIES, F.pmod("day", F.lit(7))).orderBy("day")
    rows = rows.withColumns({f"of_{n}": F.avg("ridership").over(weekday.rangeBetween(-7 * n, -7)) for n in WEEKS})

    series = Window.partitionBy(*SERIES)
    fitted = {}
    for part, start in (("test", 7), ("next", 0)):
        # Only days before the part's week take part in its fit.
        known = F.col("ago").between(start, start + FITTED_DAYS - 1)
        errors = [F.struct(F.avg(F.when(known, F.abs(F.col("ridership") - F.col(f"of_{n}")))).over(series).alias("error"),
                           F.lit(n).alias("weeks")) for n in WEEKS]
        fitted[f"{part}_weeks"] = F.array_min(F.filter(F.array(*errors), lambda x: x["error"].isNotNull()))["weeks"]
        fitted[f"{part}_level"] = F.coalesce(
            F.avg(F.when(F.col("ago").between(start, start + LEVEL_DAYS - 1), F.col("ridership"))).over(series),
            F.avg(F.when(F.col("ago") >= start, F.col("ridership"))).over(series))
    rows = rows.withColumns(fitted).filter("ago < 7")
    test = F.col("ago") >= 0
    weeks = F.coalesce(F.when(test, F.col("test_weeks")).otherwise(F.col("next_weeks")), F.lit(WEEKS[-1]))
    same_weekday = F.coalesce(*[F.when(weeks <= n, F.col(f"of_{n}")) for n in WEEKS])
    forecast = F.coalesce(same_weekday, F.when(test, F.col("test_level")).otherwise(F.col("next_level")))
    return rows.select(*SERIES, "date", F.when(test, "test").otherwise("next").alias("part"),
                       F.when(test, F.col("ridership")).alias("actual"), F.when(forecast < 0, 0.0).otherwise(forecast).alias("forecast"))


def forecast_error(forecasts: DataFrame, history: DataFrame, least_rows: int = 28) -> DataFrame:
    """One row: the summed error of the test week next to that of repeating the week before.

    Counted are days with both values, in series with ``least_rows`` rows before the test week.
    """
    tests = forecasts.filter((F.col("part") == "test") & F.col("actual").isNotNull())
    starts = forecasts.filter("part = 'test'").groupBy(*SERIES).agg(F.min("date").alias("start"))
    long = history.join(starts, list(SERIES)).filter(F.col("date") < F.col("start")).groupBy(*SERIES).count()
    before = history.select(*SERIES, F.date_add("date", 7).alias("date"), F.col("ridership").alias("repeated"))
    days = tests.join(before, [*SERIES, "date"]).join(long.filter(F.col("count") >= least_rows), list(SERIES), "left_semi")
    return days.agg(F.count("*").alias("days"), F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
                    F.sum(F.abs(F.col("repeated") - F.col("actual"))).alias("repeated_error"))


def estimate_missing_days(clean: DataFrame) -> DataFrame:
    """Estimated riders of each station's days without a row between its first and last, and a test of the estimates.

    A day is estimated by the mean of the same weekdays within four weeks before and
    after it, or else by the station's mean.  Part 'test' has the known rows of the 15th of
    each month, estimated from the rows of other days only; a station without such rows
    gets none.  Part 'missing' has no actual riders.
    """
    rows = clean.select("station_id", "date", F.col("ridership").cast("double").alias("actual"))
    # Whole stations go to as many tasks as keep each task's sorts small, however large the table is.
    rows = rows.repartition(1 + rows.count() // ROWS_PER_TASK, "station_id")
    # Each row brings the days without a row that follow it.
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    until = F.greatest("date", F.date_sub(following, 1))
    days = rows.withColumn("until", until).select(
        "station_id", F.posexplode(F.sequence("date", "until")).alias("later", "date"), "actual")
    days = days.withColumns({"actual": F.when(F.col("later") == 0, F.col("actual")), "day": F.unix_date("date")})
    days = days.withColumn("other", F.when(F.dayofmonth("date") != TEST_DAY, F.col("actual")))
    near = Window.partitionBy("station_id", F.pmod("day", F.lit(7))).orderBy("day").rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    station = Window.partitionBy("station_id")

    def estimate(known):
        mean = F.coalesce(F.avg(known).over(near), F.avg(known).over(station))
        return F.when(mean < 0, 0.0).otherwise(mean)

    missing = F.col("actual").isNull()
    found = days.withColumns({"from_all": estimate("actual"), "from_others": estimate("other")})
    return found.filter(missing | (F.dayofmonth("date") == TEST_DAY)).select(
        "station_id", "date", F.when(missing, "missing").otherwise("test").alias("part"), "actual",
        F.when(missing, F.col("from_all")).otherwise(F.col("from_others")).alias("estimate"))


def estimate_error(estimates: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: the summed error of the test days next to that of the mean of the weeks before and after."""
    tests = estimates.filter("part = 'test'")
    for name, days in (("before", 7), ("after", -7)):
        week = clean.select("station_id", F.date_add("date", days).alias("date"), F.col("ridership").alias(name))
        tests = tests.join(week, ["station_id", "date"])
    return tests.agg(F.count("*").alias("days"), F.sum(F.abs(F.col("estimate") - F.col("actual"))).alias("estimate_error"),
                     F.sum(F.abs((F.col("before") + F.col("after")) / 2 - F.col("actual"))).alias("neighbour_error"))


def fill_missing_station_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the estimates to a table of their own, apart from the reported values."""
    out = new_run_folder(spark, "estimated-station-days")
    write_parquet(estimate_missing_days(clean_rows(spark, root)), out)
    return spark.read.parquet(out)


def forecast_daily_ridership_job(spark: SparkSession, root: str) -> DataFrame:
    """The coming week of every operator and mode of the stored feeds, after the test of its last week."""
    return forecast_week(feed_plans.first_wins(feed_plans.strict_rows(spark, root)))
