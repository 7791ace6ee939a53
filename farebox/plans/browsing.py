"""The raw-data view in numbered pages that open without reading the rest.

All clean rows are sorted once, newest first, and stored in that order with their page
number.  Files and their row groups hold consecutive pages, so Parquet's own statistics
tell the reader which few to open.  A small index has the first and last row of each page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.stations import CLEAN_ROWS_SQL, clean_rows
from farebox.session import new_run_folder
from farebox.sources.materialized import written
from farebox.sources.tables import write_parquet

PAGE_ROWS = 1000


def write_pages(clean: DataFrame, path: str, page_rows: int = PAGE_ROWS) -> None:
    """Store ``clean`` under ``path``: its rows with ``page`` and ``number`` (both from 1), and the index of pages.

    The order is date descending, then station_id ascending.
    """
    # Numbers of days that rise from the newest day to the oldest.
    rows = clean.withColumn("_day", -F.unix_date("date"))
    days = rows.groupBy("_day").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_day")) - F.col("_rows")
    days = written(days.select("_day", before.alias("_before")), "page-days")
    # Each task has whole days, next to each other, so one shuffle and one sort number and store the rows.
    place = F.row_number().over(Window.partitionBy("_day").orderBy("station_id"))
    rows = rows.repartitionByRange("_day").withColumn("_place", place).join(F.broadcast(days), "_day")
    rows = rows.withColumn("number", F.col("_before") + F.col("_place"))
    rows = rows.withColumn("page", F.floor((F.col("number") - 1) / page_rows) + 1)
    write_parquet(rows.select(*clean.columns, "page", "number"), f"{path}/rows")

    stored = clean.sparkSession.read.parquet(f"{path}/rows")
    ends = [end(x, "number").alias(f"{name}_{x}") for name, end in (("first", F.min_by), ("last", F.max_by)) for x in ("date", "station_id")]
    write_parquet(stored.groupBy("page").agg(F.count("*").alias("rows"), *ends), f"{path}/index")


def open_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """The rows of one page, in order."""
    return spark.read.parquet(f"{path}/rows").filter(F.col("page") == page).orderBy("number")


def page_after(spark: SparkSession, path: str, date: dt.date, station_id: int, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The rows that follow the row of this date and station, as many as a page has.

    The row itself need not exist any more.  They lie on the page where it would stand and the next.
    """
    later = (F.col("date") < F.lit(date)) | ((F.col("date") == F.lit(date)) & (F.col("station_id") > station_id))
    ends = (F.col("last_date") < F.lit(date)) | ((F.col("last_date") == F.lit(date)) & (F.col("last_station_id") > station_id))
    page = spark.read.parquet(f"{path}/index").filter(ends).agg(F.min("page")).first()[0]
    near = F.col("page").between(page, page + 1) if page else F.lit(False)
    return spark.read.parquet(f"{path}/rows").filter(near & later).orderBy("number").limit(page_rows)


def browse_page_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean station rows in pages of 1,000; returns the index."""
    path = new_run_folder(spark, "pages")
    write_pages(clean_rows(spark, root), path)
    return spark.read.parquet(f"{path}/index")


BROWSE_PAGE_INDEX_SQL = CLEAN_ROWS_SQL + """
, _r AS (SELECT date, station_id, row_number() OVER (ORDER BY date DESC, station_id) AS n FROM clean)
SELECT (n - 1) // 1000 + 1 AS page, count(*) AS rows, arg_min(date, n) AS first_date, arg_min(station_id, n) AS first_station_id,
       arg_max(date, n) AS last_date, arg_max(station_id, n) AS last_station_id
FROM _r GROUP BY 1"""
