"""The ledger of loads that run once for every day on which records were fetched.

Each run sees all records fetched by its day.  It compares them with what the run
before saw, not with the stored table, and is skipped if nothing is new; otherwise
it adds the keys that aren't stored yet, and stored rows stay.

Every record is seen first by one run, so one pass over the records gives what each
run adds, and running sums over the days give the rest.  Runs are written in blocks
of days: first the rows that a block adds, then its ledger rows, which name the folder
of these rows.  A stop loses at most the block at work; the next call goes on after
the last ledger row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import utc_day
from farebox.functions.fingerprint import row_hash
from farebox.functions.numbers import round_half_up
from farebox.plans import feeds as feed_plans
from farebox.plans.feeds import DAILY_KEY
from farebox.session import new_run_folder, workspace
from farebox.sources import tables

LEDGER_SCHEMA = ("fetch_day date, decision string, input_rows bigint, input_fingerprint decimal(38,0), "
                 "rows_added bigint, stored_rows bigint, folder string")
LOADED_SCHEMA = ("operator_id bigint, date date, transport_type string, ridership decimal(12,2), loaded_on date, year int")
INPUT_COLUMNS = ("operator_id", "date", "ridership", "transport_type", "year")


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per run so far; ``folder`` holds the rows that its block of runs added."""
    return tables.read_or_empty(spark, f"{path}/ledger", LEDGER_SCHEMA)


def loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """The daily table after the last run in the ledger, with the run's day that added each row."""
    folders = [x[0] for x in load_ledger(spark, path).select("folder").dropna().distinct().collect()]
    if not folders:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).option("basePath", f"{path}/daily").parquet(*folders).drop("block")


def _runs(inputs: DataFrame, added: DataFrame, fetch_days: DataFrame) -> DataFrame:
    """Every run's ledger row but for the folder, from the day on which each input row and key was first seen."""
    seen = inputs.groupBy("fetch_day").agg(F.count("*").alias("rows"), F.sum(row_hash(INPUT_COLUMNS)).alias("hashes"))
    keys = added.groupBy("fetch_day").agg(F.count("*").alias("keys"))
    # One row per day of the calendar, so one window can order them all.
    days = fetch_days.distinct().join(seen, "fetch_day", "left").join(keys, "fetch_day", "left").fillna(0, ["rows", "keys"])
    in_order = Window.orderBy("fetch_day")
    decision = (F.when(F.row_number().over(in_order) == 1, "full").when(F.col("rows") == 0, "skip").otherwise("incremental"))
    fingerprint = F.coalesce(F.sum("hashes").over(in_order), F.lit(0)).cast("decimal(38,0)")
    return days.select("fetch_day", decision.alias("decision"), F.sum("rows").over(in_order).alias("input_rows"),
                       fingerprint.alias("input_fingerprint"), F.col("keys").alias("rows_added"),
                       F.sum("keys").over(in_order).alias("stored_rows"))


def run_scheduled_loads(wide: DataFrame, terminal: DataFrame, path: str, block_days: int = 1000) -> DataFrame:
    """Run the load of every fetch day after the last one in the ledger under ``path``; returns the ledger.

    The feeds are landed feeds, whose positions grow with the time of fetching.
    """
    spark = wide.sparkSession
    workspace(spark)
    wide, terminal = (x.withColumn("fetch_day", utc_day("fetched_at")) for x in (wide, terminal))
    inputs = feed_plans.conform_strict(wide, terminal, carry=("fetch_day",)).checkpoint()
    keyed = inputs.filter(F.col("operator_id").isNotNull() & F.col("date").isNotNull())
    added = keyed.groupBy(*DAILY_KEY).agg(F.min_by(F.struct("fetch_day", "ridership"), F.struct("fetch_day", "_pos")).alias("first"))
    added = added.select(*DAILY_KEY, round_half_up("first.ridership").alias("ridership"), F.col("first.fetch_day").alias("fetch_day"),
                         F.year("date").alias("year")).checkpoint()
    runs = _runs(inputs, added, wide.select("fetch_day").union(terminal.select("fetch_day"))).checkpoint()

    last = load_ledger(spark, path).agg(F.max("fetch_day")).first()[0]
    days = [x[0] for x in (runs if last is None else runs.filter(F.col("fetch_day") > last)).select("fetch_day").orderBy("fetch_day").collect()]
    for start in range(0, len(days), block_days):
        block = days[start: start + block_days]
        inside = F.col("fetch_day").between(block[0], block[-1])
        folder = f"{path}/daily/block={uuid.uuid4().hex[:16]}"
        rows = added.filter(inside).withColumnRenamed("fetch_day", "loaded_on")
        tables.write_parquet(rows.hint("rebalance", "year"), folder, partition_by=["year"])
        # Runs without new rows name no folder; that of a block without any stays unread.
        named = F.when(F.col("rows_added") > 0, F.lit(folder)).alias("folder")
        tables.write_parquet(runs.filter(inside).select("*", named).coalesce(1), f"{path}/ledger", mode="append")
    return load_ledger(spark, path)


def replay_load_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of loading the stored feeds fetch day by fetch day into an empty table."""
    path = new_run_folder(spark, "scheduled-loads")
    ledger = run_scheduled_loads(feed_plans.wide_feed(spark, root), feed_plans.terminal_feed(spark, root), path)
    return ledger.select("fetch_day", "decision", "input_rows", "rows_added", "stored_rows")


def replay_fetch_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after loading the stored feeds fetch day by fetch day into an empty table."""
    path = new_run_folder(spark, "scheduled-loads")
    run_scheduled_loads(feed_plans.wide_feed(spark, root), feed_plans.terminal_feed(spark, root), path)
    return loaded_rows(spark, path).select("operator_id", "date", "transport_type", "ridership", "year")


REPLAY_LOAD_LEDGER_SQL = feed_plans.CONFORMED_STRICT_SQL + """
, _fetched AS (
  SELECT fetched_at::DATE AS fetch_day, _pos, false AS ferry FROM wide_feed
  UNION ALL SELECT fetched_at::DATE, _pos, true FROM terminal_feed
),
_rows AS (SELECT c.*, f.fetch_day FROM conformed c JOIN _fetched f ON f._pos = c._pos AND f.ferry = (transport_type = 'ferry')),
_seen AS (SELECT fetch_day, count(*) AS n FROM _rows GROUP BY 1),
_keys AS (
  SELECT fetch_day, count(*) AS n
  FROM (SELECT min(fetch_day) AS fetch_day FROM _rows GROUP BY operator_id, date, transport_type) GROUP BY 1
),
_days AS (SELECT DISTINCT fetch_day FROM _fetched)
SELECT fetch_day, CASE WHEN row_number() OVER w = 1 THEN 'full' WHEN _seen.n IS NULL THEN 'skip' ELSE 'incremental' END AS decision,
       coalesce(sum(_seen.n) OVER w, 0)::BIGINT AS input_rows, coalesce(_keys.n, 0)::BIGINT AS rows_added,
       coalesce(sum(_keys.n) OVER w, 0)::BIGINT AS stored_rows
FROM _days LEFT JOIN _seen USING (fetch_day) LEFT JOIN _keys USING (fetch_day) WINDOW w AS (ORDER BY fetch_day)"""
