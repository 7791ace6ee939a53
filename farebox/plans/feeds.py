"""Conforming the two feeds into one long daily table.

Two policies exist and give different answers.  The *strict* batch rules
drop a record with a missing count, drop repeated records and fail the job
on a count or date that cannot be read.  The *lenient* refresh rules turn an
unreadable count into null (wide feed) or zero (terminal feed) and fail only
on an unreadable date.  Both keep years 2020 to 2024, tag each row with its
mode, and keep the landing position ``_pos`` of the source record so that
later key conflicts resolve first-landed-wins.  Keys (operator, day, mode)
may still repeat in the conformed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import day_of, parse_feed_timestamp
from farebox.functions.numbers import to_number_lenient, to_number_strict
from farebox.operators.cleaning import drop_exact_duplicates, drop_null_rows, filter_year_range, first_per_key
from farebox.operators.reshape import union_by_name, unpivot_modes
from farebox.session import new_run_folder
from farebox.sources import feeds, tables
from farebox.sources.tables import write_parquet

SUBWAY_COL = "subways_total_estimated_ridership"
BUS_COL = "buses_total_estimated_ridersip"
WIDE_MODES = {SUBWAY_COL: "subway", BUS_COL: "bus"}
TERMINAL_COUNTS = ("whitehall_terminal", "stgeorge_terminal")
CONFORMED_COLUMNS = ("operator_id", "_pos", "date", "ridership", "transport_type", "year")
DAILY_KEY = ("operator_id", "date", "transport_type")


def parse_feed_dates(wide: DataFrame, terminal: DataFrame) -> DataFrame:
    """Both feeds' date text as timestamp, day and year, per record (feed 'wide' or 'terminal')."""
    def one(df, label):
        ts = parse_feed_timestamp("date", strict=True)
        return df.select(F.lit(label).alias("feed"), "_pos", ts.alias("ts"))
    both = one(wide, "wide").unionByName(one(terminal, "terminal"))
    return both.select("feed", "_pos", "ts", day_of("ts").alias("date"), F.year("ts").alias("year"))


def cast_counts_lenient(terminal: DataFrame) -> DataFrame:
    """Terminal counts read leniently; the total counts a missing or bad count as 0."""
    w, s = to_number_lenient("whitehall_terminal"), to_number_lenient("stgeorge_terminal")
    out = terminal.select("_pos", w.alias("whitehall"), s.alias("stgeorge"))
    return out.withColumn("ridership", F.coalesce("whitehall", F.lit(0.0)) + F.coalesce("stgeorge", F.lit(0.0)))


def cast_counts_strict(wide: DataFrame) -> DataFrame:
    """Subway and bus counts read as numbers; unreadable text fails the job."""
    return wide.select("_pos", to_number_strict(SUBWAY_COL, "subway count").alias("subway"),
                       to_number_strict(BUS_COL, "bus count").alias("bus"))


def unpivot_wide_feed(wide: DataFrame) -> DataFrame:
    """Two rows per wide record, subway then bus, with the count text as it is."""
    return unpivot_modes(wide, ["_pos", "operator_id", "date"], WIDE_MODES)


def union_feeds(wide_landed: DataFrame, terminal_landed: DataFrame) -> DataFrame:
    """Both landed feeds stacked by column name, with ``feed`` telling the side."""
    out = union_by_name([wide_landed.withColumn("feed", F.lit("wide")),
                         terminal_landed.withColumn("feed", F.lit("terminal"))])
    return out.select("feed", "_pos", "operator_id", "date", SUBWAY_COL, BUS_COL, *TERMINAL_COUNTS,
                      "transport_type", "fetched_at")


def terminal_row_total(terminal: DataFrame) -> DataFrame:
    """Strict terminal total: null if either count is null; unreadable text fails the job."""
    total = (to_number_strict("whitehall_terminal", "whitehall count") +
             to_number_strict("stgeorge_terminal", "stgeorge count"))
    return terminal.select("_pos", "operator_id", "date", total.alias("ridership"))


def _finish(rows: DataFrame, first: int, last: int, carry=()) -> DataFrame:
    rows = rows.withColumn("year", F.year("date"))
    return filter_year_range(rows, first, last).select(*CONFORMED_COLUMNS, *carry)


def conform_wide(wide: DataFrame, strict: bool, dedupe: bool = True, carry=()) -> DataFrame:
    """Wide records to subway and bus rows.

    Records with a null date or count are dropped; among records equal in
    operator and the texts of date and both counts the lowest ``_pos`` stays
    (unless ``dedupe`` is off).  Columns in ``carry`` pass through.
    """
    texts = wide.select("_pos", "operator_id", "date", SUBWAY_COL, BUS_COL, *carry)
    kept = drop_null_rows(texts, ["date", SUBWAY_COL, BUS_COL])
    if dedupe:
        kept = drop_exact_duplicates(kept, ignore=["_pos", *carry])
    long = unpivot_modes(kept, ["_pos", "operator_id", "date", *carry], WIDE_MODES)
    number = to_number_strict("ridership") if strict else to_number_lenient("ridership")
    return long.select("operator_id", "_pos", day_of(parse_feed_timestamp("date", strict=True)).alias("date"),
                       number.alias("ridership"), "transport_type", *carry)


def conform_terminal_strict(terminal: DataFrame, dedupe: bool = True, carry=()) -> DataFrame:
    """Terminal records to ferry rows by the batch rules: a missing count drops the record."""
    kept = drop_null_rows(terminal.select("_pos", "operator_id", "date", *TERMINAL_COUNTS, *carry),
                          list(TERMINAL_COUNTS))
    typed = kept.select("_pos", "operator_id",
                        day_of(parse_feed_timestamp("date", strict=True)).alias("date"),
                        to_number_strict("whitehall_terminal", "whitehall count").alias("_w"),
                        to_number_strict("stgeorge_terminal", "stgeorge count").alias("_s"), *carry)
    distinct = drop_exact_duplicates(typed, ignore=["_pos", *carry]) if dedupe else typed
    return distinct.select("operator_id", "_pos", "date", (F.col("_w") + F.col("_s")).alias("ridership"),
                           F.lit(feeds.FERRY).alias("transport_type"), *carry)


def conform_terminal_lenient(terminal: DataFrame) -> DataFrame:
    """Terminal records to ferry rows by the refresh rules: a missing or bad count counts as 0.

    Repeats are judged on operator, full timestamp and total.
    """
    total = (F.coalesce(to_number_lenient("whitehall_terminal"), F.lit(0.0)) +
             F.coalesce(to_number_lenient("stgeorge_terminal"), F.lit(0.0)))
    typed = terminal.select("_pos", "operator_id", parse_feed_timestamp("date", strict=True).alias("_ts"),
                            total.alias("ridership"))
    distinct = drop_exact_duplicates(typed, ignore=["_pos"])
    return distinct.select("operator_id", "_pos", day_of("_ts").alias("date"), "ridership",
                           F.lit(feeds.FERRY).alias("transport_type"))


def conform_strict(wide: DataFrame, terminal: DataFrame, first: int = 2020, last: int = 2024,
                   dedupe: bool = True, carry=()) -> DataFrame:
    """Both feeds conformed by the batch rules; keys may still repeat.

    With ``dedupe`` off every eligible record gives its rows, which is what
    a replay over subsets of the records needs; ``carry`` columns pass through.
    """
    both = conform_wide(wide, strict=True, dedupe=dedupe, carry=carry).unionByName(
        conform_terminal_strict(terminal, dedupe=dedupe, carry=carry))
    return _finish(both, first, last, carry)


def conform_lenient(wide: DataFrame, terminal: DataFrame, first: int = 2020, last: int = 2024) -> DataFrame:
    """Both feeds conformed by the refresh rules; keys may still repeat."""
    both = conform_wide(wide, strict=False).unionByName(conform_terminal_lenient(terminal))
    return _finish(both, first, last)


def first_wins(conformed: DataFrame) -> DataFrame:
    """Per (operator, day, mode) only the row that landed first (lowest ``_pos``)."""
    return first_per_key(conformed, DAILY_KEY, [F.col("_pos").asc()])


def yearly_per_feed(conformed: DataFrame) -> DataFrame:
    """Yearly totals per operator and mode before key conflicts are resolved."""
    return (conformed.groupBy("operator_id", "transport_type", "year")
                     .agg(F.sum("ridership").alias("total")))


# ---------------------------------------------------------------- reading the stored feeds

def wide_feed(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide feed, landed."""
    return feeds.land_wide_feed(tables.read_table(spark, root, tables.WIDE_FEED))


def terminal_feed(spark: SparkSession, root: str) -> DataFrame:
    """The stored terminal feed, landed."""
    return feeds.land_terminal_feed(tables.read_table(spark, root, tables.TERMINAL_FEED))


def strict_rows(spark: SparkSession, root: str) -> DataFrame:
    return conform_strict(wide_feed(spark, root), terminal_feed(spark, root))


def lenient_rows(spark: SparkSession, root: str) -> DataFrame:
    return conform_lenient(wide_feed(spark, root), terminal_feed(spark, root))


def conform_landed_files(spark: SparkSession, wide_json: str, terminal_csv: str, out: str) -> DataFrame:
    """Conform landed feed files by the batch rules and export them as CSV under ``out``; returns the exported rows.

    ``wide_json`` holds files with a JSON array each, ``terminal_csv`` CSV files with a header.
    """
    rows = conform_strict(feeds.read_wide_json(spark, wide_json, arrays=True), feeds.read_terminal_csv(spark, terminal_csv))
    tables.write_csv(rows, out)
    return spark.read.schema(rows.schema).options(header=True, enforceSchema=False).csv(out)


# ---------------------------------------------------------------- jobs over stored tables

def _write_and_read(df: DataFrame, spark: SparkSession, purpose: str, partition_by=None) -> DataFrame:
    out = new_run_folder(spark, purpose)
    write_parquet(df, out, partition_by=partition_by)
    return spark.read.parquet(out).select(*df.columns)


def ingest_wide_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored wide feed into a new raw landing table and read it back."""
    return _write_and_read(wide_feed(spark, root), spark, "landing-wide")


def ingest_terminal_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored terminal feed into a new raw landing table and read it back."""
    return _write_and_read(terminal_feed(spark, root), spark, "landing-terminal")


def parse_feed_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_feed_dates(wide_feed(spark, root), terminal_feed(spark, root))


def cast_counts_lenient_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_counts_lenient(terminal_feed(spark, root))


def cast_counts_strict_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_counts_strict(wide_feed(spark, root))


def unpivot_wide_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_wide_feed(wide_feed(spark, root))


def union_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    return union_feeds(wide_feed(spark, root), terminal_feed(spark, root))


def terminal_row_total_job(spark: SparkSession, root: str) -> DataFrame:
    return terminal_row_total(terminal_feed(spark, root))


def conform_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Conform the stored feeds strictly into a new table (partitioned by year) and read it back."""
    return _write_and_read(strict_rows(spark, root), spark, "conformed-strict", partition_by=["year"])


def conform_lenient_job(spark: SparkSession, root: str) -> DataFrame:
    """Conform the stored feeds leniently into a new table (partitioned by year) and read it back."""
    return _write_and_read(lenient_rows(spark, root), spark, "conformed-lenient", partition_by=["year"])


def first_wins_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Strictly conformed feed rows, only the first landed row per (operator, day, mode)."""
    return first_wins(strict_rows(spark, root)).select(
        "operator_id", "date", "transport_type", "_pos", "ridership", "year")


def yearly_per_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_per_feed(strict_rows(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same steps

_TS_SQL = "coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime({c}, '%Y-%m-%d'))"

PARSE_FEED_DATES_SQL = f"""
WITH _b AS (
  SELECT 'wide' AS feed, _pos, {_TS_SQL.format(c='date')} AS ts FROM wide_feed
  UNION ALL SELECT 'terminal', _pos, {_TS_SQL.format(c='date')} FROM terminal_feed
)
SELECT feed, _pos, ts, ts::DATE AS date, year(ts)::INTEGER AS year FROM _b"""

CAST_COUNTS_LENIENT_SQL = """
WITH _t AS (
  SELECT _pos, CASE WHEN isnan(try_cast(whitehall_terminal AS DOUBLE)) THEN NULL
                    ELSE try_cast(whitehall_terminal AS DOUBLE) END AS whitehall,
               CASE WHEN isnan(try_cast(stgeorge_terminal AS DOUBLE)) THEN NULL
                    ELSE try_cast(stgeorge_terminal AS DOUBLE) END AS stgeorge
  FROM terminal_feed)
SELECT _pos, whitehall, stgeorge, coalesce(whitehall, 0) + coalesce(stgeorge, 0) AS ridership FROM _t"""

CAST_COUNTS_STRICT_SQL = """
SELECT _pos, CAST(subways_total_estimated_ridership AS DOUBLE) AS subway,
       CAST(buses_total_estimated_ridersip AS DOUBLE) AS bus FROM wide_feed"""

UNPIVOT_WIDE_FEED_SQL = """
SELECT _pos, operator_id, date, 'subway' AS transport_type, subways_total_estimated_ridership AS ridership
FROM wide_feed
UNION ALL
SELECT _pos, operator_id, date, 'bus', buses_total_estimated_ridersip FROM wide_feed"""

INGEST_WIDE_FEED_SQL = """
SELECT _pos, operator_id, date, subways_total_estimated_ridership, buses_total_estimated_ridersip, fetched_at
FROM wide_feed"""

INGEST_TERMINAL_FEED_SQL = """
SELECT _pos, operator_id, date, nullif(whitehall_terminal, '') AS whitehall_terminal,
       nullif(stgeorge_terminal, '') AS stgeorge_terminal, 'ferry' AS transport_type, fetched_at
FROM terminal_feed"""

UNION_FEEDS_SQL = """
SELECT 'wide' AS feed, _pos, operator_id, date, subways_total_estimated_ridership, buses_total_estimated_ridersip,
       NULL::VARCHAR AS whitehall_terminal, NULL::VARCHAR AS stgeorge_terminal, NULL::VARCHAR AS transport_type,
       fetched_at
FROM wide_feed
UNION ALL
SELECT 'terminal', _pos, operator_id, date, NULL, NULL, nullif(whitehall_terminal, ''),
       nullif(stgeorge_terminal, ''), 'ferry', fetched_at
FROM terminal_feed"""

TERMINAL_ROW_TOTAL_SQL = """
SELECT _pos, operator_id, date,
       CAST(nullif(whitehall_terminal, '') AS DOUBLE) + CAST(nullif(stgeorge_terminal, '') AS DOUBLE) AS ridership
FROM terminal_feed"""

CONFORMED_STRICT_SQL = f"""
WITH _w AS (
  SELECT operator_id, min(_pos) AS _pos, date, subways_total_estimated_ridership AS s,
         buses_total_estimated_ridersip AS b
  FROM wide_feed
  WHERE date IS NOT NULL AND subways_total_estimated_ridership IS NOT NULL
    AND buses_total_estimated_ridersip IS NOT NULL
  GROUP BY operator_id, date, s, b
),
_wl AS (
  SELECT operator_id, _pos, ({_TS_SQL.format(c='date')})::DATE AS date, CAST(s AS DOUBLE) AS ridership,
         'subway' AS transport_type FROM _w
  UNION ALL
  SELECT operator_id, _pos, ({_TS_SQL.format(c='date')})::DATE, CAST(b AS DOUBLE), 'bus' FROM _w
),
_t AS (
  SELECT operator_id, min(_pos) AS _pos, d AS date, w + g AS ridership, 'ferry' AS transport_type
  FROM (SELECT _pos, operator_id, ({_TS_SQL.format(c='date')})::DATE AS d,
               CAST(nullif(whitehall_terminal, '') AS DOUBLE) AS w, CAST(nullif(stgeorge_terminal, '') AS DOUBLE) AS g
        FROM terminal_feed)
  WHERE w IS NOT NULL AND g IS NOT NULL
  GROUP BY operator_id, d, w, g
),
conformed AS (
  SELECT operator_id, _pos, date, ridership, transport_type, year(date)::INTEGER AS year
  FROM (SELECT * FROM _wl UNION ALL SELECT * FROM _t)
  WHERE year(date) BETWEEN 2020 AND 2024
)
"""

CONFORM_STRICT_SQL = CONFORMED_STRICT_SQL + "SELECT * FROM conformed"

CONFORMED_LENIENT_SQL = f"""
WITH _w AS (
  SELECT operator_id, min(_pos) AS _pos, date, subways_total_estimated_ridership AS s,
         buses_total_estimated_ridersip AS b
  FROM wide_feed
  WHERE date IS NOT NULL AND subways_total_estimated_ridership IS NOT NULL
    AND buses_total_estimated_ridersip IS NOT NULL
  GROUP BY operator_id, date, s, b
),
_wl AS (
  SELECT operator_id, _pos, ({_TS_SQL.format(c='date')})::DATE AS date,
         CASE WHEN isnan(try_cast(s AS DOUBLE)) THEN NULL ELSE try_cast(s AS DOUBLE) END AS ridership,
         'subway' AS transport_type FROM _w
  UNION ALL
  SELECT operator_id, _pos, ({_TS_SQL.format(c='date')})::DATE,
         CASE WHEN isnan(try_cast(b AS DOUBLE)) THEN NULL ELSE try_cast(b AS DOUBLE) END, 'bus' FROM _w
),
_t AS (
  SELECT operator_id, min(_pos) AS _pos, ts::DATE AS date, r AS ridership, 'ferry' AS transport_type
  FROM (SELECT _pos, operator_id, {_TS_SQL.format(c='date')} AS ts,
          coalesce(CASE WHEN isnan(try_cast(nullif(whitehall_terminal, '') AS DOUBLE)) THEN NULL
                        ELSE try_cast(nullif(whitehall_terminal, '') AS DOUBLE) END, 0)
        + coalesce(CASE WHEN isnan(try_cast(nullif(stgeorge_terminal, '') AS DOUBLE)) THEN NULL
                        ELSE try_cast(nullif(stgeorge_terminal, '') AS DOUBLE) END, 0) AS r
        FROM terminal_feed)
  GROUP BY operator_id, ts, r
),
conformed AS (
  SELECT operator_id, _pos, date, ridership, transport_type, year(date)::INTEGER AS year
  FROM (SELECT * FROM _wl UNION ALL SELECT * FROM _t)
  WHERE year(date) BETWEEN 2020 AND 2024
)
"""

CONFORM_LENIENT_SQL = CONFORMED_LENIENT_SQL + "SELECT * FROM conformed"

_FIRST_WINS_SQL = """
, first_wins AS (
  SELECT operator_id, date, transport_type, _pos, ridership, year FROM (
    SELECT *, row_number() OVER (PARTITION BY operator_id, date, transport_type ORDER BY _pos) AS _rn
    FROM conformed) WHERE _rn = 1
)
"""

STRICT_FIRST_WINS_SQL = CONFORMED_STRICT_SQL + _FIRST_WINS_SQL
LENIENT_FIRST_WINS_SQL = CONFORMED_LENIENT_SQL + _FIRST_WINS_SQL

FIRST_WINS_BY_KEY_SQL = STRICT_FIRST_WINS_SQL + "SELECT * FROM first_wins"

YEARLY_PER_FEED_SQL = CONFORMED_STRICT_SQL + """
SELECT operator_id, transport_type, year, sum(ridership) AS total FROM conformed GROUP BY ALL"""
