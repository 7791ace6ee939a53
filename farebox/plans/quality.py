"""Data-quality reports over the landed station feed.

These read the station feed as landed (exact re-deliveries folded where a
report says so) rather than the clean rows, because their subject is what
the cleaning removes or what the stored tables' rules would reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import is_late
from farebox.functions.text import normalize_mode
from farebox.operators.cleaning import drop_exact_duplicates, drop_null_rows
from farebox.plans import feeds as feed_plans
from farebox.plans.stations import (
    WHITESPACE_SQL, CLEAN_ROWS_SQL, MAX_ABS_RIDERSHIP, MAX_MODE_LENGTH, clean_rows, clean_station_entries_to,
    read_clean_table, reject_summary,
)
from farebox.session import new_run_folder
from farebox.sources import tables

LATE_AFTER_DAYS = 8


def orphan_station_entries(entries: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that report but are not listed: rows, first and last day, distinct operators.

    The anti join runs first, so only the few orphan rows are de-duplicated.
    """
    orphans = entries.join(stations.select("station_id"), "station_id", "left_anti")
    return (drop_exact_duplicates(orphans)
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"), F.countDistinct("operator_id").alias("operators")))


def late_arrival_report(entries: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (operator, service year): reports, late reports and the late share.

    A report is late when it arrives at or after 00:00 UTC of the
    ``after_days``-th day after its service day.
    """
    distinct = drop_exact_duplicates(entries.select("record_id", "station_id", "operator_id", "date",
                                                    "transport_type", "ridership", "reported_at"))
    late = is_late("date", "reported_at", after_days)
    agg = (distinct.groupBy("operator_id", F.year("date").alias("year"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows")))
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def correction_history(entries: DataFrame) -> DataFrame:
    """Station-days with two or more distinct reports: count, first and last value and time."""
    distinct = drop_exact_duplicates(entries)
    order = F.struct("reported_at", "record_id")
    values = F.struct("ridership", "reported_at")
    agg = (distinct.groupBy("station_id", "date")
                   .agg(F.count(F.lit(1)).alias("reports"),
                        F.min_by(values, order).alias("_first"), F.max_by(values, order).alias("_last")))
    return (agg.filter(F.col("reports") >= 2)
               .select("station_id", "date", "reports",
                       F.col("_first.ridership").alias("first_ridership"),
                       F.col("_last.ridership").alias("last_ridership"),
                       F.col("_first.reported_at").alias("first_reported_at"),
                       F.col("_last.reported_at").alias("last_reported_at")))


def feed_coverage_gaps(rows: DataFrame) -> DataFrame:
    """Runs of missing days between each station's first and last reported day.

    One window per station ordered by day: a station holds at most one row
    per calendar day, so the window is bounded by the covered time span.
    """
    w = Window.partitionBy("station_id").orderBy("date")
    prev = rows.select("station_id", "date").withColumn("_prev", F.lag("date").over(w))
    gaps = prev.filter(F.datediff("date", "_prev") > 1)
    return gaps.select("station_id", F.date_add("_prev", 1).alias("gap_start"),
                       F.date_sub("date", 1).alias("gap_end"),
                       (F.datediff("date", "_prev") - 1).cast("int").alias("missing_days"))


def constraint_violations(entries: DataFrame, stations: DataFrame, modes: DataFrame) -> DataFrame:
    """One row per (rule, report) for every rule of the stored tables a landed report breaks.

    Rules: null_mode, unknown_mode, long_mode, bad_number, duplicate_key and
    orphan_station.  The mode and station dimensions are joined as lookups;
    the planner broadcasts them when their measured size allows.
    """
    distinct = drop_exact_duplicates(entries).withColumn("transport_type", normalize_mode("transport_type"))
    known_modes = modes.select(F.col("transport_type").alias("_mode")).distinct().withColumn("_mode_known", F.lit(True))
    known_stations = stations.select("station_id").distinct().withColumn("_station_known", F.lit(True))
    # Reports per station-day, combined map-side and joined back; unlike a window over
    # the key, a station-day with very many reports is split by adaptive skew handling.
    per_key = distinct.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("_per_key"))
    j = (distinct.join(known_modes, distinct["transport_type"] == known_modes["_mode"], "left")
                 .join(known_stations, "station_id", "left")
                 .join(per_key, ["station_id", "date"], "left"))
    mode, r = F.col("transport_type"), F.col("ridership")
    rules = F.array(
        F.when(mode.isNull(), F.lit("null_mode")),
        F.when(mode.isNotNull() & F.col("_mode_known").isNull(), F.lit("unknown_mode")),
        F.when(F.length(mode) > MAX_MODE_LENGTH, F.lit("long_mode")),
        F.when(F.isnan(r) | (F.abs(r) >= F.lit(MAX_ABS_RIDERSHIP)), F.lit("bad_number")),
        F.when(F.col("_per_key") > 1, F.lit("duplicate_key")),
        F.when(F.col("_station_known").isNull(), F.lit("orphan_station")),
    )
    return j.select(F.explode(F.array_compact(rules)).alias("rule"), "record_id", "station_id", "date")


def normalize_mode_text(entries: DataFrame) -> DataFrame:
    """Every distinct raw mode text, its normalized form and the rows using it."""
    return (entries.filter(F.col("transport_type").isNotNull())
                   .groupBy(F.col("transport_type").alias("raw_text"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select("raw_text", normalize_mode("raw_text").alias("transport_type"), "rows"))


def match_misspelt_modes(entries: DataFrame, types: DataFrame) -> DataFrame:
    """For each mode that ``types`` doesn't have, the known mode that its spelling most likely means.

    A mode is proposed if it alone has the smallest edit distance, and that is at most 2
    and less than half of the spelling's length.  Only distinct spellings are compared;
    the known modes are a dimension of a few names.
    """
    known = [x[0] for x in types.select("transport_type").dropna().distinct().collect()]
    unknown = (normalize_mode_text(entries).filter(~F.col("transport_type").isin(known))
               .groupBy("transport_type").agg(F.sum("rows").alias("rows")))
    near = F.array(*[F.struct(F.levenshtein("transport_type", F.lit(x)).alias("distance"), F.lit(x).alias("mode")) for x in known])
    distance = F.array_min(F.transform("near", lambda x: x["distance"]))
    nearest = F.filter("near", lambda x: x["distance"] == F.col("distance"))
    close = (F.size(nearest) == 1) & (F.col("distance") <= 2) & (F.col("distance") * 2 < F.length("transport_type"))
    return unknown.withColumn("near", near).withColumn("distance", distance).select(
        "transport_type", "rows", "distance", F.when(close, nearest[0]["mode"]).alias("proposal"))


# ---------------------------------------------------------------- jobs over stored tables

def clean_station_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the stored station feed into a new folder (clean table by year, plus quarantine)."""
    out = new_run_folder(spark, "clean-station-entries")
    written = clean_station_entries_to(tables.station_entries(spark, root), out)
    return read_clean_table(spark, written["clean"])


def clean_rejects_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed station rows per reason they do not reach the clean table (or 'kept')."""
    return reject_summary(tables.station_entries(spark, root))


def drop_null_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_rows(tables.station_entries(spark, root))


def dedupe_exact_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct landed station report (nulls and NaN compare equal)."""
    return drop_exact_duplicates(tables.station_entries(spark, root))


def normalize_mode_text_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_mode_text(tables.station_entries(spark, root))


def match_misspelt_modes_job(spark: SparkSession, root: str) -> DataFrame:
    return match_misspelt_modes(tables.station_entries(spark, root), tables.read_table(spark, root, tables.TRANSPORT_TYPES))


def orphan_station_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_station_entries(tables.station_entries(spark, root),
                                  tables.read_table(spark, root, tables.STATIONS))


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(tables.station_entries(spark, root))


def correction_history_job(spark: SparkSession, root: str) -> DataFrame:
    return correction_history(tables.station_entries(spark, root))


def feed_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_coverage_gaps(clean_rows(spark, root))


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return constraint_violations(tables.station_entries(spark, root),
                                 tables.read_table(spark, root, tables.STATIONS),
                                 tables.read_table(spark, root, tables.TRANSPORT_TYPES))


# ---------------------------------------------------------------- DuckDB statements of the same reports

_DISTINCT_ENTRIES_SQL = """
WITH _d AS (SELECT DISTINCT record_id, station_id, operator_id, date, transport_type, ridership, reported_at
            FROM station_entries)
"""

DROP_NULL_ROWS_SQL = """
SELECT * FROM station_entries
WHERE record_id IS NOT NULL AND station_id IS NOT NULL AND operator_id IS NOT NULL AND date IS NOT NULL
  AND transport_type IS NOT NULL AND ridership IS NOT NULL AND NOT isnan(ridership) AND reported_at IS NOT NULL"""

DEDUPE_EXACT_ROWS_SQL = _DISTINCT_ENTRIES_SQL + "SELECT * FROM _d"

NORMALIZE_MODE_TEXT_SQL = f"""
SELECT transport_type AS raw_text, lower(trim(transport_type, {WHITESPACE_SQL})) AS transport_type,
       count(*)::BIGINT AS rows
FROM station_entries WHERE transport_type IS NOT NULL GROUP BY 1"""

MATCH_MISSPELT_MODES_SQL = f"""
WITH _u AS (
  SELECT lower(trim(transport_type, {WHITESPACE_SQL})) AS mode, count(*)::BIGINT AS rows
  FROM station_entries WHERE transport_type IS NOT NULL GROUP BY 1
  HAVING mode NOT IN (SELECT transport_type FROM transport_types)
),
_d AS (SELECT mode, rows, t.transport_type AS known, levenshtein(mode, t.transport_type) AS d FROM _u, transport_types t),
_m AS (SELECT mode, rows, min(d) AS distance FROM _d GROUP BY ALL)
SELECT mode AS transport_type, rows, distance::INTEGER AS distance,
       CASE WHEN distance <= 2 AND distance * 2 < length(mode)
            THEN (SELECT CASE WHEN count(*) = 1 THEN min(known) END FROM _d WHERE _d.mode = _m.mode AND d = distance) END AS proposal
FROM _m"""

ORPHAN_STATION_ENTRIES_SQL = _DISTINCT_ENTRIES_SQL + """
SELECT station_id, count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT operator_id)::BIGINT AS operators
FROM _d WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id"""

LATE_ARRIVAL_REPORT_SQL = _DISTINCT_ENTRIES_SQL + """
SELECT operator_id, year(date)::INTEGER AS year, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(reported_at) >= (date_diff('day', DATE '1970-01-01', date) + 8)
                              * 86400000000)::BIGINT AS late_rows,
       late_rows / rows AS late_share
FROM _d GROUP BY ALL"""

CORRECTION_HISTORY_SQL = _DISTINCT_ENTRIES_SQL + """
SELECT station_id, date, count(*)::BIGINT AS reports,
       arg_min(struct_pack(r := ridership), (reported_at, record_id)).r AS first_ridership,
       arg_max(struct_pack(r := ridership), (reported_at, record_id)).r AS last_ridership,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM _d GROUP BY station_id, date HAVING count(*) >= 2"""

FEED_COVERAGE_GAPS_SQL = CLEAN_ROWS_SQL + """
SELECT station_id, prev + 1 AS gap_start, date - 1 AS gap_end, (date - prev - 1)::INTEGER AS missing_days
FROM (SELECT station_id, date, lag(date) OVER (PARTITION BY station_id ORDER BY date) AS prev FROM clean)
WHERE date - prev > 1"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH _d AS (
  SELECT DISTINCT record_id, station_id, operator_id, date,
         lower(trim(transport_type, {WHITESPACE_SQL})) AS mode, ridership, reported_at,
         transport_type AS raw
  FROM station_entries
),
_k AS (SELECT *, count(*) OVER (PARTITION BY station_id, date) AS per_key FROM _d)
SELECT 'null_mode' AS rule, record_id, station_id, date FROM _k WHERE mode IS NULL
UNION ALL SELECT 'unknown_mode', record_id, station_id, date FROM _k
  WHERE mode IS NOT NULL AND mode NOT IN (SELECT transport_type FROM transport_types)
UNION ALL SELECT 'long_mode', record_id, station_id, date FROM _k WHERE length(mode) > 20
UNION ALL SELECT 'bad_number', record_id, station_id, date FROM _k WHERE isnan(ridership) OR abs(ridership) >= 1e10
UNION ALL SELECT 'duplicate_key', record_id, station_id, date FROM _k WHERE per_key > 1
UNION ALL SELECT 'orphan_station', record_id, station_id, date FROM _k
  WHERE station_id NOT IN (SELECT station_id FROM stations)"""


# ---------------------------------------------------------------- further reports

def mode_dimension_drift(entries: DataFrame, modes: DataFrame) -> DataFrame:
    """Mode spellings of the station feed whose normalized form is not in the mode dimension.

    One row per distinct raw text: its normalized form, the reports using it
    (exact copies folded) and the first and last service day it was seen,
    to decide which new modes to admit or which spellings to map.
    """
    distinct = drop_exact_duplicates(entries.select("record_id", "station_id", "operator_id", "date",
                                                    "transport_type", "ridership", "reported_at"))
    known = modes.select(F.col("transport_type").alias("_known")).distinct()
    texts = (distinct.filter(F.col("transport_type").isNotNull())
                     .groupBy(F.col("transport_type").alias("raw_text"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                          F.max("date").alias("last_date")))
    norm = texts.withColumn("transport_type", normalize_mode("raw_text"))
    drift = norm.join(known, norm["transport_type"] == known["_known"], "left_anti")
    return drift.select("raw_text", "transport_type", "rows", "first_date", "last_date")


def reporting_lag(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from the end of the service day (00:00 UTC of the next day) to the report, per operator and month.

    Exact copies are folded first.  The median and 95th percentile come from
    Spark's mergeable quantile sketch (rank error at most rows/``accuracy``),
    so a large operator is summarized by every task at once.
    """
    distinct = drop_exact_duplicates(entries.select("record_id", "station_id", "operator_id", "date",
                                                    "transport_type", "ridership", "reported_at"))
    day_end = (F.unix_date("date").cast("long") + 1) * F.lit(86_400_000_000)
    hours = (F.unix_micros("reported_at") - day_end) / F.lit(3_600_000_000.0)
    return (distinct.groupBy("operator_id", F.year("date").alias("year"), F.month("date").alias("month"))
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.percentile_approx(hours, [0.5, 0.95], accuracy).alias("_q"),
                         F.max(hours).alias("max_lag_hours"))
                    .select("operator_id", F.col("year").cast("int"), F.col("month").cast("int"), "rows",
                            F.col("_q")[0].alias("median_lag_hours"), F.col("_q")[1].alias("p95_lag_hours"),
                            "max_lag_hours"))


def feed_station_coverage(feed_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Per operator and day: the loaded feed rows, the clean station rows, and which side delivered.

    ``coverage`` is 'both', 'feed_only' or 'stations_only'; days on which
    neither side delivered are absent.
    """
    feed = feed_rows.groupBy("operator_id", "date").agg(F.count(F.lit(1)).alias("feed_rows"))
    st = clean.groupBy("operator_id", "date").agg(F.count(F.lit(1)).alias("station_rows"))
    both = feed.join(st, ["operator_id", "date"], "full")
    coverage = (F.when(F.col("feed_rows").isNotNull() & F.col("station_rows").isNotNull(), F.lit("both"))
                 .when(F.col("feed_rows").isNotNull(), F.lit("feed_only"))
                 .otherwise(F.lit("stations_only")))
    return both.select("operator_id", "date", F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows"),
                       F.coalesce("station_rows", F.lit(0)).cast("long").alias("station_rows"),
                       coverage.alias("coverage"))


def reconcile_feed_vs_stations(feed_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Published daily totals against the sum of station counts, per operator, day and mode.

    ``feed_rows`` are conformed feed rows after first-landed-wins (one per
    key); station rows are summed per key.  A key found on one side only
    has a null on the other and a null difference (station minus feed).
    """
    key = ["operator_id", "date", "transport_type"]
    feed = feed_rows.select(*key, F.col("ridership").cast("double").alias("feed_ridership"))
    st = clean.groupBy(*key).agg(F.sum(F.col("ridership").cast("double")).alias("station_ridership"))
    both = feed.join(st, key, "full")
    return both.select(*key, "feed_ridership", "station_ridership",
                       (F.col("station_ridership") - F.col("feed_ridership")).alias("difference"))


def reconcile_feed_vs_stations_job(spark: SparkSession, root: str) -> DataFrame:
    feed = feed_plans.first_wins(feed_plans.strict_rows(spark, root))
    return reconcile_feed_vs_stations(feed, clean_rows(spark, root))


ANOMALY_HISTORY_DAYS = 8
ANOMALY_MIN_HISTORY = 4
ANOMALY_SCORE = 3.5
IQR_TO_SIGMA = 1.349


def ridership_anomalies(daily: DataFrame, key=("operator_id", "transport_type"), history: int = ANOMALY_HISTORY_DAYS,
                        min_history: int = ANOMALY_MIN_HISTORY, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Daily totals far outside their weekday's recent range, per ``key``.

    Each day is compared with the previous ``history`` reported days of the
    same weekday: the baseline is their median and the spread their
    interquartile range / 1.349 (a robust standard deviation).  A day is
    reported when at least ``min_history`` earlier days exist, the spread is
    positive and |ridership - median| / spread exceeds ``threshold``.  The
    window holds one key's days of one weekday, so it is bounded by the
    calendar, never by the data volume.
    """
    k = list(key)
    r = F.col("ridership").cast("double")
    days = daily.filter(F.col("ridership").isNotNull()).select(*k, "date", r.alias("ridership"),
                                                              F.weekday("date").alias("_weekday"))
    w = Window.partitionBy(*k, "_weekday").orderBy("date").rowsBetween(-history, -1)
    q = F.percentile(F.col("ridership"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    scored = days.withColumn("_q", q).withColumn("_n", F.count("ridership").over(w))
    spread = (F.col("_q")[2] - F.col("_q")[0]) / F.lit(IQR_TO_SIGMA)
    scored = scored.select(*k, "date", "ridership", F.col("_q")[1].alias("baseline_median"),
                           spread.alias("baseline_spread"), "_n")
    score = (F.col("ridership") - F.col("baseline_median")) / F.col("baseline_spread")
    flagged = scored.filter((F.col("_n") >= min_history) & (F.col("baseline_spread") > 0)) \
                    .withColumn("score", score).filter(F.abs(F.col("score")) > threshold)
    return flagged.select(*k, "date", "ridership", "baseline_median", "baseline_spread", "score")


def operator_ridership_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Anomalous days of the operators' published feed totals, before they are loaded."""
    feed = feed_plans.first_wins(feed_plans.strict_rows(spark, root))
    return ridership_anomalies(feed)


def mode_dimension_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return mode_dimension_drift(tables.station_entries(spark, root),
                                tables.read_table(spark, root, tables.TRANSPORT_TYPES))


def reporting_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return reporting_lag(tables.station_entries(spark, root))


def feed_station_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    feed = feed_plans.first_wins(feed_plans.strict_rows(spark, root))
    return feed_station_coverage(feed, clean_rows(spark, root))


MODE_DIMENSION_DRIFT_SQL = f"""
WITH _d AS (SELECT DISTINCT * FROM station_entries),
_t AS (
  SELECT transport_type AS raw_text, lower(trim(transport_type, {WHITESPACE_SQL})) AS mode, count(*)::BIGINT AS rows,
         min(date) AS first_date, max(date) AS last_date
  FROM _d WHERE transport_type IS NOT NULL GROUP BY transport_type
)
SELECT raw_text, mode AS transport_type, rows, first_date, last_date FROM _t
WHERE mode NOT IN (SELECT transport_type FROM transport_types)"""


def _with_clean_rows(sql: str) -> str:
    """Prefix a statement that starts with its own WITH list by the clean-row definitions."""
    head = CLEAN_ROWS_SQL.strip()
    assert head.startswith("WITH ") and sql.lstrip().startswith("WITH ")
    return head + ",\n" + sql.lstrip()[len("WITH "):]


FEED_STATION_COVERAGE_SQL = _with_clean_rows(feed_plans.STRICT_FIRST_WINS_SQL) + """
, _f AS (SELECT operator_id, date, count(*) AS feed_rows FROM first_wins GROUP BY ALL),
_s AS (SELECT operator_id, date, count(*) AS station_rows FROM clean GROUP BY ALL)
SELECT coalesce(_f.operator_id, _s.operator_id) AS operator_id, coalesce(_f.date, _s.date) AS date,
       coalesce(feed_rows, 0)::BIGINT AS feed_rows, coalesce(station_rows, 0)::BIGINT AS station_rows,
       CASE WHEN feed_rows IS NOT NULL AND station_rows IS NOT NULL THEN 'both'
            WHEN feed_rows IS NOT NULL THEN 'feed_only' ELSE 'stations_only' END AS coverage
FROM _f FULL JOIN _s ON _f.operator_id = _s.operator_id AND _f.date = _s.date"""

RECONCILE_FEED_VS_STATIONS_SQL = _with_clean_rows(feed_plans.STRICT_FIRST_WINS_SQL) + """
, _s AS (SELECT operator_id, date, transport_type, sum(ridership) AS station_ridership FROM clean GROUP BY ALL)
SELECT coalesce(f.operator_id, s.operator_id) AS operator_id, coalesce(f.date, s.date) AS date,
       coalesce(f.transport_type, s.transport_type) AS transport_type, f.ridership AS feed_ridership,
       s.station_ridership, s.station_ridership - f.ridership AS difference
FROM first_wins f FULL JOIN _s s
  ON f.operator_id = s.operator_id AND f.date = s.date AND f.transport_type = s.transport_type"""

OPERATOR_RIDERSHIP_ANOMALIES_SQL = feed_plans.STRICT_FIRST_WINS_SQL + """
, _h AS (
  SELECT operator_id, transport_type, date, ridership,
         quantile_cont(ridership, [0.25, 0.5, 0.75]) OVER w AS q, count(ridership) OVER w AS n
  FROM first_wins WHERE ridership IS NOT NULL
  WINDOW w AS (PARTITION BY operator_id, transport_type, isodow(date) ORDER BY date
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
),
_s AS (SELECT *, q[2] AS baseline_median, (q[3] - q[1]) / 1.349 AS baseline_spread FROM _h)
SELECT operator_id, transport_type, date, ridership, baseline_median, baseline_spread,
       (ridership - baseline_median) / baseline_spread AS score
FROM _s WHERE n >= 4 AND baseline_spread > 0 AND abs((ridership - baseline_median) / baseline_spread) > 3.5"""
