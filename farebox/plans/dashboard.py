"""The dashboard's questions over clean station-day rows.

Every function takes rows shaped like the clean table (``record_id``,
``station_id``, ``operator_id``, ``date``, ``year``, ``transport_type``,
``ridership``, ``reported_at``) and returns a small result table.  The
``*_job(spark, root)`` functions run a question over the station feed stored
under ``root``.  Sums and means skip nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_type, month_label
from farebox.functions.formatting import billions_text, count_text, day_text, millions_text, mode_text
from farebox.functions.numbers import percent_of
from farebox.operators import cleaning
from farebox.operators.quantiles import approx_quantiles, hazen_quantiles, in_order
from farebox.operators.ranking import top_row
from farebox.operators.reshape import month_matrix
from farebox.plans.stations import CLEAN_ROWS_SQL, clean_rows
from farebox.sources.materialized import written

ROW_COLUMNS = ("record_id", "station_id", "operator_id", "date", "year", "transport_type", "ridership")
WHISKER_SPAN = 1.5


def _sum(col: str = "ridership"):
    return F.sum(F.col(col).cast("double"))


def yearly_by_mode(rows: DataFrame) -> DataFrame:
    """Total riders per (year, transport_type)."""
    return (rows.groupBy("year", "transport_type")
                .agg(_sum().alias("total_ridership"))
                .select(F.col("year").cast("int"), "transport_type", "total_ridership"))


def total_riders(rows: DataFrame) -> DataFrame:
    """One row: the grand total (0 without rows) and the row count."""
    return rows.agg(F.coalesce(_sum(), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("rows"))


def avg_daily_riders(rows: DataFrame) -> DataFrame:
    """One row: the mean over days present of each day's total, and the number of days."""
    per_day = rows.groupBy("date").agg(_sum().alias("day_total"))
    return per_day.agg(F.coalesce(F.avg("day_total"), F.lit(0.0)).alias("avg_daily"),
                       F.count(F.lit(1)).alias("days"))


def daily_trend(rows: DataFrame) -> DataFrame:
    """Total riders per (date, transport_type) present; missing days stay missing."""
    return rows.groupBy("date", "transport_type").agg(_sum().alias("total_ridership"))


def weekday_weekend_avg(rows: DataFrame) -> DataFrame:
    """Row mean of ridership per mode on weekdays and on weekends."""
    return (rows.groupBy("transport_type", day_type("date").alias("day_type"))
                .agg(F.avg(F.col("ridership").cast("double")).alias("avg_ridership"),
                     F.count(F.lit(1)).alias("rows")))


def box_stats(rows: DataFrame, group_cols=("transport_type",), with_outliers: bool = False) -> DataFrame:
    """Exact box-plot statistics per group: n, min, Hazen quartiles, max and whiskers.

    Whiskers are the most extreme values within 1.5 IQR of the box.  With
    ``with_outliers`` the values outside of them are counted too (a value is outside
    the whiskers exactly when it is outside the fences).
    """
    g = list(group_cols)
    ordered = in_order(rows, g, "ridership")
    quartiles = written(hazen_quantiles(ordered, g, "ridership", names=("q1", "median", "q3")), "quartiles")
    return written(_with_whiskers(ordered, g, quartiles, with_outliers), "box-stats")


def _fences(q: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_lo_fence", F.col("q1") - F.lit(WHISKER_SPAN) * iqr) \
            .withColumn("_hi_fence", F.col("q3") + F.lit(WHISKER_SPAN) * iqr)


def _with_whiskers(data: DataFrame, g: list[str], q: DataFrame, with_outliers: bool = False) -> DataFrame:
    fences = _fences(q)
    v = F.col("ridership")
    joined = data.join(fences.select(*g, "_lo_fence", "_hi_fence"), g)
    outside = (v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))
    whiskers = joined.groupBy(*g).agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("upper_whisker"),
        F.count(F.when(outside, 1)).alias("outliers"))
    cols = [*g, "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker"]
    return q.join(whiskers, g).select(*cols, *(["outliers"] if with_outliers else []))


def box_outliers(rows: DataFrame, stats: DataFrame | None = None, group_cols=("transport_type",)) -> DataFrame:
    """Rows strictly outside their group's whiskers."""
    g = list(group_cols)
    stats = stats if stats is not None else box_stats(rows, g)
    out = rows.join(stats.select(*g, "lower_whisker", "upper_whisker"), g).filter((F.col("ridership") < F.col("lower_whisker")) |
                                 (F.col("ridership") > F.col("upper_whisker")))
    return out.drop("lower_whisker", "upper_whisker")


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Total riders per (year, month) across modes, with the month's short label."""
    agg = rows.groupBy("year", F.month("date").alias("month")).agg(_sum().alias("total_ridership"))
    return agg.select(F.col("year").cast("int"), F.col("month").cast("int"),
                      month_label("month").alias("month_name"), "total_ridership")


def mode_share(rows: DataFrame) -> DataFrame:
    """Each mode's total and its percentage of all riders (null when that sum is 0).

    The grand total is summed over the per-mode totals, one row per mode.
    """
    per_mode = rows.groupBy("transport_type").agg(_sum().alias("total_ridership"))
    grand = F.sum("total_ridership").over(Window.partitionBy())
    return per_mode.withColumn("percent", percent_of("total_ridership", grand))


def peak_row(rows: DataFrame, entity_col: str = "station_id") -> DataFrame:
    """The single row with the highest ridership; ties to the earliest date,
    then the first mode name, then the smaller ``entity_col``."""
    best = top_row(rows.filter(F.col("ridership").isNotNull()),
                   [F.col("ridership").desc(), F.col("date").asc(), F.col("transport_type").asc(),
                    F.col(entity_col).asc()])
    return best.select("date", "transport_type", entity_col, F.col("ridership").cast("double"))


def top_mode(rows: DataFrame) -> DataFrame:
    """One row: the mode with the highest total (ties to the first name) and that total;
    'N/A' and 0 without rows."""
    per_mode = rows.groupBy("transport_type").agg(_sum().alias("total"))
    best = per_mode.agg(
        F.min_by(F.struct("transport_type", "total"),
                 F.struct((-F.coalesce(F.col("total"), F.lit(0.0))).alias("neg"), F.col("transport_type"))).alias("b"))
    return best.select(F.coalesce(F.col("b.transport_type"), F.lit("N/A")).alias("top_mode"),
                       F.coalesce(F.col("b.total"), F.lit(0.0)).alias("total_ridership"))


def browse_rows(rows: DataFrame, search: str = "BUS") -> DataFrame:
    """Rows whose mode matches ``search`` (case-insensitive regex), newest first,
    each with ``n_rows``, the number of matches."""
    hits = cleaning.search_mode(rows, search).select(*ROW_COLUMNS)
    n = hits.select(F.count(F.lit(1))).scalar()
    return hits.withColumn("n_rows", n).orderBy(F.col("date").desc())


def year_month_matrix(rows: DataFrame) -> DataFrame:
    """Year by month matrix of total riders: columns jan..dec, null for months without rows."""
    m = month_matrix(rows, ["year"])
    return m.withColumn("year", F.col("year").cast("int"))


def kpi_figures(rows: DataFrame, entity_col: str = "station_id") -> DataFrame:
    """One row of headline figures: total, avg_daily, the peak row, top_mode and rows.

    One pass over the rows aggregates them per (date, mode) cell, keeping
    the cell's sum, row count and best row.  Every figure is then read off
    the cells (one row per calendar day and mode): the mean of the daily
    sums is the total over the number of days with values, and each mode's
    total is a window over its cells.
    """
    r = F.col("ridership").cast("double")
    order = F.struct((-r).alias("neg"), F.col("date"), F.col("transport_type"), F.col(entity_col))
    best = F.struct(F.col("date").alias("date"), F.col("transport_type").alias("mode"),
                    F.col(entity_col).alias("entity"), r.alias("ridership"))
    cells = rows.groupBy("date", "transport_type").agg(
        F.sum(r).alias("_sum"), F.count(F.lit(1)).alias("_rows"), F.count(r).alias("_present"),
        F.min_by(F.when(r.isNotNull(), best), F.when(r.isNotNull(), order)).alias("_best"),
        F.min(F.when(r.isNotNull(), order)).alias("_order"))
    has_values = F.col("_present") > 0
    mode_total = F.sum(F.when(has_values, F.col("_sum"))).over(Window.partitionBy("transport_type"))
    cells = cells.withColumn("_mode_total", mode_total)
    top_order = F.struct((-F.col("_mode_total")).alias("neg"), F.col("transport_type"))
    base = cells.agg(
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total"),
        F.countDistinct(F.when(has_values, F.col("date"))).alias("_days"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.min_by("_best", "_order").alias("_peak"),
        F.min_by("transport_type", F.when(has_values, top_order)).alias("_top"))
    avg_daily = F.coalesce(F.col("total") / F.when(F.col("_days") > 0, F.col("_days")), F.lit(0.0))
    return base.select(
        "total", avg_daily.alias("avg_daily"),
        F.col("_peak.date").alias("peak_date"), F.col("_peak.mode").alias("peak_mode"),
        F.col("_peak.entity").alias(f"peak_{entity_col}"), F.col("_peak.ridership").alias("peak_ridership"),
        F.coalesce(F.col("_top"), F.lit("N/A")).alias("top_mode"), "rows")


def kpi_report_text(rows: DataFrame, entity_col: str = "station_id") -> DataFrame:
    """The headline figures as display text: '1.23B', '4.56M', 'Mar 01, 2020', 'Subway', '1,234'."""
    k = kpi_figures(rows, entity_col)
    top = F.when(F.col("top_mode") == "N/A", F.lit("N/A")).otherwise(mode_text("top_mode"))
    return k.select(billions_text("total").alias("total_text"), millions_text("avg_daily").alias("avg_text"),
                    day_text("peak_date").alias("peak_day_text"), top.alias("top_mode_text"),
                    count_text("rows").alias("rows_text"))


def avg_by_month(rows: DataFrame) -> DataFrame:
    """Row mean of ridership per calendar month (pooled across years) and mode."""
    return (rows.groupBy(F.month("date").cast("int").alias("month"), "transport_type")
                .agg(F.avg(F.col("ridership").cast("double")).alias("avg_ridership"),
                     F.count(F.lit(1)).alias("rows")))


def yoy_change(rows: DataFrame, key=("transport_type",)) -> DataFrame:
    """Yearly totals per ``key`` with the previous year's total and the percent change.

    The previous total is the same key's total for exactly ``year - 1``; a
    gap year is never bridged.
    """
    k = list(key)
    yearly = rows.groupBy("year", *k).agg(_sum().alias("total_ridership"))
    prev = yearly.select(*k, (F.col("year") + 1).alias("year"), F.col("total_ridership").alias("previous_total"))
    out = yearly.join(prev, [*k, "year"], "left")
    change = percent_of(F.col("total_ridership") - F.col("previous_total"), "previous_total")
    return out.select(F.col("year").cast("int"), *k, "total_ridership", "previous_total", change.alias("pct_change"))


def approx_box_stats(rows: DataFrame, group_cols=("transport_type",), accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group (rank error at most n/accuracy), exact n, min and max."""
    q = approx_quantiles(rows, list(group_cols), "ridership", names=("q1", "median", "q3"), accuracy=accuracy)
    return q.select(*group_cols, "n", "min", "q1", "median", "q3", "max")


def approx_box_outliers(rows: DataFrame, group_cols=("transport_type",), accuracy: int = 10_000) -> DataFrame:
    """Rows per group strictly outside fences drawn from approximate quartiles."""
    g = list(group_cols)
    fences = _fences(written(approx_box_stats(rows, g, accuracy), "quartiles"))
    r = F.col("ridership").cast("double")
    joined = rows.select(*g, r.alias("_v")).filter(F.col("_v").isNotNull()).join(
        fences.select(*g, "n", "_lo_fence", "_hi_fence"), g)
    return joined.groupBy(*g, "n").agg(
        F.count(F.when((F.col("_v") < F.col("_lo_fence")) | (F.col("_v") > F.col("_hi_fence")), 1)).alias("outliers"))


def distinct_years_modes(rows: DataFrame) -> DataFrame:
    """The filter choices: distinct years (kind 'year') and modes (kind 'mode')."""
    years = rows.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"))
    modes = rows.select(F.lit("mode").alias("kind"), F.col("transport_type").alias("value"))
    return years.unionByName(modes).filter(F.col("value").isNotNull()).distinct()


# ---------------------------------------------------------------- jobs over stored tables

def yearly_by_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_by_mode(clean_rows(spark, root))


def total_riders_job(spark: SparkSession, root: str) -> DataFrame:
    return total_riders(clean_rows(spark, root))


def avg_daily_riders_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_daily_riders(clean_rows(spark, root))


def daily_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_trend(clean_rows(spark, root))


def weekday_weekend_avg_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_weekend_avg(clean_rows(spark, root))


def box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(clean_rows(spark, root))


def box_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    rows = clean_rows(spark, root)
    return box_outliers(rows).select("record_id", "station_id", "date", "transport_type", "ridership")


def monthly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_totals(clean_rows(spark, root))


def mode_share_job(spark: SparkSession, root: str) -> DataFrame:
    return mode_share(clean_rows(spark, root))


def peak_row_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_row(clean_rows(spark, root))


def top_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return top_mode(clean_rows(spark, root))


def browse_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return browse_rows(clean_rows(spark, root), "BUS")


def year_month_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return year_month_matrix(clean_rows(spark, root))


def kpi_report_text_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_report_text(clean_rows(spark, root))


def filter_selection_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of the selected years (2021, 2023) and modes (subway, ferry), as the sidebar filters keep."""
    rows = cleaning.filter_selection(clean_rows(spark, root), years=[2021, 2023], modes=["subway", "ferry"])
    return rows.select(*ROW_COLUMNS)


def search_mode_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose mode matches the pattern '^S.B', case-insensitively."""
    return cleaning.search_mode(clean_rows(spark, root), "^S.B").select(*ROW_COLUMNS)


def filter_date_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows dated 2022-03-01 to 2022-08-31, both ends included."""
    return cleaning.filter_date_range(clean_rows(spark, root), "2022-03-01", "2022-08-31").select(*ROW_COLUMNS)


def avg_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_by_month(clean_rows(spark, root))


def yoy_change_job(spark: SparkSession, root: str) -> DataFrame:
    return yoy_change(clean_rows(spark, root))


def approx_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_box_stats(clean_rows(spark, root))


def approx_box_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_box_outliers(clean_rows(spark, root))


def distinct_years_modes_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_years_modes(clean_rows(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same questions
# Each runs over a view named station_entries and starts from the clean rows.

YEARLY_BY_MODE_SQL = CLEAN_ROWS_SQL + """
SELECT year, transport_type, sum(ridership) AS total_ridership FROM clean GROUP BY ALL"""

TOTAL_RIDERS_SQL = CLEAN_ROWS_SQL + """
SELECT coalesce(sum(ridership), 0)::DOUBLE AS total, count(*)::BIGINT AS rows FROM clean"""

AVG_DAILY_RIDERS_SQL = CLEAN_ROWS_SQL + """
SELECT coalesce(avg(t), 0)::DOUBLE AS avg_daily, count(*)::BIGINT AS days
FROM (SELECT date, sum(ridership) AS t FROM clean GROUP BY date)"""

DAILY_TREND_SQL = CLEAN_ROWS_SQL + """
SELECT date, transport_type, sum(ridership) AS total_ridership FROM clean GROUP BY ALL"""

WEEKDAY_WEEKEND_AVG_SQL = CLEAN_ROWS_SQL + """
SELECT transport_type, CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       avg(ridership) AS avg_ridership, count(*)::BIGINT AS rows
FROM clean GROUP BY ALL"""

_HAZEN_SQL = """
_sorted AS (
  SELECT transport_type AS g, ridership AS v,
         row_number() OVER (PARTITION BY transport_type ORDER BY ridership) AS i,
         count(*) OVER (PARTITION BY transport_type) AS n
  FROM clean
),
_h AS (SELECT DISTINCT g, n, least(greatest(n * 0.25 + 0.5, 1), n) AS h1,
                             least(greatest(n * 0.5 + 0.5, 1), n) AS h2,
                             least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM _sorted),
_q AS (
  SELECT _h.g, _h.n,
    min(v) AS min, max(v) AS max,
    max(CASE WHEN i = floor(h1) THEN v END) + (h1 - floor(h1)) *
      (max(CASE WHEN i = ceil(h1) THEN v END) - max(CASE WHEN i = floor(h1) THEN v END)) AS q1,
    max(CASE WHEN i = floor(h2) THEN v END) + (h2 - floor(h2)) *
      (max(CASE WHEN i = ceil(h2) THEN v END) - max(CASE WHEN i = floor(h2) THEN v END)) AS median,
    max(CASE WHEN i = floor(h3) THEN v END) + (h3 - floor(h3)) *
      (max(CASE WHEN i = ceil(h3) THEN v END) - max(CASE WHEN i = floor(h3) THEN v END)) AS q3
  FROM _sorted JOIN _h USING (g) GROUP BY _h.g, _h.n, h1, h2, h3
),
_box AS (
  SELECT _q.*, 
    (SELECT min(v) FROM _sorted s WHERE s.g = _q.g AND s.v >= _q.q1 - 1.5 * (_q.q3 - _q.q1)) AS lower_whisker,
    (SELECT max(v) FROM _sorted s WHERE s.g = _q.g AND s.v <= _q.q3 + 1.5 * (_q.q3 - _q.q1)) AS upper_whisker
  FROM _q
)"""

BOX_STATS_SQL = CLEAN_ROWS_SQL + "," + _HAZEN_SQL + """
SELECT g AS transport_type, n::BIGINT AS n, min, q1, median, q3, max, lower_whisker, upper_whisker FROM _box"""

BOX_OUTLIERS_SQL = CLEAN_ROWS_SQL + "," + _HAZEN_SQL + """
SELECT c.record_id, c.station_id, c.date, c.transport_type, c.ridership
FROM clean c JOIN _box b ON c.transport_type = b.g
WHERE c.ridership < b.lower_whisker OR c.ridership > b.upper_whisker"""

MONTHLY_TOTALS_SQL = CLEAN_ROWS_SQL + """
SELECT year, month(date)::INTEGER AS month, strftime(min(date), '%b') AS month_name,
       sum(ridership) AS total_ridership FROM clean GROUP BY year, month(date)"""

MODE_SHARE_SQL = CLEAN_ROWS_SQL + """
SELECT transport_type, sum(ridership) AS total_ridership,
       100.0 * sum(ridership) / nullif((SELECT sum(ridership) FROM clean), 0) AS percent
FROM clean GROUP BY transport_type"""

PEAK_ROW_SQL = CLEAN_ROWS_SQL + """
SELECT date, transport_type, station_id, ridership FROM clean
ORDER BY ridership DESC, date, transport_type, station_id LIMIT 1"""

TOP_MODE_SQL = CLEAN_ROWS_SQL + """
SELECT coalesce(max(transport_type), 'N/A') AS top_mode, coalesce(max(total), 0)::DOUBLE AS total_ridership
FROM (SELECT transport_type, sum(ridership) AS total FROM clean GROUP BY 1
      ORDER BY total DESC, transport_type LIMIT 1)"""

BROWSE_ROWS_SQL = CLEAN_ROWS_SQL + """
SELECT record_id, station_id, operator_id, date, year, transport_type, ridership,
       count(*) OVER () AS n_rows
FROM clean WHERE regexp_matches(transport_type, 'BUS', 'i')"""

YEAR_MONTH_MATRIX_SQL = CLEAN_ROWS_SQL + """
SELECT year,
  sum(ridership) FILTER (WHERE month(date) = 1) AS jan, sum(ridership) FILTER (WHERE month(date) = 2) AS feb,
  sum(ridership) FILTER (WHERE month(date) = 3) AS mar, sum(ridership) FILTER (WHERE month(date) = 4) AS apr,
  sum(ridership) FILTER (WHERE month(date) = 5) AS may, sum(ridership) FILTER (WHERE month(date) = 6) AS jun,
  sum(ridership) FILTER (WHERE month(date) = 7) AS jul, sum(ridership) FILTER (WHERE month(date) = 8) AS aug,
  sum(ridership) FILTER (WHERE month(date) = 9) AS sep, sum(ridership) FILTER (WHERE month(date) = 10) AS oct,
  sum(ridership) FILTER (WHERE month(date) = 11) AS nov, sum(ridership) FILTER (WHERE month(date) = 12) AS dec
FROM clean GROUP BY year"""

KPI_REPORT_TEXT_SQL = CLEAN_ROWS_SQL + """
, _k AS (
  SELECT coalesce(sum(ridership), 0) AS total,
         coalesce((SELECT avg(t) FROM (SELECT sum(ridership) AS t FROM clean GROUP BY date)), 0) AS avg_daily,
         (SELECT date FROM clean ORDER BY ridership DESC, date, transport_type, station_id LIMIT 1) AS peak_date,
         (SELECT transport_type FROM clean GROUP BY 1 ORDER BY sum(ridership) DESC, transport_type LIMIT 1) AS top_mode,
         count(*) AS n
  FROM clean
)
SELECT printf('%.2fB', total / 1e9) AS total_text, printf('%.2fM', avg_daily / 1e6) AS avg_text,
       coalesce(strftime(peak_date, '%b %d, %Y'), '—') AS peak_day_text,
       coalesce(upper(left(top_mode, 1)) || lower(substr(top_mode, 2)), 'N/A') AS top_mode_text,
       format('{:,}', n) AS rows_text
FROM _k"""

FILTER_SELECTION_SQL = CLEAN_ROWS_SQL + """
SELECT record_id, station_id, operator_id, date, year, transport_type, ridership FROM clean
WHERE year IN (2021, 2023) AND transport_type IN ('subway', 'ferry')"""

SEARCH_MODE_SQL = CLEAN_ROWS_SQL + """
SELECT record_id, station_id, operator_id, date, year, transport_type, ridership FROM clean
WHERE regexp_matches(transport_type, '^S.B', 'i')"""

FILTER_DATE_RANGE_SQL = CLEAN_ROWS_SQL + """
SELECT record_id, station_id, operator_id, date, year, transport_type, ridership FROM clean
WHERE date BETWEEN DATE '2022-03-01' AND DATE '2022-08-31'"""

AVG_BY_MONTH_SQL = CLEAN_ROWS_SQL + """
SELECT month(date)::INTEGER AS month, transport_type, avg(ridership) AS avg_ridership, count(*)::BIGINT AS rows
FROM clean GROUP BY ALL"""

YOY_CHANGE_SQL = CLEAN_ROWS_SQL + """
, _y AS (SELECT year, transport_type, sum(ridership) AS total_ridership FROM clean GROUP BY ALL)
SELECT a.year, a.transport_type, a.total_ridership, b.total_ridership AS previous_total,
       100.0 * (a.total_ridership - b.total_ridership) / nullif(b.total_ridership, 0) AS pct_change
FROM _y a LEFT JOIN _y b ON a.transport_type = b.transport_type AND b.year = a.year - 1"""

DISTINCT_YEARS_MODES_SQL = CLEAN_ROWS_SQL + """
SELECT DISTINCT 'year' AS kind, CAST(year AS VARCHAR) AS value FROM clean
UNION SELECT DISTINCT 'mode', transport_type FROM clean"""
