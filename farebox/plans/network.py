"""Per-operator and per-station views of the clean station rows.

The dashboard's questions, asked separately for every operator or station
of the network.  Groups are keyed by operator or station id; the largest
operator owns a tenth of all stations, so every aggregation here combines
map-side before its shuffle and no group is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_type
from farebox.functions.numbers import percent_of, round_half_up, safe_ratio
from farebox.operators.cleaning import first_per_key
from farebox.operators.ranking import top_per_group
from farebox.operators.reshape import month_matrix
from farebox.plans import dashboard
from farebox.plans.stations import CLEAN_ROWS_SQL, clean_rows
from farebox.sources import tables


def operator_yearly_by_mode(rows: DataFrame, operators: DataFrame) -> DataFrame:
    """Yearly riders per (operator, year, mode) with its reporting stations and operator code.

    Rows of operators missing from ``operators`` keep a null code.
    """
    agg = (rows.groupBy("operator_id", "year", "transport_type")
               .agg(F.sum(F.col("ridership").cast("double")).alias("total_ridership"),
                    F.countDistinct("station_id").alias("stations")))
    codes = operators.select("operator_id", "operator_code")
    return (agg.join(codes, "operator_id", "left")
               .select("operator_id", "operator_code", F.col("year").cast("int"), "transport_type",
                       "total_ridership", "stations"))


def station_peak_days(rows: DataFrame) -> DataFrame:
    """Each station's busiest row; ties to the earliest date."""
    best = first_per_key(rows.filter(F.col("ridership").isNotNull()), ["station_id"],
                         [F.col("ridership").desc(), F.col("date").asc()])
    return best.select("station_id", "date", "transport_type", "ridership")


def top_stations_per_mode_year(rows: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most riders per (year, mode); ties to the smaller station id.

    ``station_name`` is taken as stored, null for stations not listed.
    """
    per_station = (rows.groupBy("year", "transport_type", "station_id")
                       .agg(F.sum(F.col("ridership").cast("double")).alias("total_ridership")))
    top = top_per_group(per_station, ["year", "transport_type"],
                        [F.col("total_ridership").desc(), F.col("station_id").asc()], k)
    names = stations.select("station_id", "station_name")
    return (top.join(names, "station_id", "left")
               .select(F.col("year").cast("int"), "transport_type", F.col("rank").cast("int"), "station_id",
                       "station_name", "total_ridership"))


def operator_mode_share(rows: DataFrame) -> DataFrame:
    """Riders per (operator, mode) and the mode's percentage of the operator's riders."""
    per = (rows.groupBy("operator_id", "transport_type")
               .agg(F.sum(F.col("ridership").cast("double")).alias("total_ridership")))
    op_total = F.sum("total_ridership").over(Window.partitionBy("operator_id"))
    return per.withColumn("percent", percent_of("total_ridership", op_total))


def station_weekday_weekend(rows: DataFrame) -> DataFrame:
    """Per station: mean weekday and weekend ridership, their ratio, and its mode on its latest date."""
    r = F.col("ridership").cast("double")
    kind = day_type("date")
    agg = rows.groupBy("station_id").agg(
        F.max_by("transport_type", "date").alias("transport_type"),
        F.avg(F.when(kind == "Weekday", r)).alias("weekday_avg"),
        F.avg(F.when(kind == "Weekend", r)).alias("weekend_avg"))
    return agg.withColumn("ratio", safe_ratio("weekend_avg", "weekday_avg"))


def station_yoy_change(rows: DataFrame) -> DataFrame:
    """Yearly riders per station with the previous year's total and the percent change."""
    out = dashboard.yoy_change(rows, key=("station_id",))
    return out.select("station_id", "year", "total_ridership", "previous_total", "pct_change")


def operator_box_outliers(rows: DataFrame) -> DataFrame:
    """Exact box statistics per (operator, mode) and the number of rows outside the whiskers."""
    g = ["operator_id", "transport_type"]
    stats = dashboard.box_stats(rows, g, with_outliers=True)
    return stats.select(*g, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def operator_kpis(rows: DataFrame) -> DataFrame:
    """The headline figures per operator: total, mean day, peak row and top mode.

    One pass aggregates the rows per (operator, date, mode) cell; the
    figures are read off the cells, with each operator's mode totals as a
    window over that operator's cells of one mode (bounded by calendar days).
    """
    r = F.col("ridership").cast("double")
    order = F.struct((-r).alias("neg"), F.col("date"), F.col("station_id"))
    cells = (rows.filter(F.col("ridership").isNotNull())
                 .groupBy("operator_id", "date", "transport_type")
                 .agg(F.sum(r).alias("_sum"),
                      F.min_by(F.struct(F.col("date"), F.col("station_id"), r.alias("ridership")), order).alias("_best"),
                      F.min(order).alias("_order")))
    cells = cells.withColumn("_mode_total",
                             F.sum("_sum").over(Window.partitionBy("operator_id", "transport_type")))
    agg = cells.groupBy("operator_id").agg(
        F.sum("_sum").alias("total"), F.countDistinct("date").alias("_days"),
        F.min_by("_best", "_order").alias("_peak"),
        F.min_by("transport_type", F.struct((-F.col("_mode_total")).alias("neg"),
                                            F.col("transport_type"))).alias("top_mode"))
    return agg.select("operator_id", "total", (F.col("total") / F.col("_days")).alias("avg_daily"),
                      F.col("_peak.date").alias("peak_date"), F.col("_peak.station_id").alias("peak_station_id"),
                      F.col("_peak.ridership").alias("peak_ridership"), "top_mode")


def operator_month_matrix(rows: DataFrame) -> DataFrame:
    """Per (operator, year): riders per calendar month as columns jan..dec."""
    m = month_matrix(rows, ["operator_id", "year"])
    return m.withColumn("year", F.col("year").cast("int"))


def operator_daily_from_stations(rows: DataFrame) -> DataFrame:
    """Station rows rolled up to the operator-level daily table shape."""
    agg = (rows.groupBy("operator_id", "date", "transport_type")
               .agg(F.sum(F.col("ridership").cast("double")).alias("_sum"), F.count(F.lit(1)).alias("stations")))
    return agg.select("operator_id", "date", "transport_type", round_half_up("_sum").alias("ridership"),
                      F.year("date").alias("year"), "stations")


def station_mode_changes(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Days on which a station's mode differs from its previous reported day.

    Uses the clean rows (one per station and day) in day order per station,
    a window bounded by the days covered.  ``listed_mode`` is the station
    list's mode (null for stations not listed), to tell a relabelled station
    from a mislabelled report.
    """
    w = Window.partitionBy("station_id").orderBy("date")
    seq = rows.select("station_id", "date", "transport_type").withColumn("previous_mode", F.lag("transport_type").over(w))
    changes = seq.filter(F.col("previous_mode").isNotNull() & (F.col("previous_mode") != F.col("transport_type")))
    listed = stations.select("station_id", F.col("transport_type").alias("listed_mode"))
    return (changes.join(listed, "station_id", "left")
                   .select("station_id", "date", "previous_mode", "transport_type", "listed_mode"))


# ---------------------------------------------------------------- jobs over stored tables

def operator_yearly_by_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_yearly_by_mode(clean_rows(spark, root), tables.read_table(spark, root, tables.OPERATORS))


def station_peak_days_job(spark: SparkSession, root: str) -> DataFrame:
    return station_peak_days(clean_rows(spark, root))


def top_stations_per_mode_year_job(spark: SparkSession, root: str) -> DataFrame:
    return top_stations_per_mode_year(clean_rows(spark, root), tables.read_table(spark, root, tables.STATIONS))


def operator_mode_share_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_mode_share(clean_rows(spark, root))


def station_weekday_weekend_job(spark: SparkSession, root: str) -> DataFrame:
    return station_weekday_weekend(clean_rows(spark, root))


def station_yoy_change_job(spark: SparkSession, root: str) -> DataFrame:
    return station_yoy_change(clean_rows(spark, root))


def operator_box_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_box_outliers(clean_rows(spark, root))


def operator_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_kpis(clean_rows(spark, root))


def operator_month_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_month_matrix(clean_rows(spark, root))


def station_mode_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return station_mode_changes(clean_rows(spark, root), tables.read_table(spark, root, tables.STATIONS))


def operator_daily_from_stations_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_daily_from_stations(clean_rows(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same questions

OPERATOR_YEARLY_BY_MODE_SQL = CLEAN_ROWS_SQL + """
SELECT c.operator_id, o.operator_code, c.year, c.transport_type, c.total_ridership, c.stations
FROM (SELECT operator_id, year, transport_type, sum(ridership) AS total_ridership,
             count(DISTINCT station_id)::BIGINT AS stations FROM clean GROUP BY ALL) c
LEFT JOIN operators o USING (operator_id)"""

STATION_PEAK_DAYS_SQL = CLEAN_ROWS_SQL + """
SELECT station_id, date, transport_type, ridership FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ridership DESC, date) AS rn FROM clean)
WHERE rn = 1"""

TOP_STATIONS_PER_MODE_YEAR_SQL = CLEAN_ROWS_SQL + """
SELECT t.year, t.transport_type, t.rank::INTEGER AS rank, t.station_id, s.station_name, t.total_ridership FROM (
  SELECT *, row_number() OVER (PARTITION BY year, transport_type ORDER BY total_ridership DESC, station_id) AS rank
  FROM (SELECT year, transport_type, station_id, sum(ridership) AS total_ridership FROM clean GROUP BY ALL)
) t LEFT JOIN stations s USING (station_id) WHERE t.rank <= 10"""

OPERATOR_MODE_SHARE_SQL = CLEAN_ROWS_SQL + """
SELECT operator_id, transport_type, t AS total_ridership,
       100.0 * t / nullif(sum(t) OVER (PARTITION BY operator_id), 0) AS percent
FROM (SELECT operator_id, transport_type, sum(ridership) AS t FROM clean GROUP BY ALL)"""

STATION_WEEKDAY_WEEKEND_SQL = CLEAN_ROWS_SQL + """
SELECT station_id, arg_max(transport_type, date) AS transport_type,
       avg(ridership) FILTER (WHERE isodow(date) < 6) AS weekday_avg,
       avg(ridership) FILTER (WHERE isodow(date) >= 6) AS weekend_avg,
       avg(ridership) FILTER (WHERE isodow(date) >= 6) /
         nullif(avg(ridership) FILTER (WHERE isodow(date) < 6), 0) AS ratio
FROM clean GROUP BY station_id"""

STATION_YOY_CHANGE_SQL = CLEAN_ROWS_SQL + """
, _y AS (SELECT station_id, year, sum(ridership) AS total_ridership FROM clean GROUP BY ALL)
SELECT a.station_id, a.year, a.total_ridership, b.total_ridership AS previous_total,
       100.0 * (a.total_ridership - b.total_ridership) / nullif(b.total_ridership, 0) AS pct_change
FROM _y a LEFT JOIN _y b ON a.station_id = b.station_id AND b.year = a.year - 1"""

OPERATOR_BOX_OUTLIERS_SQL = CLEAN_ROWS_SQL + """
, _s AS (
  SELECT operator_id AS o, transport_type AS g, ridership AS v,
         row_number() OVER (PARTITION BY operator_id, transport_type ORDER BY ridership) AS i,
         count(*) OVER (PARTITION BY operator_id, transport_type) AS n
  FROM clean
),
_h AS (SELECT DISTINCT o, g, n, least(greatest(n * 0.25 + 0.5, 1), n) AS h1,
                               least(greatest(n * 0.5 + 0.5, 1), n) AS h2,
                               least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM _s),
_q AS (
  SELECT _h.o, _h.g, _h.n,
    max(CASE WHEN i = floor(h1) THEN v END) + (h1 - floor(h1)) *
      (max(CASE WHEN i = ceil(h1) THEN v END) - max(CASE WHEN i = floor(h1) THEN v END)) AS q1,
    max(CASE WHEN i = floor(h2) THEN v END) + (h2 - floor(h2)) *
      (max(CASE WHEN i = ceil(h2) THEN v END) - max(CASE WHEN i = floor(h2) THEN v END)) AS median,
    max(CASE WHEN i = floor(h3) THEN v END) + (h3 - floor(h3)) *
      (max(CASE WHEN i = ceil(h3) THEN v END) - max(CASE WHEN i = floor(h3) THEN v END)) AS q3
  FROM _s JOIN _h USING (o, g) GROUP BY _h.o, _h.g, _h.n, h1, h2, h3
),
_w AS (
  SELECT _q.*,
    (SELECT min(v) FROM _s WHERE _s.o = _q.o AND _s.g = _q.g AND _s.v >= _q.q1 - 1.5 * (_q.q3 - _q.q1)) AS lw,
    (SELECT max(v) FROM _s WHERE _s.o = _q.o AND _s.g = _q.g AND _s.v <= _q.q3 + 1.5 * (_q.q3 - _q.q1)) AS uw
  FROM _q
)
SELECT o AS operator_id, g AS transport_type, n::BIGINT AS n, q1, median, q3, lw AS lower_whisker,
       uw AS upper_whisker,
       (SELECT count(*) FROM _s WHERE _s.o = _w.o AND _s.g = _w.g AND (_s.v < _w.lw OR _s.v > _w.uw))::BIGINT
         AS outliers
FROM _w"""

OPERATOR_KPIS_SQL = CLEAN_ROWS_SQL + """
SELECT c.operator_id, sum(ridership) AS total,
  (SELECT avg(t) FROM (SELECT sum(ridership) AS t FROM clean d WHERE d.operator_id = c.operator_id GROUP BY date))
    AS avg_daily,
  arg_min(date, (-ridership, date, station_id)) AS peak_date,
  arg_min(station_id, (-ridership, date, station_id)) AS peak_station_id,
  max(ridership) AS peak_ridership,
  (SELECT transport_type FROM clean m WHERE m.operator_id = c.operator_id GROUP BY transport_type
   ORDER BY sum(ridership) DESC, transport_type LIMIT 1) AS top_mode
FROM clean c GROUP BY c.operator_id"""

OPERATOR_MONTH_MATRIX_SQL = CLEAN_ROWS_SQL + """
SELECT operator_id, year,
  sum(ridership) FILTER (WHERE month(date) = 1) AS jan, sum(ridership) FILTER (WHERE month(date) = 2) AS feb,
  sum(ridership) FILTER (WHERE month(date) = 3) AS mar, sum(ridership) FILTER (WHERE month(date) = 4) AS apr,
  sum(ridership) FILTER (WHERE month(date) = 5) AS may, sum(ridership) FILTER (WHERE month(date) = 6) AS jun,
  sum(ridership) FILTER (WHERE month(date) = 7) AS jul, sum(ridership) FILTER (WHERE month(date) = 8) AS aug,
  sum(ridership) FILTER (WHERE month(date) = 9) AS sep, sum(ridership) FILTER (WHERE month(date) = 10) AS oct,
  sum(ridership) FILTER (WHERE month(date) = 11) AS nov, sum(ridership) FILTER (WHERE month(date) = 12) AS dec
FROM clean GROUP BY operator_id, year"""

OPERATOR_DAILY_FROM_STATIONS_SQL = CLEAN_ROWS_SQL + """
SELECT operator_id, date, transport_type, round(sum(ridership)::DECIMAL(38,6), 2)::DECIMAL(12,2) AS ridership,
       year(date)::INTEGER AS year, count(*)::BIGINT AS stations
FROM clean GROUP BY operator_id, date, transport_type"""

STATION_MODE_CHANGES_SQL = CLEAN_ROWS_SQL + """
SELECT c.station_id, c.date, c.previous_mode, c.transport_type, s.transport_type AS listed_mode
FROM (SELECT station_id, date, transport_type,
             lag(transport_type) OVER (PARTITION BY station_id ORDER BY date) AS previous_mode FROM clean) c
LEFT JOIN stations s USING (station_id)
WHERE c.previous_mode IS NOT NULL AND c.previous_mode <> c.transport_type"""
