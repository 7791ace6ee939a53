"""Streaming jobs over the station feed.

The feed is read as a stream of Parquet files in file order.  Validity and
lateness follow the batch rules (:mod:`farebox.plans.stations`,
:func:`farebox.functions.dates.is_late`).  Re-delivered reports are dropped
by streaming de-duplication on ``record_id`` with state kept in the
checkpoint.  The state keeps every id seen, which is exact whatever the arrival
order and never drops a late report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from farebox.functions.dates import is_late
from farebox.functions.text import normalize_mode
from farebox.operators.cleaning import first_per_key
from farebox.plans.stations import (
    MAX_MODE_LENGTH, STATION_KEY, earliest_report_order, in_day_range, latest_report_order,
    valid_ridership,
)
from farebox.sources import tables

ENTRY_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("station_id", LongType()),
    StructField("operator_id", LongType()), StructField("date", DateType()),
    StructField("transport_type", StringType()), StructField("ridership", DoubleType()),
    StructField("reported_at", TimestampType()),
])
CLEAN_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("station_id", LongType()),
    StructField("operator_id", LongType()), StructField("date", DateType()), StructField("year", IntegerType()),
    StructField("transport_type", StringType()), StructField("ridership", DoubleType()),
    StructField("reported_at", TimestampType()),
])
TOTALS_SCHEMA = StructType([
    StructField("date", DateType()), StructField("transport_type", StringType()), StructField("total_ridership", DoubleType()),
    StructField("stations", LongType()), StructField("batch", LongType()), StructField("year", IntegerType()),
])
ENTRY_COLUMNS = ENTRY_SCHEMA.fieldNames()


def stream_source_path(path: str) -> str:
    """A streaming file source needs a folder or a glob; a single file is given as a one-name glob."""
    if path.rstrip("/").endswith(".parquet"):
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/{{{name}}}"
    return path


def read_station_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The station feed under ``path`` (a folder, a glob or one Parquet file) as a stream."""
    reader = spark.readStream.schema(ENTRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """Pass each distinct report once (re-deliveries repeat ``record_id`` and every value)."""
    return stream.dropDuplicates(["record_id"])


def reject_reason(mode: F.Column) -> F.Column:
    """Why a report with this normalized mode cannot be kept, or null when it is valid."""
    return (F.when(mode.isNull(), F.lit("null_mode"))
             .when(F.length(mode) > MAX_MODE_LENGTH, F.lit("long_mode"))
             .when(~valid_ridership(F.col("ridership")), F.lit("bad_ridership"))
             .when(~in_day_range(F.col("date")), F.lit("out_of_range_date")))


def _with_reason(batch: DataFrame) -> DataFrame:
    """The landed columns with the normalized mode as ``mode`` and the reject reason."""
    return batch.withColumn("mode", normalize_mode("transport_type")).withColumn("reason", reject_reason(F.col("mode")))


def _clean_shape(rows: DataFrame) -> DataFrame:
    return rows.select("record_id", "station_id", "operator_id", "date", F.year("date").alias("year"),
                       F.col("mode").alias("transport_type"), "ridership", "reported_at")


def start(writer, checkpoint: str, every: str | None = None):
    """Start a streaming write with its checkpoint.

    Without ``every`` the query consumes everything available, stops, and
    is returned finished; with ``every`` (for example '1 minute') it keeps
    running on that processing-time trigger and the running query is
    returned for the caller to manage.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=every).start()


# ---------------------------------------------------------------- clean station-day table

class StationDayStream:
    """Keep a station-day table, one row per (station_id, date), current with the station stream.

    ``keep='earliest'`` keeps the earliest valid report per key (the clean rows);
    ``keep='latest'`` lets a later valid report replace it.  Each batch appends its
    valid reports to one Parquet table, and reading it picks the report that counts.
    With ``totals`` the riders per day and mode are then worked out again for the days
    of the batch and appended under the batch's number; the last one of a day counts.

    A batch that stopped anywhere is run again by Spark.  Then its rows are appended
    twice, which changes neither result.
    """

    def __init__(self, spark: SparkSession, out: str, keep: str = "earliest", totals: bool = False,
                 only_on_time_days: int | None = None):
        self.spark = spark
        self.out = out.rstrip("/")
        self.order = earliest_report_order() if keep == "earliest" else latest_report_order()
        self.totals = totals
        self.only_on_time_days = only_on_time_days

    def _winners(self, reports: DataFrame) -> DataFrame:
        return first_per_key(reports, STATION_KEY, self.order).select(*CLEAN_SCHEMA.fieldNames())

    def _reports(self) -> DataFrame:
        return tables.read_or_empty(self.spark, f"{self.out}/reports", CLEAN_SCHEMA)

    def read(self) -> DataFrame:
        """The station-day table."""
        return self._winners(self._reports())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = _with_reason(batch).filter(F.col("reason").isNull())
        if self.only_on_time_days is not None:
            checked = checked.filter(~is_late("date", "reported_at", self.only_on_time_days))
        winners = self._winners(_clean_shape(checked)).persist()
        try:
            self._append(winners, "reports")
            if self.totals:
                touched = winners.select("year", "date").distinct()
                days = self._winners(self._reports().join(touched, ["year", "date"], "left_semi"))
                self._append(days.groupBy("year", "date", "transport_type").agg(
                    F.sum("ridership").alias("total_ridership"), F.count("*").alias("stations"),
                    F.lit(batch_id).cast("long").alias("batch")), "totals")
        finally:
            winners.unpersist()

    def _append(self, rows: DataFrame, table: str) -> None:
        tables.write_parquet(rows.hint("rebalance", "year"), f"{self.out}/{table}", partition_by=["year"], mode="append")

    def daily_totals(self) -> DataFrame:
        """Riders and stations per day and mode of the station-day table."""
        totals = tables.read_or_empty(self.spark, f"{self.out}/totals", TOTALS_SCHEMA)
        last = totals.groupBy("year", "date").agg(F.max("batch").alias("batch"))
        return totals.join(last, ["year", "date", "batch"], "left_semi").distinct().drop("batch")

    def run(self, stream: DataFrame, checkpoint: str | None = None, every: str | None = None):
        """Merge the stream batch by batch; progress is kept in the checkpoint (see :func:`start`)."""
        return start(stream.writeStream.foreachBatch(self.process_batch), checkpoint or f"{self.out}/_checkpoint",
                     every)


# ---------------------------------------------------------------- append-only streams

def dedupe_to(stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Write each distinct report once to the Parquet folder ``out``."""
    return start(drop_redeliveries(stream).writeStream.format("parquet").option("path", out), checkpoint,
                 every)


def late_reports_to(stream: DataFrame, out: str, checkpoint: str, after_days: int = 8,
                    every: str | None = None):
    """Write every distinct report that arrived after the lateness bound to the quarantine ``out``."""
    late = drop_redeliveries(stream).filter(is_late("date", "reported_at", after_days))
    return start(late.writeStream.format("parquet").option("path", out), checkpoint, every)


def quarantine_to(stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Write every report that can't be kept, as it landed, with the reason."""
    rejected = _with_reason(stream).filter(F.col("reason").isNotNull()).select(*ENTRY_COLUMNS, "reason")
    return start(rejected.writeStream.format("parquet").option("path", out), checkpoint, every)
