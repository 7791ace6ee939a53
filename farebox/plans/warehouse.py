"""A folder of versioned tables with an append-only ledger.

Parquet has no MERGE and overwriting a folder that is being read loses it,
so every load writes its tables to *new* folders and only then appends one
ledger row naming the folders that make up each table.  Readers follow the
latest ledger row.  A load that fails before its ledger row leaves the
previous version in place, and a rerun writes to fresh folders again.
An incremental load lists the previous daily folders plus its delta.
A single writer is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

DAILY_SCHEMA = StructType([
    StructField("operator_id", LongType()), StructField("date", DateType()),
    StructField("transport_type", StringType()), StructField("ridership", DecimalType(12, 2)),
    StructField("year", IntegerType()),
])
YEARLY_SCHEMA = StructType([
    StructField("operator_id", LongType()), StructField("year", IntegerType()),
    StructField("transport_type", StringType()), StructField("total_ridership", DecimalType(15, 2)),
])
TYPES_SCHEMA = StructType([
    StructField("transport_type_id", IntegerType()), StructField("transport_type", StringType()),
])
LEDGER_SCHEMA = StructType([
    StructField("version", LongType()), StructField("run_id", StringType()), StructField("decision", StringType()),
    StructField("fingerprint", DecimalType(38, 0)), StructField("row_count", LongType()),
    StructField("incoming_rows", LongType()), StructField("rows_added", LongType()),
    StructField("daily_folders", ArrayType(StringType())), StructField("yearly_folder", StringType()),
    StructField("types_folder", StringType()), StructField("types_count", LongType()),
    StructField("yearly_count", LongType()), StructField("label", StringType()),
    StructField("written_at", TimestampType()),
    # The rows of the last load, as they came in; the tables may hold others besides.
    StructField("input_fingerprint", DecimalType(38, 0)), StructField("input_rows", LongType()),
])


class Warehouse:
    """The daily table, the yearly table and the mode dimension under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/_ledger"

    def new_folder(self, table: str) -> str:
        return f"{self.path}/{table}/{uuid.uuid4().hex[:16]}"

    def _ledger_exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.ledger_path)
        return p.getFileSystem(conf).exists(p)

    def ledger(self) -> DataFrame:
        """Every ledger row; an empty table when nothing was committed yet."""
        if not self._ledger_exists():
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def latest(self) -> dict | None:
        """The latest ledger row as a dict (one row reaches the driver), or None."""
        rows = self.ledger().orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def _read_folders(self, folders, schema) -> DataFrame:
        frames = [self.spark.read.schema(schema).parquet(f) for f in folders]
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*schema.fieldNames())

    def daily(self, state: dict | None = None) -> DataFrame:
        state = state if state is not None else self.latest()
        return self._read_folders(state["daily_folders"] if state else [], DAILY_SCHEMA)

    def yearly(self, state: dict | None = None) -> DataFrame:
        state = state if state is not None else self.latest()
        return self._read_folders([state["yearly_folder"]] if state and state["yearly_folder"] else [],
                                  YEARLY_SCHEMA)

    def transport_types(self, state: dict | None = None) -> DataFrame:
        state = state if state is not None else self.latest()
        return self._read_folders([state["types_folder"]] if state and state["types_folder"] else [],
                                  TYPES_SCHEMA)

    def write_daily(self, df: DataFrame) -> str:
        folder = self.new_folder("daily")
        df.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_SCHEMA.fields]) \
          .hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(folder)
        return folder

    def write_small(self, df: DataFrame, table: str, schema: StructType) -> str:
        folder = self.new_folder(table)
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(folder)
        return folder

    def commit(self, **fields) -> dict:
        """Append the ledger row that makes a new version visible; returns it."""
        prev = self.latest()
        row = {name: None for name in LEDGER_SCHEMA.fieldNames()}
        if prev:
            for carry in ("daily_folders", "yearly_folder", "types_folder", "fingerprint", "row_count",
                          "types_count", "yearly_count", "input_fingerprint", "input_rows"):
                row[carry] = prev[carry]
        row.update(fields)
        row["version"] = (prev["version"] + 1) if prev else 0
        row["run_id"] = row["run_id"] or uuid.uuid4().hex[:16]
        row["written_at"] = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([tuple(row[n] for n in LEDGER_SCHEMA.fieldNames())], LEDGER_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.ledger_path)
        return row
