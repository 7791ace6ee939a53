"""Reading and writing the stored tables.

Tables live as Parquet, one folder (or file) per table under a root path.
Readers name the columns they use so that the Parquet scan reads only those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TRANSPORT_TYPES = "transport_types"
OPERATORS = "operators"
STATIONS = "stations"
WIDE_FEED = "wide_feed"
TERMINAL_FEED = "terminal_feed"
DAILY_RIDERSHIP = "daily_ridership"
STATION_ENTRIES = "station_entries"

STATION_ENTRY_COLUMNS = (
    "record_id",
    "station_id",
    "operator_id",
    "date",
    "transport_type",
    "ridership",
    "reported_at",
)
DAILY_COLUMNS = ("operator_id", "date", "transport_type", "ridership", "year")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one stored table; ``columns`` limits the scan to those columns."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet table of ``schema``, empty where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def station_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATION_ENTRIES, STATION_ENTRY_COLUMNS)


def daily_ridership(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_RIDERSHIP, DAILY_COLUMNS)


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; partitioned by ``partition_by`` columns when given.

    The default mode refuses to overwrite, because jobs write every version
    of a table to a new folder and never replace a folder that readers use.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder at ``path``, which must not exist yet."""
    df.write.mode("errorifexists").option("header", True).csv(path)
