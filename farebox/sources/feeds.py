"""Landing the two daily feeds as raw text records.

The wide feed (subway and bus counts, JSON records) and the terminal feed
(ferry terminal counts, CSV) are landed with a fixed schema: the landing
position ``_pos`` and ``operator_id`` as integers, ``fetched_at`` as a
timestamp and every other field as text, never inferred.  Field names are
normalized (trimmed, lower-cased, spaces to underscores) and two names that
collide fail the job.  Nothing is dropped, merged or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from farebox.functions.text import normalize_field_name, normalized_field_names

WIDE_FIELDS = ("date", "subways_total_estimated_ridership", "buses_total_estimated_ridersip")
TERMINAL_FIELDS = ("date", "whitehall_terminal", "stgeorge_terminal")
LANDING_META = ("_pos", "operator_id", "fetched_at")
FERRY = "ferry"
REPAIRED_BUS_FIELD = "buses_total_estimated_ridership"

WIDE_LANDED_SCHEMA = StructType([
    StructField("_pos", LongType()), StructField("operator_id", LongType()),
    *[StructField(f, StringType()) for f in WIDE_FIELDS],
    StructField("fetched_at", TimestampType()),
])
TERMINAL_LANDED_SCHEMA = StructType([
    StructField("_pos", LongType()), StructField("operator_id", LongType()),
    *[StructField(f, StringType()) for f in TERMINAL_FIELDS],
    StructField("transport_type", StringType()),
    StructField("fetched_at", TimestampType()),
])


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Rename every column by the field-name rule; colliding names raise ValueError."""
    return df.toDF(*normalized_field_names(df.columns))


def _land(df: DataFrame, fields, empty_as_null: bool) -> DataFrame:
    df = with_normalized_names(df)
    present = set(df.columns)
    cols = [F.col("_pos").cast("long").alias("_pos"), F.col("operator_id").cast("long").alias("operator_id")]
    for f in fields:
        c = F.col(f).cast("string") if f in present else F.lit(None).cast("string")
        if empty_as_null:
            c = F.when(c != "", c)
        cols.append(c.alias(f))
    cols.append(F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    return df.select(*cols)


def land_wide_feed(df: DataFrame) -> DataFrame:
    """Wide feed records with the landing schema; absent fields become null."""
    return _land(df, WIDE_FIELDS, empty_as_null=False)


def land_terminal_feed(df: DataFrame) -> DataFrame:
    """Terminal feed records with the landing schema, tagged 'ferry'; empty text becomes null."""
    landed = _land(df, TERMINAL_FIELDS, empty_as_null=True)
    return landed.select("_pos", "operator_id", *TERMINAL_FIELDS, F.lit(FERRY).alias("transport_type"),
                         "fetched_at")


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines records as text fields under normalized names.

    Each line is parsed into a map of text values, so no type is inferred
    and any number keeps its own text.  Keys are normalized inside the map;
    two keys that collide raise Spark's duplicate map key error, and a line that
    is no JSON record fails the job.
    """
    raw = spark.read.text(path)
    parsed = F.from_json(F.col("value"), "map<string,string>", {"mode": "FAILFAST"})
    return raw.select(_with_normalized_keys(parsed).alias("m"))


def _with_normalized_keys(record: Column) -> Column:
    return F.transform_keys(
        record, lambda k, _v: F.regexp_replace(F.lower(F.regexp_replace(k, r"^\s+|\s+$", "")), " ", "_"))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of records, as :func:`read_json_records` reads lines.

    A file that holds no complete array fails the job.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = F.from_json(F.col("value"), "array<map<string,string>>", {"mode": "FAILFAST"})
    whole = F.when(F.col("value").rlike(r"(?s)^\s*\[.*\]\s*$"), parsed)
    records = F.coalesce(whole, F.raise_error(F.lit("a feed file holds no JSON array")).cast("array<map<string,string>>"))
    return raw.select(F.explode(records).alias("m")).select(_with_normalized_keys(F.col("m")).alias("m"))


def read_wide_json(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Land a wide feed stored as JSON: one record per line, or one array per file with ``arrays``."""
    m = read_json_arrays(spark, path) if arrays else read_json_records(spark, path)
    fields = [*LANDING_META, *WIDE_FIELDS]
    return land_wide_feed(m.select(*[F.col("m")[f].alias(f) for f in fields]))


def read_renamed_wide_json(spark: SparkSession, path: str) -> DataFrame:
    """Land wide feed records (JSON lines) with the bus count under its repaired name.

    The upstream misspelt the field's name and may send either name; the repaired one
    counts if a record has both.  All values stay as the record's own text.
    """
    m = F.col("m")
    texts = [m[x].alias(x) for x in ("date", "subways_total_estimated_ridership")]
    bus = F.coalesce(m[REPAIRED_BUS_FIELD], m["buses_total_estimated_ridersip"]).alias(REPAIRED_BUS_FIELD)
    ids = [m[x].cast("long").alias(x) for x in ("_pos", "operator_id")]
    return read_json_records(spark, path).select(*ids, *texts, bus)


def read_terminal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Land a terminal feed stored as headered CSV; every field is read as text.

    Quoted fields may hold commas, quotes and line breaks.  A line with too few or
    too many fields fails the job, and so do files whose headers differ.
    """
    # The reader renames repeated names, so collisions show in the header line only.
    header = spark.read.option("header", False).csv(path).first()
    normalized_field_names([name or "" for name in header or ()])
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', mode="FAILFAST",
                             enforceSchema=False, columnPruning=False).csv(path)
    return land_terminal_feed(raw)


__all__ = [
    "FERRY", "LANDING_META", "TERMINAL_FIELDS", "TERMINAL_LANDED_SCHEMA", "WIDE_FIELDS", "WIDE_LANDED_SCHEMA",
    "land_terminal_feed", "land_wide_feed", "normalize_field_name", "read_json_arrays", "read_json_records", "read_renamed_wide_json",
    "read_terminal_csv", "read_wide_json", "with_normalized_names",
]
