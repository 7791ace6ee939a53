"""Tables derived once from their inputs and reused while the inputs are unchanged.

Many questions start from the same derived table (the clean station-day
rows).  Deriving it per question would shuffle the whole input every time;
instead it is written once under the session's work folder and read back.
The folder is keyed by a signature of the input files (path, size and
modification time of every file) and of the derivation's version, so a
changed input gets a new table.  Each build writes to a new folder and is
published by creating a marker file; a reader takes any published build.
Nothing is overwritten or removed, so concurrent builders and lost
executors do no harm (at worst a table is built twice).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_run_folder, workspace


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_signature(spark: SparkSession, paths: Sequence[str], version: str) -> str:
    """A digest of every file under ``paths`` (name, length, modification time) and ``version``."""
    # Spark lists the files; the contents are not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sorted(paths))
    file = F.struct("path", "length", F.unix_micros("modificationTime"))
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64(file)), F.bit_xor(F.xxhash64(F.lit(1), file))).first()
    return hashlib.sha256(repr((version, *state)).encode()).hexdigest()[:32]


def _published(spark: SparkSession, base: str) -> str | None:
    fs, p = _fs(spark, f"{base}/_published")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    return f"{base}/{names[0]}" if names else None


def materialized(spark: SparkSession, name: str, inputs: Sequence[str], version: str,
                 build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> str:
    """The folder of ``build()`` written once for the current state of ``inputs``."""
    base = f"{workspace(spark)}/{name}/{input_signature(spark, inputs, version)}"
    found = _published(spark, base)
    if found:
        return found
    build_id = uuid.uuid4().hex[:16]
    folder = f"{base}/{build_id}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    fs, marker = _fs(spark, f"{base}/_published/{build_id}")
    fs.create(marker, False).close()
    return _published(spark, base) or folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder and read back: computed once, and of a size that the planner knows."""
    out = new_run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)
