"""Order-insensitive table fingerprints.

Each row is written as text (columns joined by '|', a null as \\N), hashed
with SHA-256, and the first 15 hexadecimal digits of the digest are read as
an unsigned integer.  The fingerprint is the exact decimal sum of the row
hashes, so it ignores row order and partitioning and counts repeated rows
every time; a sum of 60-bit values cannot overflow decimal(38,0) below
2^66 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "\\N"
HASH_HEX_DIGITS = 15


def row_text(columns: Sequence[str]) -> Column:
    """The row as text: values as plain text, dates as YYYY-MM-DD, joined by '|'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in columns])


def row_hash(columns: Sequence[str]) -> Column:
    """First 15 hex digits of the SHA-256 of the row text, as decimal(20,0)."""
    digest = F.sha2(F.encode(row_text(columns), "UTF-8"), 256)
    return F.conv(F.substring(digest, 1, HASH_HEX_DIGITS), 16, 10).cast("decimal(20,0)")


def fingerprint(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """``row_count`` and ``fingerprint`` (decimal(38,0)) of ``df``, per ``group_cols`` when given."""
    h = row_hash(columns)
    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").alias("fingerprint")]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
