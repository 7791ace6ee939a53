"""Reshaping: wide to long, stacking by name, and month matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import MONTH_LABELS


def unpivot_modes(df: DataFrame, ids: Sequence[str], value_columns: Mapping[str, str],
                  mode_col: str = "transport_type", value_col: str = "ridership") -> DataFrame:
    """One output row per input row and entry of ``value_columns`` ({column: mode label}).

    Nulls are kept; the values must share one type.
    """
    pairs = [F.struct(F.lit(mode).alias(mode_col), F.col(col).alias(value_col))
             for col, mode in value_columns.items()]
    return (df.select(*ids, F.inline(F.array(*pairs)))
              .select(*ids, mode_col, value_col))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL matching columns by name; a column missing on one side is null there."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def month_matrix(df: DataFrame, row_keys: Sequence[str], date_col: str = "date",
                 value_col: str = "ridership") -> DataFrame:
    """Sum of ``value_col`` per ``row_keys`` and calendar month, months as columns jan..dec.

    All twelve columns are always present; a month without rows is null.
    The months are listed, so Spark does not run a job to discover them.
    """
    monthly = df.select(*row_keys, F.month(date_col).alias("_month"), value_col)
    names = [m.lower() for m in MONTH_LABELS]
    wide = (monthly.groupBy(*row_keys)
                   .pivot("_month", list(range(1, 13)))
                   .agg(F.sum(value_col)))
    return wide.select(*row_keys, *[F.col(str(i + 1)).cast("double").alias(n) for i, n in enumerate(names)])
