"""Row cleaning: nulls, exact copies, first-wins keys and the dashboard filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farebox.functions.dates import year_bounds_predicate


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a null in any of ``columns`` (all by default); NaN counts as null."""
    cols = list(columns) if columns else df.columns
    cond = None
    for name in cols:
        term = F.col(name).isNotNull()
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            term = term & ~F.isnan(F.col(name))
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def drop_exact_duplicates(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN.

    Columns in ``ignore`` (for example a landing position) are not compared;
    the row with the smallest value of the first ignored column is kept.
    """
    if not ignore:
        return df.dropDuplicates()
    keep = [c for c in df.columns if c not in ignore]
    order = ignore[0]
    rest = [c for c in ignore if c != order]
    agg = df.groupBy(*keep).agg(
        F.min_by(F.struct(*[F.col(c) for c in [order, *rest]]), F.col(order)).alias("_kept")
    )
    return agg.select(*keep, *[F.col(f"_kept.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for every key, the single row that comes first in ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    group limit before the shuffle, so losing rows never cross the network.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_per_rare_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """As :func:`first_per_key`, for large tables in which few keys repeat.

    Dropping losers before the shuffle makes every task sort all that it has read, and
    spill it, for the few rows saved.  Here rows are sorted once, after the shuffle, and
    come out in the order of ``key``.
    """
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull()).drop("_earlier")


def filter_year_range(df: DataFrame, first: int = 2020, last: int = 2024, year_col: str = "year") -> DataFrame:
    """Keep rows whose year lies in ``first``..``last``, both included."""
    return df.filter(F.col(year_col).between(first, last))


def filter_date_range(df: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Keep rows whose date lies in ``start``..``end``, both ends included."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return df.filter(F.col(date_col).between(F.lit(start), F.lit(end)))


def filter_selection(df: DataFrame, years=None, modes=None, year_col="year", mode_col="transport_type") -> DataFrame:
    """The sidebar filters: ``year IN years AND mode IN modes``.

    ``None`` selects everything; an empty list selects nothing.  When the
    table has a ``date`` column the year list is also given as day ranges so
    that a Parquet scan can skip row groups.
    """
    out = df
    if years is not None:
        years = [int(y) for y in years]
        out = out.filter(F.col(year_col).isin(years) if years else F.lit(False))
        if years and "date" in df.columns:
            out = out.filter(year_bounds_predicate("date", years))
    if modes is not None:
        modes = list(modes)
        out = out.filter(F.col(mode_col).isin(modes) if modes else F.lit(False))
    return out


def search_mode(df: DataFrame, pattern: str, mode_col: str = "transport_type") -> DataFrame:
    """Rows whose mode matches ``pattern`` as a case-insensitive, unanchored regular expression.

    An empty pattern keeps every row.
    """
    if not pattern:
        return df
    return df.filter(F.col(mode_col).rlike("(?iu)" + pattern))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; nothing happens when ``old`` is absent (for example to repair
    an upstream misspelling only where it occurs)."""
    return df.withColumnRenamed(old, new) if old in df.columns else df


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Lower-case every text column and strip its outer white space (tabs, newlines and
    no-break spaces included); other columns are unchanged."""
    from pyspark.sql.types import StringType

    from farebox.functions.text import normalize_mode

    return df.select(*[normalize_mode(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])
