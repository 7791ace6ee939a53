"""Display text of the dashboard's headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.text import capitalize_first


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def billions_text(total) -> Column:
    """Total in billions with two decimals and 'B', e.g. '1.23B'."""
    return F.format_string("%.2fB", _c(total) / F.lit(1e9))


def millions_text(value) -> Column:
    """Value in millions with two decimals and 'M', e.g. '4.56M'."""
    return F.format_string("%.2fM", _c(value) / F.lit(1e6))


def day_text(date, empty: str = "—") -> Column:
    """A day as 'Mar 01, 2020'; ``empty`` when there is no day."""
    return F.coalesce(F.date_format(_c(date), "MMM dd, yyyy"), F.lit(empty))


def mode_text(mode, empty: str = "N/A") -> Column:
    """A mode with only its first character upper-cased; ``empty`` when there is none."""
    return F.coalesce(capitalize_first(_c(mode)), F.lit(empty))


def count_text(n) -> Column:
    """A whole number with commas between thousands, e.g. '1,234,567'."""
    return F.format_number(_c(n).cast("long"), 0)
