"""Reading counts from feed text, and rounding measures for storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain decimal number, with an exponent at most; no NaN, Infinity, type suffix or hexadecimal.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number_lenient(col) -> Column:
    """Text to double; null, text that is not a plain number and numbers too large for a double give null."""
    text = _c(col).cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER) & (F.abs(number) < float("inf")), number)


def to_number_strict(col, what: str = "count") -> Column:
    """Text to double; null stays null and any other unreadable text fails the job.

    The check does not depend on the session's ANSI setting.
    """
    text = _c(col).cast("string")
    v = to_number_lenient(text)
    return F.when(
        text.isNotNull() & v.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), text)),
    ).otherwise(v).cast("double")


def round_half_up(col, scale: int = 2, precision: int = 12, strict: bool = True) -> Column:
    """Round to ``scale`` places, halves away from zero, as decimal(precision, scale).

    A number that does not fit fails the job, or becomes null unless ``strict``.
    """
    wide, narrow = f"decimal(38,{scale + 6})", f"decimal({precision},{scale})"
    if strict:
        return F.round(_c(col).cast(wide), scale).cast(narrow)
    return F.round(_c(col).try_cast(wide), scale).try_cast(narrow)


def safe_ratio(num, den) -> Column:
    """num / den, null when den is null or zero."""
    return F.try_divide(_c(num), F.when(_c(den) != 0, _c(den)))


def percent_of(part, whole) -> Column:
    """100 * part / whole, null when whole is null or zero."""
    return safe_ratio(_c(part) * F.lit(100.0), whole)
