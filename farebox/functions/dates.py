"""Date and time expressions.

All day arithmetic uses days and microseconds since the Unix epoch, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text forms accepted for feed dates: a plain day, or a day with a time of day.
FEED_DATE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}\.\d{3})?$"

# English three-letter month labels, January to December.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_feed_timestamp(col, strict: bool = True) -> Column:
    """Read feed date text as a timestamp without zone.

    Accepts ``YYYY-MM-DD`` and ``YYYY-MM-DDTHH:MM:SS.fff``.  Null stays null.
    Any other form raises an error when ``strict`` (failing the job), and
    becomes null otherwise.
    """
    text = _c(col)
    # Cast without a detour over an instant, which would depend on the session's time zone.
    parsed = F.when(text.rlike(FEED_DATE), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable feed date: "), text)),
    ).otherwise(parsed).cast("timestamp_ntz")


def day_of(ts) -> Column:
    """The calendar day of a timestamp without zone (time of day dropped)."""
    return F.to_date(_c(ts))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def is_late(date, reported_at, days: int = 8) -> Column:
    """True when ``reported_at`` is at or after 00:00 UTC of day ``date + days``."""
    bound = (F.unix_date(_c(date)).cast("long") + F.lit(days)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(_c(reported_at)) >= bound


def day_type(date) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'; holidays are ordinary days."""
    # weekday(): Monday = 0 ... Sunday = 6.
    return F.when(F.weekday(_c(date)) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def month_label(month) -> Column:
    """English short label of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), _c(month).cast("int"))


def year_bounds_predicate(date, years) -> Column:
    """``year(date) IN years`` written as day ranges, so Parquet can skip row groups."""
    import datetime as _dt

    d = _c(date)
    years = sorted({int(y) for y in years})
    if not years:
        return F.lit(False)
    pred = None
    for y in years:
        term = (d >= F.lit(_dt.date(y, 1, 1))) & (d <= F.lit(_dt.date(y, 12, 31)))
        pred = term if pred is None else (pred | term)
    return pred
