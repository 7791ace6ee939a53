"""Exact and approximate quantiles per group, without sorting a group in one task.

A single group may hold a third of all rows, so it can't be sorted inside one task.
For exact quantiles all rows are sorted together, once, dealt to tasks by ranges of
group and value.  Each row's place in this order is kept, and how many rows of each
group lie in each range tells at which places its quantiles stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import workspace
from farebox.sources.materialized import written

PLACE_BITS = 33  # of a place, the bits that number the rows of one range


def in_order(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``group_cols`` and ``value_col`` of the rows with a value, sorted, with each row's ``_place`` in this order.

    Nulls and NaN are left out.  Equal values may lie in several ranges, so that a
    value that very many rows share doesn't fill one task.
    """
    workspace(df.sparkSession)
    v = F.col(value_col)
    rows = df.select(*group_cols, v.cast("double").alias(value_col)).filter(v.isNotNull() & ~F.isnan(v))
    dealt = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*group_cols, value_col, "_tie")
    # The place is the number of the range and, below it, that of the row.
    places = dealt.sortWithinPartitions(*group_cols, value_col).select(
        *group_cols, value_col, F.monotonically_increasing_id().alias("_place"))
    return places.checkpoint()


def hazen_quantiles(ordered: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float] = (0.25, 0.5, 0.75), names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles per group of :func:`in_order` rows by Hazen's rule, with the group's n, min and max.

    With a group's n values sorted as x1..xn and h = n*p + 0.5 clamped to
    [1, n], the p-quantile is x_floor(h) + (h - floor(h)) * (x_ceil(h) - x_floor(h)).
    Output: ``group_cols``, ``n``, ``min``, ``max`` and one column per probability,
    named by ``names``.
    """
    g, v = list(group_cols), F.col(value_col)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    ranges = ordered.groupBy(*g, F.shiftright("_place", PLACE_BITS).alias("_range")).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first"), F.min(v).alias("_min"), F.max(v).alias("_max"))
    group = Window.partitionBy(*g)
    before = F.sum("_rows").over(group.orderBy("_range")) - F.col("_rows")
    ranges = ranges.select("*", before.alias("_before"), F.sum("_rows").over(group).alias("n"),
                           F.min("_min").over(group).alias("min"), F.max("_max").over(group).alias("max"))
    h = [F.least(F.greatest(F.col("n") * F.lit(p) + 0.5, F.lit(1.0)), F.col("n").cast("double")) for p in probs]
    ranks = F.array_distinct(F.array(*[f(x) for x in h for f in (F.floor, F.ceil)]))
    wanted = ranges.withColumn("_rank", F.explode(ranks)).filter(
        (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_rows")))
    place = F.col("_first") + F.col("_rank") - F.col("_before") - 1
    # A few rows per group, written so that the planner knows how few.
    wanted = written(wanted.select(*g, "n", "min", "max", "_rank", place.alias("_place")), "quantile-places")
    found = ordered.select("_place", v.alias("_value")).join(wanted, "_place")
    groups = found.groupBy(*g, "n", "min", "max").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at"))

    def quantile(x):
        low, high = F.element_at("_at", F.floor(x)), F.element_at("_at", F.ceil(x))
        return low + (x - F.floor(x)) * (high - low)

    return groups.select(*g, "n", "min", "max", *[quantile(x).alias(name) for x, name in zip(h, names)])


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float] = (0.25, 0.5, 0.75), names: Sequence[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with exact n, min and max.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), whose rank
    error is at most n / ``accuracy``; every task sketches its share of a
    group, so a hot group is never gathered into one task.
    """
    g = list(group_cols)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    v = F.col(value_col)
    data = df.select(*g, v.cast("double").alias(value_col)).filter(v.isNotNull() & ~F.isnan(v))
    agg = data.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    return agg.select(*g, "n", "min", "max", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
