"""Top-k selection: the single best row, and the best k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row of ``df`` in ``order``, or no row when ``df`` is empty.

    Planned as TakeOrderedAndProject: every task keeps its own best row and
    only those cross to the final task.
    """
    return df.orderBy(*order).limit(1)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` becomes a partial group limit ahead of the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
