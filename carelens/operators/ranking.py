"""Ranking operators over already aggregated rows.

Both run after a ``groupBy`` so a window partition holds one row per group
member (a city, a plan), never raw fact rows; Spark turns a rank filter into
a ``WindowGroupLimit`` that trims each partition before the sort finishes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_levels(df: DataFrame, by: Sequence[str], measure: str, k: int = 1,
               rank_col: str | None = None, ascending: bool = False) -> DataFrame:
    """Rows whose ``measure`` is within the top ``k`` dense-rank levels of their group.

    Ties are kept.  With ``ascending`` the lowest values rank first.
    """
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def arg_max(value: str, measure: str) -> Column:
    """The ``value`` with the highest ``measure``; ties go to the smallest value."""
    return F.min_by(F.col(value), F.struct((-F.col(measure)).alias("m"), F.col(value).alias("v")))


def arg_min(value: str, measure: str) -> Column:
    """The ``value`` with the lowest ``measure``; ties go to the smallest value."""
    return F.min_by(F.col(value), F.struct(F.col(measure).alias("m"), F.col(value).alias("v")))
