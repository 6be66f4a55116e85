"""Partition counts that follow the number of rows, so that a task's memory does not grow with the tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 500_000


def partitions_for(df: DataFrame) -> int:
    """How many partitions hold ``df`` with about ``ROWS_PER_PARTITION`` rows in each; at least one per core.

    Use it with ``repartition(n, *keys)`` ahead of a join or of a grouping that hardly reduces
    its rows.  Spark otherwise groups the rows of a whole file split before the shuffle,
    and merges shuffle partitions until there are only as many as cores.  Counts the rows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_PARTITION))
