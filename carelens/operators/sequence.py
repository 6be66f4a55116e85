"""Order-dependent operators that stay distributed: gapless numbering and ordered lag.

Both sort with a range shuffle, so one hot key (a stock row with a third of
all updates) is split over several partitions instead of landing in one
task.  Work that crosses a partition boundary goes through a table with one
row per partition, whose size is bounded by the partition count and is
therefore safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.sources.logs import work_dir

# monotonically_increasing_id() keeps the partition index above bit 33 and
# the row's position inside its partition below it.
_POSITION_BITS = 33


def _ranged(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``order``; tag each row with (partition, position).

    Two plans over the same input can sample different range bounds, so the
    tagged rows are checkpointed (written once to the shared checkpoint
    folder) and every later use reads that one copy.
    """
    mask = (1 << _POSITION_BITS) - 1
    work_dir(df.sparkSession)
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(mask)))
        .checkpoint()
    )


def _partition_offsets(ranged: DataFrame) -> DataFrame:
    """Rows before each partition: one row per partition, so broadcasting is bounded."""
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def number_rows(df: DataFrame, order: Sequence[str], name: str, start: int | Column = 1) -> DataFrame:
    """Add ``name`` = 1-based position in ``order`` plus ``start - 1``, without gaps.

    ``order`` must be a total order (unique keys) for the numbering to be
    deterministic.  Unlike ``row_number()`` over an unpartitioned window,
    no single task ever holds all rows.
    """
    ranged = _ranged(df, order)
    offsets = F.broadcast(_partition_offsets(ranged))
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (
        ranged.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + base).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = the largest ``value`` among the earlier rows of the same ``keys`` in ``order``.

    NULL on a key's first row.  Spread over partitions like :func:`lag_within`: only
    the first key of a partition can have rows in earlier ones, so what is
    carried over is one row per partition at most.
    """
    ranged = _ranged(df, [*keys, order])
    earlier = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *keys).agg(F.max(value).alias("_max"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("_carried", F.max("_max").over(before)).where("_carried is not null").drop("_max")
    return ranged.withColumn(name, F.max(value).over(earlier)).join(
        F.broadcast(carried), ["_part", *keys], "left").withColumn(
        name, F.greatest(name, "_carried")).drop("_part", "_pos", "_carried")


def lag_within(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row of the same ``keys`` in ``order``.

    NULL on a key's first row.  The sort is a range shuffle on (keys, order),
    so a key with very many rows is spread over several partitions.  Inside a
    partition the lag is a window over (partition, key); the first row of a
    key in a partition looks up the last row of the previous partition.
    """
    ranged = _ranged(df, [*keys, order])
    w = Window.partitionBy("_part", *keys).orderBy(order)
    inner = ranged.withColumn(name, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    # Last row of each non-empty partition, handed to the next non-empty one:
    # one row per partition.
    last = ranged.groupBy("_part").agg(
        F.max_by(F.struct(*keys, F.col(value).alias("_v")), F.col("_pos")).alias("_last")
    )
    following = F.lead("_part").over(Window.orderBy("_part"))
    prev = F.broadcast(last.select(
        following.alias("_part"),
        *[F.col(f"_last.{k}").alias(k) for k in keys],
        F.col("_last._v").alias("_prev_v"),
    ))
    out = inner.join(prev, ["_part", *keys], "left")
    return out.withColumn(
        name, F.when(F.col("_first"), F.col("_prev_v")).otherwise(F.col(name))
    ).drop("_part", "_pos", "_first", "_prev_v")
