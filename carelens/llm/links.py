"""Connectivity of similar rows: edges from hash buckets, connected components, comparison blocks.

Near-duplicate search needs every row's group, not every pair.  All rows of a
hash bucket are therefore compared by short sketches, but each gets only one
edge, to the first row of its group in that bucket.  Components of these edges are the
candidate clusters, and the exact comparison runs inside each cluster, in
blocks of bounded size (:func:`comparison_blocks`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.work import WorkTables

#: Rows of a bucket that are compared at once; a larger bucket is cut into parts of about this size.
BUCKET_ROWS = 2048


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let ``root`` name the smallest row of each group after the links (a, b)."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def alike_in_runs(runs: np.ndarray, sketches: np.ndarray, limit: int) -> np.ndarray:
    """Per row, the first row that it reaches by pairs of one run whose sketches differ in at most ``limit`` bits.

    ``runs`` is sorted, and ``sketches`` has one row of 64-bit words for each of its rows.
    """
    last = np.searchsorted(runs, runs, "right") - 1
    root, rows, step = np.arange(len(runs)), np.arange(len(runs)), 1
    while len(rows := rows[rows + step <= last[rows]]):
        open_ = rows[root[rows] != root[rows + step]]  # rows already in one group need no comparison
        differing = np.bitwise_count(sketches[open_] ^ sketches[open_ + step]).sum(axis=1, dtype=np.int64)
        near = open_[differing <= limit]
        if len(near):
            _join(root, near, near + step)
        step += 1
    return root


def _bucket_links(limit: int):
    def linked(table: pa.Table) -> pa.RecordBatch:
        ids = table["id"].to_numpy()
        words = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        root = alike_in_runs(table["cell"].to_numpy(), words, limit)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            # The last cell may go on in the next batch.
            cells = table["cell"].to_numpy()
            whole = int(np.searchsorted(cells, cells[-1]))
            if whole:
                yield linked(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None:
            yield linked(held)
    return run


def bucket_edges(posts: DataFrame, work: WorkTables, limit: int) -> DataFrame:
    """Edges (a, b) that connect all rows of a bucket whose sketches differ in at most ``limit`` bits.

    ``posts`` has (bucket, id, sketch), where a sketch is a binary of whole 64-bit words.
    Every two rows of a bucket are compared, unless they are connected already.  A bucket
    of more than ``BUCKET_ROWS`` rows is cut by a hash of the id, and each pair of its
    parts is one cell.  A row has at most one edge per cell.
    """
    crowded = posts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET_ROWS)
    crowded = work.save(crowded.select("bucket", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("parts")), "crowded")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = posts.join(F.broadcast(crowded), "bucket", "left").select(
        "bucket", "id", "sketch", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cell = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    cells = dealt.select(cell.alias("cell"), "id", "sketch").repartition("cell").sortWithinPartitions("cell")
    edges = work.save(cells.mapInArrow(_bucket_links(limit), "a bigint, b bigint").distinct(), "bucket-edges")
    work.drop(crowded)
    return edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(edges: DataFrame) -> tuple:
    # Decimal sums neither wrap nor depend on the order of the rows.
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); a component is named by its smallest id.

    Alternates two star steps until nothing changes.  The first links every
    larger neighbour of a row to the row's smallest neighbour, the second
    links the row itself and its smaller neighbours to it.  The number of
    edges never grows, and the number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = work.save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "edges")
    before = _state(edges)
    while before[0]:
        ways = _both_ways(edges)
        low = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = ways.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = work.save(large, "large-star")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        new = work.save(small.union(low).distinct(), "small-star")
        after = _state(new)
        work.drop(edges, large)
        edges = new
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def comparison_blocks(members: DataFrame, block_size: int, work: WorkTables) -> DataFrame:
    """Deal each cluster's rows into blocks and name the pairs of blocks to compare.

    ``members`` has (id, cluster, weight).  A cluster whose weights sum to at most
    ``block_size`` is one block.  A larger one is cut by a hash of the id, and each
    row goes to every pair (lo, hi) of blocks that holds its own, ``part``.  Each two
    rows of a cluster meet in exactly one pair; only rows of different blocks
    meet where lo < hi.
    """
    total = members.groupBy("cluster").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n"))
    total = work.save(total.where("n > 1").select(
        "cluster", F.ceil(F.col("total") / block_size).cast("int").alias("parts")), "cluster-sizes")
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), F.col("parts"))).otherwise(0).cast("int")
    dealt = members.join(total, "cluster").withColumn("part", part)
    return dealt.select("id", "cluster", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .select("id", "cluster", "part", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
