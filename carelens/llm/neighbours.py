"""Nearest neighbours by a permutation index.

A vector is described by the order in which it sees its nearest pivots.  Each
pivot has an inverted file that holds, for the vectors that list it, how early
they list it.  A query adds up the files of its own pivots, which ranks all
vectors by the footrule distance of the two orders, and the best share of them
is reranked by the true inner product.

Equal vectors are indexed once, with the smallest ids that bear them, so copies
neither fill the reranked share nor lose their ties.  Distinct vectors are dealt into shards, queries into blocks, and each task searches one
shard for one block, so memory is bounded and every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.vectors import matrices, usable

PIVOTS = 256
#: Distinct vectors among which the pivots are chosen, per vector length.
PIVOT_SAMPLE = 2048
#: Pivots in a vector's order.
LISTED = 128
#: Share of a shard's vectors that is reranked, and their least number; those level with the last one join them.
RERANKED, LEAST_RERANKED = 0.15, 400
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 4096
#: Parts in which the ids of equal vectors are ranked first, so a very common vector is not one task's work.
PARTS = 64


def on_sphere(matrix: np.ndarray, radius: float) -> np.ndarray:
    """Add a coordinate that gives every row the length ``radius``.

    On the sphere, the nearest row to a query is the one with the largest
    inner product, also where the rows differ in length.
    """
    rest = np.sqrt(np.maximum(0, radius ** 2 - (matrix ** 2).sum(axis=1)))
    return np.column_stack([matrix, rest])


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows, each the farthest from those chosen before it: a group of near copies gives few."""
    chosen, distance = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(distance.argmax()))
    return sample[chosen]


def pivot_weights(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per row and pivot: LISTED for the nearest pivot, 1 for the last one listed, 0 beyond."""
    near = matrix @ pivots.T
    listed = min(LISTED, len(pivots))
    order = np.argsort(-near, axis=1, kind="stable")[:, :listed]
    weights = np.zeros(near.shape, np.uint8)
    np.put_along_axis(weights, order, np.arange(listed, 0, -1, dtype=np.uint8)[None, :], axis=1)
    return weights


def _search(pivots: dict[int, np.ndarray], radius: float, k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        left, right = left.combine_chunks(), right.combine_chunks()
        wanted = {m.shape[1]: (r, m) for r, m in matrices(right["embedding"])} if len(right) else {}
        for rows, matrix in matrices(left["embedding"]) if len(left) else ():
            size = matrix.shape[1]
            if size not in wanted:
                continue
            copies = left["ids"].combine_chunks().take(pa.array(rows))
            ends = np.cumsum(copies.value_lengths().to_numpy(zero_copy_only=False))
            copies = np.split(copies.flatten().to_numpy(), ends[:-1])
            first = np.array([c[0] for c in copies])
            files = np.ascontiguousarray(pivot_weights(on_sphere(matrix, radius), pivots[size]).T)
            asked, queries = right["vec_id"].to_numpy()[wanted[size][0]], wanted[size][1]
            scaled = queries / np.linalg.norm(queries, axis=1, keepdims=True) * radius
            weights = pivot_weights(on_sphere(scaled, radius), pivots[size])
            count = min(len(rows), max(LEAST_RERANKED, k + 1, int(RERANKED * len(rows))))
            for query, vector, weight in zip(asked.tolist(), queries, weights):
                own = np.flatnonzero(weight)
                # A shared pivot brings the footrule distance down by twice the smaller weight.
                shared = np.minimum(files[own], weight[own, None]).sum(axis=0, dtype=np.uint16)
                best = np.flatnonzero(shared >= np.partition(shared, len(rows) - count)[len(rows) - count])
                score = (matrix[best] * vector).sum(axis=1)
                # One vector may have no id but the query's own, so k + 1 are needed.
                top = np.lexsort((first[best], -score))[:k + 1]
                ids = np.concatenate([copies[i] for i in best[top]])
                score = np.repeat(score[top], [len(copies[i]) for i in best[top]])
                ids, score = ids[ids != query], score[ids != query]
                top = np.lexsort((ids, -score))[:k]
                found["query_id"].append(np.full(len(top), query))
                found["vec_id"].append(ids[top])
                found["score"].append(score[top])
        return pa.table({c: np.concatenate(v) if v else np.empty(0) for c, v in found.items()}).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return run


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each distinct vector of ``rows`` (vec_id, embedding) with its k + 1 smallest vec_ids, in order, as ``ids``.

    A vec_id that repeats with the same vector stands there as often, up to ``k`` times.
    """
    ids = rows.groupBy("embedding", "vec_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(PARTS)))
    for group in (["embedding", "part"], ["embedding"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("vec_id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= k + 1)
    repeated = F.array_repeat("vec_id", F.least("n", F.lit(k)).cast("int"))
    return ids.groupBy("embedding").agg(F.sort_array(F.flatten(F.collect_list(repeated))).alias("ids"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for each row where ``is_query`` holds.

    ``vectors`` has (vec_id, embedding).  Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id, and
    a query never finds its own vec_id.  With fewer rows than ``k``, all are returned.

    Rows without vec_id and vectors that are null, zero, or hold a null or
    non-finite component take no part.  Vectors meet only vectors of their own
    length.  Repeated rows are each found.  An empty table gives no rows.

    The pivots are ``PIVOTS`` well-separated vectors of a sample of ``PIVOT_SAMPLE``
    distinct ones per length.  Nothing else is fitted on a sample.  Recall on random
    directions, the hardest case, is about 0.99 at the default settings.
    """
    # -0.0 + 0.0 is 0.0: equal vectors are equal as keys too.
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        "vec_id", vector.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    asked, radius = rows.agg(F.count_if("asked"), F.max(length)).first()
    total = rows.select("embedding").distinct().count()
    sizes = [r[0] for r in rows.select(F.size("embedding")).distinct().limit(1000).collect()]
    pivots = {}
    for size in sizes:
        sample = rows.where(F.size("embedding") == size).select("embedding").distinct().orderBy(
            F.xxhash64("embedding"), "embedding").limit(PIVOT_SAMPLE)
        pivots[size] = spread_out(on_sphere(np.array([r[0] for r in sample.collect()]), radius), PIVOTS)

    shards, blocks = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))
    shard, block = (F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
                    for column, n in (("embedding", shards), ("vec_id", blocks)))
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, blocks)]
    indexed = distinct_vectors(rows, k).select("ids", "embedding", shard.alias("shard"), every[1].alias("block"))
    queries = rows.where("asked").select("vec_id", "embedding", every[0].alias("shard"), block.alias("block"))
    found = indexed.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        _search(pivots, radius or 0.0, k), "query_id bigint, vec_id bigint, score double")
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", nearest).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
