"""Groups of embeddings whose cosine similarity reaches a threshold.

Cross-polytope hashing: a pseudo-random rotation (random signs and a fast
Hadamard transform, three times) is followed by the index and sign of the
largest coordinate.  A bucket joins two or more such hashes, more in a larger
table, so that chance meetings stay few.  Each vector is also posted to the
buckets of its second-best coordinates, so two close vectors on either side of
a cell border still meet.  Every two vectors of a bucket are compared by sign
bits of their rotated coordinates, and every two vectors of a candidate cluster
that these form in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.links import bucket_edges, comparison_blocks, components
from carelens.llm.near_duplicates import smallest_reachable
from carelens.llm.shingles import mix
from carelens.llm.vectors import matrices, unit, usable
from carelens.llm.work import WorkTables

#: Probability that two vectors just at the threshold share no bucket.
MISSED = 1e-7
#: Vectors that meet in a bucket by chance, and the most hashes that a bucket joins to keep to it.
CHANCE_MEETINGS, MOST_HASHES = 32, 4
#: Sign bits that sift out chance meetings, a multiple of 64; so many keep vectors of cosine 0.5 apart.
SIGNS = 1024
#: Distinct vectors in one comparison block.
BLOCK_VECTORS = 1000


def hadamard_rotations(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Rotate the rows of ``matrix`` (a power of two wide) by three rounds of signs and Hadamard."""
    size = matrix.shape[1]
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        matrix = matrix * row
        half = 1
        while half < size:
            pairs = matrix.reshape(len(matrix), -1, 2, half)
            matrix = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        matrix = matrix.reshape(-1, size) / math.sqrt(size)
    return matrix


def padded(matrix: np.ndarray) -> np.ndarray:
    """The rows with zeros added up to a power of two, 8 at least."""
    size = max(8, 1 << (matrix.shape[1] - 1).bit_length())
    return np.pad(matrix, ((0, 0), (0, size - matrix.shape[1])))


def table_buckets(matrix: np.ndarray, table: int, hashes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per row of ``padded`` unit vectors its ``hashes`` + 1 bucket numbers in one table, and the rotated rows."""
    every, best, second, rotated = np.arange(len(matrix)), [], [], []
    for part in range(hashes):
        turned = hadamard_rotations(matrix, MOST_HASHES * table + part)
        rotated.append(turned)
        large = np.abs(turned)
        for found in (best, second):
            top = large.argmax(axis=1)
            found.append((2 * top + (turned[every, top] > 0)).astype(np.uint64))
            large[every, top] = -1
    buckets = []
    for changed in range(-1, hashes):
        number = np.full(len(matrix), table, np.uint64)
        for part in range(hashes):
            number = mix(number * np.uint64(2 * matrix.shape[1]) + (second if part == changed else best)[part])
        buckets.append(number)
    return np.stack(buckets, axis=1), rotated


def hash_plan(size: int, rows: int, threshold: float) -> tuple[int, int]:
    """Hashes in a bucket and number of tables for ``rows`` vectors of length ``size``.

    The share of tables in which two vectors at the threshold meet is measured on random pairs.
    """
    rng = np.random.default_rng(size)
    one, other = unit(rng.normal(size=(300, size))), rng.normal(size=(300, size))
    if size > 1:
        other = unit(other - (one * other).sum(axis=1, keepdims=True) * one)
        other = threshold * one + math.sqrt(1 - threshold ** 2) * other
    else:
        other = one
    one, other = padded(one), padded(other)
    wide, hashes = 2 * one.shape[1], 2
    while hashes < MOST_HASHES and rows * (hashes + 1) > CHANCE_MEETINGS * wide ** hashes:
        hashes += 1
    met = []
    for table in range(4):
        a, b = (table_buckets(m, table, hashes)[0] for m in (one, other))
        met.append((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean())
    share = min(max(float(np.mean(met)), 1e-3), 1 - 1e-3)
    return hashes, max(math.ceil(math.log(MISSED) / math.log(1 - share)), -(-SIGNS // (one.shape[1] * hashes)))


def _posts(plans: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("embedding")):
                size, (hashes, tables) = matrix.shape[1], plans[matrix.shape[1]]
                matrix, buckets, bits = padded(unit(matrix)), [], []
                for table in range(tables):
                    numbers, rotated = table_buckets(matrix, table, hashes)
                    buckets.append(mix(numbers + np.uint64(size)))  # vectors of different lengths never meet
                    if len(bits) * matrix.shape[1] < SIGNS:
                        bits += [turned > 0 for turned in rotated]
                signs = np.packbits(np.concatenate(bits, axis=1)[:, :SIGNS], axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(rows)),
                    pa.array(np.concatenate(buckets, axis=1).view(np.int64).tolist(), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in signs], pa.binary()),
                ], names=["id", "buckets", "sketch"])
    return run


def _compare(threshold: float):
    """Compare one pair of blocks: per vector, its linked rows and the smallest id reached."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, part, copies = (table[c].to_numpy() for c in ("id", "part", "copies"))
        linked = np.zeros((len(ids), len(ids)), bool)
        for rows, matrix in matrices(table["embedding"]):
            matrix = unit(matrix)
            linked[np.ix_(rows, rows)] = matrix @ matrix.T >= threshold
        np.fill_diagonal(linked, False)
        if table["lo"][0] != table["hi"][0]:
            linked &= part[:, None] != part[None, :]
        return pa.table({"id": ids, "links": linked @ copies, "root": ids[smallest_reachable(linked)]})
    return run


def similar_vector_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    ``n_links`` counts the other rows whose cosine with this one is at least
    ``threshold``, ``component_id`` is the smallest vec_id reachable by links, and
    ``kept`` is true where that is the row's own.

    Equal vectors are compared once and counted with their copies.  A vector that is
    null, zero, or holds a null or non-finite component links with nothing, and so
    does a row without vec_id, whose component is null and which is kept.  Vectors
    of different lengths don't link.  Different vectors under one vec_id are one
    node: a link of either counts for both.  Other columns are ignored.
    """
    work = WorkTables(vectors.sparkSession)
    known = vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
    # -0.0 + 0.0 is 0.0: equal vectors are equal as keys too.
    same = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    classes = work.save(known.groupBy(same.alias("embedding")).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    sizes = classes.groupBy(F.size("embedding")).count().collect()
    plans = {size: hash_plan(size, rows, threshold) for size, rows in sizes}
    posts = classes.mapInArrow(_posts(plans), "id bigint, buckets array<bigint>, sketch binary").select(
        "id", "sketch", F.explode("buckets").alias("bucket"))
    share = math.acos(threshold) / math.pi
    limit = math.ceil(SIGNS * share + 6 * math.sqrt(SIGNS * share * (1 - share)))
    clusters = components(bucket_edges(posts, work, limit), work)

    members = clusters.select("id", F.col("component").alias("cluster"), F.lit(1).alias("weight"))
    blocks = comparison_blocks(members, BLOCK_VECTORS, work)
    compared = work.save(blocks.join(classes, "id").groupBy("cluster", "lo", "hi").applyInArrow(
        _compare(threshold), "id bigint, links bigint, root bigint"), "compared")
    groups = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))

    found = classes.select(F.col("embedding").alias("vector"), "id", "copies").join(links, "id", "left").join(
        groups, "id", "left").select("vector", F.coalesce("component", "id").alias("component"),
                                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    key = F.when(F.col("vec_id").isNotNull() & usable("embedding"), same)
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return vectors.select("vec_id", key.alias("vector")).join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Groups of near-equal vectors in the table ``embeddings``."""
    return similar_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
