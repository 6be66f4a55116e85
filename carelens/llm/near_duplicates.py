"""Groups of documents whose word-shingle sets have a Jaccard similarity of at least a threshold.

Steps:

1. Each text becomes a set of shingle hashes, of which only a signature and a
   fast similarity sketch leave the task.
2. Documents with equal sets form one class, named by its smallest id, and only
   that document goes on.
3. Bands of the sketch put similar classes into common buckets, in which every two
   are compared by one bit per bin (:func:`carelens.llm.links.bucket_edges`).
4. Inside each cluster of these links, every two sets are compared in full.

With bands of 6 bins and 40 bands, two documents of similarity 0.8 share no
bucket with a probability of 5 in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.links import bucket_edges, comparison_blocks, components
from carelens.llm.shingles import set_signature, shingle_sets, similarity_sketch
from carelens.llm.work import WorkTables, slices, utf8_bytes

BANDS, BAND_ROWS = 40, 6
#: Bins of a sketch. All of them, with one bit each, tell how alike two sets are; the bands take the first ones.
#: So many keep apart documents that share half of their shingles, as with a common template.
BINS = 512
#: Shingles in one comparison block: about 8 MB of hashes.
BLOCK_SHINGLES = 1_000_000
#: Rows in clusters weigh this much at least, so a block never holds more than 2,000 rows.
LEAST_WEIGHT = BLOCK_SHINGLES // 2000


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(*utf8_bytes(part.column("text")), width)
                names = [set_signature(s) for s in sets]
                rows = [similarity_sketch(s, BINS) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([n[0] for n in names], pa.int64()), pa.array([n[1] for n in names], pa.int64()),
                    pa.array([None if r is None else r[:BANDS * BAND_ROWS].astype(np.uint8).tobytes() for r in rows],
                             pa.binary()),
                    pa.array([None if r is None else np.packbits((r >> np.uint64(9)).astype(np.uint8) & 1).tobytes()
                              for r in rows], pa.binary()),
                ], names=["doc_id", "n_shingles", "s1", "s2", "bins", "bits"])
    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out, step = np.zeros((len(sets), len(sets)), np.float32), 4096
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        member = np.zeros((len(sets), step), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        out += member @ member.T
    return out


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric boolean link matrix, the smallest row index it can reach."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _confirmed(width: int, percent: int):
    """Compare the full sets of one pair of blocks; return each linked row with its smallest partner."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, part = table["id"].to_numpy(), table["part"].to_numpy()
        batch = pa.RecordBatch.from_arrays([table["text"].combine_chunks()], names=["text"])
        sets = [s for piece in slices(batch, "text") for s in shingle_sets(*utf8_bytes(piece.column("text")), width)]
        common, size = _intersections(sets), np.array([len(s) for s in sets], np.float32)
        linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        if table["lo"][0] != table["hi"][0]:
            linked &= part[:, None] != part[None, :]
        root = smallest_reachable(linked)
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Two documents are linked if 100 * |A ∩ B| >= ``percent`` * |A ∪ B| for their
    sets of ``width``-word shingles.  ``component_id`` is the smallest doc_id
    reachable by links, and ``kept`` is true where that is the row's own.

    A null, empty or blank text has no shingles and links with nothing.  A row
    without doc_id links with nothing either: its component is null and it is
    kept.  Rows with the same doc_id count as one document for links, and each
    is returned.  Other columns of ``docs`` are ignored.
    """
    work = WorkTables(docs.sparkSession)
    rows = work.save(docs.select("doc_id", "text").mapInArrow(
        _sketches(width), "doc_id bigint, n_shingles bigint, s1 bigint, s2 bigint, bins binary, bits binary"),
        "sketches")
    known = rows.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy("s1", "s2").agg(
        F.min(F.struct("doc_id", "n_shingles", "bins", "bits")).alias("first"), F.count(F.lit(1)).alias("n"))
    classes = work.save(first.select("s1", "s2", "first.*", "n"), "classes")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                                    lambda i: F.substring("bins", i * BAND_ROWS + 1, F.lit(BAND_ROWS))))
    posts = classes.select("doc_id", "bits", band.alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), F.col("doc_id").alias("id"), F.col("bits").alias("sketch"))
    # Sets of similarity s differ in (1 - s) / 2 of the bits on average. Of 512 bits, 51 differ at
    # 0.8 and 128 at 0.5; the limit lies 5.5 standard deviations above the first.
    share = (100 - percent) / 200
    near = bucket_edges(posts, work, math.ceil(BINS * share + 5.5 * math.sqrt(BINS * share * (1 - share))))
    clusters = components(near, work)

    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
    members = work.save(clusters.join(classes.select(F.col("doc_id").alias("id"), weight.alias("weight")).distinct(), "id")
                        .select("id", F.col("component").alias("cluster"), "weight"), "members")
    blocks = comparison_blocks(members, BLOCK_SHINGLES, work)
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    pairs = blocks.join(texts, "id").groupBy("cluster", "lo", "hi").applyInArrow(
        _confirmed(width, percent), "a bigint, b bigint")
    groups = components(pairs, work)

    of_class = classes.where("n > 1").select("s1", "s2", F.col("doc_id").alias("first"))
    named = rows.select("doc_id", "n_shingles", "s1", "s2").join(of_class, ["s1", "s2"], "left").withColumn(
        "first", F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first"))
    return named.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Of rows with the same doc_id, one stays.  Rows without doc_id all stay.
    """
    kept = near_duplicate_groups(docs, width, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    one = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.xxhash64("text")).alias("row"))
    return one.select("row.*").union(docs.where("doc_id is null"))


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``, on two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
