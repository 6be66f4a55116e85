"""Hard negatives for contrastive training: near rows of another label, found with a multiway hyperplane tree.

For an anchor and one of its positives, a hard negative scores almost as high as the
positive, but not higher.  On a sphere that is a ring around the anchor: the rows whose
angle to it lies between two bounds.

Every inner node of the tree has up to ``FAN_OUT`` split points, and a row belongs to the
subtree of the nearest one.  For each split point and each subtree beside it, the node
keeps the smallest and the largest angle between the point and the subtree's rows.  A
subtree is ruled out if, for any split point, this range misses the angles that the ring
allows.  The leaves that remain are compared in full, in whole numbers.

The split points come from a bounded sample.  The ranges cover all rows, so the result is
exact.  The sample also gives each search a first bound: the k-th best row of the sample
is no better than the k-th best of all.

Equal vectors of one label are indexed once, with their smallest ids.  A large leaf is
cut into blocks, and so are the searches that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from carelens.llm.neighbours import on_sphere, spread_out
from carelens.llm.work import WorkTables

#: Distinct rows from which split points and first bounds are taken.
SAMPLE = 4096
#: Split points of a node, the least sample rows to split, and the most levels of the tree.
FAN_OUT, LEAST_SPLIT, LEVELS = 16, 64, 3
#: Rows and searches that are compared at once; a tree is grown until its leaves are about that small.
BLOCK_ROWS, BLOCK_SEARCHES = 8192, 2048
#: Allowance for rounding, in radians.
SLACK = 1e-5
#: No bound on a score.
FAR = 1 << 62


@dataclass
class Split:
    """A node: its split points, their subtrees (a node or a leaf number), and the angle ranges between them."""

    number: int
    points: np.ndarray
    children: list = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class HyperplaneTree:
    """Split points over rows on a sphere of the given radius; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, radius: float, levels: int):
        self.radius, self.splits, self.leaves = radius, [], 0
        self.root = self._grow(sample, levels)

    def _grow(self, sample: np.ndarray, levels: int) -> Split | int:
        if not levels or len(sample) < LEAST_SPLIT:
            self.leaves += 1
            return self.leaves - 1
        split = Split(len(self.splits), spread_out(sample, FAN_OUT))
        self.splits.append(split)
        nearest = (sample @ split.points.T).argmax(axis=1)
        split.children = [self._grow(sample[nearest == i], levels - 1) for i in range(len(split.points))]
        return split

    def angles(self, rows: np.ndarray, split: Split) -> np.ndarray:
        return np.arccos(np.clip(rows @ split.points.T / self.radius ** 2, -1, 1))

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row; widens the angle ranges of the nodes on its way."""
        leaf = np.zeros(len(rows), np.int32)

        def descend(node: Split | int, members: np.ndarray) -> None:
            if not isinstance(node, Split):
                leaf[members] = node
                return
            angles, nearest = self.angles(rows[members], node), (rows[members] @ node.points.T).argmax(axis=1)
            if node.low is None:
                shape = (len(node.points), len(node.points))
                node.low, node.high = np.full(shape, np.inf), np.full(shape, -np.inf)
            for child in np.unique(nearest).tolist():
                own = nearest == child
                node.low[child] = np.minimum(node.low[child], angles[own].min(axis=0))
                node.high[child] = np.maximum(node.high[child], angles[own].max(axis=0))
                descend(node.children[child], members[own])

        if len(rows):
            descend(self.root, np.arange(len(rows)))
        return leaf

    def search(self, centres: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (centre, leaf) where the leaf may hold a row at an angle from ``inner`` to ``outer``."""
        found = []

        def descend(node: Split | int, asked: np.ndarray) -> None:
            if not isinstance(node, Split):
                found.append(np.stack([asked, np.full(len(asked), node)]))
                return
            if node.low is None:
                return  # no row came this way
            angles = self.angles(centres[asked], node)
            nearest = np.maximum(angles - outer[asked, None], inner[asked, None] - angles)
            farthest = angles + outer[asked, None]
            for child, below in enumerate(node.children):
                open_ = ((nearest <= node.high[child]) & (farthest >= node.low[child])).all(axis=1)
                if open_.any():
                    descend(below, asked[open_])

        descend(self.root, np.arange(len(centres)))
        pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return pairs[0], pairs[1]


def padded(column: pa.Array | pa.ChunkedArray, width: int, exact: type) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are continued with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width), exact)
    out[rows, np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Index:
    """What every task needs to search: the tree, and the sample with its labels and, where it is the only one, its id."""

    tree: HyperplaneTree
    width: int
    exact: type
    labels: np.ndarray
    only_id: np.ndarray
    sample: np.ndarray

    def place(self, ranges: bool):
        """Give rows their leaf, or (with ``ranges``) return the angle ranges that a task's rows need."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = on_sphere(padded(batch.column("vector"), self.width, np.float64), self.tree.radius)
                leaf = self.tree.place(rows)
                if not ranges:
                    yield batch.append_column("leaf", pa.array(leaf))
            if ranges:
                seen = [s for s in self.tree.splits if s.low is not None]
                yield pa.RecordBatch.from_arrays([
                    pa.array([s.number for s in seen], pa.int32()),
                    *[pa.array([getattr(s, c).ravel() for s in seen], pa.list_(pa.float64())) for c in ("low", "high")],
                ], names=["split", "low", "high"])
        return run

    def route(self, k: int, same_label: bool):
        """Send every search (vec_id, label, vector, low, high) to the leaves that may answer it, with a closer ``low``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked = padded(batch.column("vector"), self.width, self.exact)
                labels, low, high = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "low", "high"))
                low, score = low.copy(), (asked @ self.sample.T).astype(np.int64)
                fits = ((labels[:, None] == self.labels) == same_label) & (score <= high[:, None])
                fits &= batch.column("vec_id").to_numpy()[:, None] != self.only_id  # its own row is no answer
                if score.shape[1] >= k:
                    best = np.partition(np.where(fits, score, -FAR), score.shape[1] - k, axis=1)[:, score.shape[1] - k]
                    low = np.maximum(low, best)
                length = np.linalg.norm(asked.astype(np.float64), axis=1)
                scale = np.maximum(length, 1e-300) * self.tree.radius
                inner, outer = (np.arccos(np.clip(bound / scale, -1, 1)) for bound in (high, low))
                # A zero vector scores 0 with every row.
                inner, outer = np.where(length > 0, inner - SLACK, 0), np.where(length > 0, outer + SLACK, np.pi)
                centres = asked / np.maximum(length, 1e-300)[:, None] * self.tree.radius
                row, leaf = self.tree.search(np.column_stack([centres, np.zeros(len(asked))]), inner, outer)
                found = batch.take(pa.array(row))
                yield found.set_column(found.schema.get_field_index("low"), "low", pa.array(low[row])).append_column(
                    "leaf", pa.array(leaf.astype(np.int32)))
        return run

    def compare(self, k: int, same_label: bool):
        """The ``k`` best answers that one block of a leaf has for one block of searches."""
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            out = {"anchor_id": [], "high": [], "vec_id": [], "score": []}
            if len(left) and len(right):
                rows, asked = (padded(t["vector"], self.width, self.exact) for t in (left, right))
                labels, ids = left["label"].to_numpy(), left["ids"].to_pylist()
                first, scores = np.array([i[0] for i in ids]), (asked @ rows.T).astype(np.int64)
                for score, search in zip(scores, right.select(["vec_id", "label", "low", "high"]).to_pylist()):
                    fits = np.flatnonzero(((labels == search["label"]) == same_label)
                                          & (score >= search["low"]) & (score <= search["high"]))
                    if len(fits) > k + 1:  # one vector may have no id but the anchor's own
                        least = np.partition(score[fits], len(fits) - k - 1)[len(fits) - k - 1]
                        fits = fits[score[fits] >= least]
                    fits = fits[np.lexsort((first[fits], -score[fits]))]
                    best = sorted((-int(score[i]), one) for i in fits[:k + 1] for one in ids[i] if one != search["vec_id"])[:k]
                    out["anchor_id"] += [search["vec_id"]] * len(best)
                    out["high"] += [search["high"]] * len(best)
                    out["vec_id"] += [one for _, one in best]
                    out["score"] += [-negated for negated, _ in best]
            return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})
        return run


def _with_leaf(table: DataFrame) -> StructType:
    return StructType([*table.schema.fields, StructField("leaf", IntegerType())])


def _joined_ranges(table: pa.Table) -> pa.Table:
    low, high = (np.stack(table[c].to_numpy()) for c in ("low", "high"))
    return pa.table({"split": table["split"].slice(0, 1), "low": [low.min(axis=0)], "high": [high.max(axis=0)]}).cast(
        pa.schema([("split", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))


def _blocks(table: DataFrame, size: int, name: str, *key: str) -> tuple[DataFrame, DataFrame]:
    """Cut each leaf's rows into blocks of about ``size`` by a hash of ``key``; also return the blocks of each leaf."""
    parts = table.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(f"{name}s"))
    # One row per leaf of the tree, of which there are FAN_OUT ** LEVELS at most.
    dealt = table.join(F.broadcast(parts), "leaf").withColumn(name, F.pmod(F.xxhash64(*key), F.col(f"{name}s")).cast("int"))
    return dealt.drop(f"{name}s"), parts


class _Searcher:
    """The rows of all leaves, ready to be searched several times."""

    def __init__(self, classes: DataFrame, k: int, work: WorkTables):
        self.k, self.work = k, work
        exact = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, square, width = classes.agg(F.count(F.lit(1)), F.max(exact), F.max(F.size("vector"))).first()
        if (square or 0) >= 2.0 ** 62:
            raise ValueError("inner products of these vectors exceed 64 bits")
        kind = np.float64 if (square or 0) < 2.0 ** 52 else np.int64  # both exact, the first is faster
        picked = classes.orderBy(F.xxhash64("vector", "label"), "vector", "label").limit(SAMPLE)
        picked, width = picked.toArrow(), max(1, width or 0)
        sample, radius = padded(picked["vector"], width, kind), float(np.sqrt(square or 0)) or 1.0
        levels, leaves = 0, 1
        while levels < LEVELS and leaves * BLOCK_ROWS < count:
            levels, leaves = levels + 1, leaves * FAN_OUT
        tree = HyperplaneTree(on_sphere(sample.astype(np.float64), radius), radius, levels)
        only = np.array([ids[0] if len(ids) == 1 else -1 for ids in picked["ids"].to_pylist()], np.int64)
        self.index = Index(tree, width, kind, picked["label"].to_numpy(), only, sample)
        placed = classes.mapInArrow(self.index.place(False), _with_leaf(classes))
        ranges = classes.mapInArrow(self.index.place(True), "split int, low array<double>, high array<double>")
        ranges = ranges.groupBy("split").applyInArrow(_joined_ranges, "split int, low array<double>, high array<double>")
        for split, low, high in ranges.collect():
            node = tree.splits[split]
            node.low, node.high = (np.array(v).reshape(len(node.points), -1) for v in (low, high))
        self.rows, self.row_blocks = _blocks(work.save(placed, "leaves"), BLOCK_ROWS, "block", "vector", "label")

    def best(self, searches: DataFrame, same_label: bool) -> DataFrame:
        """(anchor_id, high, vec_id, score, place): the ``k`` best answers of every search, best first."""
        routed = self.work.save(searches.mapInArrow(
            self.index.route(self.k, same_label), _with_leaf(searches)), "searches")
        asked, parts = _blocks(routed, BLOCK_SEARCHES, "part", "vec_id", "high")

        def every(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        rows = self.rows.join(F.broadcast(parts), "leaf").withColumn("part", every("parts")).drop("parts")
        asked = asked.join(F.broadcast(self.row_blocks), "leaf").withColumn("block", every("blocks")).drop("blocks")
        pair = ["leaf", "block", "part"]
        found = rows.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(
            self.index.compare(self.k, same_label), "anchor_id bigint, high bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= self.k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every row where ``is_anchor`` holds: anchor_id, positive_id, rank, negative_id and scores.

    ``vectors`` has (vec_id, label, vector), vectors of whole numbers.  A row's score is its
    inner product with the anchor; higher scores come first, ties by smaller vec_id.  An
    anchor's positives are its first ``k`` other rows of the same label.  For each of them,
    the first ``k`` rows of another label are returned whose score is at most the
    positive's and at least ``least_percent`` percent of it.  With fewer rows, all are returned.

    Rows with a null vec_id, label or vector, or with a null component, take no part.
    Shorter vectors count as continued with zeros.  Equal rows count once; different rows
    under one vec_id are each compared, but never with their own vec_id.  Other columns are
    ignored.  An empty table gives no rows.
    """
    work = WorkTables(vectors.sparkSession)
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.col("vector").cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asked"))
    rows = work.save(rows.distinct(), "rows")
    # Spark keeps the first rows of each task before it shuffles them, so a very common vector costs little.
    place = F.row_number().over(Window.partitionBy("vector", "label").orderBy("vec_id"))
    classes = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("label", "vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    searcher = _Searcher(work.save(classes, "distinct-rows"), k, work)

    anchors = rows.where("asked").select("vec_id", "label", "vector")
    everywhere = anchors.withColumns({"low": F.lit(-FAR), "high": F.lit(FAR)})
    positives = work.save(searcher.best(everywhere, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The percentage rounded up, without overflow for large scores.
    percent = int(least_percent)
    least = f"positive_score div 100 * {percent} + (positive_score % 100 * {percent} + 99) div 100"
    rings = positives.where("positive_score >= 0").select(
        F.col("anchor_id").alias("vec_id"), F.col("positive_score").alias("high"),
        F.expr(least).alias("low"))
    searches = anchors.join(rings.distinct(), "vec_id").select("vec_id", "label", "vector", "low", "high")
    negatives = searcher.best(searches, False).select(
        "anchor_id", F.col("high").alias("positive_score"), F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x * scale)))
