"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash, and a source contributes the documents whose
hash lies below the source's threshold.  The threshold comes from histograms:
words are summed by source and hash bucket, the bucket in which the budget
runs out is found, and only that bucket is cut finer.  Nothing is sorted, and
a larger budget always contains the documents of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.work import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits resolved by one histogram, and all bits used.
STEP_BITS, HASH_BITS = 12, 60


def document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add each source's target to ``sources`` (source, source_size): one row per source.

    In code point order, null last, sources get the ``weights`` in turn and share the
    total of all sizes by them.  No target exceeds ``max_repeats`` times its source; the
    excess is shared again by weight.  The result is min(cap, level * weight), and
    the level follows from running sums over the sources ordered by cap / weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    shares = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    level = rest / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = shares.withColumn("level", level).withColumn("open", F.col("cap") >= F.col("level") * F.col("weight"))
    # Sources before the first open one are full; that one's level holds for all others.
    first = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("cap", F.coalesce(first * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def source_thresholds(sizes: DataFrame, work: WorkTables, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source: source_size, target, whole ``repeats``, and the hash ``threshold`` of one more repeat.

    ``sizes`` has (source, size, hash).  Ends when every boundary bucket holds one
    document, or documents of equal hash.  They are taken if that brings the
    sum closer to the target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = source_targets(sources, weights, max_repeats).withColumn("repeats", repeats).withColumn(
        "budget", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn(
        "threshold", F.lit(0).cast("bigint")).withColumn("below", F.lit(0).cast("bigint"))
    state = work.save(state, "source-targets")
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        edge = state.select(F.col("source").alias("of"), "threshold", "below", "budget")
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("hash", shift + STEP_BITS) == F.shiftright("threshold", shift + STEP_BITS))
        bucket = F.shiftleft(F.shiftright("hash", shift), shift)
        histogram = inside.groupBy("of", "below", "budget", bucket.alias("bucket")).agg(
            F.sum("size").alias("held"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = F.col("below") + F.sum("held").over(Window.partitionBy("of").orderBy("bucket"))
        over = histogram.withColumn("upto", upto).where("upto > budget")
        boundary = over.groupBy("of").agg(F.min(F.struct("bucket", "upto", "held", "low", "high")).alias("at"))
        # Where nothing exceeds the budget, all of the bucket is within it and the state stays.
        new = state.join(boundary, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "repeats", "budget",
            F.coalesce("at.bucket", "threshold").alias("threshold"),
            F.coalesce(F.col("at.upto") - F.col("at.held"), "below").alias("below"),
            F.coalesce("at.held", F.lit(0)).alias("held"), "at.low", "at.high")
        new = work.save(new, "source-thresholds")
        work.drop(state)
        state = new
        if not state.where("low < high").limit(1).count():
            break
    closer = F.col("below") + F.col("held") - F.col("budget") < F.col("budget") - F.col("below")
    threshold = F.when(F.col("high").isNull(), F.col("threshold")).when(closer, F.col("high") + 1).otherwise(F.col("low"))
    return state.select("source", "source_size", "target", "repeats", threshold.alias("threshold"))


def _with_copies(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    named = thresholds.withColumnRenamed("source", "of_source")
    more = F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return rows.join(named, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", F.col("repeats") + more)


def _sizes(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"), document_hash().alias("hash"))


def mixture(docs: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken.

    ``docs`` has (doc_id, text, source).  The size of a document is its number of words;
    a null text has none.  Null is a source of its own.  ``taken`` is the size times
    the number of times the document is used, ``max_repeats`` at most.  Rows that repeat
    id and text share one hash and so one fate.  Other columns are ignored.
    """
    work = WorkTables(docs.sparkSession)
    sizes = work.save(_sizes(docs), "document-sizes")
    return _with_copies(sizes, source_thresholds(sizes, work, weights, max_repeats)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix themselves, each as often as the mix uses it, with the columns of ``docs``."""
    work = WorkTables(docs.sparkSession)
    sizes = work.save(_sizes(docs), "document-sizes")
    thresholds = work.save(source_thresholds(sizes, work, weights, max_repeats), "thresholds")
    work.drop(sizes)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source",
                        document_hash().alias("hash"))
    used = _with_copies(whole, thresholds).where("copies > 0")
    return used.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def document_mixture(spark, folder: str) -> DataFrame:
    """The mix of all ``documents`` by source."""
    return mixture(spark.read.parquet(f"{folder}/documents.parquet"))
