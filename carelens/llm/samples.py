"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that a sample holds at most, over all labels.
LARGEST_SAMPLE = 20_000
#: Parts in which a label's rows are ranked first, so a label that most rows bear is not one task's work.
PARTS = 64


def remainder(column: str, divisor: int) -> Column:
    """CRC-32 of a value's text modulo ``divisor``, to split rows into fixed folds (null: 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))


def labelled_sample(rows: DataFrame, text_of: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """Up to ``per_label`` (text, label) pairs of every label, chosen by a hash of doc_id.

    ``rows`` has (doc_id, label) and ``text_of`` (doc_id, text).  Rows without text or label are left out.
    """
    chosen = rows.where("doc_id is not null and label is not null").distinct().withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    for group in (["label", "part"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # The limits hold with any number of labels, which share them evenly, and with a doc_id that stands
    # for many rows. The chosen ids are few enough to send to every task, so no text is shuffled.
    texts = text_of.where("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen.orderBy("place", "label").limit(LARGEST_SAMPLE)), "doc_id").orderBy(
        "place", "label", F.xxhash64("text")).limit(LARGEST_SAMPLE).select("label", "place", "text").collect()
    return [(r["text"], r["label"]) for r in sorted(texts, key=lambda r: (r["label"], r["place"]))]
