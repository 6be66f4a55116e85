"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return documents with unchanged columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.language import fit_languages, language, language_sample
from carelens.llm.mixing import mixed_documents
from carelens.llm.near_duplicates import without_near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.toxicity import fit_toxicity, toxicity_sample, toxicity_score
from carelens.llm.work import WorkTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below one half; the labels are read from the table ``labels``."""
    model = fit_toxicity(toxicity_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is recognisably in one of the corpus's languages."""
    return docs.where(language(F.col("text"), fit_languages(language_sample(docs)))["known"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight allows; a small source is repeated up to three times."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; each result is written and read again."""
    work = WorkTables(spark)
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if written is not None:
            work.drop(written)
        written = docs
    return docs
