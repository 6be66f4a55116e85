"""Append-only log tables as partitioned Parquet, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: A stream's name and the number of its micro-batch.
Batch = tuple[str, int]
#: Stands for the stream's name where a batch job writes.
LOADS = "loads"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would be
    lost with its executor.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file; raises FileNotFoundError where no data file lies."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        if fs.getFileStatus(p).isFile():
            return True
        files = fs.listFiles(p, True)
        while files.hasNext():
            if files.next().getPath().getName()[0] not in "._":
                return False
    raise FileNotFoundError(f"no data files in {path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this library created in the same run (never an input)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class LogRowsRejected(ValueError):
    """New log rows break a rule of the log."""


class LogTable:
    """An append-only Parquet log in one folder, with one partition per stream, batch and attempt.

    ``key`` is an integral column that only grows.  ``rules`` are SQL conditions that every row
    has to meet, besides having no nulls.

    Nothing is ever rewritten or deleted.  Writing a batch again adds an attempt, and of a batch
    only the newest attempt counts, so a micro-batch that is replayed after a failure leaves one
    copy.  One job writes to a log at a time, and a stopped stream finishes its last batch before
    another job writes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str, rules: Sequence[str] = ()):
        self.spark, self.path, self.key, self.rules = spark, path.rstrip("/"), key, rules
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def create_if_missing(self) -> "LogTable":
        """Create the log, empty, unless it already exists."""
        if self._attempts() is None:
            self.put(self.spark.createDataFrame([], self.schema), (LOADS, 0))
        return self

    def _attempts(self) -> DataFrame | None:
        stored = StructType([*self.schema.fields, StructField("stream", StringType()),
                             StructField("batch", LongType()), StructField("attempt", LongType())])
        try:
            return self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, before: Batch | None = None) -> DataFrame:
        """All entries; with ``before``, without those of that batch and of later ones of its stream.

        The newest attempts are one row per batch folder, however many entries there are, so they
        are broadcast and the entries stay where they are read.
        """
        rows = self._attempts()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        if before:
            rows = rows.where((F.col("stream") != before[0]) | (F.col("batch") < before[1]))
        newest = rows.groupBy("stream", "batch").agg(F.max("attempt").alias("attempt"))
        return rows.join(F.broadcast(newest), ["stream", "batch", "attempt"], "left_semi").select(*self.schema.fieldNames())

    def last_key(self, before: Batch | None = None) -> int:
        """The largest key in the log; 0 for an empty one."""
        return self.read(before).agg(F.max(self.key)).first()[0] or 0

    def next_load(self) -> Batch:
        """The name of a new batch that belongs to no stream."""
        rows = self._attempts()
        last = None if rows is None else rows.where(F.col("stream") == LOADS).agg(F.max("batch")).first()[0]
        return LOADS, (last or 0) + 1

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Check ``rows``, make them the log's entries of ``batch`` (default: a new one), and return them."""
        batch = batch or self.next_load()
        rows = rows.select(*self.schema.fieldNames())
        check_log_rows(rows, self.key, self.last_key(batch), self.rules)
        return self.put(rows, batch)

    def put(self, rows: DataFrame, batch: Batch) -> DataFrame:
        """Store ``rows`` as those of ``batch`` without any check, and return them."""
        stored = self._attempts()
        last = None if stored is None else stored.where(
            (F.col("stream") == batch[0]) & (F.col("batch") == batch[1])).agg(F.max("attempt")).first()[0]
        folder = f"{self.path}/stream={batch[0]}/batch={batch[1]}/attempt={(last or 0) + 1}"
        rows.write.mode("append").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)


def check_log_rows(rows: DataFrame, key: str, after: int, rules: Sequence[str] = ()) -> None:
    """Refuse rows with nulls, with keys that repeat or don't follow ``after``, or that break a rule.

    Distinct keys are counted exactly with bitmaps of 32,768 neighbouring keys each, since a log's
    keys lie close together; a shuffle then moves about one bit per key.
    """
    nulls = sum((F.count_if(F.col(c).isNull()) for c in rows.columns), F.lit(0))
    broken = [F.count_if(~F.expr(rule)).alias(f"rule{i}") for i, rule in enumerate(rules)]
    ranges = rows.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("keys"),
        F.min(key).alias("low"), nulls.alias("nulls"), *broken)
    found = ranges.agg(F.min("low").alias("low"), *[F.sum(c).alias(c) for c in ranges.columns[1:] if c != "low"]).first()
    if not found["n"]:
        return
    if found["nulls"]:
        raise LogRowsRejected(f"{found['nulls']} null values in new log rows")
    for i, rule in enumerate(rules):
        if found[f"rule{i}"]:
            raise LogRowsRejected(f"{found[f'rule{i}']} new log rows break the rule {rule}")
    if found["keys"] != found["n"]:
        raise LogRowsRejected(f"duplicate {key} in new log rows")
    if found["low"] <= after:
        raise LogRowsRejected(f"{key} {found['low']} does not follow the log's largest {key} {after}")
