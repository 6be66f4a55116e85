"""The lazy bundle of raw tables that every report reads.

Each table is read from ``<folder>/<name>.parquet``, checked against its
declared columns and cast to the declared types.  Casting a column that
already has its declared type is a no-op for Catalyst, so column pruning and
filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.sources.schema import TABLE_DDL, TABLE_NAMES, schema_of


class SchemaMismatch(ValueError):
    """A table lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` from ``df``, cast to their types.

    Raises :class:`SchemaMismatch` when a declared column is missing.  Under
    ANSI mode a value that cannot be cast fails the job when it is read.
    """
    schema = schema_of(name)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"table {name} lacks declared columns {missing}")
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if name == "stock" and "updated_seq" in present:  # a stock table that updates were merged into
        columns.append(F.col("updated_seq").cast("bigint").alias("updated_seq"))
    return df.select(*columns)


def cannot_be_cast(df: DataFrame, name: str) -> dict[str, Column]:
    """Per column of ``df`` not stored with its declared type: true for a value that cannot be cast to it."""
    conform(df, name)
    found = {}
    for field in schema_of(name).fields:
        stored = df.schema[field.name].dataType
        parts = [(field.name, field.dataType, stored)]
        if isinstance(field.dataType, StructType) and isinstance(stored, StructType):
            parts = [(f"{field.name}.{f.name}", f.dataType, stored[f.name].dataType) for f in field.dataType.fields]
        for column, declared, present in parts:
            if declared != present:
                found[column] = F.col(column).isNotNull() & F.col(column).try_cast(declared).isNull()
    return found


class HealthTables:
    """Lazily loaded raw tables, one attribute per table name.

    Build it from a folder (``HealthTables(spark, folder)``) or from frames
    already in hand (``HealthTables.from_frames(spark, person=df, ...)``).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._raw: dict[str, DataFrame] = dict(frames or {})
        self._frames: dict[str, DataFrame] = {name: conform(df, name) for name, df in self._raw.items()}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "HealthTables":
        """A bundle over in-memory frames; tables not given are empty."""
        return cls(spark, None, frames)

    def raw(self, name: str) -> DataFrame:
        """The table as it is stored."""
        if name not in TABLE_DDL:
            raise KeyError(name)
        if name not in self._raw:
            if self.folder is None:
                self._raw[name] = self.spark.createDataFrame([], schema_of(name))
            else:
                self._raw[name] = self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        """The table with its declared columns and types."""
        if name not in self._frames:
            self._frames[name] = conform(self.raw(name), name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return self.table(name)

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view under its name."""
        for name in TABLE_NAMES:
            self.table(name).createOrReplaceTempView(prefix + name)


def as_tables(spark: SparkSession, source) -> HealthTables:
    """Accept a folder path or a ready bundle."""
    if isinstance(source, HealthTables):
        return source
    return HealthTables(spark, str(source))
