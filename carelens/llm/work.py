"""Intermediate tables in the shared work folder, and Arrow text columns as byte arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelens.sources.logs import remove_own, scratch_path


class WorkTables:
    """Parquet tables that one job writes under ``spark.checkpoint.dir`` and reads again.

    Writing cuts the lineage: an executor lost later costs only the tasks it
    was running.  ``drop`` deletes a table that this object wrote and nothing
    else; a table that the job's result still reads has to stay.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            remove_own(self.spark, self._paths.pop(id(table))[1])


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array plus len + 1 offsets (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[bounds[0]: bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    sizes = np.diff(utf8_bytes(batch.column(column))[1])
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
