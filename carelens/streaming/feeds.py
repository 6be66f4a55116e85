"""Structured Streaming forms of the two change logs, exactly once across restarts.

Both read a table as a stream (new files are new rows) and append each
micro-batch to a :class:`~carelens.sources.logs.LogTable`.  The streaming checkpoint
records which files were consumed, and a micro-batch that Spark replays after a
failure takes the place of its first attempt in the log.
A stopped query therefore resumes where it left off without duplicates or gaps,
and a stream can continue a log that a batch job has filled.

* :func:`stream_places_added`: each micro-batch is checked against the names
  logged so far and then goes through the same rounds as the batch form.
* :func:`stream_stock_change_log`: each micro-batch goes through the batch
  form's steps, which continue from the last seq and quantity of every stock
  row, kept beside the log.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.logs import Batch, is_file, scratch_path
from carelens.sources.schema import schema_of
from carelens.sources.tables import as_tables
from carelens.streaming import places, stock


def read_feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the raw table ``table``, which lies in one Parquet file or in a folder of them.

    A path without any data file is an error.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(stream: DataFrame, append: Callable[[DataFrame, Batch], object], checkpoint: str,
           available_now: bool, name: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint: the same after a restart, another one for a new checkpoint.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        append(batch, (query, batch_id))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_places_stream(spark: SparkSession, feed: str, log_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the PlacesAdded stream over the address feed at ``feed``; returns the query."""
    log = places.places_log(spark, log_path).create_if_missing()
    return _start(read_feed(spark, feed, "address", max_files_per_trigger),
                  lambda rows, batch: places.log_places(log, rows, batch=batch),
                  checkpoint, available_now, f"places-{os.path.basename(log_path)}")


def start_stock_log_stream(spark: SparkSession, source, feed: str, log_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the Keep_Log stream over the stock_update feed at ``feed``; returns the query."""
    now = as_tables(spark, source).stock
    log = stock.keep_log(spark, log_path).create_if_missing()
    return _start(read_feed(spark, feed, "stock_update", max_files_per_trigger),
                  lambda rows, batch: stock.log_stock_changes(log, rows, now, batch=batch),
                  checkpoint, available_now, f"keep-log-{os.path.basename(log_path)}")


def stream_places_added(spark: SparkSession, source, log_path: str | None = None,
                        checkpoint: str | None = None, feed: str | None = None) -> DataFrame:
    """Run the PlacesAdded stream until the feed is drained and return the log.

    ``feed`` defaults to the address table of the folder ``source``; the log
    and checkpoint default to new folders under the session's work folder.
    """
    log_path = log_path or scratch_path(spark, "places-log")
    checkpoint = checkpoint or scratch_path(spark, "places-checkpoint")
    start_places_stream(spark, feed or f"{source}/address.parquet", log_path, checkpoint).awaitTermination()
    return places.places_log(spark, log_path).read().select(*places.PLACE_COLUMNS).orderBy("placeID")


def stream_stock_change_log(spark: SparkSession, source, log_path: str | None = None,
                            checkpoint: str | None = None, feed: str | None = None) -> DataFrame:
    """Run the Keep_Log stream until the feed is drained and return the log."""
    log_path = log_path or scratch_path(spark, "keep-log")
    checkpoint = checkpoint or scratch_path(spark, "keep-log-checkpoint")
    start_stock_log_stream(spark, source, feed or f"{source}/stock_update.parquet", log_path,
                           checkpoint).awaitTermination()
    return stock.keep_log(spark, log_path).read().select(*stock.LOG_COLUMNS).orderBy("id")
