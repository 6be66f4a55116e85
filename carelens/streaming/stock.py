"""Stock updates: the Keep_Log of signed quantity changes, and the merged current stock.

The update feed is delivered at least once: rows sharing a ``seq`` are one
update.  An update is *accepted* when its quantity is not null and its
(pharmacyID, medicineID) names a stock row; other updates change nothing.
``ts`` never decides anything; ``seq`` is the order.

* :func:`stock_change_log` logs, per accepted update in seq order, the new
  quantity minus the stock row's previous quantity (that of its previous
  accepted update, else the stock quantity).  Zero changes are logged.
* :func:`apply_stock_updates` gives every stock row the quantity of its
  accepted update with the greatest seq.

The previous quantity is an ordered lag per stock row.  A stock row may hold
a large share of all updates, so the lag is computed after a range shuffle
on (stock row, seq) that splits such a row over several tasks
(:func:`carelens.operators.sequence.lag_within`), and ids are handed out by
a distributed gapless numbering, never in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.sequence import lag_within, number_rows
from carelens.sources.logs import Batch, LogTable
from carelens.sources.schema import KEEP_LOG_STORED_DDL
from carelens.sources.tables import as_tables

KEYS = ["pharmacyID", "medicineID"]
LOG_COLUMNS = ["id", "medicineID", "quantity"]


@dataclass
class StockLogResult:
    """New Keep_Log rows (stored form) and the updates set aside (with ``reason``)."""

    entries: DataFrame
    set_aside: DataFrame


def split_updates(updates: DataFrame, stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per seq, split into accepted updates (with ``stock_quantity``) and the rest.

    Copies share every column, so any row of a seq stands for it.
    """
    once = updates.dropDuplicates(["seq"])
    base = stock.select(*KEYS, F.col("quantity").alias("stock_quantity"))
    tagged = once.join(base, KEYS, "left")
    reason = (
        F.when(F.col("stock_quantity").isNull(), "unknown stock row")
        .when(F.col("quantity").isNull(), "null quantity")
    )
    tagged = tagged.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    set_aside = tagged.where(F.col("reason").isNotNull()).drop("stock_quantity")
    return accepted, set_aside


def build_change_log(accepted: DataFrame, state: DataFrame | None, start: int) -> DataFrame:
    """Keep_Log rows (stored form) for accepted updates, numbered from ``start``.

    ``state`` holds the last seq and quantity logged per stock row.  Updates up to
    that seq are skipped, and that quantity replaces the stock quantity as the
    starting point.
    """
    accepted = accepted.select("seq", *KEYS, "quantity", "stock_quantity")
    if state is not None:
        logged = state.select(*KEYS, F.col("seq").alias("_seq"), F.col("quantity").alias("_logged"))
        accepted = accepted.join(logged, KEYS, "left").where("_seq is null or seq > _seq").withColumn(
            "stock_quantity", F.coalesce("_logged", "stock_quantity")).drop("_seq", "_logged")
    with_prev = lag_within(accepted, KEYS, "seq", "quantity", "_prev")
    changes = with_prev.select(
        "seq", *KEYS, F.col("quantity").alias("new_quantity"),
        (F.col("quantity") - F.coalesce(F.col("_prev"), F.col("stock_quantity"))).alias("quantity"),
    )
    return number_rows(changes, ["seq"], "id", start).select(
        "id", "medicineID", "quantity", "seq", "pharmacyID", "new_quantity"
    )


def keep_log(spark: SparkSession, path: str) -> LogTable:
    """The Keep_Log table at ``path``."""
    return LogTable(spark, f"{path.rstrip('/')}/changes", KEEP_LOG_STORED_DDL, "id")


class LastUpdates:
    """The last seq and quantity that a Keep_Log holds for each stock row, kept beside the log.

    A batch adds rows for the stock rows that it changes, and rewrites nothing.  Once these
    rows outnumber the stock table, the next batch starts a new generation that holds each
    stock row once, so a batch never reads more than about twice the stock table.
    """

    SCHEMA = "pharmacyID bigint, medicineID bigint, seq bigint, quantity int, generation bigint"

    def __init__(self, log: LogTable):
        self.table = LogTable(log.spark, f"{log.path}-last", self.SCHEMA, "seq")

    def before(self, batch: Batch) -> tuple[DataFrame | None, int]:
        """The newest generation as it was before ``batch``, None if nothing was logged yet, and its number."""
        rows = self.table.read(batch)
        newest = rows.agg(F.max("generation")).first()[0]
        if newest is None:
            return None, 0
        return rows.where(F.col("generation") == newest).drop("generation"), newest

    def save(self, changes: DataFrame, before: DataFrame | None, generation: int, stock: DataFrame, batch: Batch) -> None:
        rows = changes.select(*KEYS, "seq", F.col("new_quantity").alias("quantity"))
        if before is not None and before.count() > stock.count():
            rows, generation = before.union(rows), generation + 1
        last = rows.groupBy(*KEYS).agg(F.max(F.struct("seq", "quantity")).alias("last")).select(*KEYS, "last.*")
        self.table.put(last.withColumn("generation", F.lit(generation).cast("bigint")), batch)


def log_stock_changes(log: LogTable, updates: DataFrame, stock: DataFrame, batch: Batch | None = None) -> DataFrame:
    """Append the changes that ``updates`` make to ``log``, and return them.

    Feeds come in seq order, but for repeated deliveries: an update of a stock row
    counts only if its seq follows the last one logged for that row.
    """
    batch, state = batch or log.next_load(), LastUpdates(log)
    known, generation = state.before(batch)
    accepted = split_updates(updates, stock)[0]
    concerned = None if known is None else known.join(
        updates.select(*KEYS).distinct(), KEYS, "left_semi").groupBy(*KEYS).agg(
        F.max(F.struct("seq", "quantity")).alias("last")).select(*KEYS, "last.*")
    changes = log.append(build_change_log(accepted, concerned, log.last_key(batch) + 1), batch)
    state.save(changes, known, generation, stock, batch)
    return changes


def append_stock_changes(spark: SparkSession, source, log_path: str | None = None) -> StockLogResult:
    """Log the stock_update feed of ``source``; append to ``log_path`` when given.

    With a log, the table is created if missing, updates already logged are
    skipped, each stock row continues from the quantity last logged for it,
    and ids continue after the log's largest id.
    """
    t = as_tables(spark, source)
    accepted, set_aside = split_updates(t.stock_update, t.stock)
    if log_path is None:
        return StockLogResult(build_change_log(accepted, None, 1), set_aside)
    log = keep_log(spark, log_path).create_if_missing()
    return StockLogResult(log_stock_changes(log, t.stock_update, t.stock), set_aside)


def stock_change_log(spark: SparkSession, source, log_path: str | None = None) -> DataFrame:
    """Keep_Log: one signed quantity change per accepted update, ids 1, 2, 3 in seq order."""
    return append_stock_changes(spark, source, log_path).entries.select(*LOG_COLUMNS).orderBy("id")


@dataclass
class StockMergeResult:
    """The merged stock table and the updates that were ignored (with ``reason``)."""

    stock: DataFrame
    ignored: DataFrame


def merge_stock_updates(stock: DataFrame, updates: DataFrame) -> StockMergeResult:
    """Give each stock row the quantity of its accepted update with the greatest seq.

    ``stock`` may carry ``updated_seq`` from an earlier merge; only updates
    with a greater seq then replace its quantity, so merging the same feed
    again changes nothing.  The latest update per row is a grouped ``max_by``,
    which Spark pre-aggregates before the shuffle, so a hot row costs one
    partial result per task.
    """
    if "updated_seq" not in stock.columns:
        stock = stock.withColumn("updated_seq", F.lit(None).cast("bigint"))
    accepted, ignored = split_updates(updates, stock)
    latest = accepted.groupBy(*KEYS).agg(
        F.max_by(F.struct("seq", "quantity"), "seq").alias("_u")
    )
    merged = stock.join(latest, KEYS, "left")
    newer = F.col("_u.seq").isNotNull() & (
        F.col("updated_seq").isNull() | (F.col("_u.seq") > F.col("updated_seq"))
    )
    out = merged.select(
        *KEYS,
        F.when(newer, F.col("_u.quantity")).otherwise(F.col("quantity")).alias("quantity"),
        "discount",
        F.when(newer, F.col("_u.seq")).otherwise(F.col("updated_seq")).alias("updated_seq"),
    )
    return StockMergeResult(out, ignored)


def update_stock(spark: SparkSession, source, table_path: str) -> StockMergeResult:
    """Merge the stock_update feed of ``source`` into the stock table kept at ``table_path``.

    The table starts as the stock of ``source``.  A merge adds the rows that it changes, and the
    newest row of each (pharmacy, medicine) counts.  Merging a feed again, or an older one later,
    adds nothing, so a merge that was cut off is simply run again.
    """
    t = as_tables(spark, source)
    start = t.stock.withColumn("updated_seq", F.lit(None).cast("bigint"))
    held = current_stock(spark, table_path)
    if held is None:
        held = start.limit(0)
    result = merge_stock_updates(held.unionByName(start.join(held, KEYS, "left_anti")), t.stock_update)
    before = held.select(*KEYS, F.struct("updated_seq").alias("_before"))
    result.stock.join(before, KEYS, "left").where(
        "_before is null or not updated_seq <=> _before.updated_seq").drop("_before").write.mode("append").parquet(table_path)
    return StockMergeResult(current_stock(spark, table_path), result.ignored)


def current_stock(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The stock table kept at ``table_path``; None before its first merge."""
    try:
        rows = spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    # Rows without any update have a null seq, which comes first.
    newest = F.max_by(F.struct("quantity", "discount", "updated_seq"), F.struct("updated_seq"))
    return rows.groupBy(*KEYS).agg(newest.alias("_row")).select(*KEYS, "_row.*")


def apply_stock_updates(spark: SparkSession, source, table_path: str | None = None) -> DataFrame:
    """The current stock after merging the stock_update feed; with ``table_path``, the table kept there is updated."""
    if table_path is not None:
        return update_stock(spark, source, table_path).stock
    t = as_tables(spark, source)
    return merge_stock_updates(t.stock, t.stock_update).stock


STOCK_CHANGE_LOG_SQL = """
with u as (select distinct on (seq) * from stock_update order by seq),
a as (select u.seq, u.pharmacyID, u.medicineID, u.quantity, s.quantity as stock_quantity
  from u join stock s on s.pharmacyID = u.pharmacyID and s.medicineID = u.medicineID
  where u.quantity is not null)
select cast(row_number() over (order by seq) as bigint) as id, medicineID,
  cast(quantity - coalesce(lag(quantity) over (partition by pharmacyID, medicineID order by seq), stock_quantity)
    as integer) as quantity
from a order by id
"""

APPLY_STOCK_UPDATES_SQL = """
with u as (select distinct on (seq) * from stock_update order by seq),
a as (select u.* from u join stock s on s.pharmacyID = u.pharmacyID and s.medicineID = u.medicineID
  where u.quantity is not null),
l as (select pharmacyID, medicineID, arg_max(quantity, seq) as q, max(seq) as sq from a group by pharmacyID, medicineID)
select s.pharmacyID, s.medicineID, coalesce(l.q, s.quantity) as quantity, s.discount, l.sq as updated_seq
from stock s left join l on l.pharmacyID = s.pharmacyID and l.medicineID = s.medicineID
"""
