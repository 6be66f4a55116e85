"""The PlacesAdded log: city and state names seen for the first time in the address feed.

Two rules are offered.

*Insert rule* (:func:`places_added`).  Inserts are applied one at a time in
addressID order.  An insert whose city or state is null is rejected.  An
insert logs its city and then its state only if neither name is in the log
yet (names compare exactly, whatever their type).  So a new city in an
already logged state is missed.

*First sighting* (:func:`places_added_corrected`).  Every distinct (type,
name) pair is logged once, at the first accepted insert that carries it.

The insert rule looks sequential, but it is a greedy matching on the graph
whose nodes are names and whose edges are inserts: an insert is logged iff
no earlier logged insert shares a name with it.  Only the first insert of
each (city, state) pair can ever be logged, so the feed is first reduced to
those pairs (a grouped aggregate).  Then rounds run until no pair is left:
a pair that is the earliest remaining pair at both of its names is logged,
and every pair sharing a name with a logged pair is dropped.  Each round
logs at least the earliest remaining pair, and a pair's name can be logged
only once, so the rounds are bounded by the number of distinct names; the
pair table is checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.sequence import number_rows
from carelens.sources.logs import Batch, LogTable, work_dir
from carelens.sources.schema import PLACES_ADDED_DDL
from carelens.sources.tables import as_tables

PLACE_COLUMNS = ["placeID", "placeName", "placeType", "timeAdded"]


@dataclass
class PlaceLogResult:
    """New log entries and the inserts set aside (with ``reason``)."""

    entries: DataFrame
    rejected: DataFrame


def _split_rejects(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    bad = F.col("city").isNull() | F.col("state").isNull()
    rejected = inserts.where(bad).withColumn(
        "reason", F.when(F.col("city").isNull(), "null city").otherwise("null state")
    )
    return inserts.where(~bad), rejected


def _insert_rule_rows(accepted: DataFrame, logged_names: DataFrame) -> DataFrame:
    """The inserts the insert rule logs, given names already logged."""
    spark = accepted.sparkSession
    work_dir(spark)
    names = logged_names.select(F.col("placeName").alias("_n")).distinct()
    open_rows = (
        accepted.join(names, F.col("city") == F.col("_n"), "left_anti")
        .join(names, F.col("state") == F.col("_n"), "left_anti")
    )
    # Only the first insert of each (city, state) pair can be logged.
    pairs = open_rows.groupBy("city", "state").agg(
        F.min(F.struct("addressID", "added_at")).alias("_first")
    ).select("city", "state", F.col("_first.addressID").alias("o"), F.col("_first.added_at").alias("added_at"))

    remaining = pairs.checkpoint()
    logged: list[DataFrame] = []
    while not remaining.isEmpty():
        ends = remaining.select("o", F.col("city").alias("name")).union(
            remaining.select("o", F.col("state").alias("name"))
        )
        first = ends.groupBy("name").agg(F.min("o").alias("m"))
        fc = first.select(F.col("name").alias("_c"), F.col("m").alias("_mc"))
        fs = first.select(F.col("name").alias("_s"), F.col("m").alias("_ms"))
        won = (
            remaining.join(fc, (F.col("city") == F.col("_c")) & (F.col("o") == F.col("_mc")))
            .join(fs, (F.col("state") == F.col("_s")) & (F.col("o") == F.col("_ms")))
            .select("city", "state", "o", "added_at")
        ).checkpoint()
        logged.append(won)
        dead = won.select(F.col("city").alias("_d")).union(won.select(F.col("state").alias("_d"))).distinct()
        remaining = (
            remaining.join(dead, F.col("city") == F.col("_d"), "left_anti")
            .join(dead, F.col("state") == F.col("_d"), "left_anti")
        ).checkpoint()
    if not logged:
        return spark.createDataFrame([], "city string, state string, o bigint, added_at timestamp_ntz")
    out = logged[0]
    for df in logged[1:]:
        out = out.unionByName(df)
    return out


def _entries_from_rows(rows: DataFrame, start: int) -> DataFrame:
    """Two entries per logged insert, city first, numbered from ``start``."""
    e = rows.select(
        "o", "added_at",
        F.explode(F.array(
            F.struct(F.col("city").alias("placeName"), F.lit("city").alias("placeType"), F.lit(0).alias("k")),
            F.struct(F.col("state").alias("placeName"), F.lit("state").alias("placeType"), F.lit(1).alias("k")),
        )).alias("e"),
    ).select("o", "added_at", "e.*")
    return _number(e, start)


def _number(e: DataFrame, start: int) -> DataFrame:
    return number_rows(e, ["o", "k"], "placeID", start).select(
        "placeID", "placeName", "placeType", F.col("added_at").alias("timeAdded")
    )


def _first_sightings(accepted: DataFrame, logged: DataFrame) -> DataFrame:
    """First insert of every (type, name) pair not already in the log."""
    seen = logged.select("placeType", "placeName").distinct()
    sightings = accepted.select(
        "addressID", "added_at",
        F.explode(F.array(
            F.struct(F.col("city").alias("placeName"), F.lit("city").alias("placeType"), F.lit(0).alias("k")),
            F.struct(F.col("state").alias("placeName"), F.lit("state").alias("placeType"), F.lit(1).alias("k")),
        )).alias("e"),
    ).select("addressID", "added_at", "e.*")
    first = sightings.groupBy("placeType", "placeName").agg(
        F.min(F.struct("addressID", "k", "added_at")).alias("f")
    ).join(seen, ["placeType", "placeName"], "left_anti")
    return first.select(
        "placeName", "placeType", F.col("f.addressID").alias("o"), F.col("f.k").alias("k"),
        F.col("f.added_at").alias("added_at"),
    )


def build_place_entries(inserts: DataFrame, logged: DataFrame, start: int,
                        first_sighting: bool = False) -> PlaceLogResult:
    """Entries that ``inserts`` (addressID, city, state, added_at) add to a log holding ``logged``.

    ``start`` is the first placeID to hand out.  Pure: nothing is written.
    """
    accepted, rejected = _split_rejects(inserts.select("addressID", "city", "state", "added_at"))
    if first_sighting:
        entries = _number(_first_sightings(accepted, logged), start)
    else:
        entries = _entries_from_rows(_insert_rule_rows(accepted, logged), start)
    return PlaceLogResult(entries, rejected)


#: What the log accepts as a place.
PLACE_RULES = ("placeType in ('city', 'state')", "char_length(placeName) <= 255")


def places_log(spark: SparkSession, path: str) -> LogTable:
    """The PlacesAdded log table at ``path``."""
    return LogTable(spark, path, PLACES_ADDED_DDL, "placeID", PLACE_RULES)


def log_places(log: LogTable, inserts: DataFrame, first_sighting: bool = False, batch: Batch | None = None) -> DataFrame:
    """Append the entries that ``inserts`` add to ``log``, and return them.

    The log is read for the names in it, of which it holds each about once: it
    grows with the number of places, not with the feed.
    """
    batch = batch or log.next_load()
    entries = build_place_entries(inserts, log.read(batch), log.last_key(batch) + 1, first_sighting).entries
    return log.append(entries, batch)


def _run(spark: SparkSession, source, log_path: str | None, first_sighting: bool) -> PlaceLogResult:
    t = as_tables(spark, source)
    if log_path is None:
        empty = spark.createDataFrame([], PLACES_ADDED_DDL)
        return build_place_entries(t.address, empty, 1, first_sighting)
    log = places_log(spark, log_path).create_if_missing()
    return PlaceLogResult(log_places(log, t.address, first_sighting), _split_rejects(t.address)[1])


def places_added(spark: SparkSession, source, log_path: str | None = None) -> DataFrame:
    """PlacesAdded entries produced by replaying the address inserts through the insert rule.

    Without ``log_path`` the log starts empty and nothing is written.  With
    it, the log table is created if missing, its names block new entries,
    numbering continues after its largest placeID and the new entries are
    appended.  Use :func:`append_places` to get the rejected inserts as well.
    """
    return _run(spark, source, log_path, False).entries.orderBy("placeID")


def places_added_corrected(spark: SparkSession, source, log_path: str | None = None) -> DataFrame:
    """Each city and state name logged once, at the first insert that carries it."""
    return _run(spark, source, log_path, True).entries.orderBy("placeID")


def append_places(spark: SparkSession, source, log_path: str,
                  first_sighting: bool = False) -> PlaceLogResult:
    """Append to the log at ``log_path`` and return the new entries and rejected inserts."""
    return _run(spark, source, log_path, first_sighting)


PLACES_ADDED_CORRECTED_SQL = """
with a as (select * from address where city is not null and state is not null),
s as (select addressID, added_at, city as placeName, 'city' as placeType, 0 as k from a
  union all select addressID, added_at, state, 'state', 1 from a),
f as (select placeType, placeName, arg_min(struct_pack(addressID, k, added_at), struct_pack(addressID, k)) as e
  from s group by placeType, placeName)
select cast(row_number() over (order by e.addressID, e.k) as bigint) as placeID, placeName, placeType,
  e.added_at as timeAdded
from f order by placeID
"""
