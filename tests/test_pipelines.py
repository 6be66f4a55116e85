"""Change logs (batch and streaming) and the stock merge.

The insert rule has no plain SQL form, so the place logs are checked against
a row-at-a-time replay of the rule over the collected test tables.
"""

import os

import pytest
from pyspark.sql import functions as F

from carelens.sources.logs import LogRowsRejected, LogTable
from carelens.sources.tables import HealthTables
from carelens.streaming import feeds, places, stock
from tests.helpers import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def replay_places(rows, first_sighting):
    log, names, pairs = [], set(), set()
    for _, city, state, at in sorted(rows, key=lambda r: r[0]):
        if city is None or state is None:
            continue
        if first_sighting:
            for name, kind in ((city, "city"), (state, "state")):
                if (kind, name) not in pairs:
                    pairs.add((kind, name))
                    log.append((len(log) + 1, name, kind, at))
        elif city not in names and state not in names:
            names.update([city, state])
            log.append((len(log) + 1, city, "city", at))
            log.append((len(log) + 1, state, "state", at))
    return log


def _address_rows(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "address.parquet"))
    return [tuple(r) for r in df.select("addressID", "city", "state", "added_at").collect()]


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("first_sighting", [False, True])
def test_places_match_replay(spark, name, first_sighting):
    folder = _folder(name)
    fn = places.places_added_corrected if first_sighting else places.places_added
    got = [tuple(r) for r in fn(spark, folder).collect()]
    assert got == replay_places(_address_rows(spark, folder), first_sighting)


def test_places_worked_example(spark):
    rows = [(1, "A", "X"), (2, "B", "X"), (3, "A", "Y"), (4, "B", "Y"), (5, None, "Z")]
    df = spark.createDataFrame(rows, "addressID bigint, city string, state string").withColumn(
        "added_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    t = HealthTables.from_frames(spark, address=df)
    assert [tuple(r)[1:3] for r in places.places_added(spark, t).collect()] == [
        ("A", "city"), ("X", "state"), ("B", "city"), ("Y", "state")]
    assert [tuple(r)[1] for r in places.places_added_corrected(spark, t).collect()] == ["A", "X", "B", "Y"]
    res = places.append_places(spark, t, os.path.join(_scratch(), "log"))
    assert res.rejected.count() == 1


def _scratch():
    import tempfile
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("first_sighting", [False, True])
def test_places_log_appends_in_runs(spark, first_sighting):
    folder = _folder("sf0.01")
    addr = spark.read.parquet(os.path.join(folder, "address.parquet"))
    cut = addr.approxQuantile("addressID", [0.5], 0.0)[0]
    log_path = os.path.join(_scratch(), "places")
    for part in (addr.where(F.col("addressID") <= cut), addr.where(F.col("addressID") > cut)):
        places.append_places(spark, HealthTables.from_frames(spark, address=part), log_path, first_sighting)
    # A rerun over the whole table adds nothing new.
    again = places.append_places(spark, folder, log_path, first_sighting).entries.count()
    whole = places.places_log(spark, log_path).read().orderBy("placeID")
    got = [tuple(r) for r in whole.select(*places.PLACE_COLUMNS).collect()]
    assert again == 0
    assert got == replay_places(_address_rows(spark, folder), first_sighting)


@pytest.mark.parametrize("name", FOLDERS)
def test_stock_change_log_matches_sql(spark, name):
    folder = _folder(name)
    assert_same(stock.stock_change_log(spark, folder), duck(folder), stock.STOCK_CHANGE_LOG_SQL, ordered=True)


@pytest.mark.parametrize("name", FOLDERS)
def test_apply_stock_updates_matches_sql(spark, name):
    folder = _folder(name)
    merged = stock.apply_stock_updates(spark, folder)
    assert_same(merged, duck(folder), stock.APPLY_STOCK_UPDATES_SQL)
    # Merging the same feed again changes nothing.
    t = HealthTables(spark, folder)
    again = stock.merge_stock_updates(merged, t.stock_update).stock
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_stock_change_worked_example(spark):
    st = spark.createDataFrame([(1, 7, 700, 0)], "pharmacyID bigint, medicineID bigint, quantity int, discount int")
    up = spark.createDataFrame(
        [(1, 1, 7, 1000), (2, 1, 7, 1000), (2, 1, 7, 1000), (3, 1, 7, None), (4, 1, 8, 5), (5, 1, 7, 100)],
        "seq bigint, pharmacyID bigint, medicineID bigint, quantity int",
    ).withColumn("ts", F.lit("2022-01-01 00:00:00").cast("timestamp_ntz"))
    t = HealthTables.from_frames(spark, stock=st, stock_update=up)
    res = stock.append_stock_changes(spark, t)
    assert [tuple(r) for r in res.entries.select("id", "medicineID", "quantity").orderBy("id").collect()] == [
        (1, 7, 300), (2, 7, 0), (3, 7, -900)]
    assert res.set_aside.count() == 2


def test_stock_change_log_appends_in_runs(spark):
    folder = _folder("sf0.01")
    t = HealthTables(spark, folder)
    cut = t.stock_update.approxQuantile("seq", [0.5], 0.0)[0]
    log_path = os.path.join(_scratch(), "keep")
    for part in (t.stock_update.where(F.col("seq") <= cut), t.stock_update.where(F.col("seq") > cut)):
        stock.append_stock_changes(spark, HealthTables.from_frames(spark, stock=t.stock, stock_update=part), log_path)
    again = stock.append_stock_changes(spark, folder, log_path).entries.count()
    whole = stock.keep_log(spark, log_path).read().select(*stock.LOG_COLUMNS)
    assert again == 0
    assert_same(whole, duck(folder), stock.STOCK_CHANGE_LOG_SQL)


def _write_chunks(df, order, folder, n):
    """Write ``df`` as ``n`` Parquet files in ``order`` (feed files arrive one by one)."""
    bounds = df.approxQuantile(order, [i / n for i in range(1, n)], 0.0)
    lo = None
    paths = []
    for i, hi in enumerate(bounds + [None]):
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        path = os.path.join(folder, f"chunk-{i:03d}")
        part.drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
        lo = hi
    return paths


def _feed_in_two_goes(spark, table, start):
    """Stream a table in two goes, moving files into the feed between a stop and a restart.

    Chunks follow the rows' order in the file, which is delivery order, so a
    redelivered copy can land in a later chunk than its first delivery.
    """
    base = _scratch()
    rows = spark.read.parquet(os.path.join(_folder("sf0.01"), f"{table}.parquet")).coalesce(1)
    rows = rows.withColumn("_pos", F.monotonically_increasing_id()).cache()
    staged = _write_chunks(rows, "_pos", os.path.join(base, "staged"), 4)
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    log_path, ck = os.path.join(base, "log"), os.path.join(base, "ck")
    for group in (staged[:2], staged[2:]):
        for i, src in enumerate(group):
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(src, f), os.path.join(feed, f"{os.path.basename(src)}-{f}"))
        start(feed, log_path, ck).awaitTermination()
    return log_path


def test_places_stream_matches_batch_across_restart(spark):
    folder = _folder("sf0.01")
    log_path = _feed_in_two_goes(
        spark, "address",
        lambda feed, log, ck: feeds.start_places_stream(spark, feed, log, ck, max_files_per_trigger=1),
    )
    got = places.places_log(spark, log_path).read().orderBy("placeID")
    assert [tuple(r) for r in got.select(*places.PLACE_COLUMNS).collect()] == replay_places(
        _address_rows(spark, folder), False)


def test_stock_stream_matches_batch_across_restart(spark):
    folder = _folder("sf0.01")
    log_path = _feed_in_two_goes(
        spark, "stock_update",
        lambda feed, log, ck: feeds.start_stock_log_stream(spark, folder, feed, log, ck, max_files_per_trigger=1),
    )
    got = stock.keep_log(spark, log_path).read().select(*stock.LOG_COLUMNS)
    assert_same(got.orderBy("id"), duck(folder), stock.STOCK_CHANGE_LOG_SQL, ordered=True)


def test_stream_queries_drain_the_table(spark):
    folder = _folder("sf0.01")
    got = [tuple(r) for r in feeds.stream_places_added(spark, folder).collect()]
    assert got == replay_places(_address_rows(spark, folder), False)
    assert_same(feeds.stream_stock_change_log(spark, folder), duck(folder), stock.STOCK_CHANGE_LOG_SQL, ordered=True)


def _log(spark):
    return LogTable(spark, os.path.join(_scratch(), "log"), "id bigint, medicineID bigint, quantity int", "id")


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, medicineID bigint, quantity int")


def test_log_rejects_bad_rows(spark):
    log = _log(spark).create_if_missing()
    for bad in ([(1, 2, 3), (1, 2, 4)], [(1, None, 3)]):
        with pytest.raises(LogRowsRejected):
            log.append(_rows(spark, *bad))
    log.append(_rows(spark, (6, 1, 3)))
    with pytest.raises(LogRowsRejected):
        log.append(_rows(spark, (5, 1, 3)))
    assert [tuple(r) for r in log.read().collect()] == [(6, 1, 3)]


def test_log_tells_repeated_keys_from_near_ones(spark):
    log = _log(spark)
    keys = [1, 2, 32768, 32769, 65536, 65537, 10**12]
    log.append(_rows(spark, *((k, 7, 1) for k in keys)).repartition(4))
    assert log.last_key() == 10**12
    for k in (1, 32768, 32769):
        again = _rows(spark, *((10**12 + i, 7, 1) for i in [*keys, k])).repartition(5)
        with pytest.raises(LogRowsRejected, match="duplicate id"):
            log.append(again)
    assert log.read().count() == len(keys)


def test_reading_a_log_leaves_its_entries_in_place(spark):
    log = _log(spark)
    log.append(_rows(spark, (1, 7, 1), (2, 7, 1)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log too large to broadcast
    try:
        plan = log.read()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_places_log_accepts_cities_and_states_only(spark):
    log = places.places_log(spark, os.path.join(_scratch(), "log"))

    def place(kind, name="Utrecht"):
        return spark.createDataFrame([(1, name, kind)], "placeID bigint, placeName string, placeType string").withColumn(
            "timeAdded", F.lit("2022-01-01 00:00:00").cast("timestamp_ntz"))

    for bad in (place("province"), place("city", "x" * 256)):
        with pytest.raises(LogRowsRejected, match="rule"):
            log.append(bad)
    log.append(place("city"))
    assert log.read().count() == 1


def test_replayed_micro_batch_counts_once(spark):
    log = _log(spark)
    log.append(_rows(spark, (1, 1, 1)), ("stream", 0))
    log.append(_rows(spark, (2, 5, 5), (3, 6, 6)), ("stream", 1))  # stands for an attempt that failed later on
    log.append(_rows(spark, (2, 7, 7)), ("stream", 1))
    log.append(_rows(spark, (3, 1, 1)), ("another stream", 0))
    assert sorted(map(tuple, log.read().collect())) == [(1, 1, 1), (2, 7, 7), (3, 1, 1)]


def test_replayed_stock_changes_start_from_the_same_quantity(spark):
    held = spark.createDataFrame([(1, 7, 700, 0)], "pharmacyID bigint, medicineID bigint, quantity int, discount int")
    log = stock.keep_log(spark, os.path.join(_scratch(), "log"))

    def updates(*rows):
        return spark.createDataFrame(rows, "seq bigint, pharmacyID bigint, medicineID bigint, quantity int")

    stock.log_stock_changes(log, updates((1, 1, 7, 650)), held, ("stream", 0))
    for _ in range(2):
        stock.log_stock_changes(log, updates((2, 1, 7, 600), (3, 1, 7, 640)), held, ("stream", 1))
    # By now the kept quantities outnumber the stock rows and start anew.
    for batch, quantity in ((2, 10), (3, 30), (4, 60)):
        stock.log_stock_changes(log, updates((batch + 2, 1, 7, quantity)), held, ("stream", batch))
    got = log.read().orderBy("id").select("id", "quantity").collect()
    assert [tuple(r) for r in got] == [(1, -50), (2, -50), (3, 40), (4, -630), (5, 20), (6, 30)]


def test_streams_read_tables_stored_as_folders(spark):
    source, folder = _folder("odd"), _scratch()
    for table in ("address", "stock_update", "stock"):
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).repartition(3).write.parquet(
            os.path.join(folder, f"{table}.parquet"))
    got = [tuple(r) for r in feeds.stream_places_added(spark, folder).collect()]
    assert got and got == replay_places(_address_rows(spark, source), False)
    assert_same(feeds.stream_stock_change_log(spark, folder), duck(source), stock.STOCK_CHANGE_LOG_SQL, ordered=True)
    with pytest.raises(FileNotFoundError):
        feeds.read_feed(spark, _scratch(), "address")


def test_stream_continues_a_log_that_a_batch_job_filled(spark):
    t, base = HealthTables(spark, _folder("odd")), _scratch()
    cut = t.stock_update.approxQuantile("seq", [0.5], 0.0)[0]
    log_path = os.path.join(base, "log")
    first = HealthTables.from_frames(spark, stock=t.stock, stock_update=t.stock_update.where(F.col("seq") <= cut))
    stock.append_stock_changes(spark, first, log_path)
    got = feeds.stream_stock_change_log(spark, _folder("odd"), log_path, os.path.join(base, "checkpoint"))
    assert_same(got, duck(_folder("odd")), stock.STOCK_CHANGE_LOG_SQL, ordered=True)


def test_stock_table_keeps_the_newest_quantity(spark):
    held = spark.createDataFrame([(1, 7, 700, 0), (1, 8, 5, 0)], "pharmacyID bigint, medicineID bigint, quantity int, discount int")

    def feed(*rows):
        updates = spark.createDataFrame(rows, "seq bigint, pharmacyID bigint, medicineID bigint, quantity int")
        return HealthTables.from_frames(spark, stock=held, stock_update=updates.withColumn(
            "ts", F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")))

    table = os.path.join(_scratch(), "stock")
    # The same feed again, and then an older one, change nothing.
    for rows in ([(10, 1, 7, 50), (11, 9, 9, 1)], [(10, 1, 7, 50), (11, 9, 9, 1)], [(5, 1, 7, 999)]):
        result = stock.update_stock(spark, feed(*rows), table)
        assert sorted(map(tuple, result.stock.collect())) == [(1, 7, 50, 0, 10), (1, 8, 5, 0, None)]
        assert result.ignored.count() == len(rows) - 1
    assert stock.current_stock(spark, table).count() == 2
