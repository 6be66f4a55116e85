"""Gapless numbering and ordered lag, with one key holding most rows (split over many partitions)."""

import random

from pyspark.sql import functions as F

from carelens.operators.sequence import lag_within, number_rows


def _rows(n_hot=3000, n_other=600, seed=7):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 10 * (n_hot + n_other)), n_hot + n_other)
    rows = []
    for i, s in enumerate(seqs):
        key = 1 if i < n_hot else rng.randint(2, 40)
        rows.append((key, s, rng.randint(-5, 500)))
    return rows


def test_number_rows_is_gapless_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [(r.seq, r.id) for r in number_rows(df, ["seq"], "id", 11).orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [i for _, i in got] == list(range(11, 11 + len(rows)))
    assert [s for s, _ in got] == sorted(s for _, s, _ in rows)


def test_lag_within_hot_key_matches_plain_replay(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v int").repartition(5)
    # Keep the small test data in all shuffle partitions, so the hot key spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert df.repartitionByRange("k", "seq").where(F.col("k") == 1).select(
            F.spark_partition_id()).distinct().count() > 1
        got = {(r.k, r.seq): r.prev for r in lag_within(df, ["k"], "seq", "v", "prev").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    last = {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(k, s)] = last.get(k)
        last[k] = v
    assert got == want
