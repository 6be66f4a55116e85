"""Reports with other than default parameters, on a few rows written out with their results."""

import datetime

import pytest
from pyspark.sql import functions as F

from carelens import HealthTables
from carelens.reports import medicines
from carelens.sources.schema import TABLE_DDL, schema_of


@pytest.fixture(scope="module")
def tables(spark):
    day = datetime.date
    rows = {
        "address": [(1, "Yuma", "AZ"), (2, "Reno", "nv"), (3, "Mesa", None)],
        "pharmacy": [(10, "North", 1), (11, "South", 1), (12, "West", 2), (13, "East", 3)],
        "medicine": [(100, "Acme", "RANITIDINA", "I"), (101, "Bolt", "cloridrato de ranitidina", "i"),
                     (102, "Acme", "OTHER", "II"), (103, "Cory", None, None), (104, "Dent", "Ranitidina", "II")],
        "treatment": [(1000, day(2021, 1, 1)), (1001, day(2021, 12, 31)), (1002, day(2022, 1, 1)), (1003, None)],
        "prescription": [(1, 1000, 10), (2, 1001, 11), (3, 1002, 10), (4, 1003, 10), (5, 1000, 12), (6, 1000, 13)],
        # The repeated line counts twice, and a null quantity adds nothing.
        "prescription_line": [(1, 100, 5), (1, 100, 5), (1, 102, 90), (2, 101, 7), (2, 101, None), (3, 100, 40),
                              (4, 100, 80), (5, 101, 3), (6, 100, 2), (1, 103, 9), (1, 104, 10)],
    }
    columns = {
        "address": ["addressID", "city", "state"], "pharmacy": ["pharmacyID", "pharmacyName", "addressID"],
        "medicine": ["medicineID", "companyName", "substanceName", "taxCriteria"], "treatment": ["treatmentID", "date"],
        "prescription": ["prescriptionID", "treatmentID", "pharmacyID"],
        "prescription_line": ["prescriptionID", "medicineID", "quantity"],
    }
    frames = {name: spark.createDataFrame([], TABLE_DDL[name]) for name in rows}
    for name, values in rows.items():
        place = [columns[name].index(c) if c in columns[name] else None for c in frames[name].columns]
        full = [tuple(None if i is None else row[i] for i in place) for row in values]
        frames[name] = spark.createDataFrame(full, frames[name].schema)
    return HealthTables.from_frames(spark, **frames)


def found(df):
    return [tuple(row) for row in df.collect()]


def test_top_makers_by_substance(spark, tables):
    report = medicines.top_makers_by_substance
    assert found(report(spark, tables)) == [("Acme", 132), ("Bolt", 10), ("Dent", 10)]
    assert found(report(spark, tables, k=1)) == [("Acme", 132)]
    assert found(report(spark, tables, text="other")) == [("Acme", 90)]


def test_relative_price_tags_has_one_row_per_store(spark):
    medicine = spark.createDataFrame(
        [(1, "A", "S", "1.00"), (2, "B", "s", "100.00"), (3, "C", "N", "1.00"), (4, "D", "S", "30.00")],
        "medicineID bigint, productName string, hospitalExclusive string, maxPrice string")
    for name in [f.name for f in schema_of("medicine") if f.name not in medicine.columns]:
        medicine = medicine.withColumn(name, F.lit(None).cast("string"))
    # Two stores of one chain hold medicine 1; the third store bears another name.
    pharmacy = spark.createDataFrame(
        [(10, "Chain", None, 1), (11, "CHAIN", None, 1), (12, "Other", None, 1)],
        "pharmacyID bigint, pharmacyName string, phone string, addressID bigint")
    stock = spark.createDataFrame(
        [(10, 1, 5, 0), (11, 1, 5, 0), (11, 2, 5, 0), (12, 1, 5, 0), (10, 3, 5, 0), (10, 4, 5, 0)],
        "pharmacyID bigint, medicineID bigint, quantity int, discount int")
    t = HealthTables.from_frames(spark, medicine=medicine, pharmacy=pharmacy, stock=stock)
    report = medicines.relative_price_tags
    assert sorted(found(report(spark, t, pharmacy="chain"))) == [
        (1, "A", "affordable"), (1, "A", "affordable"), (2, "B", "costly")]
    assert found(report(spark, t, pharmacy="other")) == [(1, "A", "affordable")]
