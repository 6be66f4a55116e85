"""Large joins and groupings get more partitions as their tables grow; the rows are made up for these tests."""

import datetime
import re

import pytest

from carelens.operators import spreading
from carelens.reports import diseases, monitoring
from carelens.sources.schema import schema_of
from carelens.sources.tables import HealthTables


@pytest.fixture()
def tables(spark, monkeypatch):
    """60 patients in 30 homes, each treated for disease 1 and 20 days later for disease 2, with medicine 7 each time."""
    monkeypatch.setattr(spreading, "ROWS_PER_PARTITION", 10)
    day = datetime.date(2021, 1, 1)
    visits = [(2 * p + k, day + datetime.timedelta(20 * k), p, k + 1, None) for p in range(60) for k in range(2)]
    frame = spark.createDataFrame
    return HealthTables.from_frames(
        spark,
        treatment=frame(visits, "treatmentID bigint, date date, patientID bigint, diseaseID bigint, claimID bigint"),
        person=frame([(p, f"P{p}", "other", p // 2, (p, day)) for p in range(60)],
                     "personID bigint, personName string, gender string, addressID bigint, patient struct<patientID bigint, dob date>"),
        disease=frame([(1, "A", None), (2, "B", None)], "diseaseID bigint, diseaseName string, description string"),
        medicine=frame([(7, "M", "P", None, "s", 1, "I", "N", "N", "N", None)],
                       "medicineID bigint, companyName string, productName string, description string, substanceName string, "
                       "productType int, taxCriteria string, hospitalExclusive string, governmentDiscount string, "
                       "taxImunity string, maxPrice decimal(12,2)"),
        prescription=frame([(v[0], v[0], 1) for v in visits], "prescriptionID bigint, treatmentID bigint, pharmacyID bigint"),
        prescription_line=frame([(v[0], 7, 1) for v in visits] * 2, "prescriptionID bigint, medicineID bigint, quantity int"))


def _partitions(df, *keys):
    """Partition counts of the shuffles by ``keys`` in the plan."""
    columns = ", ".join(rf"{k}#\d+L?" for k in keys)
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"hashpartitioning\({columns}, (\d+)\)", plan)}


def test_partitions_follow_the_row_count(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_PARTITION", 10)
    assert spreading.partitions_for(spark.range(401)) == 41
    assert spreading.partitions_for(spark.range(0)) == spark.sparkContext.defaultParallelism


def test_repeat_prescriptions_are_spread_by_row_count(spark, tables):
    found = monitoring.repeat_prescription_medicines(spark, tables)
    assert _partitions(found, "prescriptionID") == {24}  # 240 lines
    assert _partitions(found, "patientID", "medicineID") == {24}
    assert [tuple(r) for r in found.collect()] == [(2, 7, "B", "P", 60, 60)]


def test_household_clusters_are_spread_by_row_count(spark, tables):
    found = diseases.household_clusters(spark, tables)
    assert _partitions(found, "diseaseName", "addressID") == {12}  # 120 treatments
    assert sorted(tuple(r) for r in found.collect()) == [("A", 30), ("B", 30)]


def test_side_effect_signals_are_spread_by_row_count(spark, tables):
    found = monitoring.substance_side_effect_signals(spark, tables)
    assert _partitions(found, "prescriptionID") == _partitions(found, "patientID") == {24}  # 240 lines
    assert [tuple(r) for r in found.collect()] == [("S", 2, "B", 60, 0, None)]


def _shuffled_columns(df, key):
    """Names of the columns that each shuffle by ``key`` moves."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(rf"Exchange\s+Input \[\d+\]: \[(.*?)\]\s+Arguments: hashpartitioning\({key}#", plan)
    return sorted(re.sub(r"#\d+L?", "", columns) for columns in found)


def test_side_effect_signals_shuffle_no_names_by_patient(spark, tables):
    found = monitoring.substance_side_effect_signals(spark, tables)
    assert _shuffled_columns(found, "patientID") == ["patientID, diseaseID, date", "patientID, medicineID, date"]


def test_side_effect_signals_with_repeated_ids_and_unknown_references(spark, tables):
    def more(name, *rows):
        frame = getattr(tables, name)
        return frame.union(spark.createDataFrame(rows, frame.schema))

    def medicine(key, substance):
        return (key, "M", "P", None, substance, 1, "I", "N", "N", "N", None)

    day = datetime.date(2021, 1, 11)
    odd = HealthTables.from_frames(
        spark, person=tables.person, prescription=tables.prescription,
        treatment=more("treatment", (1000, day, 1, None, None), (1001, day, 1, 99, None), (1002, None, 1, 1, None)),
        disease=more("disease", (2, "B", None), (2, "C", None)),
        medicine=more("medicine", medicine(7, "S"), medicine(7, "t"), medicine(8, "nc/ni")),
        prescription_line=more("prescription_line", (0, 8, 1), (0, 99, 1), (5000, 7, 1)))
    found = monitoring.substance_side_effect_signals(spark, odd)
    assert sorted(tuple(r) for r in found.collect()) == [
        (substance, 2, name, 60, 0, None) for substance in "ST" for name in "BC"]


def test_treatment_history_moves_short_treatments(spark, tables):
    found = monitoring.treatment_history(spark, tables)
    by_claim = _shuffled_columns(found, "claimID")
    assert any("treatmentID" in columns for columns in by_claim)
    assert not any("city" in columns or "gender" in columns for columns in by_claim + _shuffled_columns(found, "treatmentID"))
    assert not any("treatmentID" in columns for columns in _shuffled_columns(found, "home_addressID"))


def test_treatment_history_joins_claims_to_claimed_treatments_only(spark, tables):
    plan = monitoring.treatment_history(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    join = r"Join LeftOuter, \(claimID#\d+L = claimID#\d+L\)\n"
    assert re.search(join + r"(.*:- Project .*\n)?.*Filter isnotnull\(claimID#", plan)


def test_treatment_history_with_repeated_ids_and_unknown_references(spark):
    day = datetime.date(2021, 1, 1)
    rows = {
        "treatment": [(1, day, 5, 1, 9), (2, None, 6, None, 9), (3, day, 7, 8, None), (3, day, 99, 1, 98)],
        "person": [(5, "P", "male", 1, (5, day)), (5, "Q", "female", 1, (5, day)), (6, "R", "male", None, (6, day)),
                   (7, "S", "male", 1, None)],
        "address": [(1, "Utrecht", "UT", None), (1, "Zeist", "UT", None)],
        "disease": [(1, "A", None)],
        "claim": [(9, "u", None)],
        "prescription": [(1, 3, 1), (2, 3, 1), (3, None, 1)],
        "prescription_line": [(1, 7, 4), (1, 7, 4), (2, 7, None), (None, 7, 5)]}
    odd = HealthTables.from_frames(spark, **{name: spark.createDataFrame(r, schema_of(name)) for name, r in rows.items()})
    found = monitoring.treatment_history(spark, odd).select(
        "treatmentID", "personID", "gender", "city", "diseaseName", "UIN", "claim_found", "prescription_count", "prescribed_quantity")
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        *[(1, 5, gender, city, "A", "u", True, 0, 0) for gender in ("female", "male") for city in ("Utrecht", "Zeist")],
        (2, 6, "male", None, None, "u", True, 0, 0),
        (3, None, None, None, "A", None, False, 2, 8),
        (3, None, None, None, None, None, False, 2, 8)]
