import os

import pytest
from pyspark.sql import functions as F

from carelens.sources.tables import HealthTables, SchemaMismatch
from carelens.sources.validate import VALIDATE_HEALTH_TABLES_SQL, validate_health_tables
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = assert_same(validate_health_tables(spark, folder), duck(folder), VALIDATE_HEALTH_TABLES_SQL)
    assert len(rows) == 2 * 11 + 15


def test_missing_or_uncastable_column_fails(spark):
    disease = spark.createDataFrame([(1, "Flu")], "diseaseID bigint, diseaseName string")
    with pytest.raises(SchemaMismatch):
        HealthTables.from_frames(spark, disease=disease)
    bad = spark.createDataFrame([("x", "Flu", None)], "diseaseID string, diseaseName string, description string")
    t = HealthTables.from_frames(spark, disease=bad)
    with pytest.raises(Exception):
        t.disease.collect()


def test_uncastable_value_outside_the_keys_fails_the_report(spark):
    claim = spark.createDataFrame([(1, "U", "12.50"), (2, "U", "abc")], "claimID bigint, UIN string, balance string")
    good = validate_health_tables(spark, HealthTables.from_frames(spark, claim=claim.where("claimID = 1")))
    assert good.where("violations > 0").count() == 1
    with pytest.raises(Exception, match="claim.balance"):
        validate_health_tables(spark, HealthTables.from_frames(spark, claim=claim)).collect()


def test_report_is_written(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = validate_health_tables(spark, folder, os.path.join(scratch_dir, "report"))
    assert out.where(F.col("violations") > 0).count() > 0
