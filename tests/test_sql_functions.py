"""The SQL functions return what the DataFrame reports of the same name return."""

import os

import pytest

from carelens.functions import sql_functions
from carelens.reports import routines


@pytest.fixture(scope="module")
def folder(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql_functions.register(spark, path)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("pharmacy_id,year", [(8, 2022), (3, 2021), (-1, 2022)])
def test_average_prescription_cost(spark, folder, pharmacy_id, year):
    for name in ("average_prescription_cost", "average_prescription_cost_corrected"):
        got = spark.sql(f"select {name}({pharmacy_id}, {year}) as average_cost")
        assert _rows(got) == _rows(getattr(routines, name)(spark, folder, pharmacy_id=pharmacy_id, year=year))


def test_average_prescription_cost_with_column_arguments(spark, folder):
    got = spark.sql(
        "select pharmacyID, average_prescription_cost(pharmacyID, 2022) as c from pharmacy order by pharmacyID limit 40"
    ).collect()
    assert got
    for r in got[:5]:
        want = routines.average_prescription_cost(spark, folder, pharmacy_id=r.pharmacyID, year=2022).first()[0]
        assert r.c == want


def test_scalar_lookups(spark, folder):
    assert _rows(spark.sql("select top_disease_in_state('CA', 2022)")) == _rows(
        routines.top_disease_in_state(spark, folder, state="CA", year=2022))
    assert _rows(spark.sql("select top_disease_in_state('zz', 2022)")) == [(None,)]
    assert _rows(spark.sql("select city_disease_count('Linlinnesdra Springs', 7, 2021)")) == _rows(
        routines.city_disease_count(spark, folder))
    assert _rows(spark.sql("select average_claim_balance(5, 2022)")) == _rows(
        routines.average_claim_balance(spark, folder, company_id=5, year=2022))


def test_table_functions(spark, folder):
    assert _rows(spark.sql("select * from company_plan_performance(3)")) == _rows(
        routines.company_plan_performance(spark, folder, company_id=3))
    for d in (1, 2, 999999):
        assert _rows(spark.sql(f"select * from disease_claim_status({d})")) == _rows(
            routines.disease_claim_status(spark, folder, disease_id=d))
        assert _rows(spark.sql(f"select * from disease_gender_verdict({d})")) == _rows(
            routines.disease_gender_verdict(spark, folder, disease_id=d))
    assert _rows(spark.sql("select * from pharmacies_stocking('ROSYARYARLINAN')")) == _rows(
        routines.pharmacies_stocking(spark, folder))
    for arguments in ("'Asthma', 2021, 2022, 3", "'Asthma'"):
        assert _rows(spark.sql(f"select * from top_pharmacies_for_disease({arguments})")) == _rows(
            routines.top_pharmacies_for_disease(spark, folder))
    assert _rows(spark.sql("select * from company_plan_disease_leaders(3)")) == _rows(
        routines.company_plan_disease_leaders(spark, folder, company_id=3))
    for state in ("VT", "ca"):
        assert _rows(spark.sql(f"select * from insurer_market_recommendation('{state}')")) == _rows(
            routines.insurer_market_recommendation(spark, folder, state=state))
    assert _rows(spark.sql("select average_claim_balance(5)")) == _rows(
        routines.average_claim_balance(spark, folder, company_id=5))
