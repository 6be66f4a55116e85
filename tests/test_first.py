from carelens.reports import diseases
from tests.helpers import assert_same, duck


def test_top_cities_by_disease(spark, sf_dir):
    df = diseases.top_cities_by_disease(spark, sf_dir)
    rows = assert_same(df, duck(sf_dir), diseases.TOP_CITIES_BY_DISEASE_SQL, ordered=True)
    assert rows
