"""Disease patterns: where diseases occur, by gender, and which diseases are claimed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import (
    code_is, is_female, is_male, name_contains, ratio, year_range,
)
from carelens.operators.ranking import top_levels
from carelens.operators.spreading import partitions_for
from carelens.plans import sql_text as S
from carelens.plans.paths import cases, geo_cases, patients
from carelens.sources.tables import as_tables


def top_cities_by_disease(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """For each disease, the patients' home cities in the top ``k`` treatment-count levels.

    Ties are kept (dense rank).  Sorted by disease, count descending, city.
    """
    t = as_tables(spark, source)
    counts = geo_cases(t).groupBy("diseaseName", "city").agg(F.count(F.lit(1)).alias("treatment_count"))
    return top_levels(counts, ["diseaseName"], "treatment_count", k).orderBy(
        "diseaseName", F.desc("treatment_count"), F.asc_nulls_last("city")
    )


TOP_CITIES_BY_DISEASE_SQL = f"""
with c as (select diseaseName, city, count(*) as treatment_count from {S.GEO_CASES} g group by diseaseName, city),
r as (select *, dense_rank() over (partition by diseaseName order by treatment_count desc) as rk from c)
select diseaseName, city, treatment_count from r where rk <= 3
order by diseaseName, treatment_count desc, city nulls last
"""


def _gender_counts(df: DataFrame, male: str, female: str) -> DataFrame:
    return df.groupBy("diseaseName").agg(
        F.count_if(is_male(F.col("gender"))).alias(male),
        F.count_if(is_female(F.col("gender"))).alias(female),
    )


def disease_gender_ratio(spark: SparkSession, source) -> DataFrame:
    """Male and female treatment counts per disease and their ratio.

    Diseases lacking either gender are left out; the order is unspecified
    (see :func:`disease_gender_ratio_corrected` for the sorted form).
    """
    t = as_tables(spark, source)
    g = _gender_counts(cases(t), "male_count", "female_count")
    return g.where((F.col("male_count") > 0) & (F.col("female_count") > 0)).withColumn(
        "ratio", ratio(F.col("male_count"), F.col("female_count"))
    )


def disease_gender_ratio_corrected(spark: SparkSession, source) -> DataFrame:
    """:func:`disease_gender_ratio` with the most male-leaning diseases first."""
    return disease_gender_ratio(spark, source).orderBy(F.desc("ratio"), "diseaseName")


_GENDER_RATIO_BODY = f"""
with g as (select diseaseName,
  count(*) filter (where lower(gender) = 'male') as male_count,
  count(*) filter (where lower(gender) = 'female') as female_count
  from {S.CASES} c {{where}} group by diseaseName)
select diseaseName, male_count, female_count, {S.ratio('male_count', 'female_count')} as {{col}}
from g where male_count > 0 and female_count > 0
"""

DISEASE_GENDER_RATIO_SQL = _GENDER_RATIO_BODY.format(where="", col="ratio")
DISEASE_GENDER_RATIO_CORRECTED_SQL = DISEASE_GENDER_RATIO_SQL + "order by ratio desc, diseaseName"


def disease_gender_ratio_in_year(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """:func:`disease_gender_ratio` restricted to treatments dated in one year."""
    t = as_tables(spark, source)
    g = _gender_counts(cases(t, year_range(F.col("date"), year)), "male_count", "female_count")
    return g.where((F.col("male_count") > 0) & (F.col("female_count") > 0)).withColumn(
        "male_to_female_ratio", ratio(F.col("male_count"), F.col("female_count"))
    )


DISEASE_GENDER_RATIO_IN_YEAR_SQL = _GENDER_RATIO_BODY.format(
    where="where year(date) = 2021", col="male_to_female_ratio"
)


def gender_claim_ratio(spark: SparkSession, source) -> DataFrame:
    """Per gender: distinct claimed treatments, distinct claims and their ratio.

    As the plain form computes it, only treatments whose claim row exists are
    seen, so when every claim belongs to one treatment the ratio is 1.
    """
    t = as_tables(spark, source)
    rows = (
        t.treatment.select("treatmentID", "claimID", "patientID")
        .join(t.claim.select("claimID"), "claimID")
        .join(t.person.select(F.col("personID").alias("patientID"), "gender"), "patientID")
    )
    g = rows.groupBy("gender").agg(
        F.count("treatmentID").alias("treatment_count"),  # unique, as each row has one claim and one person
        F.count_distinct("claimID").alias("claim_count"),
    )
    return g.withColumn("ratio", ratio(F.col("treatment_count"), F.col("claim_count")))


GENDER_CLAIM_RATIO_SQL = f"""
with g as (select p.gender, count(distinct t.treatmentID) as treatment_count, count(distinct t.claimID) as claim_count
  from treatment t join claim c on c.claimID = t.claimID join person p on p.personID = t.patientID
  group by p.gender)
select gender, treatment_count, claim_count, {S.ratio('treatment_count', 'claim_count')} as ratio from g
"""


def gender_claim_ratio_corrected(spark: SparkSession, source) -> DataFrame:
    """Per gender: all treatments, the claims among them and the treatment-to-claim ratio."""
    t = as_tables(spark, source)
    rows = (
        t.treatment.select("treatmentID", "claimID", "patientID")
        .join(t.person.select(F.col("personID").alias("patientID"), "gender"), "patientID")
        .join(t.claim.select("claimID", F.col("claimID").alias("found")), "claimID", "left")
    )
    g = rows.groupBy("gender").agg(
        F.count("treatmentID").alias("treatment_count"),  # unique, as each row has one claim and one person
        F.count_distinct("found").alias("claim_count"),
    )
    return g.withColumn("ratio", ratio(F.col("treatment_count"), F.col("claim_count")))


GENDER_CLAIM_RATIO_CORRECTED_SQL = f"""
with g as (select p.gender, count(distinct t.treatmentID) as treatment_count, count(distinct c.claimID) as claim_count
  from treatment t join person p on p.personID = t.patientID left join claim c on c.claimID = t.claimID
  group by p.gender)
select gender, treatment_count, claim_count, {S.ratio('treatment_count', 'claim_count')} as ratio from g
"""


def top_disease_by_city(spark: SparkSession, source, state: str = "AL") -> DataFrame:
    """For each city of a state, the disease(s) with the most treatments of its residents."""
    t = as_tables(spark, source)
    g = geo_cases(t).where(code_is(F.col("state"), state))
    counts = g.groupBy("city", "diseaseName").agg(F.count(F.lit(1)).alias("count"))
    return top_levels(counts, ["city"], "count", 1)


TOP_DISEASE_BY_CITY_SQL = f"""
with c as (select city, diseaseName, count(*) as count from {S.GEO_CASES} g where lower(state) = 'al' group by city, diseaseName),
r as (select *, dense_rank() over (partition by city order by count desc) as rk from c)
select city, diseaseName, count from r where rk = 1
"""


def top_disease_by_city_corrected(spark: SparkSession, source, state: str = "AL") -> DataFrame:
    """For each city of a state, the disease(s) for which the most distinct residents were treated."""
    t = as_tables(spark, source)
    g = geo_cases(t).where(code_is(F.col("state"), state))
    counts = g.groupBy("city", "diseaseName").agg(F.count_distinct("patientID").alias("patient_count"))
    return top_levels(counts, ["city"], "patient_count", 1)


TOP_DISEASE_BY_CITY_CORRECTED_SQL = f"""
with c as (select city, diseaseName, count(distinct patientID) as patient_count from {S.GEO_CASES} g
  where lower(state) = 'al' group by city, diseaseName),
r as (select *, dense_rank() over (partition by city order by patient_count desc) as rk from c)
select city, diseaseName, patient_count from r where rk = 1
"""


def disease_extremes_by_state(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Per state, one most- and one least-treated disease in a year (one row if the same).

    Ties go to the disease name first in ascending order.
    """
    t = as_tables(spark, source)
    counts = geo_cases(t, year_range(F.col("date"), year)).groupBy("state", "diseaseName").agg(
        F.count(F.lit(1)).alias("treatment_count")
    )
    most = Window.partitionBy("state").orderBy(F.desc("treatment_count"), "diseaseName")
    least = Window.partitionBy("state").orderBy(F.asc("treatment_count"), "diseaseName")
    ranked = counts.withColumn("_m", F.row_number().over(most)).withColumn("_l", F.row_number().over(least))
    return (
        ranked.where((F.col("_m") == 1) | (F.col("_l") == 1))
        .select("state", "diseaseName", "treatment_count")
        .orderBy(F.asc_nulls_first("state"), "treatment_count", "diseaseName")
    )


DISEASE_EXTREMES_BY_STATE_SQL = f"""
with c as (select state, diseaseName, count(*) as treatment_count from {S.GEO_CASES} g
  where year(date) = 2022 group by state, diseaseName),
r as (select *, row_number() over (partition by state order by treatment_count desc, diseaseName) as m,
  row_number() over (partition by state order by treatment_count, diseaseName) as l from c)
select state, diseaseName, treatment_count from r where m = 1 or l = 1
order by state nulls first, treatment_count, diseaseName
"""


def claims_by_disease_name(spark: SparkSession, source, text: str = "p") -> DataFrame:
    """Treatments with an existing claim row, per disease whose name contains ``text``."""
    t = as_tables(spark, source)
    d = t.disease.where(name_contains(F.col("diseaseName"), text)).select("diseaseID", "diseaseName")
    rows = t.treatment.select("diseaseID", "claimID").join(d, "diseaseID").join(t.claim.select("claimID"), "claimID")
    return rows.groupBy("diseaseName").agg(F.count(F.lit(1)).alias("num_of_claims"))


CLAIMS_BY_DISEASE_NAME_SQL = f"""
select d.diseaseName, count(*) as num_of_claims from treatment t
join disease d on d.diseaseID = t.diseaseID join claim c on c.claimID = t.claimID
where {S.name_contains('d.diseaseName', 'p')} group by d.diseaseName
"""


def household_clusters(spark: SparkSession, source) -> DataFrame:
    """Per disease, the addresses where more than one distinct patient was treated for it.

    Those are the addresses whose smallest and largest patient differ, so no sets of patients are kept.
    """
    t = as_tables(spark, source)
    parts = partitions_for(t.treatment)
    treated = t.treatment.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID").select("patientID", "diseaseName")
    homes = patients(t).select("patientID", "addressID")
    rows = treated.repartition(parts, "patientID").join(homes.repartition(parts, "patientID"), "patientID")
    per_home = rows.repartition(parts, "diseaseName", "addressID").groupBy("diseaseName", "addressID").agg(
        F.min("patientID").alias("first"), F.max("patientID").alias("last"))
    return per_home.where("first < last").groupBy("diseaseName").agg(F.count(F.lit(1)).alias("address_count"))


HOUSEHOLD_CLUSTERS_SQL = f"""
with h as (select diseaseName, addressID, count(distinct patientID) as n from {S.CASES} c group by diseaseName, addressID)
select diseaseName, count(*) as address_count from h where n > 1 group by diseaseName
"""
