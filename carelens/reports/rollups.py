"""Subtotal reports: ROLLUP as the plain forms have it, CUBE and grouping sets with level markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import in_years, name_is, year_range
from carelens.plans import sql_text as S
from carelens.plans.paths import cases, claim_rows, geo_cases, scripts
from carelens.sources.tables import as_tables


def _disease_cases(t, disease: str) -> DataFrame:
    d = t.disease.where(name_is(F.col("diseaseName"), disease)).select("diseaseID")
    return geo_cases(t).join(d, "diseaseID", "left_semi")


def state_gender_rollup(spark: SparkSession, source, disease: str = "Autism") -> DataFrame:
    """Treatments of one disease by patient state and gender, with state and grand totals.

    Totals are marked only by NULL keys, so a stored NULL looks like a subtotal.
    """
    t = as_tables(spark, source)
    return _disease_cases(t, disease).rollup("state", "gender").agg(F.count(F.lit(1)).alias("treatment_count"))


STATE_GENDER_ROLLUP_SQL = f"""
select state, gender, count(*) as treatment_count from {S.GEO_CASES} g
where {S.name_is('diseaseName', 'Autism')} group by rollup (state, gender) having count(*) > 0
"""


def state_gender_rollup_corrected(spark: SparkSession, source, disease: str = "Autism") -> DataFrame:
    """Distinct patients of one disease over every (state, gender) level, levels marked."""
    t = as_tables(spark, source)
    return _disease_cases(t, disease).cube("state", "gender").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count_distinct("patientID").alias("patient_count"),
    )


STATE_GENDER_ROLLUP_CORRECTED_SQL = f"""
select state, gender, cast(grouping_id(state, gender) as integer) as grouping_id, count(distinct patientID) as patient_count
from {S.GEO_CASES} g where {S.name_is('diseaseName', 'Autism')} group by cube (state, gender) having count(*) > 0
"""


def _plan_years(t, years) -> DataFrame:
    return claim_rows(t, in_years(F.col("date"), years)).withColumn("treatment_year", F.year("date"))


def plan_year_rollup(spark: SparkSession, source, years: Sequence[int] = (2020, 2021, 2022)) -> DataFrame:
    """Claims per insurer, plan name and treatment year, with plan, insurer and grand totals."""
    t = as_tables(spark, source)
    return _plan_years(t, years).rollup("companyName", "planName", "treatment_year").agg(
        F.count(F.lit(1)).alias("claim_count")
    )


PLAN_YEAR_ROLLUP_SQL = f"""
select companyName, planName, cast(year(date) as integer) as treatment_year, count(*) as claim_count
from {S.CLAIM_ROWS} cr where year(date) in (2020, 2021, 2022)
group by rollup (companyName, planName, treatment_year) having count(*) > 0
"""


def plan_year_rollup_corrected(spark: SparkSession, source,
                               years: Sequence[int] = (2020, 2021, 2022)) -> DataFrame:
    """:func:`plan_year_rollup` plus per-year totals, with ``grouping_id`` marking each level."""
    t = as_tables(spark, source)
    c, p, y = F.col("companyName"), F.col("planName"), F.col("treatment_year")
    return _plan_years(t, years).groupingSets(
        [[c, p, y], [c, p], [c], [y], []], c, p, y
    ).agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("claim_count"))


PLAN_YEAR_ROLLUP_CORRECTED_SQL = f"""
select companyName, planName, cast(year(date) as integer) as treatment_year,
  cast(grouping_id(companyName, planName, treatment_year) as integer) as grouping_id, count(*) as claim_count
from {S.CLAIM_ROWS} cr where year(date) in (2020, 2021, 2022)
group by grouping sets ((companyName, planName, treatment_year), (companyName, planName), (companyName), (treatment_year), ())
having count(*) > 0
"""


def state_disease_rollup(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Treatments per patient state and disease in a year, with state and grand totals.

    The count column keeps the plain form's name, ``patient_count``, though it counts treatments.
    """
    t = as_tables(spark, source)
    return geo_cases(t, year_range(F.col("date"), year)).rollup("state", "diseaseName").agg(
        F.count(F.lit(1)).alias("patient_count")
    )


STATE_DISEASE_ROLLUP_SQL = f"""
select state, diseaseName, count(*) as patient_count from {S.GEO_CASES} g where year(date) = 2022
group by rollup (state, diseaseName) having count(*) > 0
"""


def state_disease_rollup_corrected(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Most and least treated diseases per state and overall in a year, ties kept, with totals.

    Treatments are counted per state and disease first, and one set of groupings over
    these counts gives all levels, so the fact is scanned and shuffled one time.
    """
    t = as_tables(spark, source)
    s, d = F.col("state"), F.col("diseaseName")
    counts = geo_cases(t, year_range(F.col("date"), year)).groupBy(s, d).agg(F.count(F.lit(1)).alias("n"))
    levels = counts.groupingSets([[s, d], [d], [s], []], s, d).agg(
        F.when(F.grouping("state") == 1, "all").otherwise("state").alias("scope"),
        (F.grouping("diseaseName") == 1).alias("is_total"), F.sum("n").alias("treatment_count"))
    peers = Window.partitionBy("scope", "state", "is_total")
    n = F.col("treatment_count")
    extremes = F.array_compact(F.array(F.when(n == F.max(n).over(peers), "most"), F.when(n == F.min(n).over(peers), "least")))
    found = levels.withColumn("categories", F.when(F.col("is_total"), F.array(F.lit("total"))).otherwise(extremes))
    return found.select("scope", "state", "diseaseName", F.explode("categories").alias("category"), "treatment_count")


STATE_DISEASE_ROLLUP_CORRECTED_SQL = f"""
with s as (select state, diseaseName, count(*) as n from {S.GEO_CASES} g where year(date) = 2022 group by state, diseaseName),
a as (select diseaseName, sum(n) as n from s group by diseaseName),
sx as (select *, max(n) over (partition by state) as hi, min(n) over (partition by state) as lo from s),
ax as (select *, max(n) over () as hi, min(n) over () as lo from a)
select 'state' as scope, state, diseaseName, 'most' as category, cast(n as bigint) as treatment_count from sx where n = hi
union all select 'state', state, diseaseName, 'least', n from sx where n = lo
union all select 'state', state, null, 'total', sum(n) from s group by state
union all select 'all', null, diseaseName, 'most', n from ax where n = hi
union all select 'all', null, diseaseName, 'least', n from ax where n = lo
union all select 'all', null, null, 'total', sum(n) from s having count(*) > 0
"""


def pharmacy_disease_rollup(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Prescriptions per pharmacy and disease in a year, rolled up over hidden ids.

    As in the plain form the ids are dropped after the four-column rollup, so
    several levels look alike and all their rows are kept.
    """
    t = as_tables(spark, source)
    r = scripts(t, year_range(F.col("date"), year)).rollup(
        "pharmacyID", "pharmacyName", "diseaseID", "diseaseName"
    ).agg(F.count(F.lit(1)).alias("prescription_count"))
    return r.select("pharmacyName", "diseaseName", "prescription_count")


PHARMACY_DISEASE_ROLLUP_SQL = f"""
select pharmacyName, diseaseName, prescription_count from (
  select pharmacyID, pharmacyName, diseaseID, diseaseName, count(*) as prescription_count from {S.SCRIPTS} s
  where year(date) = 2022 group by rollup (pharmacyID, pharmacyName, diseaseID, diseaseName) having count(*) > 0) r
"""


def pharmacy_disease_rollup_corrected(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Prescriptions over every (pharmacy, disease) id level with names attached, levels marked."""
    t = as_tables(spark, source)
    c = scripts(t, year_range(F.col("date"), year)).cube("pharmacyID", "diseaseID").agg(
        F.when(F.grouping("pharmacyID") == 0, F.max("pharmacyName")).alias("pharmacyName"),
        F.when(F.grouping("diseaseID") == 0, F.max("diseaseName")).alias("diseaseName"),
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("prescription_count"),
    )
    return c.select("pharmacyID", "pharmacyName", "diseaseID", "diseaseName", "grouping_id", "prescription_count")


PHARMACY_DISEASE_ROLLUP_CORRECTED_SQL = f"""
with c as (select pharmacyID, diseaseID, cast(grouping_id(pharmacyID, diseaseID) as integer) as grouping_id,
  count(*) as prescription_count from {S.SCRIPTS} s where year(date) = 2022 group by cube (pharmacyID, diseaseID)
  having count(*) > 0)
select c.pharmacyID, ph.pharmacyName, c.diseaseID, d.diseaseName, c.grouping_id, c.prescription_count
from c left join pharmacy ph on ph.pharmacyID = c.pharmacyID left join disease d on d.diseaseID = c.diseaseID
"""


def disease_gender_rollup(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Treatments per disease and patient gender in a year, with disease and grand totals."""
    t = as_tables(spark, source)
    return cases(t, year_range(F.col("date"), year)).rollup("diseaseName", "gender").agg(
        F.count(F.lit(1)).alias("treated_count")
    )


DISEASE_GENDER_ROLLUP_SQL = f"""
select diseaseName, gender, count(*) as treated_count from {S.CASES} c where year(date) = 2022
group by rollup (diseaseName, gender) having count(*) > 0
"""


def disease_gender_rollup_corrected(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Treatments over every (disease, gender) level in a year, levels marked."""
    t = as_tables(spark, source)
    return cases(t, year_range(F.col("date"), year)).cube("diseaseName", "gender").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("treated_count")
    )


DISEASE_GENDER_ROLLUP_CORRECTED_SQL = f"""
select diseaseName, gender, cast(grouping_id(diseaseName, gender) as integer) as grouping_id, count(*) as treated_count
from {S.CASES} c where year(date) = 2022 group by cube (diseaseName, gender) having count(*) > 0
"""
