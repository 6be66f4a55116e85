"""Patient reports: age bands, birth cohorts, repeat patients and current ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.exprs import (
    age_band, age_by_year, as_of_date, cohort, completed_years, date_between, year_range,
)
from carelens.operators.ranking import top_levels
from carelens.plans import sql_text as S
from carelens.plans.paths import cases, patient_treatments, patients
from carelens.sources.tables import as_tables

BANDS = ("Children", "Youth", "Adults", "Seniors")


def treatments_by_age_band(spark: SparkSession, source, start: str = "2022-02-01",
                           end: str = "2022-12-31") -> DataFrame:
    """Treatments by age band, reproducing the plain form's re-join.

    Every treatment of a patient (any date) is banded by calendar-year age and
    counted once per treatment of the same patient dated in [start, end], so a
    band's count is the sum over patients of (treatments in band) x
    (treatments in range).  Age 14 and unknown ages fall into Seniors.

    Treatments are first reduced to one row per (patient, year, in-range flag)
    before they meet the patient table, so the join and the shuffle carry far
    fewer rows than the fact; the per-patient products are then summed in one
    global aggregate.
    """
    t = as_tables(spark, source)
    tr = t.treatment.select(
        "patientID", F.year("date").alias("y"),
        date_between(F.col("date"), start, end).alias("in_range"),
    )
    per_year = tr.groupBy("patientID", "y", "in_range").agg(F.count(F.lit(1)).alias("n"))
    pat = patients(t).select("patientID", F.year("dob").alias("by"))
    banded = per_year.join(pat, "patientID").withColumn("band", age_band(F.col("y") - F.col("by")))
    per_patient = banded.groupBy("patientID").agg(
        F.sum(F.when(F.col("in_range"), F.col("n")).otherwise(0)).alias("in_range"),
        *[F.sum(F.when(F.col("band") == b, F.col("n")).otherwise(0)).alias(b) for b in BANDS],
    )
    totals = per_patient.agg(*[F.sum(F.col(b) * F.col("in_range")).alias(b) for b in BANDS])
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(b).alias("age_category"), F.col(b).cast("bigint").alias("count"))
                            for b in BANDS])).alias("r")
    ).select("r.*")
    return stacked.where(F.col("count") > 0)


TREATMENTS_BY_AGE_BAND_SQL = f"""
with pt as (select t.patientID, t.date,
  case when year(t.date) - year(p.dob) < 14 then 'Children'
       when year(t.date) - year(p.dob) between 15 and 24 then 'Youth'
       when year(t.date) - year(p.dob) between 25 and 64 then 'Adults' else 'Seniors' end as band
  from treatment t join {S.PATIENTS} p on p.patientID = t.patientID),
b as (select patientID, band, count(*) as n from pt group by patientID, band),
r as (select patientID, count(*) filter (where date between DATE '2022-02-01' and DATE '2022-12-31') as m
  from pt group by patientID)
select band as age_category, cast(sum(n * m) as bigint) as count from b join r using (patientID)
group by band having sum(n * m) > 0
"""


def treatments_by_age_band_corrected(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Each treatment of a year counted once by age band; children are up to 14."""
    t = as_tables(spark, source)
    pt = patient_treatments(t, year_range(F.col("date"), year))
    band = age_band(age_by_year(F.col("date"), F.col("dob")), children_through_14=True)
    return pt.groupBy(band.alias("age_category")).agg(F.count(F.lit(1)).alias("count"))


TREATMENTS_BY_AGE_BAND_CORRECTED_SQL = f"""
select case when year(t.date) - year(p.dob) <= 14 then 'Children'
       when year(t.date) - year(p.dob) between 15 and 24 then 'Youth'
       when year(t.date) - year(p.dob) between 25 and 64 then 'Adults' else 'Seniors' end as age_category,
  count(*) as count
from treatment t join {S.PATIENTS} p on p.patientID = t.patientID where year(t.date) = 2022
group by age_category
"""


def _cohorts(t, young_from: int) -> DataFrame:
    p = t.person
    return p.where(p.patient.isNotNull()).select(
        "personID", "personName", "gender", F.col("patient.dob").alias("dob"),
        cohort(F.col("patient.dob"), F.col("gender"), young_from).alias("age_category"),
    )


def patient_cohorts(spark: SparkSession, source) -> DataFrame:
    """Every patient with a birth-year and gender cohort label such as 'YoungMale'.

    As in the plain form, births in 2005 and genders other than male or female
    get no label (NULL).
    """
    return _cohorts(as_tables(spark, source), 2006)


def patient_cohorts_corrected(spark: SparkSession, source) -> DataFrame:
    """:func:`patient_cohorts` with births in 2005 counted as Young."""
    return _cohorts(as_tables(spark, source), 2005)


def _cohort_sql(young_from: int) -> str:
    return f"""
select personID, personName, gender, dob, band || g as age_category
from (select personID, personName, gender, patient.dob as dob,
  case when year(patient.dob) >= {young_from} then 'Young'
       when year(patient.dob) between 1985 and 2004 then 'Adult'
       when year(patient.dob) between 1970 and 1984 then 'MidAge'
       when year(patient.dob) < 1970 then 'Elder' end as band,
  case when lower(gender) = 'male' then 'Male' when lower(gender) = 'female' then 'Female' end as g
  from person where patient is not null) x
"""


PATIENT_COHORTS_SQL = _cohort_sql(2006)
PATIENT_COHORTS_CORRECTED_SQL = _cohort_sql(2005)


def patient_cohort_sample(spark: SparkSession, source, limit: int = 5) -> DataFrame:
    """The ``limit`` patients with the smallest personID, with their cohort label."""
    return patient_cohorts(spark, source).orderBy("personID").limit(limit)


PATIENT_COHORT_SAMPLE_SQL = PATIENT_COHORTS_SQL + " order by personID limit 5"


def patient_cohort_sample_corrected(spark: SparkSession, source) -> DataFrame:
    """Per disease, the cohort(s) with the most distinct treated patients, ties kept."""
    t = as_tables(spark, source)
    c = cases(t).withColumn("age_category", cohort(F.col("dob"), F.col("gender"), 2005)).where(
        F.col("age_category").isNotNull()
    )
    counts = c.groupBy("diseaseName", "age_category").agg(F.count_distinct("patientID").alias("patient_count"))
    return top_levels(counts, ["diseaseName"], "patient_count", 1)


PATIENT_COHORT_SAMPLE_CORRECTED_SQL = f"""
with c as (select diseaseName, patientID,
  case when year(dob) >= 2005 then 'Young' when year(dob) between 1985 and 2004 then 'Adult'
       when year(dob) between 1970 and 1984 then 'MidAge' when year(dob) < 1970 then 'Elder' end ||
  case when lower(gender) = 'male' then 'Male' when lower(gender) = 'female' then 'Female' end as age_category
  from {S.CASES} x),
n as (select diseaseName, age_category, count(distinct patientID) as patient_count from c
  where age_category is not null group by diseaseName, age_category),
r as (select *, dense_rank() over (partition by diseaseName order by patient_count desc) as rk from n)
select diseaseName, age_category, patient_count from r where rk = 1
"""


def repeat_patients(spark: SparkSession, source) -> DataFrame:
    """Treatment counts above one by (patient name, calendar-year age at treatment).

    As the plain form groups them, namesakes merge and one patient splits
    across ages.
    """
    t = as_tables(spark, source)
    pt = patient_treatments(t)
    g = pt.groupBy("personName", age_by_year(F.col("date"), F.col("dob")).alias("age")).agg(
        F.count(F.lit(1)).alias("treatment_count")
    )
    return g.where(F.col("treatment_count") > 1)


REPEAT_PATIENTS_SQL = f"""
select p.personName, cast(year(t.date) - year(p.dob) as integer) as age, count(*) as treatment_count
from treatment t join {S.PATIENTS} p on p.patientID = t.patientID
group by p.personName, age having count(*) > 1
"""


def repeat_patients_corrected(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Patients treated more than once, with their age in completed years at ``as_of``.

    Treatments are counted per patient before meeting the patient table.
    """
    t = as_tables(spark, source)
    n = t.treatment.groupBy("patientID").agg(F.count(F.lit(1)).alias("treatment_count")).where(
        F.col("treatment_count") > 1
    )
    out = n.join(patients(t), "patientID").select(
        "patientID", "personName",
        completed_years(F.col("dob"), as_of_date(as_of)).alias("age"), "treatment_count",
    )
    return out.orderBy(F.desc("treatment_count"), "patientID")


def _completed_years_sql(dob: str, as_of: str) -> str:
    return (
        f"cast(year({as_of}) - year({dob}) - case when month({as_of}) < month({dob}) or "
        f"(month({as_of}) = month({dob}) and day({as_of}) < day({dob})) then 1 else 0 end as integer)"
    )


REPEAT_PATIENTS_CORRECTED_SQL = f"""
select p.patientID, p.personName, {_completed_years_sql('p.dob', 'current_date')} as age, count(*) as treatment_count
from treatment t join {S.PATIENTS} p on p.patientID = t.patientID
group by p.patientID, p.personName, p.dob having count(*) > 1
order by treatment_count desc, patientID
"""


def _current_age_counts(t, as_of) -> DataFrame:
    n = t.treatment.groupBy("patientID").agg(F.count(F.lit(1)).alias("n"))
    return n.join(patients(t), "patientID").withColumn(
        "age", completed_years(F.col("dob"), as_of_date(as_of))
    )


def treatments_by_current_age(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Treatments by the patient's age in completed years at ``as_of`` (default today)."""
    t = as_tables(spark, source)
    g = _current_age_counts(t, as_of).groupBy("age").agg(F.sum("n").alias("numTreatments"))
    return g.orderBy(F.desc("numTreatments"), F.asc_nulls_last("age"))


TREATMENTS_BY_CURRENT_AGE_SQL = f"""
select {_completed_years_sql('p.dob', 'current_date')} as age, count(*) as numTreatments
from treatment t join {S.PATIENTS} p on p.patientID = t.patientID
group by age order by numTreatments desc, age nulls last
"""


def treatments_by_current_age_corrected(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Treated patients and treatments by current age; most patients first."""
    t = as_tables(spark, source)
    g = _current_age_counts(t, as_of).groupBy("age").agg(
        F.count(F.lit(1)).alias("numPatients"), F.sum("n").alias("numTreatments")
    )
    return g.orderBy(F.desc("numPatients"), F.asc_nulls_last("age"))


TREATMENTS_BY_CURRENT_AGE_CORRECTED_SQL = f"""
select {_completed_years_sql('p.dob', 'current_date')} as age, count(distinct t.patientID) as numPatients,
  count(*) as numTreatments
from treatment t join {S.PATIENTS} p on p.patientID = t.patientID
group by age order by numPatients desc, age nulls last
"""
