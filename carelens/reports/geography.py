"""Reports by place: claim ratios per state, patient shares per city, who is located where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.exprs import date_between, percent, ratio
from carelens.operators.ranking import top_levels
from carelens.plans import sql_text as S
from carelens.plans.paths import claim_rows, patients
from carelens.sources.tables import as_tables


def _treatments_per_patient_state(t, treatment_filter=None) -> DataFrame:
    """Treatment and claimed-treatment counts per patient, joined to the home state.

    The fact is reduced to one row per patient before it meets person and
    address, so the joins see patients, not treatments.
    """
    tr = t.treatment if treatment_filter is None else t.treatment.where(treatment_filter)
    per_patient = tr.groupBy("patientID").agg(
        F.count(F.lit(1)).alias("n"), F.count("claimID").alias("claimed")
    )
    return (
        per_patient.join(patients(t).select("patientID", "addressID"), "patientID")
        .join(t.address.select("addressID", "state"), "addressID")
    )


def state_claim_ratio(spark: SparkSession, source, start: str = "2021-04-01",
                      end: str = "2022-03-31") -> DataFrame:
    """Per patient state: treatments, claimed treatments and their ratio in a date window."""
    t = as_tables(spark, source)
    rows = _treatments_per_patient_state(t, date_between(F.col("date"), start, end))
    g = rows.groupBy("state").agg(
        F.sum("n").alias("treatment_count"), F.sum("claimed").alias("claim_count")
    )
    return g.withColumn(
        "treatment_to_claim_ratio", ratio(F.col("treatment_count"), F.col("claim_count"))
    ).orderBy(F.asc_nulls_first("treatment_to_claim_ratio"), F.asc_nulls_first("state"))


_STATE_TREATMENTS = f"""
select a.state, count(*) as total, count(t.claimID) as claimed
from treatment t join {S.PATIENTS} p on p.patientID = t.patientID join address a on a.addressID = p.addressID
{{where}} group by a.state
"""

STATE_CLAIM_RATIO_SQL = f"""
with g as ({_STATE_TREATMENTS.format(where="where t.date between DATE '2021-04-01' and DATE '2022-03-31'")})
select state, total as treatment_count, claimed as claim_count, {S.ratio('total', 'claimed')} as treatment_to_claim_ratio
from g order by treatment_to_claim_ratio nulls first, state nulls first
"""


def state_patient_ratio(spark: SparkSession, source) -> DataFrame:
    """For every state in address: registered people, patients among them and their ratio.

    Persons are counted per address first; every address row then joins its
    counts (left), so states with nobody appear with 0.
    """
    t = as_tables(spark, source)
    per_addr = t.person.where(F.col("addressID").isNotNull()).groupBy("addressID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("patient").isNotNull()).alias("np")
    )
    rows = t.address.select("addressID", "state").join(per_addr, "addressID", "left")
    g = rows.groupBy("state").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("person_count"),
        F.coalesce(F.sum("np"), F.lit(0)).cast("bigint").alias("patient_count"),
    )
    return g.withColumn(
        "person_to_patient_ratio", ratio(F.col("person_count"), F.col("patient_count"))
    ).orderBy(F.asc_nulls_first("person_to_patient_ratio"), F.asc_nulls_first("state"))


STATE_PATIENT_RATIO_SQL = f"""
with g as (select a.state, count(distinct p.personID) as person_count,
  count(distinct case when p.patient is not null then p.personID end) as patient_count
  from address a left join person p on p.addressID = a.addressID group by a.state)
select state, person_count, patient_count, {S.ratio('person_count', 'patient_count')} as person_to_patient_ratio
from g order by person_to_patient_ratio nulls first, state nulls first
"""


def state_claim_percentage(spark: SparkSession, source) -> DataFrame:
    """Per patient state: treatments, treatments with a claim id, and the claimed percentage."""
    t = as_tables(spark, source)
    g = _treatments_per_patient_state(t).groupBy("state").agg(
        F.sum("n").alias("total_treatment"), F.sum("claimed").alias("total_claims")
    )
    return g.withColumn("percentage_of_claim", percent(F.col("total_claims"), F.col("total_treatment")))


STATE_CLAIM_PERCENTAGE_SQL = f"""
with g as ({_STATE_TREATMENTS.format(where="")})
select state, total as total_treatment, claimed as total_claims, {S.percent('claimed', 'total')} as percentage_of_claim from g
"""


def state_claim_percentage_corrected(spark: SparkSession, source) -> DataFrame:
    """Per patient state, the percentage of treatments without a claim."""
    t = as_tables(spark, source)
    g = _treatments_per_patient_state(t).groupBy("state").agg(
        F.sum("n").alias("total_treatment"), F.sum("claimed").alias("total_claims")
    )
    return g.withColumn(
        "percentage_unclaimed",
        percent(F.col("total_treatment") - F.col("total_claims"), F.col("total_treatment")),
    )


STATE_CLAIM_PERCENTAGE_CORRECTED_SQL = f"""
with g as ({_STATE_TREATMENTS.format(where="")})
select state, total as total_treatment, claimed as total_claims,
  {S.percent('total - claimed', 'total')} as percentage_unclaimed from g
"""


def _city_people(t) -> DataFrame:
    per_addr = t.person.where(F.col("addressID").isNotNull()).groupBy("addressID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("patient").isNotNull()).alias("np")
    )
    return per_addr.join(t.address.select("addressID", "city"), "addressID").groupBy("city").agg(
        F.sum("n").alias("person_count"), F.sum("np").alias("patient_count")
    )


def city_patient_percentage(spark: SparkSession, source, threshold: int = 10) -> DataFrame:
    """Cities with more than ``threshold`` people: people, patients and the patient percentage."""
    g = _city_people(as_tables(spark, source)).where(F.col("person_count") > threshold)
    return g.withColumn(
        "percentage_patient_to_person", percent(F.col("patient_count"), F.col("person_count"))
    )


def city_patient_percentage_corrected(spark: SparkSession, source, threshold: int = 10) -> DataFrame:
    """:func:`city_patient_percentage` keeping cities of exactly ``threshold`` people too."""
    g = _city_people(as_tables(spark, source)).where(F.col("person_count") >= threshold)
    return g.withColumn(
        "percentage_patient_to_person", percent(F.col("patient_count"), F.col("person_count"))
    )


_CITY_PEOPLE = """
select a.city, count(*) as person_count, count(p.patient) as patient_count
from person p join address a on a.addressID = p.addressID group by a.city
"""

CITY_PATIENT_PERCENTAGE_SQL = f"""
with g as ({_CITY_PEOPLE})
select city, person_count, patient_count, {S.percent('patient_count', 'person_count')} as percentage_patient_to_person
from g where person_count > 10
"""

CITY_PATIENT_PERCENTAGE_CORRECTED_SQL = CITY_PATIENT_PERCENTAGE_SQL.replace("person_count > 10", "person_count >= 10")


def city_entity_counts(spark: SparkSession, source) -> DataFrame:
    """For every city in address: people, insurers and pharmacies located there, zero-filled.

    People and pharmacies are counted per address and insurers reduced to
    distinct (insurer, address) pairs before anything meets the address table;
    the three measures are then stacked and summed in one aggregation by city,
    so a NULL city is one group without any null-safe join.
    """
    t = as_tables(spark, source)
    addr = t.address.select("addressID", "city")
    people = t.person.groupBy("addressID").agg(F.count(F.lit(1)).alias("people"))
    shops = t.pharmacy.groupBy("addressID").agg(F.count(F.lit(1)).alias("shops"))
    per_addr = addr.join(people, "addressID", "left").join(shops, "addressID", "left").select(
        "city", "people", "shops", F.lit(None).cast("bigint").alias("companyID")
    )
    insurers = (
        t.insurance_plan.select("companyID", F.col("companyAddressID").alias("addressID")).distinct()
        .join(addr, "addressID")
        .select("city", F.lit(0).cast("bigint").alias("people"), F.lit(0).cast("bigint").alias("shops"), "companyID")
    )
    g = per_addr.unionByName(insurers).groupBy("city").agg(
        F.coalesce(F.sum("people"), F.lit(0)).cast("bigint").alias("numRegisteredPeople"),
        F.count_distinct("companyID").alias("numInsuranceCompany"),
        F.coalesce(F.sum("shops"), F.lit(0)).cast("bigint").alias("numPharmacy"),
    )
    return g.orderBy(F.desc("numRegisteredPeople"), F.asc_nulls_last("city"))


CITY_ENTITY_COUNTS_SQL = """
with c as (select distinct city from address),
pe as (select a.city, count(*) as n from person p join address a on a.addressID = p.addressID group by a.city),
ic as (select a.city, count(distinct ip.companyID) as n from insurance_plan ip join address a on a.addressID = ip.companyAddressID group by a.city),
ph as (select a.city, count(*) as n from pharmacy f join address a on a.addressID = f.addressID group by a.city)
select c.city, coalesce(pe.n, 0) as numRegisteredPeople, coalesce(ic.n, 0) as numInsuranceCompany, coalesce(ph.n, 0) as numPharmacy
from c left join pe on pe.city is not distinct from c.city left join ic on ic.city is not distinct from c.city
left join ph on ph.city is not distinct from c.city
order by numRegisteredPeople desc, city nulls last
"""


def underserved_cities(spark: SparkSession, source, above: int = 100, k: int = 3) -> DataFrame:
    """The ``k`` cities with the fewest dispensing pharmacies per prescription.

    Only cities with more than ``above`` prescriptions compete.  Prescriptions
    are counted per pharmacy before the pharmacy and address joins.
    """
    t = as_tables(spark, source)
    per_shop = t.prescription.groupBy("pharmacyID").agg(F.count(F.lit(1)).alias("n"))
    rows = per_shop.join(t.pharmacy.select("pharmacyID", "addressID"), "pharmacyID").join(
        t.address.select("addressID", "city"), "addressID"
    )
    g = rows.groupBy("city").agg(
        F.count_distinct("pharmacyID").alias("pharmacy_count"), F.sum("n").alias("prescription_count")
    ).where(F.col("prescription_count") > above)
    g = g.withColumn("pharmacy_to_prescription_ratio", ratio(F.col("pharmacy_count"), F.col("prescription_count")))
    return g.orderBy(
        F.asc_nulls_last("pharmacy_to_prescription_ratio"), F.asc_nulls_last("city"),
        F.asc_nulls_last("pharmacy_count"), F.asc_nulls_last("prescription_count"),
    ).limit(k)


UNDERSERVED_CITIES_SQL = f"""
with g as (select a.city, count(distinct pr.pharmacyID) as pharmacy_count, count(*) as prescription_count
  from prescription pr join pharmacy f on f.pharmacyID = pr.pharmacyID join address a on a.addressID = f.addressID
  group by a.city having count(*) > 100)
select city, pharmacy_count, prescription_count, {S.ratio('pharmacy_count', 'prescription_count')} as pharmacy_to_prescription_ratio
from g order by pharmacy_to_prescription_ratio nulls last, city nulls last, pharmacy_count, prescription_count limit 3
"""


def top_insurer_by_state(spark: SparkSession, source) -> DataFrame:
    """Per patient state, the insurer(s) whose plans its patients claimed most often."""
    t = as_tables(spark, source)
    rows = (
        claim_rows(t).select("patientID", "companyName")
        .join(patients(t).select("patientID", "addressID"), "patientID")
        .join(t.address.select("addressID", "state"), "addressID")
    )
    counts = rows.groupBy("state", "companyName").agg(F.count(F.lit(1)).alias("claim_count"))
    return top_levels(counts, ["state"], "claim_count", 1)


TOP_INSURER_BY_STATE_SQL = f"""
with c as (select a.state, cr.companyName, count(*) as claim_count from {S.CLAIM_ROWS} cr
  join {S.PATIENTS} p on p.patientID = cr.patientID join address a on a.addressID = p.addressID
  group by a.state, cr.companyName),
r as (select *, dense_rank() over (partition by state order by claim_count desc) as rk from c)
select state, companyName, claim_count from r where rk = 1
"""
