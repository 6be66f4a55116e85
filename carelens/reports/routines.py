"""Parameterised procedures and lookups: one call, one small result.

Each procedure-like report returns a DataFrame; each lookup returns exactly
one row, produced by a global aggregate (which always yields one row) so no
value is ever collected to the driver.  :mod:`carelens.functions.sql_functions`
exposes the same logic as Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import (
    code_is, in_years, is_female, is_male, name_is, ratio, year_range,
)
from carelens.operators.ranking import arg_max, top_levels
from carelens.plans import sql_text as S
from carelens.plans.paths import cases, claim_rows, geo_cases, patients, scripts
from carelens.sources.tables import as_tables


def disease_claim_status(spark: SparkSession, source, disease_id: int = 1) -> DataFrame:
    """Whether a disease's claims exceed the mean number of claims per disease.

    A disease's count is the number of existing claim rows referenced by its
    treatments; the mean covers every disease row, unclaimed ones as 0.  Ties
    and unknown ids give 'claimed lower than average'.  The test is exact:
    ``count * diseases > all claims``.
    """
    t = as_tables(spark, source)
    pairs = t.treatment.select("diseaseID", "claimID").join(t.claim.select("claimID"), "claimID").distinct()
    per_disease = pairs.groupBy("diseaseID").agg(F.count(F.lit(1)).alias("n"))
    rows = t.disease.select("diseaseID").join(per_disease, "diseaseID", "left").fillna(0, ["n"])
    one = rows.agg(
        F.coalesce(F.sum(F.when(F.col("diseaseID") == disease_id, F.col("n"))), F.lit(0)).alias("mine"),
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("diseases"),
    )
    higher = F.col("mine") * F.col("diseases") > F.col("total")
    return one.select(
        F.when(higher, "claimed higher than average").otherwise("claimed lower than average").alias("claim_status")
    )


DISEASE_CLAIM_STATUS_SQL = """
with p as (select distinct t.diseaseID, t.claimID from treatment t join claim c on c.claimID = t.claimID),
n as (select d.diseaseID, count(p.claimID) as n from disease d left join p on p.diseaseID = d.diseaseID group by d.diseaseID)
select case when coalesce((select n from n where diseaseID = 1), 0) > (select avg(n) from n)
  then 'claimed higher than average' else 'claimed lower than average' end as claim_status
"""


def _verdict(male: str, female: str):
    m, f = F.col(male), F.col(female)
    return F.when(m > f, "male").when(f > m, "female").otherwise("same")


def disease_gender_verdict(spark: SparkSession, source, disease_id: int = 1) -> DataFrame:
    """Male and female treatment counts for one disease and which gender was treated more.

    No row when either gender is missing, as in the plain procedure.
    """
    t = as_tables(spark, source)
    g = cases(t, F.col("diseaseID") == disease_id).groupBy("diseaseName").agg(
        F.count_if(is_male(F.col("gender"))).alias("number_of_male_treated"),
        F.count_if(is_female(F.col("gender"))).alias("number_of_female_treated"),
    )
    g = g.where((F.col("number_of_male_treated") > 0) & (F.col("number_of_female_treated") > 0))
    return g.withColumn("more_treated_gender", _verdict("number_of_male_treated", "number_of_female_treated"))


_VERDICT_COUNTS = f"""
select diseaseName, count(*) filter (where lower(gender) = 'male') as m, count(*) filter (where lower(gender) = 'female') as f
from {S.CASES} c where diseaseID = 1 group by diseaseName
"""

DISEASE_GENDER_VERDICT_SQL = f"""
select diseaseName, m as number_of_male_treated, f as number_of_female_treated,
  case when m > f then 'male' when f > m then 'female' else 'same' end as more_treated_gender
from ({_VERDICT_COUNTS}) g where m > 0 and f > 0
"""


def disease_gender_verdict_corrected(spark: SparkSession, source, disease_id: int = 1) -> DataFrame:
    """:func:`disease_gender_verdict` zero-filled: a row whenever the disease exists."""
    t = as_tables(spark, source)
    counts = cases(t, F.col("diseaseID") == disease_id).groupBy("diseaseID").agg(
        F.count_if(is_male(F.col("gender"))).alias("m"), F.count_if(is_female(F.col("gender"))).alias("f")
    )
    d = t.disease.where(F.col("diseaseID") == disease_id).select("diseaseID", "diseaseName")
    out = d.join(counts, "diseaseID", "left").select(
        "diseaseName",
        F.coalesce(F.col("m"), F.lit(0)).alias("number_of_male_treated"),
        F.coalesce(F.col("f"), F.lit(0)).alias("number_of_female_treated"),
    )
    return out.withColumn("more_treated_gender", _verdict("number_of_male_treated", "number_of_female_treated"))


DISEASE_GENDER_VERDICT_CORRECTED_SQL = f"""
with g as (select d.diseaseName, coalesce(x.m, 0) as m, coalesce(x.f, 0) as f from disease d
  left join ({_VERDICT_COUNTS}) x on x.diseaseName = d.diseaseName where d.diseaseID = 1)
select diseaseName, m as number_of_male_treated, f as number_of_female_treated,
  case when m > f then 'male' when f > m then 'female' else 'same' end as more_treated_gender from g
"""


def _company_claims(t, company_id: int) -> DataFrame:
    rows = claim_rows(t).where(F.col("companyID") == company_id)
    return rows.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")


def company_plan_performance(spark: SparkSession, source, company_id: int = 3) -> DataFrame:
    """For one insurer, claimed treatments per plan name, most claimed first."""
    t = as_tables(spark, source)
    g = _company_claims(t, company_id).groupBy("companyID", "companyName", "planName").agg(
        F.count(F.lit(1)).alias("claim_count")
    )
    return g.orderBy(F.desc("claim_count"), "planName")


_COMPANY_CLAIMS = f"""
(select cr.*, d.diseaseName from {S.CLAIM_ROWS} cr join disease d on d.diseaseID = cr.diseaseID where cr.companyID = 3)
"""

COMPANY_PLAN_PERFORMANCE_SQL = f"""
select companyID, companyName, planName, count(*) as claim_count from {_COMPANY_CLAIMS} x
group by companyID, companyName, planName order by claim_count desc, planName
"""


def company_plan_disease_leaders(spark: SparkSession, source, company_id: int = 3) -> DataFrame:
    """For one insurer and each disease, its plan name(s) claimed most for that disease."""
    t = as_tables(spark, source)
    counts = _company_claims(t, company_id).groupBy("companyID", "companyName", "planName", "diseaseName").agg(
        F.count(F.lit(1)).alias("claim_count")
    )
    top = top_levels(counts, ["diseaseName"], "claim_count", 1, rank_col="rnk")
    return top.withColumn("rnk", F.col("rnk").cast("int"))


COMPANY_PLAN_DISEASE_LEADERS_SQL = f"""
with c as (select companyID, companyName, planName, diseaseName, count(*) as claim_count from {_COMPANY_CLAIMS} x
  group by companyID, companyName, planName, diseaseName),
r as (select *, cast(dense_rank() over (partition by diseaseName order by claim_count desc) as integer) as rnk from c)
select * from r where rnk = 1
"""


def company_plan_disease_leaders_corrected(spark: SparkSession, source, company_id: int = 3) -> DataFrame:
    """Every plan of one insurer with its claimed-treatment count and top disease."""
    t = as_tables(spark, source)
    per = _company_claims(t, company_id).groupBy("UIN", "diseaseName").agg(F.count(F.lit(1)).alias("n"))
    per_plan = per.groupBy("UIN").agg(
        F.sum("n").alias("claim_count"), arg_max("diseaseName", "n").alias("diseaseName")
    )
    plans = t.insurance_plan.where(F.col("companyID") == company_id).select("UIN", "planName")
    out = plans.join(per_plan, "UIN", "left").select(
        "UIN", "planName", F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        "diseaseName",
    )
    return out.orderBy(F.desc("claim_count"), "UIN")


COMPANY_PLAN_DISEASE_LEADERS_CORRECTED_SQL = f"""
with c as (select UIN, diseaseName, count(*) as n from {_COMPANY_CLAIMS} x group by UIN, diseaseName),
r as (select *, row_number() over (partition by UIN order by n desc, diseaseName) as rk from c),
p as (select UIN, sum(n) as claim_count, max(case when rk = 1 then diseaseName end) as diseaseName from r group by UIN)
select ip.UIN, ip.planName, cast(coalesce(p.claim_count, 0) as bigint) as claim_count, p.diseaseName
from insurance_plan ip left join p on p.UIN = ip.UIN where ip.companyID = 3
order by claim_count desc, ip.UIN
"""


def _yearly_top_pharmacies(t, disease: str, years: Sequence[int], k: int) -> DataFrame:
    d = t.disease.where(name_is(F.col("diseaseName"), disease)).select("diseaseID")
    rows = scripts(t, in_years(F.col("date"), years)).join(d, "diseaseID", "left_semi")
    counts = rows.groupBy(F.year("date").alias("year"), "diseaseName", "pharmacyName").agg(
        F.count(F.lit(1)).alias("count_of_pharma")
    )
    return top_levels(counts, ["year", "diseaseName"], "count_of_pharma", k)


def top_pharmacies_for_disease(spark: SparkSession, source, disease: str = "Asthma",
                               years: Sequence[int] = (2021, 2022), k: int = 3) -> DataFrame:
    """For a disease and each year, the pharmacy names in the top ``k`` prescription-count levels.

    The procedure returns one result per year; here they are stacked with a ``year`` column.
    """
    return _yearly_top_pharmacies(as_tables(spark, source), disease, years, k)


def top_pharmacies_for_disease_corrected(spark: SparkSession, source, disease: str = "Asthma",
                                         years: Sequence[int] = (2021, 2022), k: int = 3) -> DataFrame:
    """:func:`top_pharmacies_for_disease` flagging pharmacies kept in every given year."""
    top = _yearly_top_pharmacies(as_tables(spark, source), disease, years, k)
    w = Window.partitionBy("diseaseName", "pharmacyName")
    wanted = len(set(int(y) for y in years))
    return top.withColumn("in_all_years", F.size(F.collect_set("year").over(w)) == wanted)


_YEARLY_TOP = f"""
with c as (select cast(year(date) as integer) as year, diseaseName, pharmacyName, count(*) as count_of_pharma
  from {S.SCRIPTS} s where {S.name_is('diseaseName', 'Asthma')} and year(date) in (2021, 2022)
  group by 1, 2, 3),
r as (select *, dense_rank() over (partition by year, diseaseName order by count_of_pharma desc) as rk from c),
k as (select year, diseaseName, pharmacyName, count_of_pharma from r where rk <= 3)
"""

TOP_PHARMACIES_FOR_DISEASE_SQL = _YEARLY_TOP + "select * from k"

TOP_PHARMACIES_FOR_DISEASE_CORRECTED_SQL = _YEARLY_TOP + """
select k.*, count(distinct year) over (partition by diseaseName, pharmacyName) = 2 as in_all_years from k
"""


def insurer_market_recommendation(spark: SparkSession, source, state: str = "VT") -> DataFrame:
    """Whether a state is recommended for a new insurer.

    Per state (every distinct address.state, NULL included): patients living
    there over insurers located there, 0 when either is missing.  A state is
    'Recommended' when its ratio is below the mean over all states; the mean
    is taken before the state filter, and compared exactly
    (``ratio * states < sum of ratios``).
    """
    t = as_tables(spark, source)
    addr = t.address.select("addressID", "state")
    pats = patients(t).groupBy("addressID").agg(F.count(F.lit(1)).alias("pats"))
    homes = addr.join(pats, "addressID", "left").select(
        "state", "pats", F.lit(None).cast("bigint").alias("companyID")
    )
    insurers = (
        t.insurance_plan.select("companyID", F.col("companyAddressID").alias("addressID")).distinct()
        .join(addr, "addressID").select("state", F.lit(0).cast("bigint").alias("pats"), "companyID")
    )
    per_state = homes.unionByName(insurers).groupBy("state").agg(
        F.coalesce(F.sum("pats"), F.lit(0)).alias("patients"), F.count_distinct("companyID").alias("insurers")
    )
    zero = F.col("state").isNull() | (F.col("patients") == 0) | (F.col("insurers") == 0)
    per_state = per_state.select(
        "state",
        F.when(zero, F.lit(Decimal("0")).cast("decimal(18,4)"))
        .otherwise(ratio(F.col("patients"), F.col("insurers"))).alias("insurance_patient_ratio"),
    )
    stats = per_state.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.sum("insurance_patient_ratio").alias("s"))
    ).scalar()
    n, total = stats.getField("n"), stats.getField("s")
    verdict = F.when(F.col("insurance_patient_ratio") * n < total, "Recommended").otherwise("Not Recommended")
    return per_state.withColumn("Reccomendation", verdict).where(code_is(F.col("state"), state))


INSURER_MARKET_RECOMMENDATION_SQL = f"""
with st as (select distinct state from address),
pa as (select a.state, count(*) as n from {S.PATIENTS} p join address a on a.addressID = p.addressID group by a.state),
ins as (select a.state, count(distinct ip.companyID) as n from insurance_plan ip join address a on a.addressID = ip.companyAddressID group by a.state),
r as (select st.state, case when st.state is null or coalesce(pa.n, 0) = 0 or coalesce(ins.n, 0) = 0
    then cast(0 as decimal(18,4)) else {S.ratio('pa.n', 'ins.n')} end as insurance_patient_ratio
  from st left join pa on pa.state is not distinct from st.state left join ins on ins.state is not distinct from st.state)
select state, insurance_patient_ratio,
  case when insurance_patient_ratio * (select count(*) from r) < (select sum(insurance_patient_ratio) from r)
    then 'Recommended' else 'Not Recommended' end as Reccomendation
from r where lower(state) = 'vt'
"""


def pharmacies_stocking(spark: SparkSession, source, product: str = "ROSYARYARLINAN") -> DataFrame:
    """Pharmacies holding a positive quantity of a named product, with their phones."""
    t = as_tables(spark, source)
    m = t.medicine.where(name_is(F.col("productName"), product)).select("medicineID", "productName")
    s = t.stock.where(F.col("quantity") > 0).select("pharmacyID", "medicineID")
    return s.join(m, "medicineID").join(t.pharmacy.select("pharmacyID", "pharmacyName", "phone"), "pharmacyID").select(
        "productName", "pharmacyName", "phone"
    )


PHARMACIES_STOCKING_SQL = f"""
select m.productName, ph.pharmacyName, ph.phone from medicine m join stock s on s.medicineID = m.medicineID
join pharmacy ph on ph.pharmacyID = s.pharmacyID where s.quantity > 0 and {S.name_is('m.productName', 'ROSYARYARLINAN')}
"""


def _cost_lines(t, pharmacy_id: int, year: int) -> DataFrame:
    pres = t.prescription.where(F.col("pharmacyID") == pharmacy_id).select("prescriptionID", "treatmentID")
    tr = t.treatment.where(year_range(F.col("date"), year)).select("treatmentID")
    return (
        pres.join(tr, "treatmentID").join(t.prescription_line, "prescriptionID")
        .join(t.medicine.select("medicineID", "maxPrice"), "medicineID")
    )


def _average_cost(rows: DataFrame, value) -> DataFrame:
    one = rows.agg(F.sum(value).alias("s"), F.count_distinct("prescriptionID").alias("n"))
    avg = F.round(F.try_divide(F.col("s").cast("decimal(30,4)"), F.col("n").cast("decimal(20,0)")), 2)
    return one.select(
        F.when(F.col("n") == 0, F.lit(Decimal("0.00"))).otherwise(avg).cast("decimal(10,2)").alias("average_cost")
    )


def average_prescription_cost(spark: SparkSession, source, pharmacy_id: int = 8, year: int = 2022) -> DataFrame:
    """A pharmacy's summed maximum prices of prescribed lines in a year over its prescriptions.

    As in the plain function, quantities are ignored; 0.00 when there are none.
    """
    t = as_tables(spark, source)
    return _average_cost(_cost_lines(t, pharmacy_id, year), F.col("maxPrice"))


def average_prescription_cost_corrected(spark: SparkSession, source, pharmacy_id: int = 8,
                                        year: int = 2022) -> DataFrame:
    """A pharmacy's mean prescription value in a year, each line priced times its quantity."""
    t = as_tables(spark, source)
    return _average_cost(_cost_lines(t, pharmacy_id, year), F.col("maxPrice") * F.col("quantity"))


def _average_cost_sql(value: str) -> str:
    return f"""
with l as (select pr.prescriptionID, m.maxPrice, pl.quantity from prescription pr
  join treatment t on t.treatmentID = pr.treatmentID join prescription_line pl on pl.prescriptionID = pr.prescriptionID
  join medicine m on m.medicineID = pl.medicineID where pr.pharmacyID = 8 and year(t.date) = 2022),
a as (select cast(round(sum({value}) * 100) as hugeint) as c, count(distinct prescriptionID) as n from l)
select case when n = 0 then cast(0 as decimal(10,2))
  else cast(sign(c) * ((2*abs(c) + n) // (2*n)) * 0.01 as decimal(10,2)) end as average_cost from a
"""


AVERAGE_PRESCRIPTION_COST_SQL = _average_cost_sql("maxPrice")
AVERAGE_PRESCRIPTION_COST_CORRECTED_SQL = _average_cost_sql("maxPrice * quantity")


def top_disease_in_state(spark: SparkSession, source, state: str = "CA", year: int = 2022) -> DataFrame:
    """The disease most treated among residents of a state in a year (ties: first name).

    One row, NULL when there are no such treatments.
    """
    t = as_tables(spark, source)
    g = geo_cases(t, year_range(F.col("date"), year)).where(code_is(F.col("state"), state))
    counts = g.groupBy("diseaseName").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(arg_max("diseaseName", "n").alias("diseaseName"))


TOP_DISEASE_IN_STATE_SQL = f"""
select (select diseaseName from {S.GEO_CASES} g where lower(state) = 'ca' and year(date) = 2022
  group by diseaseName order by count(*) desc, diseaseName limit 1) as diseaseName
"""


def _city_disease_rows(t, city: str, disease_id: int, year: int) -> DataFrame:
    g = geo_cases(t, year_range(F.col("date"), year) & (F.col("diseaseID") == disease_id))
    return g.where(name_is(F.col("city"), city))


def city_disease_count(spark: SparkSession, source, city: str = "Linlinnesdra Springs",
                       disease_id: int = 7, year: int = 2021) -> DataFrame:
    """Treatments of a disease in a year among a city's residents, as text; NULL when none.

    As in the plain function, treatments (not people) are counted.
    """
    t = as_tables(spark, source)
    one = _city_disease_rows(t, city, disease_id, year).agg(F.count(F.lit(1)).alias("n"))
    return one.select(F.nullif(F.col("n"), F.lit(0)).cast("string").alias("count_of_patients"))


def city_disease_count_corrected(spark: SparkSession, source, city: str = "Linlinnesdra Springs",
                                 disease_id: int = 7, year: int = 2021) -> DataFrame:
    """Distinct residents of a city treated for a disease in a year; 0 when none."""
    t = as_tables(spark, source)
    return _city_disease_rows(t, city, disease_id, year).agg(
        F.count_distinct("patientID").alias("count_of_patients")
    )


_CITY_DISEASE_ROWS = f"""
from {S.GEO_CASES} g where {S.name_is('city', 'Linlinnesdra Springs')} and diseaseID = 7 and year(date) = 2021
"""

CITY_DISEASE_COUNT_SQL = f"select cast(nullif(count(*), 0) as varchar) as count_of_patients {_CITY_DISEASE_ROWS}"
CITY_DISEASE_COUNT_CORRECTED_SQL = f"select count(distinct patientID) as count_of_patients {_CITY_DISEASE_ROWS}"


def average_claim_balance(spark: SparkSession, source, company_id: int = 5, year: int = 2022) -> DataFrame:
    """Mean balance of an insurer's claims for treatments in a year, as decimal text; NULL if none."""
    t = as_tables(spark, source)
    rows = claim_rows(t, year_range(F.col("date"), year)).where(F.col("companyID") == company_id)
    one = rows.agg(F.sum("balance").alias("s"), F.count("balance").alias("n"))
    avg = F.round(F.try_divide(F.col("s"), F.col("n").cast("decimal(20,0)")), 2).cast("decimal(11,2)")
    return one.select(avg.cast("string").alias("avg_balance"))


AVERAGE_CLAIM_BALANCE_SQL = f"""
with a as (select cast(sum(balance) * 100 as hugeint) as c, count(balance) as n from {S.CLAIM_ROWS} cr
  where companyID = 5 and year(date) = 2022)
select cast(cast({S.mean('c', 'n', 2, 18)} * 0.01 as decimal(11,2)) as varchar) as avg_balance from a
"""
