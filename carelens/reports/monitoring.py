"""Monitoring reports: spreading diseases, side effects, repeated prescriptions, restocking, late feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import exact_mean, year_range
from carelens.operators.sequence import max_before
from carelens.operators.spreading import partitions_for
from carelens.plans import sql_text as S
from carelens.plans.paths import geo_cases, patients
from carelens.sources.tables import as_tables


def treatment_history(spark: SparkSession, source, output_path: str | None = None) -> DataFrame:
    """Every treatment with its patient, home place, disease, claim, plan and prescribed quantity.

    One row per treatment, with nulls for what is not found; other reports can read it instead of
    repeating the joins.  With ``output_path`` it is also written there as a Parquet table.
    Lines are summed per prescription, and prescriptions per treatment, before the joins.  Patients
    get their home before they meet their treatments, and what adds most columns is joined last,
    so that treatments are moved while their rows are short.  Treatments without a claim stay out
    of the join with claims, where their missing key would bring them all into one task.
    """
    t = as_tables(spark, source)
    person = patients(t).select("patientID", F.col("patientID").alias("personID"), "gender", "dob",
                                F.col("addressID").alias("home_addressID"))
    home = t.address.select(F.col("addressID").alias("home_addressID"), "city", "state")
    patient = person.join(home, "home_addressID", "left")
    claim = t.claim.select("claimID", F.lit(True).alias("found"), "UIN", "balance")
    plan = t.insurance_plan.select("UIN", "planName", "companyID", "companyName")
    lines = t.prescription_line.groupBy("prescriptionID").agg(F.sum("quantity").alias("units"))
    given = t.prescription.join(lines, "prescriptionID", "left").groupBy("treatmentID").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.sum("units").alias("units"))
    claimed = t.treatment.where("claimID is not null").join(claim, "claimID", "left")
    rows = claimed.unionByName(t.treatment.where("claimID is null"), allowMissingColumns=True).join(
        given, "treatmentID", "left").join(patient, "patientID", "left").join(
        t.disease.select("diseaseID", "diseaseName"), "diseaseID", "left").join(plan, "UIN", "left")
    history = rows.select(
        "treatmentID", "date", "patientID", "personID", "gender", "dob", "home_addressID", "city", "state",
        "diseaseID", "diseaseName", "claimID", F.coalesce("found", F.lit(False)).alias("claim_found"), "UIN", "balance",
        "planName", "companyID", "companyName", F.coalesce("prescriptions", F.lit(0)).alias("prescription_count"),
        F.coalesce("units", F.lit(0)).alias("prescribed_quantity"))
    if output_path is None:
        return history
    history.write.parquet(output_path)
    return spark.read.parquet(output_path)


TREATMENT_HISTORY_SQL = """
select t.treatmentID, t.date, t.patientID, p.personID, p.gender, p.patient.dob as dob, p.addressID as home_addressID,
  a.city, a.state, t.diseaseID, d.diseaseName, t.claimID, c.claimID is not null as claim_found, c.UIN, c.balance,
  ip.planName, ip.companyID, ip.companyName,
  (select count(*) from prescription pr where pr.treatmentID = t.treatmentID) as prescription_count,
  cast(coalesce((select sum(pl.quantity) from prescription pr join prescription_line pl using (prescriptionID)
    where pr.treatmentID = t.treatmentID), 0) as bigint) as prescribed_quantity
from treatment t left join person p on p.personID = t.patientID and p.patient is not null
left join address a on a.addressID = p.addressID left join disease d on d.diseaseID = t.diseaseID
left join claim c on c.claimID = t.claimID left join insurance_plan ip on ip.UIN = c.UIN
"""


def disease_spread_by_state(spark: SparkSession, source, k: float = 2) -> DataFrame:
    """Monthly treatments per patient state and disease against the twelve months before.

    ``unusual`` marks a count above the baseline's mean plus ``k`` standard deviations.  The
    baseline is null while the tables do not reach back twelve months.
    """
    t = as_tables(spark, source)
    cases = geo_cases(t, F.col("date").isNotNull()).select(
        F.upper(F.trim("state")).alias("state"), "diseaseID", "diseaseName", F.trunc("date", "month").alias("month"))
    counts = cases.groupBy("state", "diseaseID", "diseaseName", "month").agg(F.count(F.lit(1)).alias("treatment_count"))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("state", "diseaseID").orderBy(number).rangeBetween(-12, -1)
    n = F.col("treatment_count")
    total, squares = (F.coalesce(F.sum(x).over(year), F.lit(0)) for x in (n, n * n))
    complete = number - 12 >= counts.agg(F.min(number)).scalar()
    found = counts.withColumn("total", F.when(complete, total)).withColumn("spread", 12 * squares - F.col("total") ** 2)
    above = 12 * n - F.col("total")  # whole numbers: twelve times the distance from the mean
    unusual = (above > 0) & (above * above > k * k * F.col("spread"))
    return found.select(
        "state", "diseaseID", "month", "diseaseName", "treatment_count", (F.col("total") / 12).alias("baseline_mean"),
        (F.sqrt("spread") / 12).alias("baseline_stddev"), F.coalesce(unusual, F.lit(False)).alias("unusual"))


DISEASE_SPREAD_BY_STATE_SQL = f"""
with c as (select upper(trim(state)) as state, diseaseID, diseaseName, cast(date_trunc('month', date) as date) as month,
  count(*) as n from {S.GEO_CASES} g where date is not null group by all),
b as (select c.*, (select coalesce(sum(e.n), 0) from c e where e.state is not distinct from c.state
    and e.diseaseID = c.diseaseID and e.month < c.month and e.month >= c.month - interval 12 month) as s,
  (select coalesce(sum(e.n * e.n), 0) from c e where e.state is not distinct from c.state
    and e.diseaseID = c.diseaseID and e.month < c.month and e.month >= c.month - interval 12 month) as q,
  c.month - interval 12 month >= (select min(month) from c) as complete from c)
select state, diseaseID, month, diseaseName, n as treatment_count, case when complete then s / 12.0::double end as baseline_mean,
  case when complete then sqrt((12 * q - s * s)::double) / 12 end as baseline_stddev,
  complete and 12 * n > s and (12 * n - s) * (12 * n - s) > 4 * (12 * q - s * s) as unusual from b
"""


def _medicine_dates(t, lines: DataFrame, parts: int, *columns: str) -> DataFrame:
    """Dated treatments with each medicine that their prescriptions list in ``lines``, once per prescription.

    Every join and the removal of repeated lines run in ``parts`` partitions.
    """
    listed = lines.select("prescriptionID", "medicineID").repartition(parts, "prescriptionID").distinct()
    dated = t.treatment.where("date is not null").select("treatmentID", "patientID", "date", *columns)
    given = t.prescription.select("prescriptionID", "treatmentID").repartition(parts, "treatmentID").join(
        dated.repartition(parts, "treatmentID"), "treatmentID")
    return listed.join(given.repartition(parts, "prescriptionID"), "prescriptionID")


def substance_side_effect_signals(spark: SparkSession, source, days: int = 365) -> DataFrame:
    """Per substance and disease, patients first treated for the disease after and before first getting the substance.

    Only first dates at most ``days`` apart count.  A ratio well above 1 is a signal to look into.
    A patient's dates are reduced to one per substance and one per disease before they meet;
    one shuffle by patient serves both that and the join.  Lines without a known substance are
    left out before any shuffle, and the shuffles carry ids instead of names.  The medicines are
    broadcast: their number does not grow with patients and prescriptions.
    """
    t = as_tables(spark, source)
    parts = partitions_for(t.prescription_line)
    substance = F.upper("substanceName")
    known = F.broadcast(t.medicine.select("medicineID", substance.alias("substance")).where("substance != 'NC/NI'"))
    lines = t.prescription_line.join(known, "medicineID", "left_semi")
    got = _medicine_dates(t, lines, parts).select("patientID", "medicineID", "date").repartition(
        parts, "patientID").join(known, "medicineID").groupBy("patientID", "substance").agg(F.min("date").alias("got"))
    fell = t.treatment.where("date is not null").join(t.disease, "diseaseID", "left_semi").select(
        "patientID", "diseaseID", "date").repartition(parts, "patientID").groupBy(
        "patientID", "diseaseID").agg(F.min("date").alias("fell"))
    later = F.date_diff("fell", "got")
    near = got.join(fell, "patientID").where(later.between(-days, days) & (later != 0))
    pairs = near.groupBy("substance", "diseaseID").agg(
        F.count_if(later > 0).alias("after_count"), F.count_if(later < 0).alias("before_count"))
    return pairs.join(t.disease.select("diseaseID", "diseaseName").distinct(), "diseaseID").select(
        "substance", "diseaseID", "diseaseName", "after_count", "before_count",
        F.try_divide("after_count", "before_count").alias("sequence_ratio"))


SUBSTANCE_SIDE_EFFECT_SIGNALS_SQL = """
with g as (select t.patientID, upper(m.substanceName) as substance, min(t.date) as got from prescription_line pl
  join medicine m using (medicineID) join prescription pr using (prescriptionID) join treatment t using (treatmentID)
  where upper(m.substanceName) <> 'NC/NI' and t.date is not null group by all),
f as (select t.patientID, d.diseaseID, d.diseaseName, min(t.date) as fell from treatment t join disease d using (diseaseID)
  where t.date is not null group by all)
select substance, diseaseID, diseaseName, count(*) filter (where fell > got) as after_count,
  count(*) filter (where fell < got) as before_count,
  count(*) filter (where fell > got) / nullif(count(*) filter (where fell < got), 0) as sequence_ratio
from g join f using (patientID) where abs(fell - got) between 1 and 365 group by all
"""


def repeat_prescription_medicines(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Per disease, medicines prescribed again to a patient within ``days`` of an earlier prescription.

    Prescriptions are counted per patient, medicine, date and disease first, so the
    window over a patient's dates is bounded by the calendar.  One shuffle by patient and
    medicine serves that count, the window and the count per patient.
    """
    t = as_tables(spark, source)
    parts = partitions_for(t.prescription_line)
    per_day = _medicine_dates(t, t.prescription_line, parts, "diseaseID").repartition(parts, "patientID", "medicineID").groupBy(
        "patientID", "medicineID", "diseaseID", "date").agg(F.count(F.lit(1)).alias("n"))
    recent = Window.partitionBy("patientID", "medicineID").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    repeats = per_day.withColumn("earlier", F.count(F.lit(1)).over(recent)).where("earlier > 0")
    per_patient = repeats.groupBy("diseaseID", "medicineID", "patientID").agg(F.sum("n").alias("n"))
    found = per_patient.groupBy("diseaseID", "medicineID").agg(
        F.sum("n").alias("repeat_count"), F.count(F.lit(1)).alias("patient_count"))
    return found.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID").join(
        t.medicine.select("medicineID", "productName"), "medicineID").select(
        "diseaseID", "medicineID", "diseaseName", "productName", "repeat_count", "patient_count")


REPEAT_PRESCRIPTION_MEDICINES_SQL = """
with r as (select distinct pr.prescriptionID, pl.medicineID, t.patientID, t.date, t.diseaseID from prescription_line pl
  join prescription pr using (prescriptionID) join treatment t using (treatmentID) where t.date is not null)
select r.diseaseID, r.medicineID, d.diseaseName, m.productName, count(distinct r.prescriptionID) as repeat_count,
  count(distinct r.patientID) as patient_count
from r join r e on e.patientID = r.patientID and e.medicineID = r.medicineID and r.date - e.date between 1 and 30
join disease d on d.diseaseID = r.diseaseID join medicine m on m.medicineID = r.medicineID group by all
"""


def pharmacy_restock_list(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Medicines of which a pharmacy's prescriptions of ``year`` needed more than it holds now.

    What it holds is the quantity of the latest stock update, else that of the stock row; a
    medicine without a stock row counts as 0 and is marked as not stocked.
    """
    t = as_tables(spark, source)
    keys = ["pharmacyID", "medicineID"]
    treated = t.treatment.where(year_range(F.col("date"), year)).select("treatmentID")
    needed = t.prescription_line.join(t.prescription.join(treated, "treatmentID"), "prescriptionID").groupBy(*keys).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("prescribed_units")).where("prescribed_units > 0")
    newest = t.stock_update.where("quantity is not null").groupBy(*keys).agg(F.max_by("quantity", "seq").alias("updated"))
    held = t.stock.select(*keys, "quantity").join(newest, keys, "left").select(
        *keys, F.coalesce("updated", "quantity").alias("held"), F.lit(True).alias("stocked"))
    on_hand = F.coalesce("held", F.lit(0))
    return needed.join(held, keys, "left").where(F.col("prescribed_units") > on_hand).join(
        t.pharmacy.select("pharmacyID", "pharmacyName"), "pharmacyID").join(
        t.medicine.select("medicineID", "productName"), "medicineID").select(
        *keys, "pharmacyName", "productName", "prescribed_units", on_hand.alias("units_on_hand"),
        F.coalesce("stocked", F.lit(False)).alias("stocked"), (F.col("prescribed_units") - on_hand).alias("shortfall"))


PHARMACY_RESTOCK_LIST_SQL = """
with n as (select pr.pharmacyID, pl.medicineID, cast(coalesce(sum(pl.quantity), 0) as bigint) as units from prescription_line pl
  join prescription pr using (prescriptionID) join treatment t using (treatmentID) where year(t.date) = 2022 group by all),
u as (select pharmacyID, medicineID, arg_max(quantity, seq) as q from stock_update where quantity is not null group by all),
h as (select n.*, s.medicineID is not null as stocked, case when s.medicineID is null then 0 else coalesce(u.q, s.quantity) end as held
  from n left join stock s on s.pharmacyID = n.pharmacyID and s.medicineID = n.medicineID
  left join u on u.pharmacyID = n.pharmacyID and u.medicineID = n.medicineID)
select h.pharmacyID, h.medicineID, ph.pharmacyName, m.productName, units as prescribed_units, held as units_on_hand, stocked,
  units - held as shortfall
from h join pharmacy ph on ph.pharmacyID = h.pharmacyID join medicine m on m.medicineID = h.medicineID where units > held
"""


def claim_balance_by_plan_year(spark: SparkSession, source) -> DataFrame:
    """Per insurance plan and treatment year: claims, their total and mean balance, zero and negative ones.

    A claim counts once, in the year of its earliest dated treatment; without one, the year is null.
    """
    t = as_tables(spark, source)
    year = t.treatment.where("claimID is not null").groupBy("claimID").agg(F.year(F.min("date")).alias("treatment_year"))
    rows = t.claim.join(year, "claimID").join(t.insurance_plan.select("UIN", "planName", "companyName"), "UIN")
    balance = F.col("balance")
    return rows.groupBy("UIN", "treatment_year", "planName", "companyName").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum(balance).cast("decimal(22,2)").alias("total_balance"),
        exact_mean(F.sum(balance), F.count(balance), 2, 12).alias("mean_balance"),
        F.count_if(balance == 0).alias("zero_balance_count"), F.count_if(balance < 0).alias("negative_balance_count"))


CLAIM_BALANCE_BY_PLAN_YEAR_SQL = """
with y as (select claimID, cast(year(min(date)) as integer) as treatment_year from treatment group by claimID),
g as (select UIN, treatment_year, planName, companyName, count(*) as claim_count, sum(balance) as total, count(balance) as n,
    cast(sum(balance) * 100 as hugeint) as c, count(*) filter (where balance = 0) as zero,
    count(*) filter (where balance < 0) as negative
  from claim join y using (claimID) join insurance_plan using (UIN) group by all)
select UIN, treatment_year, planName, companyName, claim_count, cast(total as decimal(22,2)) as total_balance,
  cast(case when n > 0 then sign(c) * ((2 * abs(c) + n) // (2 * n)) * 0.01 end as decimal(12,2)) as mean_balance,
  zero as zero_balance_count, negative as negative_balance_count from g
"""


def _microseconds(timestamp: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    since = f"cast({timestamp} - timestamp_ntz'1970-01-01 00:00:00' as interval second)"
    return F.expr(f"cast(cast({since} as decimal(20,6)) * 1000000 as bigint)")


def stock_update_lag(spark: SparkSession, source) -> DataFrame:
    """Per pharmacy, how far its stock updates lie behind the latest one that it had sent before.

    Repeated deliveries count once.  A pharmacy with a large share of the feed is
    spread over several tasks.
    """
    t = as_tables(spark, source)
    once = t.stock_update.groupBy("seq").agg(F.first("pharmacyID").alias("pharmacyID"), F.first(_microseconds("ts")).alias("at"))
    lag = F.greatest(F.coalesce(F.col("latest") - F.col("at"), F.lit(0)), F.lit(0))
    lags = max_before(once, ["pharmacyID"], "seq", "at", "latest").select("pharmacyID", lag.alias("lag"))
    return lags.groupBy("pharmacyID").agg(
        F.count(F.lit(1)).alias("update_count"), F.count_if(F.col("lag") > 0).alias("late_count"),
        (F.sum("lag") / (F.count(F.lit(1)) * 1e6)).alias("mean_lag_seconds"), (F.max("lag") / 1e6).alias("max_lag_seconds"))


STOCK_UPDATE_LAG_SQL = """
with u as (select distinct on (seq) seq, pharmacyID, epoch_us(ts) as sent from stock_update order by seq),
l as (select pharmacyID, greatest(coalesce(max(sent) over (partition by pharmacyID order by seq
  rows between unbounded preceding and 1 preceding) - sent, 0), 0) as lag from u)
select pharmacyID, count(*) as update_count, count(*) filter (where lag > 0) as late_count,
  sum(lag)::double / (count(*) * 1e6::double) as mean_lag_seconds, max(lag)::double / 1e6::double as max_lag_seconds
from l group by pharmacyID
"""
