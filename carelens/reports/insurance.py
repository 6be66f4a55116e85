"""Insurance reports: claims per plan and insurer, most and least claimed plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators.ranking import arg_max, arg_min
from carelens.plans import sql_text as S
from carelens.plans.paths import claim_rows
from carelens.sources.tables import as_tables


def plan_extremes_by_disease(spark: SparkSession, source) -> DataFrame:
    """Per disease, the plan name claimed most and the one claimed least (ties: first name)."""
    t = as_tables(spark, source)
    rows = claim_rows(t).join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
    counts = rows.groupBy("diseaseName", "planName").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("diseaseName").agg(
        arg_max("planName", "n").alias("most_claimed_plan"),
        arg_min("planName", "n").alias("least_claimed_plan"),
    )


PLAN_EXTREMES_BY_DISEASE_SQL = f"""
with c as (select d.diseaseName, cr.planName, count(*) as n from {S.CLAIM_ROWS} cr
  join disease d on d.diseaseID = cr.diseaseID group by d.diseaseName, cr.planName),
r as (select *, row_number() over (partition by diseaseName order by n desc, planName) as m,
  row_number() over (partition by diseaseName order by n, planName) as l from c)
select diseaseName, max(case when m = 1 then planName end) as most_claimed_plan,
  max(case when l = 1 then planName end) as least_claimed_plan from r group by diseaseName
"""


def plan_claim_counts(spark: SparkSession, source) -> DataFrame:
    """Claimed treatments per (plan name, insurer name)."""
    t = as_tables(spark, source)
    return claim_rows(t).groupBy("planName", "companyName").agg(F.count(F.lit(1)).alias("treatment_count"))


PLAN_CLAIM_COUNTS_SQL = f"""
select planName, companyName, count(*) as treatment_count from {S.CLAIM_ROWS} cr group by planName, companyName
"""


def _claimed_plans(t) -> DataFrame:
    return t.claim.select("UIN").join(t.insurance_plan.select("UIN", "planName", "companyName"), "UIN")


def plan_extremes_by_company(spark: SparkSession, source) -> DataFrame:
    """Per insurer, the alphabetically last and first names among its claimed plans.

    The plain form labels them most and least claimed although counts play no part.
    """
    t = as_tables(spark, source)
    plans = t.insurance_plan.join(t.claim.select("UIN").distinct(), "UIN", "left_semi")
    return plans.groupBy("companyName").agg(
        F.max("planName").alias("most_claimed_plan"), F.min("planName").alias("least_claimed_plan")
    )


PLAN_EXTREMES_BY_COMPANY_SQL = """
select ip.companyName, max(ip.planName) as most_claimed_plan, min(ip.planName) as least_claimed_plan
from insurance_plan ip join claim c on c.UIN = ip.UIN group by ip.companyName
"""


def plan_extremes_by_company_corrected(spark: SparkSession, source) -> DataFrame:
    """Per insurer, its most and least claimed plan names by claim count (ties: first name)."""
    t = as_tables(spark, source)
    counts = _claimed_plans(t).groupBy("companyName", "planName").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("companyName").agg(
        arg_max("planName", "n").alias("most_claimed_plan"),
        arg_min("planName", "n").alias("least_claimed_plan"),
    )


PLAN_EXTREMES_BY_COMPANY_CORRECTED_SQL = """
with c as (select ip.companyName, ip.planName, count(*) as n from claim c join insurance_plan ip on ip.UIN = c.UIN
  group by ip.companyName, ip.planName),
r as (select *, row_number() over (partition by companyName order by n desc, planName) as m,
  row_number() over (partition by companyName order by n, planName) as l from c)
select companyName, max(case when m = 1 then planName end) as most_claimed_plan,
  max(case when l = 1 then planName end) as least_claimed_plan from r group by companyName
"""


def most_and_least_claimed_plans(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """Plans within the top ``k`` or bottom ``k`` claim-count levels across all plans.

    Counts are taken per plan first, so the global ranking windows see one row
    per plan (a table of fixed size), not claim rows.
    """
    t = as_tables(spark, source)
    counts = claim_rows(t).groupBy("UIN", "planName", "companyName").agg(F.count(F.lit(1)).alias("total_claim"))
    top = F.dense_rank().over(Window.orderBy(F.desc("total_claim")))
    bottom = F.dense_rank().over(Window.orderBy(F.asc("total_claim")))
    ranked = counts.withColumn("_t", top).withColumn("_b", bottom)
    category = F.when(F.col("_t") <= k, "most_claimed_plan").when(F.col("_b") <= k, "least_claimed_plan")
    return ranked.select("planName", "companyName", "total_claim", category.alias("category")).where(
        F.col("category").isNotNull()
    )


MOST_AND_LEAST_CLAIMED_PLANS_SQL = f"""
with plans as (select any_value(planName) as planName, any_value(companyName) as companyName, count(*) as total_claim
  from {S.CLAIM_ROWS} cr group by UIN),
levels as (select list(distinct total_claim order by total_claim) as l from plans)
select planName, companyName, total_claim,
  if(total_claim >= l[greatest(len(l) - 2, 1)], 'most_claimed_plan', 'least_claimed_plan') as category
from plans, levels where total_claim >= l[greatest(len(l) - 2, 1)] or total_claim <= l[least(3, len(l))]
"""
