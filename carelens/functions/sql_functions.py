"""The lookups and procedures as Spark SQL functions.

:func:`register` puts the raw tables up as temporary views and defines
temporary SQL functions over them, so analysts can call them from SQL:

    SELECT average_prescription_cost(8, 2022);
    SELECT pharmacyID, average_prescription_cost(pharmacyID, 2022) FROM pharmacy;
    SELECT * FROM company_plan_performance(3);

Scalar functions are scalar subqueries over the views; called with column
arguments they become correlated subqueries, which Catalyst rewrites into
joins with an aggregate, so they are not run once per row.  Table functions
return the same rows as the DataFrame reports of the same name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from carelens.sources.tables import as_tables

_PATIENT = "p.patient IS NOT NULL"


def _in_year(col: str, year: str) -> str:
    return f"{col} >= make_date({year}, 1, 1) AND {col} < make_date({year} + 1, 1, 1)"


def _definitions(v: str) -> list[str]:
    """CREATE statements; ``v`` prefixes every view name."""
    geo = (
        f"{v}treatment t JOIN {v}disease d ON d.diseaseID = t.diseaseID "
        f"JOIN {v}person p ON p.personID = t.patientID AND {_PATIENT} "
        f"JOIN {v}address a ON a.addressID = p.addressID"
    )
    claims = (
        f"{v}treatment t JOIN {v}claim c ON c.claimID = t.claimID "
        f"JOIN {v}insurance_plan ip ON ip.UIN = c.UIN"
    )
    cost_rows = (
        f"{v}prescription pr JOIN {v}treatment t ON t.treatmentID = pr.treatmentID "
        f"JOIN {v}prescription_line pl ON pl.prescriptionID = pr.prescriptionID "
        f"JOIN {v}medicine m ON m.medicineID = pl.medicineID"
    )

    def cost(name: str, value: str) -> str:
        n = "count(DISTINCT pr.prescriptionID)"
        return f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(pharmacy_id BIGINT, in_year INT)
RETURNS DECIMAL(10,2)
RETURN (SELECT CASE WHEN {n} = 0 THEN CAST(0 AS DECIMAL(10,2))
  ELSE CAST(round(try_divide(CAST(sum({value}) AS DECIMAL(30,4)), CAST({n} AS DECIMAL(20,0))), 2) AS DECIMAL(10,2)) END
  FROM {cost_rows}
  WHERE pr.pharmacyID = pharmacy_id AND {_in_year('t.date', 'in_year')})"""

    return [
        cost("average_prescription_cost", "m.maxPrice"),
        cost("average_prescription_cost_corrected", "m.maxPrice * pl.quantity"),
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_disease_in_state(state_code STRING, in_year INT)
RETURNS STRING
RETURN (SELECT min_by(diseaseName, struct(-n, diseaseName)) FROM (
  SELECT d.diseaseName, count(*) AS n FROM {geo}
  WHERE lower(a.state) = lower(state_code) AND {_in_year('t.date', 'in_year')}
  GROUP BY d.diseaseName))""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_disease_count(city_name STRING, disease_id BIGINT, in_year INT)
RETURNS STRING
RETURN (SELECT CAST(nullif(count(*), 0) AS STRING) FROM {geo}
  WHERE collate(a.city, 'UNICODE_CI_AI') = city_name AND t.diseaseID = disease_id
  AND {_in_year('t.date', 'in_year')})""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION average_claim_balance(company_id BIGINT, in_year INT DEFAULT 2022)
RETURNS STRING
RETURN (SELECT CAST(CAST(round(try_divide(sum(c.balance), CAST(count(c.balance) AS DECIMAL(20,0))), 2)
  AS DECIMAL(11,2)) AS STRING) FROM {claims}
  WHERE ip.companyID = company_id AND {_in_year('t.date', 'in_year')})""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION company_plan_performance(company_id BIGINT)
RETURNS TABLE (companyID BIGINT, companyName STRING, planName STRING, claim_count BIGINT)
RETURN SELECT ip.companyID, ip.companyName, ip.planName, count(*) AS n FROM {claims}
  JOIN {v}disease d ON d.diseaseID = t.diseaseID
  WHERE ip.companyID = company_id GROUP BY ip.companyID, ip.companyName, ip.planName ORDER BY n DESC, planName""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION company_plan_disease_leaders(company_id BIGINT)
RETURNS TABLE (companyID BIGINT, companyName STRING, planName STRING, diseaseName STRING, claim_count BIGINT, rnk INT)
RETURN SELECT companyID, companyName, planName, diseaseName, n, place FROM (
  SELECT ip.companyID, ip.companyName, ip.planName, d.diseaseName, count(*) AS n,
    dense_rank() OVER (PARTITION BY d.diseaseName ORDER BY count(*) DESC) AS place
  FROM {claims} JOIN {v}disease d ON d.diseaseID = t.diseaseID
  WHERE ip.companyID = company_id GROUP BY ip.companyID, ip.companyName, ip.planName, d.diseaseName)
  WHERE place = 1""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION insurer_market_recommendation(state_code STRING)
RETURNS TABLE (state STRING, insurance_patient_ratio DECIMAL(18,4), Reccomendation STRING)
RETURN SELECT state, ratio, CASE WHEN ratio * states < total THEN 'Recommended' ELSE 'Not Recommended' END FROM (
  SELECT state, ratio, count(*) OVER () AS states, sum(ratio) OVER () AS total FROM (
    SELECT h.state, CAST(coalesce(round(try_divide(CAST(h.n AS DECIMAL(20,0)), CAST(i.n AS DECIMAL(20,0))), 4), 0)
      AS DECIMAL(18,4)) AS ratio
    FROM (SELECT a.state, count(p.personID) AS n FROM {v}address a
        LEFT JOIN {v}person p ON p.addressID = a.addressID AND {_PATIENT} GROUP BY a.state) h
    LEFT JOIN (SELECT a.state, count(DISTINCT ip.companyID) AS n FROM {v}insurance_plan ip
        JOIN {v}address a ON a.addressID = ip.companyAddressID GROUP BY a.state) i ON i.state = h.state))
  WHERE lower(state) = lower(state_code)""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION disease_claim_status(disease_id BIGINT)
RETURNS TABLE (claim_status STRING)
RETURN SELECT CASE WHEN coalesce(sum(CASE WHEN is_mine THEN n END), 0) * count(*) > sum(n)
    THEN 'claimed higher than average' ELSE 'claimed lower than average' END
  FROM (SELECT d.diseaseID = disease_id AS is_mine, count(pairs.claimID) AS n FROM {v}disease d
    LEFT JOIN (SELECT DISTINCT t.diseaseID, t.claimID FROM {v}treatment t
      JOIN {v}claim c ON c.claimID = t.claimID) pairs ON pairs.diseaseID = d.diseaseID
    GROUP BY d.diseaseID)""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION disease_gender_verdict(disease_id BIGINT)
RETURNS TABLE (diseaseName STRING, number_of_male_treated BIGINT, number_of_female_treated BIGINT,
  more_treated_gender STRING)
RETURN SELECT diseaseName, m, f, CASE WHEN m > f THEN 'male' WHEN f > m THEN 'female' ELSE 'same' END
  FROM (SELECT d.diseaseName, count_if(lower(p.gender) = 'male') AS m, count_if(lower(p.gender) = 'female') AS f
    FROM {v}treatment t JOIN {v}disease d ON d.diseaseID = t.diseaseID
    JOIN {v}person p ON p.personID = t.patientID AND {_PATIENT}
    WHERE t.diseaseID = disease_id GROUP BY d.diseaseName)
  WHERE m > 0 AND f > 0""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION pharmacies_stocking(product STRING)
RETURNS TABLE (productName STRING, pharmacyName STRING, phone STRING)
RETURN SELECT m.productName, ph.pharmacyName, ph.phone FROM {v}stock s
  JOIN {v}medicine m ON m.medicineID = s.medicineID JOIN {v}pharmacy ph ON ph.pharmacyID = s.pharmacyID
  WHERE s.quantity > 0 AND collate(m.productName, 'UNICODE_CI_AI') = product""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_pharmacies_for_disease(disease STRING, first_year INT DEFAULT 2021,
  last_year INT DEFAULT 2022, k INT DEFAULT 3)
RETURNS TABLE (year INT, diseaseName STRING, pharmacyName STRING, count_of_pharma BIGINT)
RETURN SELECT year, diseaseName, pharmacyName, n FROM (
  SELECT year, diseaseName, pharmacyName, n,
    dense_rank() OVER (PARTITION BY year, diseaseName ORDER BY n DESC) AS rk
  FROM (SELECT year(t.date) AS year, d.diseaseName, ph.pharmacyName, count(*) AS n
    FROM {v}prescription pr JOIN {v}treatment t ON t.treatmentID = pr.treatmentID
    JOIN {v}disease d ON d.diseaseID = t.diseaseID JOIN {v}pharmacy ph ON ph.pharmacyID = pr.pharmacyID
    WHERE collate(d.diseaseName, 'UNICODE_CI_AI') = disease
      AND t.date >= make_date(first_year, 1, 1) AND t.date < make_date(last_year + 1, 1, 1)
    GROUP BY year(t.date), d.diseaseName, ph.pharmacyName))
  WHERE rk <= k""",
    ]


FUNCTION_NAMES = (
    "average_prescription_cost", "average_prescription_cost_corrected", "top_disease_in_state",
    "city_disease_count", "average_claim_balance", "company_plan_performance", "disease_claim_status",
    "disease_gender_verdict", "pharmacies_stocking", "top_pharmacies_for_disease", "company_plan_disease_leaders",
    "insurer_market_recommendation",
)


def register(spark: SparkSession, source, view_prefix: str = "") -> None:
    """Register the raw tables as views (``view_prefix`` + name) and the SQL functions over them."""
    as_tables(spark, source).register_views(view_prefix)
    for statement in _definitions(view_prefix):
        spark.sql(statement)
