"""The recurring join paths, as DataFrames over a :class:`HealthTables` bundle.

Every join here is an inner equi-join.  The fixed dimension tables (disease,
medicine, insurance_plan) are small enough that Spark's size-checked
broadcast (``autoBroadcastJoinThreshold`` and AQE's runtime statistics) picks
them up without a hint; the growing tables (person, address, claim,
prescription, stock) are left to the planner so that a sort-merge join with
AQE skew splitting takes over when they are large.

``treatment_filter`` is applied to the fact before any join, so a date
window reaches the treatment Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.sources.tables import HealthTables


def patients(t: HealthTables) -> DataFrame:
    """Persons with a patient record: patientID, personName, gender, addressID, dob."""
    p = t.person
    return p.where(p.patient.isNotNull()).select(
        F.col("personID").alias("patientID"),
        "personName",
        "gender",
        "addressID",
        F.col("patient.dob").alias("dob"),
    )


def _treatments(t: HealthTables, treatment_filter: Column | None) -> DataFrame:
    tr = t.treatment
    return tr if treatment_filter is None else tr.where(treatment_filter)


def patient_treatments(t: HealthTables, treatment_filter: Column | None = None) -> DataFrame:
    """Treatments joined to their patient (no disease join)."""
    return _treatments(t, treatment_filter).join(patients(t), "patientID")


def cases(t: HealthTables, treatment_filter: Column | None = None) -> DataFrame:
    """Treatments joined to their disease and their patient."""
    return (
        _treatments(t, treatment_filter)
        .join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
        .join(patients(t), "patientID")
    )


def geo_cases(t: HealthTables, treatment_filter: Column | None = None) -> DataFrame:
    """``cases`` plus the patient's home address (city, state)."""
    return cases(t, treatment_filter).join(
        t.address.select("addressID", "city", "state"), "addressID"
    )


def claim_rows(t: HealthTables, treatment_filter: Column | None = None) -> DataFrame:
    """Treatments joined to their claim row and the claim's plan (exact UIN match).

    Columns: treatment columns, UIN, balance, planName, companyID, companyName.
    """
    plan = t.insurance_plan.select("UIN", "planName", "companyID", "companyName")
    return (
        _treatments(t, treatment_filter)
        .join(t.claim.select("claimID", "UIN", "balance"), "claimID")
        .join(plan, "UIN")
    )


def scripts(t: HealthTables, treatment_filter: Column | None = None) -> DataFrame:
    """Prescriptions joined to treatment, disease and the dispensing pharmacy."""
    tr = _treatments(t, treatment_filter).select("treatmentID", "diseaseID", "patientID", "date")
    return (
        t.prescription.join(tr, "treatmentID")
        .join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
        .join(t.pharmacy.select("pharmacyID", "pharmacyName", "addressID"), "pharmacyID")
    )


def lines(t: HealthTables, treatment_filter: Column | None = None) -> DataFrame:
    """Prescription lines joined to prescription, treatment, medicine and pharmacy.

    Every line row counts, full repeats included.  The medicine columns keep
    their names except ``companyName``, renamed ``makerName`` (the manufacturer).
    """
    tr = _treatments(t, treatment_filter).select("treatmentID", "date")
    med = t.medicine.select(
        "medicineID", F.col("companyName").alias("makerName"), "productName",
        "substanceName", "taxCriteria", "hospitalExclusive", "maxPrice",
    )
    pres = t.prescription.select("prescriptionID", "treatmentID", "pharmacyID")
    return (
        t.prescription_line.join(pres, "prescriptionID")
        .join(tr, "treatmentID")
        .join(med, "medicineID")
        .join(t.pharmacy.select("pharmacyID", "pharmacyName", "addressID"), "pharmacyID")
    )


def stocked(t: HealthTables) -> DataFrame:
    """Stock rows joined to their pharmacy and medicine.

    The stock ``quantity`` keeps its name; the medicine's manufacturer is
    ``companyName`` as in the medicine table.
    """
    return t.stock.join(
        t.pharmacy.select("pharmacyID", "pharmacyName", "phone"), "pharmacyID"
    ).join(t.medicine, "medicineID")
