"""Declared schemas of the twelve raw tables and their keys and references."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each raw table, columns in stored order.
TABLE_DDL: dict[str, str] = {
    "address": "addressID bigint, city string, state string, added_at timestamp_ntz",
    "person": (
        "personID bigint, personName string, gender string, addressID bigint, "
        "patient struct<patientID: bigint, dob: date>"
    ),
    "disease": "diseaseID bigint, diseaseName string, description string",
    "insurance_plan": (
        "UIN string, planName string, companyID bigint, companyName string, "
        "companyAddressID bigint"
    ),
    "treatment": (
        "treatmentID bigint, date date, patientID bigint, diseaseID bigint, claimID bigint"
    ),
    "claim": "claimID bigint, UIN string, balance decimal(12,2)",
    "pharmacy": "pharmacyID bigint, pharmacyName string, phone string, addressID bigint",
    "medicine": (
        "medicineID bigint, companyName string, productName string, description string, "
        "substanceName string, productType int, taxCriteria string, "
        "hospitalExclusive string, governmentDiscount string, taxImunity string, "
        "maxPrice decimal(12,2)"
    ),
    "stock": "pharmacyID bigint, medicineID bigint, quantity int, discount int",
    "stock_update": (
        "seq bigint, ts timestamp_ntz, pharmacyID bigint, medicineID bigint, quantity int"
    ),
    "prescription": "prescriptionID bigint, treatmentID bigint, pharmacyID bigint",
    "prescription_line": "prescriptionID bigint, medicineID bigint, quantity int",
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

# Key columns per table; prescription_line has no key.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "address": ("addressID",),
    "person": ("personID",),
    "disease": ("diseaseID",),
    "insurance_plan": ("UIN",),
    "treatment": ("treatmentID",),
    "claim": ("claimID",),
    "pharmacy": ("pharmacyID",),
    "medicine": ("medicineID",),
    "stock": ("pharmacyID", "medicineID"),
    "stock_update": ("seq",),
    "prescription": ("prescriptionID",),
}

# (table, referring column, referenced table, referenced key column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("person", "addressID", "address", "addressID"),
    ("pharmacy", "addressID", "address", "addressID"),
    ("insurance_plan", "companyAddressID", "address", "addressID"),
    ("treatment", "patientID", "person", "personID"),
    ("treatment", "diseaseID", "disease", "diseaseID"),
    ("treatment", "claimID", "claim", "claimID"),
    ("claim", "UIN", "insurance_plan", "UIN"),
    ("prescription", "treatmentID", "treatment", "treatmentID"),
    ("prescription", "pharmacyID", "pharmacy", "pharmacyID"),
    ("stock", "pharmacyID", "pharmacy", "pharmacyID"),
    ("stock_update", "pharmacyID", "pharmacy", "pharmacyID"),
    ("stock", "medicineID", "medicine", "medicineID"),
    ("stock_update", "medicineID", "medicine", "medicineID"),
    ("prescription_line", "medicineID", "medicine", "medicineID"),
    ("prescription_line", "prescriptionID", "prescription", "prescriptionID"),
)

# Output logs written by the change pipelines.
PLACES_ADDED_DDL = "placeID bigint, placeName string, placeType string, timeAdded timestamp_ntz"
KEEP_LOG_DDL = "id bigint, medicineID bigint, quantity int"
# Keep_Log as stored: the published columns plus what an incremental run needs
# (the update's seq and stock row, and the quantity it set).
KEEP_LOG_STORED_DDL = KEEP_LOG_DDL + ", seq bigint, pharmacyID bigint, new_quantity int"


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(TABLE_DDL[name])
