"""SQL text shared by the DuckDB restatements that check the reports.

The restatements are written for DuckDB over the raw tables registered
as views under their own names.  They restate each report independently of
the DataFrame code, so a test can compare the two.  Ratios are computed in
integers and only then made decimal, so that rounding is exact half-up.
"""

from __future__ import annotations

PATIENTS = (
    "(select personID as patientID, personName, gender, addressID, patient.dob as dob "
    "from person where patient is not null)"
)

CASES = (
    "(select t.treatmentID, t.date, t.patientID, t.diseaseID, t.claimID, d.diseaseName, "
    f"p.personName, p.gender, p.addressID, p.dob from treatment t "
    f"join disease d on d.diseaseID = t.diseaseID join {PATIENTS} p on p.patientID = t.patientID)"
)

GEO_CASES = f"(select c.*, a.city, a.state from {CASES} c join address a on a.addressID = c.addressID)"

CLAIM_ROWS = (
    "(select t.treatmentID, t.date, t.patientID, t.diseaseID, t.claimID, c.UIN, c.balance, "
    "ip.planName, ip.companyID, ip.companyName from treatment t "
    "join claim c on c.claimID = t.claimID join insurance_plan ip on ip.UIN = c.UIN)"
)

SCRIPTS = (
    "(select pr.prescriptionID, pr.treatmentID, pr.pharmacyID, t.diseaseID, t.patientID, t.date, "
    "d.diseaseName, ph.pharmacyName, ph.addressID from prescription pr "
    "join treatment t on t.treatmentID = pr.treatmentID join disease d on d.diseaseID = t.diseaseID "
    "join pharmacy ph on ph.pharmacyID = pr.pharmacyID)"
)

LINES = (
    "(select pl.prescriptionID, pl.medicineID, pl.quantity, pr.treatmentID, pr.pharmacyID, t.date, "
    "m.companyName as makerName, m.productName, m.substanceName, m.taxCriteria, "
    "m.hospitalExclusive, m.maxPrice, ph.pharmacyName, ph.addressID from prescription_line pl "
    "join prescription pr on pr.prescriptionID = pl.prescriptionID "
    "join treatment t on t.treatmentID = pr.treatmentID "
    "join medicine m on m.medicineID = pl.medicineID "
    "join pharmacy ph on ph.pharmacyID = pr.pharmacyID)"
)

STOCKED = (
    "(select s.pharmacyID, s.medicineID, s.quantity, s.discount, ph.pharmacyName, ph.phone, "
    "m.companyName, m.productName, m.description, m.substanceName, m.productType, m.taxCriteria, "
    "m.hospitalExclusive, m.governmentDiscount, m.taxImunity, m.maxPrice from stock s "
    "join pharmacy ph on ph.pharmacyID = s.pharmacyID join medicine m on m.medicineID = s.medicineID)"
)


def ratio(a: str, b: str, scale: int = 4) -> str:
    """Exact half-up ``a / b`` for non-negative integers, NULL for a zero ``b``."""
    k = 10 ** scale
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"cast(cast((2*{k}*({a}) + ({b})) // (2*nullif({b}, 0)) as decimal(38,0)) * {unit} "
        f"as decimal(18,{scale}))"
    )


def percent(a: str, b: str, scale: int = 2) -> str:
    """Exact half-up ``100 * a / b``."""
    return ratio(f"100*({a})", b, scale)


def mean(total: str, count: str, scale: int = 2, precision: int = 20) -> str:
    """Exact half-up ``total / count`` for an integral total (away from zero if negative)."""
    k = 10 ** scale
    unit = "0." + "0" * (scale - 1) + "1"
    num = f"(2*{k}*abs({total}) + ({count}))"
    return (
        f"cast(sign({total}) * cast({num} // (2*nullif({count}, 0)) as decimal(38,0)) * {unit} "
        f"as decimal({precision},{scale}))"
    )


def fold(x: str) -> str:
    """Case- and accent-folded text for name matching."""
    return f"lower(strip_accents({x}))"


def name_is(x: str, value: str) -> str:
    return f"{fold(x)} = {fold(quote(value))}"


def name_contains(x: str, text: str) -> str:
    return f"contains({fold(x)}, {fold(quote(text))})"


def quote(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"
