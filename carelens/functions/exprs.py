"""Column expressions: ratios, date windows, name matching, bands and cohorts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation for name parameters: ignores case and accents, spaces count.
NAME_COLLATION = "UNICODE_CI_AI"


def ratio(num: Column, den: Column, scale: int = 4) -> Column:
    """``num / den`` rounded half up to ``scale`` places; NULL for a zero divisor.

    Counts are divided as exact decimals (18 fractional digits) before the
    single rounding, so no float error reaches the result.
    """
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal(18,{scale})")


def percent(num: Column, den: Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` places."""
    return ratio(num * F.lit(100), den, scale)


def exact_mean(total: Column, count: Column, scale: int = 2, precision: int = 20) -> Column:
    """``total / count`` for a decimal or integral total, rounded once."""
    q = F.try_divide(total.cast("decimal(22,2)"), count.cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def cents(x: Column) -> Column:
    """Multiply by 0.01 exactly (a decimal literal, never a double)."""
    return x * F.lit(Decimal("0.01"))


def year_range(col: Column, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a range that reaches the Parquet scan."""
    return (col >= F.lit(_dt.date(year, 1, 1))) & (col < F.lit(_dt.date(year + 1, 1, 1)))


def in_years(col: Column, years: Iterable[int]) -> Column:
    """``col`` falls in one of the calendar years."""
    cond = None
    for y in years:
        c = year_range(col, int(y))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def date_between(col: Column, start: str | _dt.date, end: str | _dt.date) -> Column:
    """Inclusive date window."""
    return col.between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def name_is(col: Column, value: str) -> Column:
    """Equality ignoring case and accents; spaces count."""
    return F.collate(col, NAME_COLLATION) == F.lit(value)


def name_contains(col: Column, text: str) -> Column:
    """Substring match ignoring case and accents."""
    return F.collate(col, NAME_COLLATION).contains(F.lit(text))


def code_is(col: Column, value: str) -> Column:
    """Equality ignoring case only (codes such as states and tax classes)."""
    return F.lower(col) == F.lit(value.lower())


def flag_yes(col: Column) -> Column:
    """A yes/no flag stored as 'S' (yes) or 'N', ignoring case."""
    return F.lower(col) == F.lit("s")


def is_male(gender: Column) -> Column:
    return F.lower(gender) == F.lit("male")


def is_female(gender: Column) -> Column:
    return F.lower(gender) == F.lit("female")


def age_by_year(date: Column, dob: Column) -> Column:
    """Age as the difference of calendar years."""
    return F.year(date) - F.year(dob)


def completed_years(dob: Column, as_of: Column) -> Column:
    """Whole years from ``dob`` to ``as_of``; one born 29 February ages on 1 March."""
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob))
    )
    return (F.year(as_of) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def as_of_date(as_of=None) -> Column:
    """A date literal, or today's date when ``as_of`` is None."""
    return F.current_date() if as_of is None else F.lit(_as_date(as_of))


def age_band(age: Column, children_through_14: bool = False) -> Column:
    """Treatment age band.

    By default the band boundaries leave 14 out of Children, so 14 and unknown
    ages fall into Seniors; ``children_through_14`` closes that gap.
    """
    children = (age <= 14) if children_through_14 else (age < 14)
    return (
        F.when(children, "Children")
        .when(age.between(15, 24), "Youth")
        .when(age.between(25, 64), "Adults")
        .otherwise("Seniors")
    )


def cohort(dob: Column, gender: Column, young_from: int = 2006) -> Column:
    """Birth-year band followed by gender, e.g. 'YoungMale'.

    NULL for a null dob, a gender other than male or female, or a birth year
    in no band (2005 by default; ``young_from=2005`` closes that gap).
    """
    y = F.year(dob)
    band = (
        F.when(y >= young_from, "Young")
        .when(y.between(1985, 2004), "Adult")
        .when(y.between(1970, 1984), "MidAge")
        .when(y < 1970, "Elder")
    )
    sex = F.when(is_male(gender), "Male").when(is_female(gender), "Female")
    return F.concat(band, sex)


def product_type_word(code: Column) -> Column:
    """Product type code 1-8 as a word."""
    words = ["Generic", "Patent", "Reference", "Similar", "New", "Specific",
             "Biological", "Dinamized"]
    expr = None
    for i, w in enumerate(words, start=1):
        expr = F.when(code == i, w) if expr is None else expr.when(code == i, w)
    return expr
