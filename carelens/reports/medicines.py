"""Medicine reports: catalogue by tax class, stock and discount tags, price tags, makers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.exprs import code_is, flag_yes, name_contains, name_is, product_type_word
from carelens.plans import sql_text as S
from carelens.sources.tables import as_tables


def _shops_named(t, pharmacy: str) -> DataFrame:
    return t.pharmacy.where(name_is(F.col("pharmacyName"), pharmacy)).select("pharmacyID")


def medicine_catalog(spark: SparkSession, source, pharmacy: str = "Zour Rx") -> DataFrame:
    """Stocked medicines of tax class I with types 1-3 or class II with types 4-6.

    ``pharmacy`` names every store of a chain; the product type is shown as a word.
    """
    t = as_tables(spark, source)
    m = t.medicine
    wanted = (code_is(F.col("taxCriteria"), "I") & F.col("productType").isin(1, 2, 3)) | (
        code_is(F.col("taxCriteria"), "II") & F.col("productType").isin(4, 5, 6)
    )
    held = t.stock.join(_shops_named(t, pharmacy), "pharmacyID").select("medicineID").distinct()
    return m.where(wanted).join(held, "medicineID", "left_semi").withColumn(
        "productType", product_type_word(F.col("productType"))
    )


MEDICINE_CATALOG_SQL = f"""
select m.medicineID, m.companyName, m.productName, m.description, m.substanceName,
  case m.productType when 1 then 'Generic' when 2 then 'Patent' when 3 then 'Reference' when 4 then 'Similar'
    when 5 then 'New' when 6 then 'Specific' when 7 then 'Biological' when 8 then 'Dinamized' end as productType,
  m.taxCriteria, m.hospitalExclusive, m.governmentDiscount, m.taxImunity, m.maxPrice
from medicine m
where ((lower(m.taxCriteria) = 'i' and m.productType in (1, 2, 3)) or (lower(m.taxCriteria) = 'ii' and m.productType in (4, 5, 6)))
  and m.medicineID in (select s.medicineID from stock s join pharmacy ph on ph.pharmacyID = s.pharmacyID
                       where {S.name_is('ph.pharmacyName', 'Zour Rx')})
"""


def stock_discount_mismatch(spark: SparkSession, source, pharmacy: str = "Zour Rx") -> DataFrame:
    """Medicines the pharmacy stocks whose stock rows anywhere pair low quantity with a
    high discount or high quantity with none, as the plain form computes it.

    The plain form tags every pharmacy's rows (quantity 1000 counts as low, and
    any positive percent beats its 0.3 threshold).
    """
    t = as_tables(spark, source)
    q, d = F.col("quantity"), F.col("discount")
    tagged = t.stock.join(t.medicine.select("medicineID", "productName"), "medicineID").select(
        "medicineID", "productName",
        F.when(q > 7500, "HIGH QUANTITY").when(q > 1000, "MEDIUM QUANTITY").otherwise("LOW QUANTITY").alias("Tag"),
        F.when(d == 0, "NONE").when(d > 0.3, "HIGH").when(d > 0, "MEDIUM").alias("discount_tag"),
    )
    hit = ((F.col("Tag") == "LOW QUANTITY") & (F.col("discount_tag") == "HIGH")) | (
        (F.col("Tag") == "HIGH QUANTITY") & (F.col("discount_tag") == "NONE")
    )
    held = t.stock.join(_shops_named(t, pharmacy), "pharmacyID").select("medicineID").distinct()
    return tagged.where(hit).join(held, "medicineID", "left_semi").distinct()


STOCK_DISCOUNT_MISMATCH_SQL = f"""
with tg as (select s.medicineID, m.productName,
  case when s.quantity > 7500 then 'HIGH QUANTITY' when s.quantity > 1000 then 'MEDIUM QUANTITY' else 'LOW QUANTITY' end as Tag,
  case when s.discount = 0 then 'NONE' when s.discount > 0.3 then 'HIGH' when s.discount > 0 then 'MEDIUM' end as discount_tag
  from stock s join medicine m on m.medicineID = s.medicineID)
select distinct medicineID, productName, Tag, discount_tag from tg
where ((Tag = 'LOW QUANTITY' and discount_tag = 'HIGH') or (Tag = 'HIGH QUANTITY' and discount_tag = 'NONE'))
  and medicineID in (select s.medicineID from stock s join pharmacy ph on ph.pharmacyID = s.pharmacyID
                     where {S.name_is('ph.pharmacyName', 'Zour Rx')})
"""


def stock_discount_mismatch_corrected(spark: SparkSession, source, pharmacy: str = "Zour Rx") -> DataFrame:
    """The pharmacy's own low-stock items with discounts of 30% or more, and
    high-stock items with no discount."""
    t = as_tables(spark, source)
    q, d = F.col("quantity"), F.col("discount")
    own = t.stock.join(_shops_named(t, pharmacy), "pharmacyID")
    tagged = own.select(
        "medicineID",
        F.when(q > 7500, "HIGH QUANTITY").when(q < 1000, "LOW QUANTITY").otherwise("MEDIUM QUANTITY").alias("Tag"),
        F.when(d == 0, "NONE").when(d >= 30, "HIGH").when(d.between(1, 29), "MEDIUM").alias("discount_tag"),
    )
    hit = ((F.col("Tag") == "LOW QUANTITY") & (F.col("discount_tag") == "HIGH")) | (
        (F.col("Tag") == "HIGH QUANTITY") & (F.col("discount_tag") == "NONE")
    )
    return tagged.where(hit).join(t.medicine.select("medicineID", "productName"), "medicineID").select(
        "medicineID", "productName", "Tag", "discount_tag"
    ).distinct()


STOCK_DISCOUNT_MISMATCH_CORRECTED_SQL = f"""
with tg as (select s.medicineID, m.productName,
  case when s.quantity > 7500 then 'HIGH QUANTITY' when s.quantity < 1000 then 'LOW QUANTITY' else 'MEDIUM QUANTITY' end as Tag,
  case when s.discount = 0 then 'NONE' when s.discount >= 30 then 'HIGH' when s.discount between 1 and 29 then 'MEDIUM' end as discount_tag
  from stock s join pharmacy ph on ph.pharmacyID = s.pharmacyID join medicine m on m.medicineID = s.medicineID
  where {S.name_is('ph.pharmacyName', 'Zour Rx')})
select distinct medicineID, productName, Tag, discount_tag from tg
where (Tag = 'LOW QUANTITY' and discount_tag = 'HIGH') or (Tag = 'HIGH QUANTITY' and discount_tag = 'NONE')
"""


def _relative_tags(t, low, high) -> DataFrame:
    """Hospital-exclusive medicines tagged against the mean price of all medicines.

    The comparison is exact: ``price * n < low * sum`` instead of a rounded mean.
    """
    m = t.medicine
    stats = m.agg(F.struct(F.count("maxPrice").alias("n"), F.sum("maxPrice").alias("s"))).scalar()
    n, s = stats.getField("n"), stats.getField("s")
    scaled = F.col("maxPrice") * n
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    tag = F.when(scaled < s * lo, "affordable").when(scaled > s * hi, "costly")
    return m.where(flag_yes(F.col("hospitalExclusive"))).select(
        "medicineID", "productName", tag.alias("price_tag")
    ).where(F.col("price_tag").isNotNull())


def relative_price_tags(spark: SparkSession, source, pharmacy: str = "Zour Rx",
                        low: float = 0.5, high: float = 2) -> DataFrame:
    """Hospital-exclusive medicines the pharmacy stocks, priced under ``low`` or over
    ``high`` times the mean price; one row per matching stock row."""
    t = as_tables(spark, source)
    held = t.stock.join(_shops_named(t, pharmacy), "pharmacyID").select("medicineID")
    return _relative_tags(t, low, high).join(held, "medicineID")


def relative_price_tags_corrected(spark: SparkSession, source, low: float = 0.5,
                                  high: float = 2) -> DataFrame:
    """All hospital-exclusive medicines priced under ``low`` or over ``high`` times the mean."""
    return _relative_tags(as_tables(spark, source), low, high)


_RELATIVE_TAGS = """
with a as (select count(maxPrice) as n, sum(maxPrice) as s from medicine),
tg as (select m.medicineID, m.productName,
  case when m.maxPrice * a.n < a.s * 0.5 then 'affordable' when m.maxPrice * a.n > a.s * 2 then 'costly' end as price_tag
  from medicine m, a where lower(m.hospitalExclusive) = 's')
"""

RELATIVE_PRICE_TAGS_CORRECTED_SQL = _RELATIVE_TAGS + "select * from tg where price_tag is not null"

RELATIVE_PRICE_TAGS_SQL = _RELATIVE_TAGS + f"""
select tg.medicineID, tg.productName, tg.price_tag from tg
join stock s on s.medicineID = tg.medicineID join pharmacy ph on ph.pharmacyID = s.pharmacyID
where tg.price_tag is not null and {S.name_is('ph.pharmacyName', 'Zour Rx')}
"""


def top_makers_by_substance(spark: SparkSession, source, text: str = "ranitidina", k: int = 3) -> DataFrame:
    """The ``k`` manufacturers with the largest prescribed quantity of a substance."""
    t = as_tables(spark, source)
    m = t.medicine.where(name_contains(F.col("substanceName"), text)).select("medicineID", "companyName")
    g = t.prescription_line.join(m, "medicineID").groupBy("companyName").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )
    return g.orderBy(F.desc_nulls_last("quantity"), "companyName").limit(k)


TOP_MAKERS_BY_SUBSTANCE_SQL = f"""
select m.companyName, cast(sum(pl.quantity) as bigint) as quantity
from prescription_line pl join medicine m on m.medicineID = pl.medicineID
where {S.name_contains('m.substanceName', 'ranitidina')}
group by m.companyName order by quantity desc nulls last, companyName limit 3
"""


def _price_tag(low, high):
    p = F.col("maxPrice")
    return F.when(p < F.lit(Decimal(str(low))), "affordable").when(p > F.lit(Decimal(str(high))), "pricey")


def absolute_price_tags(spark: SparkSession, source, low: float = 5, high: float = 1000) -> DataFrame:
    """Medicines priced under ``low`` or over ``high``, once per stock row of an existing
    pharmacy, as the plain form lists them."""
    t = as_tables(spark, source)
    tagged = t.medicine.select(
        "medicineID", "companyName", "productName", "description", "maxPrice",
        _price_tag(low, high).alias("price_tag"),
    ).where(F.col("price_tag").isNotNull())
    held = t.stock.join(t.pharmacy.select("pharmacyID"), "pharmacyID").select("medicineID")
    return tagged.join(held, "medicineID").drop("medicineID")


def absolute_price_tags_corrected(spark: SparkSession, source, low: float = 5,
                                  high: float = 1000) -> DataFrame:
    """Every medicine priced under ``low`` or over ``high``, once, most expensive first."""
    t = as_tables(spark, source)
    return t.medicine.select(
        "medicineID", "companyName", "productName", "description", "maxPrice",
        _price_tag(low, high).alias("price_tag"),
    ).where(F.col("price_tag").isNotNull()).orderBy(F.desc("maxPrice"), "medicineID")


_ABSOLUTE_TAGS = """
(select medicineID, companyName, productName, description, maxPrice,
  case when maxPrice < 5 then 'affordable' when maxPrice > 1000 then 'pricey' end as price_tag from medicine)
"""

ABSOLUTE_PRICE_TAGS_SQL = f"""
select m.companyName, m.productName, m.description, m.maxPrice, m.price_tag from {_ABSOLUTE_TAGS} m
join stock s on s.medicineID = m.medicineID join pharmacy ph on ph.pharmacyID = s.pharmacyID
where m.price_tag is not null
"""

ABSOLUTE_PRICE_TAGS_CORRECTED_SQL = f"""
select * from {_ABSOLUTE_TAGS} m where price_tag is not null order by maxPrice desc, medicineID
"""
