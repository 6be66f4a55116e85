"""carelens: patient, treatment, pharmacy and insurance analytics on Spark.

Reports are plain functions ``report(spark, source, **params) -> DataFrame``
where ``source`` is either a folder holding one Parquet file per table or a
:class:`carelens.sources.tables.HealthTables` bundle.  Everything is declared
with the DataFrame API so Catalyst prunes columns, pushes filters into the
Parquet scans and picks join strategies; nothing is collected to the driver.
"""

from carelens.sources.tables import HealthTables, as_tables

__all__ = ["HealthTables", "as_tables"]
