"""Data-quality report over the raw tables: key and reference violations.

Every table is read with its declared schema: a missing column fails the report,
and so does a value of any declared column that cannot be cast.  The report has
one row per (table, column, check), zero counts included:

* ``null_key``: rows with a null key part;
* ``duplicate_key``: rows whose non-null key occurs on more than one row;
* ``orphan_reference``: rows whose non-null reference matches no key.

Each table is scanned once.  Its keys and references become rows of (referenced
table, value), which are counted by one hash aggregate over columns of fixed
types.  Rows are counted before they are shuffled, so a value that a third of
all rows share costs one row per task.  Keys and the references to them then
lie side by side, and no join is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.schema import REFERENCES, TABLE_KEYS, TABLE_NAMES, schema_of
from carelens.sources.tables import as_tables, cannot_be_cast

CHECKED = ["table_name", "column_name", "check_name"]


#: For each table, the (table, column) pairs that refer to it.
REFERRING = {name: [(table, column) for table, column, target, _ in REFERENCES if target == name] for name in TABLE_KEYS}
#: Columns that hold a key: up to two numbers and a text.
VALUE = ["first", "second", "text"]


def _use(table: str, target: str, columns: tuple[str, ...], slot: int):
    """One use of a key of ``target``: 0 is the key itself, others are the places in ``REFERRING``."""
    typed = [F.col(c).cast(schema_of(table)[c].dataType) for c in columns]
    if schema_of(table)[columns[0]].dataType.typeName() == "string":
        first, second, text = F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), typed[0]
    else:
        first, second, text = typed[0], typed[1] if len(typed) > 1 else F.lit(0).cast("bigint"), F.lit("")
    return F.struct(F.lit(list(TABLE_KEYS).index(target)).alias("target"), F.lit(slot).alias("slot"),
                    first.alias("first"), second.alias("second"), text.alias("text"))


def _uses(t, table: str) -> DataFrame:
    """The key and the references of every row of ``table``."""
    raw = t.raw(table)
    uses = [_use(table, table, TABLE_KEYS[table], 0)] if table in TABLE_KEYS else []
    uses += [_use(table, target, (column,), 1 + REFERRING[target].index((table, column)))
             for name, column, target, _ in REFERENCES if name == table]
    found = F.array(*uses)
    for column, broken in cannot_be_cast(raw, table).items():
        found = F.when(broken, F.raise_error(F.lit(f"{table}.{column} holds a value that cannot be cast"))).otherwise(found)
    return raw.select(F.explode(found).alias("use")).select("use.*")


def validate_health_tables(spark: SparkSession, source, output_path: str | None = None) -> DataFrame:
    """The violation report; with ``output_path`` it is also written there as a Parquet table."""
    t = as_tables(spark, source)
    most = max(map(len, REFERRING.values()))
    uses = reduce(DataFrame.union, [_uses(t, name) for name in TABLE_NAMES])
    counts = uses.groupBy("target", *VALUE).agg(
        *[F.count_if(F.col("slot") == slot).alias(f"n{slot}") for slot in range(most + 1)])
    null = " or ".join(f"{c} is null" for c in VALUE)
    orphans = [F.expr(f"sum(if(n0 = 0 and not ({null}), n{slot}, 0))") for slot in range(1, most + 1)]
    found = counts.groupBy("target").agg(F.array(
        F.expr(f"sum(if({null}, n0, 0))"), F.expr(f"sum(if(n0 > 1 and not ({null}), n0, 0))"), *orphans).alias("found"))
    checks = []
    for target, (name, keys) in enumerate(TABLE_KEYS.items()):
        checks += [(name, ",".join(keys), "null_key", target, 0), (name, ",".join(keys), "duplicate_key", target, 1)]
        checks += [(*use, "orphan_reference", target, 2 + place) for place, use in enumerate(REFERRING[name])]
    every = spark.createDataFrame(checks, "table_name string, column_name string, check_name string, target int, place int")
    report = every.join(found, "target", "left").select(
        *CHECKED, F.coalesce(F.get("found", "place"), F.lit(0)).cast("bigint").alias("violations"))
    if output_path is None:
        return report
    report.coalesce(1).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _key_sql(table: str, keys: tuple[str, ...]) -> str:
    column = ",".join(keys)
    any_null = " or ".join(f"{k} is null" for k in keys)
    not_null = " and ".join(f"{k} is not null" for k in keys)
    key_list = ", ".join(keys)
    return (
        f"select '{table}' as table_name, '{column}' as column_name, 'null_key' as check_name, "
        f"cast(count(*) filter (where {any_null}) as bigint) as violations from {table}\n"
        f"union all select '{table}', '{column}', 'duplicate_key', cast(coalesce(sum(n) filter (where n > 1), 0) as bigint) "
        f"from (select count(*) as n from {table} where {not_null} group by {key_list})"
    )


def _orphan_sql(table: str, column: str, target: str, key: str) -> str:
    return (
        f"select '{table}', '{column}', 'orphan_reference', cast(count(*) as bigint) from {table} r "
        f"where r.{column} is not null and not exists (select 1 from {target} k where k.{key} = r.{column})"
    )


VALIDATE_HEALTH_TABLES_SQL = "\nunion all ".join(
    [_key_sql(n, TABLE_KEYS[n]) for n in TABLE_NAMES if n in TABLE_KEYS]
    + [_orphan_sql(*r) for r in REFERENCES]
)
