"""Sparse keyed tables stored as cells.

A cell is ``(row_key, family, qualifier, value, version)``. Families are fixed
when the table is declared; qualifiers vary from row to row. The table is an
ordinary Parquet table of cells, so bulk puts, lookups and scans are Spark
joins and aggregations instead of single-row client calls:

* an upsert keeps, per cell, the put with the greatest version (ties: the
  greatest value, NULL lowest) using ``max(struct(version, value))``, which
  Spark pre-aggregates in each task before the shuffle, so a cell overwritten
  a million times costs one row per task;
* lookups of a list of keys are pushed into the Parquet scan as an ``IN``
  filter, and a large key set is a semi-join;
* a full scan builds one row per row key with one map per family.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a table
named ``cell_puts``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import COPIES, key_copies

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
FAMILIES_PROPERTY = "cells.families"


def cells_create(spark: SparkSession, table: str, families: Sequence[str], location: str | None = None) -> str:
    """Create (or replace) an empty cells table declaring ``families``.

    The families are kept as a table property, read back by
    :func:`cells_families`.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    where = f" LOCATION '{location}'" if location else ""
    props = ",".join(families)
    spark.sql(
        f"CREATE TABLE {table} ({CELL_SCHEMA}) USING parquet{where} "
        f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{props}')"
    )
    return table


def cells_families(spark: SparkSession, table: str) -> list[str]:
    """The families a cells table was declared with."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return [f for f in props.get(FAMILIES_PROPERTY, "").split(",") if f]


def cells_from_rows(
    df: DataFrame,
    row_key: str | Column,
    families: dict[str, Sequence[str]],
    version: int | Column = 1,
) -> DataFrame:
    """One cell per non-NULL field of each record.

    ``families`` maps a family to the record fields stored in it; the row key
    is ``row_key`` as text. A NULL field makes no cell, an empty string does.
    ``version`` is a number for all records or a column with one for each.
    """
    fields = [
        F.struct(F.lit(family).alias("family"), F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
        for family, names in families.items()
        for c in names
    ]
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    number = version if isinstance(version, Column) else F.lit(version)
    return (
        df.select(key.cast("string").alias("row_key"), number.cast("bigint").alias("version"), F.inline(F.array(*fields)))
        .where(F.col("value").isNotNull())
        .select(*CELL_COLUMNS)
    )


def split_declared(puts: DataFrame, families: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` puts: rejected ones name an undeclared family
    (the comparison is case-sensitive)."""
    declared = F.col("family").isin(list(families))
    return puts.where(declared), puts.where(~declared | F.col("family").isNull())


def cells_upsert(cells: DataFrame, puts: DataFrame, families: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Apply ``puts`` to ``cells``: the newest value of each cell wins.

    Returns ``(merged, rejected)``. The result equals applying all puts at
    once and is unchanged by applying the same puts again. Write it to a new
    location, never over the table it was read from.
    """
    accepted, rejected = split_declared(puts.select(*CELL_COLUMNS), families)
    merged = (
        cells.select(*CELL_COLUMNS)
        .unionByName(accepted)
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max(F.struct("version", "value")).alias("latest"))
        .select("row_key", "family", "qualifier", "latest.value", "latest.version")
    )
    return merged, rejected


def _keys_frame(spark: SparkSession, keys: Iterable[str] | DataFrame) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast("string").alias("row_key")).distinct()
    return spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], "row_key string")


def cells_get_rows(cells: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """All cells of the given row keys; unknown keys contribute nothing.

    A list of keys becomes an ``IN`` filter that reaches the Parquet scan; a
    DataFrame of keys is a semi-join.
    """
    if isinstance(keys, DataFrame):
        return cells.join(_keys_frame(cells.sparkSession, keys), "row_key", "left_semi")
    return cells.where(F.col("row_key").isin(list(dict.fromkeys(keys))))


def cells_get_value(
    cells: DataFrame,
    keys: Iterable[str] | DataFrame,
    family: str,
    qualifier: str,
) -> DataFrame:
    """One row per distinct key: the value of one cell, NULL when absent."""
    wanted = _keys_frame(cells.sparkSession, keys)
    found = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        "row_key", "value"
    )
    if not isinstance(keys, DataFrame):
        found = found.where(F.col("row_key").isin(list(dict.fromkeys(keys))))
    return wanted.join(found, "row_key", "left").select("row_key", "value")


def values_as_of(puts: DataFrame, requests: DataFrame, qualifiers: Sequence[str], slice_length: int = 86_400_000) -> DataFrame:
    """What the cells of a row held at given moments: ``row_key, version`` and one column per qualifier.

    ``puts`` are those of one family, ``requests`` has ``row_key`` and ``version``; repeated requests give one row. A
    qualifier's value is that of its greatest version not above the request's (of equal versions, the greatest value), null if
    there is none or if it is null.

    Each row's history is read once, in order. The history of a row with very many puts is cut into slices of
    ``slice_length`` versions, a day by default, that start from what the slices before them end with.
    """
    put = puts.select("row_key", "version", "qualifier", "value", F.lit(False).alias("asked"))
    asked = requests.select("row_key", "version", F.lit(None).alias("qualifier"), F.lit(None).alias("value"), F.lit(True).alias("asked"))
    # A struct tells a null value from no value.
    held = {q: F.max(F.when(F.col("qualifier") == q, F.struct("value"))).alias(q) for q in qualifiers}
    moments = put.unionByName(asked).groupBy("row_key", "version").agg(F.max("asked").alias("asked"), *held.values())

    busy = key_copies(puts, ["row_key"], max(2, int(puts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))))
    part = F.when(F.col(COPIES).isNotNull(), F.floor(F.col("version") / slice_length))
    sliced = moments.join(F.broadcast(busy), "row_key", "left").withColumn("slice", part).drop(COPIES)
    upto = Window.partitionBy("row_key", "slice").orderBy("version")
    within = sliced.withColumns({q: F.last(q, ignorenulls=True).over(upto) for q in qualifiers})

    ends = sliced.where("slice IS NOT NULL").groupBy("row_key", "slice").agg(
        *(F.max_by(q, F.when(F.col(q).isNotNull(), F.col("version"))).alias(q) for q in qualifiers)
    )
    before = Window.partitionBy("row_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("row_key", "slice", *(F.last(q, ignorenulls=True).over(before).alias(f"earlier_{q}") for q in qualifiers))
    return (
        within.where("asked")
        .join(carried, ["row_key", "slice"], "left")
        .select("row_key", "version", *(F.coalesce(q, f"earlier_{q}")["value"].alias(q) for q in qualifiers))
    )


def salary_history(puts: DataFrame) -> DataFrame:
    """Every salary a user had, with the company, profession, title and team of that moment."""
    work = puts.where(F.col("family") == "professional")
    return values_as_of(work, work.where(F.col("qualifier") == "salary"), ["salary", "company", "profession", "title", "team"])


def cells_scan(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key with one ``map<qualifier, value>`` per family.

    A family without cells in the row gives an empty map; NULL values stay.
    A row holds at most one cell per qualifier, so each map is as small as
    the row itself.
    """
    maps = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("family") == fam, F.struct("qualifier", "value")))
        ).alias(fam)
        for fam in families
    ]
    return cells.groupBy("row_key").agg(*maps)


def cells_row_count(cells: DataFrame) -> DataFrame:
    """One row: the number of distinct row keys (rows, not cells)."""
    return cells.agg(F.count_distinct("row_key").alias("row_count"))


# DuckDB: the current cells after applying every put to declared families.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC NULLS LAST) AS rn
  FROM cell_puts WHERE family IN ('personal', 'professional')
) t WHERE rn = 1
"""
CELLS_UPSERT_SQL = CURRENT_CELLS_SQL
CELLS_GET_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_CELLS_SQL}) c
WHERE row_key IN ('u0000000001', 'u0000000002', 'u0000000003', 'nobody')
"""
CELLS_GET_VALUE_SQL = f"""
SELECT k.row_key, c.value
FROM (VALUES ('u0000000001'), ('u0000000002'), ('u0000000003'), ('nobody')) k(row_key)
LEFT JOIN (SELECT row_key, value FROM ({CURRENT_CELLS_SQL}) c0
           WHERE family = 'personal' AND qualifier = 'name') c
ON k.row_key = c.row_key
"""
CELLS_ROW_COUNT_SQL = f"SELECT count(DISTINCT row_key) AS row_count FROM ({CURRENT_CELLS_SQL}) c"
CELLS_FROM_ROWS_SQL = """
SELECT CAST(client_id AS VARCHAR) AS row_key, 'personal' AS family, qualifier, value, 1::BIGINT AS version
FROM (
  SELECT client_id, 'nom' AS qualifier, nom AS value FROM guests
  UNION ALL SELECT client_id, 'email', email FROM guests
  UNION ALL SELECT client_id, 'telephone', telephone FROM guests
) t WHERE value IS NOT NULL
"""
# The latest cells of all user records, by fields of both families.
USER_RECORDS_LOAD_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM (
    SELECT 'user' || user_id AS row_key, version, qualifier, value,
           CASE WHEN qualifier IN ('name', 'address', 'tel', 'email') THEN 'PersonalData' ELSE 'ProfessionalData' END
             AS family
    FROM (SELECT * REPLACE (CAST(salary AS VARCHAR) AS salary) FROM user_records)
    UNPIVOT (value FOR qualifier IN (name, address, tel, email, company, salary, profession))
  ) cells
) t WHERE rn = 1
"""
# For each salary put, the newest value of each qualifier not after it.
SALARY_HISTORY_SQL = """
WITH held AS (
  SELECT row_key, qualifier, version, value FROM cell_puts WHERE family = 'professional'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, version ORDER BY value DESC NULLS LAST) = 1
),
asked AS (SELECT row_key, version, value AS salary FROM held WHERE qualifier = 'salary')
SELECT a.row_key, a.version, a.salary, c.value AS company, p.value AS profession, t.value AS title, m.value AS team
FROM asked a
ASOF LEFT JOIN (FROM held WHERE qualifier = 'company') c ON a.row_key = c.row_key AND a.version >= c.version
ASOF LEFT JOIN (FROM held WHERE qualifier = 'profession') p ON a.row_key = p.row_key AND a.version >= p.version
ASOF LEFT JOIN (FROM held WHERE qualifier = 'title') t ON a.row_key = t.row_key AND a.version >= t.version
ASOF LEFT JOIN (FROM held WHERE qualifier = 'team') m ON a.row_key = m.row_key AND a.version >= m.version
"""
