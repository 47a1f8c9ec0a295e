"""Keyed-cell jobs over a folder's ``cell_puts`` table.

The current cells are the puts applied, all at once, to an empty table that
declares the ``personal`` and ``professional`` families.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as ops
from tessera.plans import inputs
from tessera.session import new_work_path, unique_name

FAMILIES = ["personal", "professional"]
SAMPLE_KEYS = ["u0000000001", "u0000000002", "u0000000003", "nobody"]
GUEST_FIELDS = {"personal": ["nom", "email", "telephone"]}
USER_FIELDS = {
    "PersonalData": ["name", "address", "tel", "email"],
    "ProfessionalData": ["company", "salary", "profession"],
}


def upsert_to_new_table(
    spark: SparkSession,
    old_cells: DataFrame,
    puts: DataFrame,
    families: list[str] = FAMILIES,
    location: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``puts`` to ``old_cells`` and store the result in a new cells
    table (a new location, never over the input). Returns the new table and
    the rejected puts.

    The cells are stored range-partitioned and sorted by row key, so each
    file and each Parquet row group covers a narrow range of keys and a
    lookup of a few keys reads only the row groups whose key range holds
    them. The merged table has one row per cell, so no key is hot here.
    """
    merged, rejected = ops.cells_upsert(old_cells, puts, families)
    name = unique_name("cells")
    ops.cells_create(spark, name, families, location or new_work_path(spark, name))
    ordered = merged.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier")
    ordered.write.insertInto(name)
    return spark.table(name), rejected


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every put applied at once to an empty table.

    Left lazy, so that a lookup's key filter is pushed below the upsert's
    aggregation into the Parquet scan and only the wanted rows are merged.
    """
    empty = spark.createDataFrame([], ops.CELL_SCHEMA)
    merged, _rejected = ops.cells_upsert(empty, inputs.cell_puts(spark, root), FAMILIES)
    return merged


def cells_from_rows(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    return ops.cells_from_rows(inputs.guests(spark, root), "client_id", GUEST_FIELDS, version)


def cells_get_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.cells_get_rows(current_cells(spark, root), SAMPLE_KEYS)


def cells_get_value(spark: SparkSession, root: str) -> DataFrame:
    return ops.cells_get_value(current_cells(spark, root), SAMPLE_KEYS, "personal", "name")


def cells_scan(spark: SparkSession, root: str) -> DataFrame:
    return ops.cells_scan(current_cells(spark, root), FAMILIES)


def cells_row_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.cells_row_count(current_cells(spark, root))


def cells_create(spark: SparkSession, table: str, puts: DataFrame, families: list[str] = FAMILIES) -> DataFrame:
    """Declare ``table`` with its families, replacing an existing one, apply ``puts`` to it, and
    report the declared families and the number of rows.

    Puts to undeclared families are kept in a folder of their own.
    """
    ops.cells_create(spark, table, families)
    merged, rejected = ops.cells_upsert(spark.createDataFrame([], ops.CELL_SCHEMA), puts, families)
    merged.write.insertInto(table)
    rejected.write.parquet(new_work_path(spark, "rejected_puts"))
    declared = F.array(*(F.lit(f) for f in sorted(set(ops.cells_families(spark, table)))))
    return spark.table(table).agg(F.count_distinct("row_key").alias("row_count")).select(
        declared.alias("families"), "row_count"
    )


def user_records_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Declare the table of users, load the folder's ``user_records`` into it as cells and read it back.

    ``table`` is replaced whole if it exists; by default it is ``user`` in a new database.
    """
    if table is None:
        database = unique_name("users")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{new_work_path(spark, database)}'")
        table = f"{database}.user"
    records = inputs.read_table(spark, root, "user_records")
    key = F.concat(F.lit("user"), F.col("user_id").cast("string"))
    puts = ops.cells_from_rows(records, key, USER_FIELDS, F.col("version"))
    merged, _rejected = ops.cells_upsert(spark.createDataFrame([], ops.CELL_SCHEMA), puts, USER_FIELDS)
    ops.cells_create(spark, table, list(USER_FIELDS))
    merged.write.insertInto(table)
    return spark.table(table)


def salary_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_history(inputs.cell_puts(spark, root))
