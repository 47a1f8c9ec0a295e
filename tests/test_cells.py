"""Sparse keyed tables: upserts, lookups, scans and counts of cells."""

from __future__ import annotations

import pytest
from helpers import plan_text, rows
from pyspark.sql import functions as F

from tessera.operators import cells as ops
from tessera.plans import cells as jobs

FAMILIES = ["personal", "professional"]
# Made-up puts: an overwritten cell, a tie on version, NULL and empty values,
# undeclared families and a repeated row.
OLD = [
    ("u1", "personal", "name", "Ann", 1),
    ("u1", "personal", "name", "Anne", 3),
    ("u1", "professional", "salary", "100", 2),
    ("u2", "personal", "name", "Bob", 5),
    ("u2", "personal", "tel", "", 5),
    ("u3", "professional", "team", None, 4),
]
PUTS = [
    ("u1", "personal", "name", "Annie", 2),  # older than the stored version
    ("u1", "professional", "salary", "200", 7),
    ("u2", "personal", "name", "Bobby", 5),  # tie: the greater value wins
    ("u2", "personal", "name", "Bobby", 5),
    ("u3", "professional", "team", "core", 4),  # tie with a NULL value
    ("u4", "misc", "x", "1", 9),
    ("u4", "Personal", "name", "Dan", 9),
]


@pytest.fixture(scope="module")
def old(spark):
    return spark.createDataFrame(OLD, ops.CELL_SCHEMA)


@pytest.fixture(scope="module")
def puts(spark):
    return spark.createDataFrame(PUTS, ops.CELL_SCHEMA)


@pytest.fixture(scope="module")
def merged(old, puts):
    empty = old.limit(0)
    base, _ = ops.cells_upsert(empty, old, FAMILIES)
    out, _ = ops.cells_upsert(base, puts, FAMILIES)
    return out


def test_upsert_keeps_the_newest_value_per_cell(merged):
    assert rows(merged) == sorted(
        [
            ("u1", "personal", "name", "Anne", 3),
            ("u1", "professional", "salary", "200", 7),
            ("u2", "personal", "name", "Bobby", 5),
            ("u2", "personal", "tel", "", 5),
            ("u3", "professional", "team", "core", 4),
        ],
        key=repr,
    )


def test_upsert_rejects_undeclared_families(old, puts):
    _, rejected = ops.cells_upsert(old, puts, FAMILIES)
    assert rows(rejected, "family") == [("Personal",), ("misc",)]


def test_upsert_laws(old, puts, merged):
    once, _ = ops.cells_upsert(old.limit(0), old.unionByName(puts), FAMILIES)
    assert rows(once) == rows(merged)
    again, _ = ops.cells_upsert(merged, puts, FAMILIES)
    assert rows(again) == rows(merged)


def test_get_rows_and_values(spark, merged):
    assert rows(ops.cells_get_rows(merged, ["u2", "nobody", "u2"]), "qualifier") == [("name",), ("tel",)]
    keys = spark.createDataFrame([("u1",), ("u3",), ("u3",)], "k string")
    assert rows(ops.cells_get_rows(merged, keys), "row_key").count(("u3",)) == 1
    got = rows(ops.cells_get_value(merged, ["u1", "u3", "nobody", "u1"], "personal", "name"))
    assert got == [("nobody", None), ("u1", "Anne"), ("u3", None)]


def test_key_lookup_reaches_the_scan(spark, scratch):
    path = f"{scratch}/cells"
    spark.createDataFrame(OLD, ops.CELL_SCHEMA).write.parquet(path)
    looked_up = ops.cells_get_rows(spark.read.parquet(path), ["u1"])
    assert "PushedFilters: [IsNotNull(row_key), EqualTo(row_key,u1)]" in plan_text(looked_up) or "In(row_key" in plan_text(looked_up)


def test_scan_gives_one_row_with_a_map_per_family(merged):
    got = {r["row_key"]: (r["personal"], r["professional"]) for r in ops.cells_scan(merged, FAMILIES).collect()}
    assert got == {
        "u1": ({"name": "Anne"}, {"salary": "200"}),
        "u2": ({"name": "Bobby", "tel": ""}, {}),
        "u3": ({}, {"team": "core"}),
    }


def test_row_count_counts_rows_not_cells(merged):
    assert ops.cells_row_count(merged).first()["row_count"] == 3


def test_cells_from_rows_skip_null_fields(spark):
    people = spark.createDataFrame([(1, "Ann", None), (2, "", "b@x")], "id bigint, nom string, email string")
    got = rows(ops.cells_from_rows(people, "id", {"personal": ["nom", "email"]}, version=7))
    assert got == [("1", "personal", "nom", "Ann", 7), ("2", "personal", "email", "b@x", 7), ("2", "personal", "nom", "", 7)]


def test_create_declares_families_and_upsert_writes_a_new_table(spark, old, puts):
    table, rejected = jobs.upsert_to_new_table(spark, old, puts)
    assert table.inputFiles()  # the new table has files of its own
    assert rejected.count() == 2
    assert table.count() == 5
    created = jobs.unique_name("cells_decl")
    where = jobs.new_work_path(spark, created)
    ops.cells_create(spark, created, FAMILIES, where)
    assert ops.cells_families(spark, created) == FAMILIES
    assert spark.table(created).count() == 0
    ops.cells_create(spark, created, ["personal"], where)
    assert ops.cells_families(spark, created) == ["personal"]


def test_hot_row_key_is_merged_per_task_before_the_shuffle(spark):
    # One row key holding every put: partial aggregation keeps the shuffle small.
    puts = spark.range(5000).select(
        F.lit("hot").alias("row_key"), F.lit("personal").alias("family"),
        (F.col("id") % 3).cast("string").alias("qualifier"), F.col("id").cast("string").alias("value"),
        F.col("id").alias("version"),
    )
    merged, _ = ops.cells_upsert(puts.limit(0), puts, FAMILIES)
    assert "partial_max" in plan_text(merged)
    assert dict(rows(merged, "qualifier", "version")) == {"0": 4998, "1": 4999, "2": 4997}


def test_stored_cells_are_sorted_by_row_key(spark):
    import pyarrow.parquet as pq

    puts = spark.range(3000).select(
        F.concat(F.lit("u"), F.lpad((F.col("id") * 7919 % 1000).cast("string"), 4, "0")).alias("row_key"),
        F.lit("personal").alias("family"), (F.col("id") % 3).cast("string").alias("qualifier"),
        F.col("id").cast("string").alias("value"), F.col("id").alias("version"),
    ).repartition(5)
    table, _ = jobs.upsert_to_new_table(spark, puts.limit(0), puts)
    files = table.inputFiles()
    for f in files:
        keys = pq.read_table(f.removeprefix("file:"), columns=["row_key"]).column("row_key").to_pylist()
        assert keys == sorted(keys)
    assert table.count() == 3000


def test_get_value_takes_a_dataframe_of_keys(spark, merged):
    keys = spark.createDataFrame([("u2",), ("u2",), ("ghost",)], "key string")
    assert rows(ops.cells_get_value(merged, keys, "personal", "tel")) == [("ghost", None), ("u2", "")]
