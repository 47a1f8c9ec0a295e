"""Text sources and sinks: lines, delimited files, write-once text and the
file inventory, each checked by writing to a new folder and reading back."""

from __future__ import annotations

import os

import pytest
from helpers import rows

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators import words as word_ops
from tessera.plans import bookings, inputs, streams, words
from tessera.sources import files

# Made-up hotel rows whose text needs quoting or keeps padding.
HOTELS = [
    (1, "Hôtel, du Parc", "Paris", 3),
    (2, 'Le "Grand"', " Lyon ", None),
    (3, "Line\nbreak", None, 5),
    (4, "", "Nice", 1),
    (5, None, "\tTab", 2),
]


def test_write_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame(HOTELS, bookings.HOTELS_SCHEMA)
    path = os.path.join(scratch, "hotels")
    files.write_delimited(df, path)
    back = files.read_delimited(spark, path, bookings.HOTELS_SCHEMA, quote='"', multiline=True)
    assert rows(back) == rows(df)
    with pytest.raises(Exception):
        files.write_delimited(df, path)
    assert rows(files.read_delimited(spark, path, bookings.HOTELS_SCHEMA, quote='"', multiline=True)) == rows(df)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    assert "hotel_id" not in text  # no header line


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_lines_reads_every_file_and_keeps_spaces(spark, scratch):
    _write(os.path.join(scratch, "a.txt"), "one\n  two  \n\n   \n")
    _write(os.path.join(scratch, "sub", "b.txt"), "three\r\nfour")
    got = sorted(r["value"] for r in files.read_lines(spark, scratch).collect())
    assert got == sorted(["one", "  two  ", "", "   ", "three", "four"])
    with pytest.raises(Exception):
        files.read_lines(spark, os.path.join(scratch, "missing")).count()


def test_write_lines_if_absent_leaves_an_existing_target_alone(spark, scratch):
    path = os.path.join(scratch, "out")
    first = spark.createDataFrame([("a",), (" b ",), ("",)], "value string")
    assert files.write_lines_if_absent(first, path) is True
    assert files.write_lines_if_absent(spark.createDataFrame([("zzz",)], "value string"), path) is False
    assert sorted(r["value"] for r in files.read_lines(spark, path).collect()) == ["", " b ", "a"]


def test_file_inventory_lists_non_empty_visible_files(spark, scratch):
    _write(os.path.join(scratch, "a.txt"), "12345\n")
    _write(os.path.join(scratch, "deep", "er", "b.log"), "xy")
    _write(os.path.join(scratch, "empty.txt"), "")
    _write(os.path.join(scratch, "_hidden.txt"), "skip")
    _write(os.path.join(scratch, ".dot"), "skip")
    got = {os.path.basename(r["path"]): r["length"] for r in files.file_inventory(spark, scratch).collect()}
    assert got == {"a.txt": 6, "b.log": 2}
    only_txt = files.file_inventory(spark, scratch, glob="*.txt")
    assert [os.path.basename(r["path"]) for r in only_txt.collect()] == ["a.txt"]
    assert dict((f.name, f.dataType.simpleString()) for f in only_txt.schema.fields) == {
        "path": "string", "length": "bigint", "modification_time": "timestamp"
    }


def test_header_files_load_by_name(spark, scratch):
    # Columns in another order than the schema, with a header line.
    _write(os.path.join(scratch, "h.csv"), "etoiles,ville,nom,hotel_id\n3,Paris,Ibis,10\n,\" Lyon\",\"A, B\",11\n")
    got = rows(files.read_delimited(spark, os.path.join(scratch, "h.csv"), bookings.HOTELS_SCHEMA, header=True, quote='"'))
    assert got == [(10, "Ibis", "Paris", 3), (11, "A, B", " Lyon", None)]


def test_null_marker_is_opt_in(spark, scratch):
    _write(os.path.join(scratch, "n.txt"), "1,\\N,Paris,\\N\n2,,Lyon,3\n")
    plain = rows(files.read_delimited(spark, os.path.join(scratch, "n.txt"), bookings.HOTELS_SCHEMA))
    assert plain == [(1, "\\N", "Paris", None), (2, None, "Lyon", 3)]
    marked = rows(files.read_delimited(spark, os.path.join(scratch, "n.txt"), bookings.HOTELS_SCHEMA, null_value="\\N"))
    assert marked == [(1, None, "Paris", None), (2, None, "Lyon", 3)]


def test_files_with_another_column_order_are_refused(spark, scratch):
    schema = StructType([StructField("id", LongType()), StructField("nom", StringType())])
    spark.createDataFrame([(1, "A")], "id long, nom string").write.option("header", True).csv(f"{scratch}/t/a")
    spark.createDataFrame([("B", 2)], "nom string, id long").write.option("header", True).csv(f"{scratch}/t/b")
    one = files.read_delimited(spark, f"{scratch}/t/b", schema, header=True)
    assert rows(one) == [(2, "B")]
    with pytest.raises(Exception, match="CSV header"):
        files.read_delimited(spark, f"{scratch}/t/*", schema, header=True).collect()


def test_text_after_a_json_object_is_rejected(spark):
    bad = ['{"_id":1} {"_id":2}', '{"_id":1}}', '{"_id":1,"title":"a"} junk}']
    lines = spark.createDataFrame([(v,) for v in [*bad, '{"_id":3}']], "value string")
    accepted, rejected = files.read_json_lines(lines)
    assert rows(accepted, "film_id") == [(3,)]
    assert sorted(r[0] for r in rejected.collect()) == sorted(bad)


def test_nested_text_keeps_the_keys_of_null_values(spark, scratch):
    df = spark.createDataFrame([([(None, "x")],)], "films array<struct<title:string,genres:string>>")
    files.write_nested(df, f"{scratch}/nested")
    assert '""title"":null' in spark.read.text(f"{scratch}/nested").first()[0].replace('\\"', '""')


def test_a_script_leaves_an_existing_database_alone(spark, small_dir, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS shared_db")
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW one AS SELECT 1 AS x")
    spark.table("one").write.mode("overwrite").saveAsTable("shared_db.other")
    bookings.create_tables(spark, small_dir, "shared_db")
    left = bookings.drop_tables(spark, "shared_db")
    assert rows(left) == [("other", 1)]
    spark.sql("DROP TABLE shared_db.other")


def test_streams_read_a_table_of_several_part_files(spark, small_dir, scratch):
    records = inputs.stream_records(spark, small_dir)
    records.repartition(3).write.parquet(f"{scratch}/stream_records.parquet")
    assert streams.stream_consume(spark, scratch).count() == streams.stream_consume(spark, small_dir).count() > 0
    assert rows(streams.stream_word_count(spark, scratch)) == rows(words.record_word_count_batch(spark, small_dir))


def test_a_huge_sum_does_not_stop_the_other_words(spark):
    lines = spark.createDataFrame([(f"a\t{2**63 - 1}",), ("a\t5",), ("b\t2",)], "value string")
    assert rows(word_ops.sum_counts(lines)) == [("a", None), ("b", 2)]
