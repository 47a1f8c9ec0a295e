"""Laws that tie jobs together, checked on the smallest scale tables and on
the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from helpers import rows
from pyspark.sql import functions as F

from tessera.operators import cells as cell_ops
from tessera.plans import bookings, cells, films, inputs, streams, words
from tessera.session import new_work_path
from tessera.sources import files


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_city_and_hotel_revenue_have_equal_totals(spark, folder):
    by_hotel = bookings.revenue_by_hotel(spark, folder).agg(F.sum("total_revenu")).first()[0]
    by_city = bookings.revenue_by_city(spark, folder).agg(F.sum("total_revenu")).first()[0]
    assert by_hotel == by_city


def test_bucketed_count_equals_plain_count(spark, folder):
    assert rows(bookings.reservations_per_client_bucketed(spark, folder)) == rows(
        bookings.reservations_per_client(spark, folder)
    )


def test_stream_count_equals_batch_count(spark, folder):
    assert rows(streams.stream_word_count(spark, folder)) == rows(words.record_word_count_batch(spark, folder))


def test_word_pairs_sum_to_word_count(spark, folder):
    pairs = words.word_pairs(spark, folder).groupBy("word").agg(F.sum("count").alias("count"))
    assert rows(pairs) == rows(words.word_count(spark, folder))


def test_upsert_in_two_steps_equals_all_at_once(spark, folder):
    puts = inputs.cell_puts(spark, folder)
    empty = spark.createDataFrame([], cell_ops.CELL_SCHEMA)
    old, _ = cell_ops.cells_upsert(empty, puts.where(F.col("version") % 2 == 0), cells.FAMILIES)
    two_steps, _ = cell_ops.cells_upsert(old, puts.where(F.col("version") % 2 == 1), cells.FAMILIES)
    assert rows(two_steps) == rows(cells.current_cells(spark, folder))
    again, _ = cell_ops.cells_upsert(two_steps, puts, cells.FAMILIES)
    assert rows(again) == rows(two_steps)


def test_row_count_equals_scan_rows(spark, folder):
    assert cells.cells_row_count(spark, folder).first()[0] == cells.cells_scan(spark, folder).count()


def test_films_by_year_lists_match_counts(spark, folder):
    by_year = films.films_by_year(spark, folder)
    assert by_year.where(F.size("films") != F.col("nb_films")).count() == 0
    assert rows(by_year.select("annee", "nb_films")) == rows(
        films.film_years(spark, folder).groupBy(F.col("year").alias("annee")).agg(F.count(F.lit(1)).alias("nb_films"))
    )


def test_top_years_keep_the_full_lists(spark, folder):
    full = {r["annee"]: r for r in films.films_by_year(spark, folder).collect()}
    for r in films.top_years(spark, folder).collect():
        assert r == full[r["annee"]]


def test_nested_round_trip(spark, folder):
    path = new_work_path(spark, "nested_test")
    by_year = films.films_by_year(spark, folder)
    files.write_nested(by_year, path)
    assert rows(files.read_nested(spark, path, films.FILMS_BY_YEAR_SCHEMA)) == rows(by_year)


def test_results_do_not_depend_on_partitioning(spark, folder):
    lines = inputs.text_lines(spark, folder)
    from tessera.operators import words as word_ops

    assert rows(word_ops.word_count(lines.repartition(7))) == rows(word_ops.word_count(lines.coalesce(1)))


def test_spread_joins_equal_broadcast_joins(spark, folder, monkeypatch):
    from tessera.operators import joins
    from tessera.plans import workforce

    jobs = [bookings.reservation_details, bookings.client_hotels, bookings.luxury_clients, workforce.employees_with_dept]
    broadcast = [rows(job(spark, folder)) for job in jobs]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for job, want in zip(jobs, broadcast, strict=True):
        df = job(spark, folder)
        assert "__salt" in df._jdf.queryExecution().executedPlan().toString()
        assert rows(df) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)


def test_stream_consume_equals_the_topic_rows(spark, folder):
    batch = inputs.stream_records(spark, folder).where(F.col("topic") == "text-in")
    want = rows(batch.select("key", "value", "topic", F.col("partition").cast("int"), F.col("offset").cast("bigint")))
    assert rows(streams.stream_consume(spark, folder)) == want


def test_published_records_equal_the_lines(spark, folder):
    lines = inputs.text_lines(spark, folder)
    assert rows(streams.stream_publish(spark, folder)) == rows(lines.select(F.col("path").alias("key"), "value"))


def test_file_round_trips_keep_every_row(spark, folder):
    from tessera.plans import files as file_jobs

    assert rows(file_jobs.write_delimited(spark, folder)) == rows(inputs.hotels(spark, folder))
    assert rows(file_jobs.write_lines_if_absent(spark, folder)) == rows(inputs.text_lines(spark, folder).select("value"))
