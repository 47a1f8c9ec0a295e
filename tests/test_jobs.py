"""Every table job over the smallest scale folder: it runs, returns the
documented columns, and keeps Python out of the plan."""

from __future__ import annotations

import pytest
from helpers import plan_text

from tessera.plans import bookings, cells, films, words, workforce

JOBS = {
    bookings.list_clients: ["client_id", "nom", "email", "telephone"],
    bookings.hotels_in_city: ["hotel_id", "nom", "ville", "etoiles"],
    bookings.reservation_details: ["reservation_id", "client_id", "hotel_id", "date_debut", "date_fin", "prix_total", "hotel_nom", "client_nom"],
    bookings.reservations_per_client: ["client_id", "nb_reservations"],
    bookings.frequent_clients: ["client_id"],
    bookings.client_hotels: ["client_id", "hotel_nom"],
    bookings.popular_hotels: ["nom"],
    bookings.unbooked_hotels: ["nom"],
    bookings.luxury_clients: ["client_id", "nom", "email", "telephone"],
    bookings.revenue_by_hotel: ["hotel_id", "nom", "total_revenu"],
    cells.cells_from_rows: ["row_key", "family", "qualifier", "value", "version"],
    cells.cells_get_rows: ["row_key", "family", "qualifier", "value", "version"],
    cells.cells_get_value: ["row_key", "value"],
    cells.cells_scan: ["row_key", "personal", "professional"],
    cells.cells_row_count: ["row_count"],
    films.extract_records: ["film_id", "title", "genres"],
    films.read_json_lines: ["film_id", "title", "genres"],
    films.films_by_year: ["annee", "nb_films", "films"],
    films.top_years: ["annee", "nb_films", "films"],
    films.top_genre_combinations: ["combinaison_genres", "nb_films"],
    films.top_year_counts: ["annee", "nombre_films"],
    words.word_pairs: ["word", "count"],
    words.word_count: ["word", "count"],
    words.word_count_clean: ["word", "count"],
    words.sum_counts: ["word", "count"],
    words.distinct_words_estimate: ["distinct_words"],
    words.record_word_count_batch: ["word", "count"],
    workforce.clean_strings: ["emp_id", "name", "gender", "salary", "dept_id", "city", "country"],
    workforce.avg_salary_by_dept: ["dept_id", "avg_salary"],
    workforce.top_salary_dept: ["dept_id", "max_salary"],
    workforce.empty_departments: ["dept_id", "dept_name"],
    workforce.payroll_by_city: ["city", "total_salary"],
}


@pytest.mark.parametrize("job", list(JOBS), ids=lambda j: j.__name__)
def test_job_runs_with_its_columns_and_no_python(spark, small_dir, job):
    df = job(spark, small_dir)
    assert df.columns == JOBS[job]
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    df.write.format("noop").mode("overwrite").save()


def test_scans_read_only_the_needed_columns(spark, small_dir):
    plan = plan_text(bookings.frequent_clients(spark, small_dir))
    assert "ReadSchema: struct<client_id:bigint>" in plan


def test_top_k_avoids_a_global_sort(spark, small_dir):
    plan = plan_text(films.top_year_counts(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
