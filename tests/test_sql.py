"""Every table job that SQL can state returns the same rows as its DuckDB form."""

from __future__ import annotations

import pytest
from helpers import comparable, run_sql

from tessera.operators import bookings as booking_ops
from tessera.operators import cells as cell_ops
from tessera.operators import field_lines as field_line_ops
from tessera.operators import films as film_ops
from tessera.operators import words as word_ops
from tessera.operators import workforce as workforce_ops
from tessera.plans import bookings, cells, field_lines, files, films, streams, words, workforce

JOBS = {
    bookings.list_clients: booking_ops.LIST_CLIENTS_SQL,
    bookings.hotels_in_city: booking_ops.HOTELS_IN_CITY_SQL,
    bookings.reservations_per_client: booking_ops.RESERVATIONS_PER_CLIENT_SQL,
    bookings.frequent_clients: booking_ops.FREQUENT_CLIENTS_SQL,
    bookings.revenue_by_city: booking_ops.REVENUE_BY_CITY_SQL,
    bookings.reservations_per_client_bucketed: booking_ops.RESERVATIONS_PER_CLIENT_BUCKETED_SQL,
    bookings.load_table: bookings.LOAD_TABLE_SQL,
    bookings.load_static_partition: bookings.LOAD_STATIC_PARTITION_SQL,
    bookings.load_dynamic_partitions: bookings.LOAD_DYNAMIC_PARTITIONS_SQL,
    bookings.load_reservations_by_start_date: bookings.LOAD_RESERVATIONS_BY_START_DATE_SQL,
    bookings.reservation_intake: bookings.RESERVATION_INTAKE_SQL,
    bookings.hotel_occupancy: bookings.HOTEL_OCCUPANCY_SQL,
    bookings.double_bookings: bookings.DOUBLE_BOOKINGS_SQL,
    bookings.revenue_report: bookings.REVENUE_REPORT_SQL,
    bookings.load_bucketed: bookings.LOAD_BUCKETED_SQL,
    files.write_delimited: files.WRITE_DELIMITED_SQL,
    files.write_lines_if_absent: files.WRITE_LINES_IF_ABSENT_SQL,
    streams.stream_consume: streams.STREAM_CONSUME_SQL,
    streams.stream_publish: streams.STREAM_PUBLISH_SQL,
    streams.stream_latest: streams.STREAM_LATEST_SQL,
    streams.topic_compaction: streams.TOPIC_COMPACTION_SQL,
    streams.hourly_word_counts: word_ops.HOURLY_WORD_COUNTS_SQL,
    streams.record_sessions: streams.RECORD_SESSIONS_SQL,
    cells.cells_from_rows: cell_ops.CELLS_FROM_ROWS_SQL,
    cells.user_records_load: cell_ops.USER_RECORDS_LOAD_SQL,
    field_lines.purchase_report: field_line_ops.PURCHASE_REPORT_SQL,
    field_lines.call_report: field_line_ops.CALL_REPORT_SQL,
    cells.cells_get_rows: cell_ops.CELLS_GET_ROWS_SQL,
    cells.cells_get_value: cell_ops.CELLS_GET_VALUE_SQL,
    cells.cells_row_count: cell_ops.CELLS_ROW_COUNT_SQL,
    cells.salary_history: cell_ops.SALARY_HISTORY_SQL,
    films.extract_records: film_ops.EXTRACT_RECORDS_SQL,
    films.read_json_lines: films.READ_JSON_LINES_SQL,
    films.film_preview: film_ops.FILM_PREVIEW_SQL,
    films.film_count: film_ops.FILM_COUNT_SQL,
    films.film_years: film_ops.FILM_YEARS_SQL,
    films.film_genres: film_ops.FILM_GENRES_SQL,
    films.genre_counts: film_ops.GENRE_COUNTS_SQL,
    films.top_genres: film_ops.TOP_GENRES_SQL,
    films.comedy_count: film_ops.COMEDY_COUNT_SQL,
    films.action_count: film_ops.ACTION_COUNT_SQL,
    films.genre_tag_count: film_ops.GENRE_TAG_COUNT_SQL,
    films.multi_genre_count: film_ops.MULTI_GENRE_COUNT_SQL,
    films.family_animation_count: film_ops.FAMILY_ANIMATION_COUNT_SQL,
    films.family_animation_list: film_ops.FAMILY_ANIMATION_LIST_SQL,
    films.films_in_year_count: film_ops.FILMS_IN_YEAR_COUNT_SQL,
    films.films_in_year: film_ops.FILMS_IN_YEAR_SQL,
    films.top_genre_combinations: film_ops.TOP_GENRE_COMBINATIONS_SQL,
    films.top_year_counts: film_ops.TOP_YEAR_COUNTS_SQL,
    words.record_word_count_batch: word_ops.RECORD_WORD_COUNT_BATCH_SQL,
    streams.stream_tokenize: word_ops.STREAM_TOKENIZE_SQL,
    streams.stream_word_count: word_ops.STREAM_WORD_COUNT_SQL,
    streams.stream_changelog: word_ops.STREAM_CHANGELOG_SQL,
    words.word_pairs: word_ops.WORD_PAIRS_SQL,
    words.word_count: word_ops.WORD_COUNT_SQL,
    words.text_file_index: word_ops.TEXT_FILE_INDEX_SQL,
    words.sum_counts: word_ops.SUM_COUNTS_SQL,
    words.word_count_clean: word_ops.WORD_COUNT_CLEAN_SQL,
    workforce.clean_strings: workforce_ops.CLEAN_STRINGS_SQL,
    workforce.avg_salary_by_dept: workforce_ops.AVG_SALARY_BY_DEPT_SQL,
    workforce.headcount_by_dept: workforce_ops.HEADCOUNT_BY_DEPT_SQL,
    workforce.employees_with_dept: workforce_ops.EMPLOYEES_WITH_DEPT_SQL,
    workforce.high_earners: workforce_ops.HIGH_EARNERS_SQL,
    workforce.top_salary_dept: workforce_ops.TOP_SALARY_DEPT_SQL,
    workforce.empty_departments: workforce_ops.EMPTY_DEPARTMENTS_SQL,
    workforce.total_headcount: workforce_ops.TOTAL_HEADCOUNT_SQL,
    workforce.employees_in_city: workforce_ops.EMPLOYEES_IN_CITY_SQL,
    workforce.payroll_by_city: workforce_ops.PAYROLL_BY_CITY_SQL,
    workforce.gender_count_by_dept: workforce_ops.GENDER_COUNT_BY_DEPT_SQL,
}


@pytest.mark.parametrize("job", list(JOBS), ids=lambda j: j.__name__)
def test_job_equals_its_sql(spark, small_dir, job):
    assert comparable(job(spark, small_dir).collect()) == comparable(run_sql(small_dir, JOBS[job]))
