"""Reservation checks, hotel nights, user cells and the word index on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from helpers import rows

from tessera.plans import bookings, cells, words

RESERVATION = "reservation_id long, client_id long, hotel_id long, date_debut string, date_fin string, prix_total decimal(10,2)"
PRICE = Decimal("10.00")
RESERVATIONS = [
    (1, 1, 1, "2024-02-28", "2024-03-01", PRICE),
    (1, 1, 1, "2024-02-28", "2024-03-01", PRICE),
    (2, 1, 1, " 2024-2-29 ", "2024-03-04", PRICE),
    (3, 9, 9, "2024-03-03", "2024-03-03", None),
    (4, None, None, "2024-02-30", "soon", PRICE),
    (5, 1, 1, "2024-03-05", "2024-03-04", PRICE),
    (6, 1, 1, "2024-03-08", "2024-03-09", PRICE),
]


def booking_folder(spark, folder, reservations):
    spark.createDataFrame(reservations, RESERVATION).write.parquet(f"{folder}/reservations.parquet")
    hotel = "hotel_id long, nom string, ville string, etoiles int"
    guest = "client_id long, nom string, email string, telephone string"
    spark.createDataFrame([(1, "A", "Lyon", 3)], hotel).write.parquet(f"{folder}/hotels.parquet")
    spark.createDataFrame([(1, "B", None, None)], guest).write.parquet(f"{folder}/guests.parquet")
    return folder


def test_occupancy_counts_every_night_once_per_reservation(spark, scratch):
    got = rows(bookings.hotel_occupancy(spark, booking_folder(spark, scratch, RESERVATIONS)))
    nights = {(2, 28): 1, (2, 29): 2, (3, 1): 1, (3, 2): 1, (3, 3): 1, (3, 8): 1}
    assert sorted(got) == [(1, dt.date(2024, m, d), n) for (m, d), n in nights.items()]


def test_intake_names_the_problems_and_stores_faulty_rows_apart(spark, scratch):
    folder = booking_folder(spark, f"{scratch}/in", RESERVATIONS)
    got = {r["reservation_id"]: r["problems"] for r in bookings.reservation_intake(spark, folder, f"{scratch}/out").collect()}
    assert got == {
        1: [],
        2: [],
        3: ["client_id", "hotel_id", "prix_total"],
        4: ["client_id", "date_debut", "date_fin", "hotel_id"],
        5: ["date_fin"],
        6: [],
    }
    assert rows(spark.read.parquet(f"{scratch}/out/accepted=true"), "reservation_id") == [(1,), (2,), (6,)]
    assert rows(spark.read.parquet(f"{scratch}/out/accepted=false"), "reservation_id") == [(3,), (4,), (5,)]


def test_empty_reservations(spark, scratch):
    folder = booking_folder(spark, scratch, [])
    assert bookings.hotel_occupancy(spark, folder).count() == 0
    assert bookings.reservation_intake(spark, folder).count() == 0


def test_user_records_replace_the_table_and_merge_by_version(spark, scratch):
    schema = "user_id long, version long, name string, address string, tel string, email string, company string, profession string, salary int"
    records = [
        (7, 1, "Old", None, "", None, "X", None, 10),
        (7, 2, "New", None, None, None, None, None, None),
        (7, 2, "Néw", None, None, None, None, None, 9),
    ]
    spark.createDataFrame(records + records[:1], schema).write.parquet(f"{scratch}/user_records.parquet")
    want = [
        ("user7", "PersonalData", "name", "Néw", 2),
        ("user7", "PersonalData", "tel", "", 1),
        ("user7", "ProfessionalData", "company", "X", 1),
        ("user7", "ProfessionalData", "salary", "9", 2),
    ]
    spark.sql(f"CREATE DATABASE users_test LOCATION '{scratch}/db'")
    spark.range(3).write.saveAsTable("users_test.user")
    for _ in range(2):
        assert rows(cells.user_records_load(spark, scratch, "users_test.user")) == want


def test_index_weighs_words_by_the_files_that_hold_them(spark, scratch):
    lines = [("a", 1, "to be or"), ("a", 2, "not to"), ("b", 1, "to"), ("c", 1, " "), ("d", 1, None)]
    spark.createDataFrame(lines, "path string, line_no int, value string").write.parquet(f"{scratch}/text_lines.parquet")
    got = {(r["word"], r["path"]): (r["count"], r["nb_files"], r["weight"]) for r in words.text_file_index(spark, scratch).collect()}
    assert got.keys() == {("to", "a"), ("to", "b"), ("be", "a"), ("or", "a"), ("not", "a")}
    assert got["to", "a"][:2] == (2, 2) and math.isclose(got["to", "a"][2], 2 * math.log(2))
    assert got["be", "a"][:2] == (1, 1) and math.isclose(got["be", "a"][2], math.log(4))
