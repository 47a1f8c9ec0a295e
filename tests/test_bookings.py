"""Hotel-booking analyses on small hand-built tables with the awkward cases:
shared hotel names, orphan and NULL keys, a NULL reservation id, repeated
rows and a hot client."""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import plan_text, rows
from pyspark.sql import functions as F

from tessera.operators import bookings as ops
from tessera.operators import joins
from tessera.plans import bookings as jobs
from tessera.sources import tables

# Made-up clients, hotels and reservations.
CLIENTS = [
    (1, "Alice", "a@x.fr", "0600000001"),
    (2, "Bruno", None, "+33 6 00 00 00 02"),
    (3, "Chloé", "C@X.FR", None),
    (4, None, "d@x.fr", "06.00.00.00.04"),
]
HOTELS = [
    (10, "Ibis", "Paris", 3),
    (11, "Ibis", "Lyon", 2),
    (12, "Ritz", "Paris", 5),
    (13, "Lonely", "paris", 4),
    (14, "Nobody", None, None),
    (15, "Palace", " Paris", 5),
]
D = Decimal
RESERVATIONS = [
    (100, 1, 10, "2024-05-01", "2024-05-03", D("100.00")),
    (101, 1, 12, "2024-06-01", "2024-06-02", D("500.50")),
    (102, 1, 12, "2024-06-01", "2024-06-02", D("500.50")),
    (102, 1, 12, "2024-06-01", "2024-06-02", D("500.50")),  # an identical copy
    (103, 2, 11, "15/03/2024", "2024-03-20", None),
    (104, 2, 10, "2024-02-30", "", D("-20.00")),
    (105, 3, 99, "2024-01-01", "2024-01-02", D("10.00")),  # unknown hotel
    (106, None, 10, None, None, D("0.00")),  # NULL client
    (107, 9, None, "2024-01-01", "2024-01-02", D("1.00")),  # unknown client, NULL hotel
    (None, 3, 15, "2024-07-01", "2024-07-04", D("30.00")),  # NULL reservation id
]
RES_SCHEMA = (
    "reservation_id bigint, client_id bigint, hotel_id bigint, date_debut string, date_fin string, "
    "prix_total decimal(10,2)"
)


@pytest.fixture(scope="module")
def t(spark):
    return {
        "clients": spark.createDataFrame(CLIENTS, "client_id bigint, nom string, email string, telephone string"),
        "hotels": spark.createDataFrame(HOTELS, "hotel_id bigint, nom string, ville string, etoiles int"),
        "res": spark.createDataFrame(RESERVATIONS, RES_SCHEMA),
    }


def test_hotels_in_city_is_exact(t):
    assert rows(ops.hotels_in_city(t["hotels"]), "hotel_id") == [(10,), (12,)]


def test_reservation_details_drops_unmatched(t):
    got = rows(ops.reservation_details(t["res"], t["hotels"], t["clients"]), "reservation_id", "hotel_nom", "client_nom")
    assert got == sorted(
        [(100, "Ibis", "Alice"), (101, "Ritz", "Alice"), (102, "Ritz", "Alice"), (102, "Ritz", "Alice"),
         (103, "Ibis", "Bruno"), (104, "Ibis", "Bruno"), (None, "Palace", "Chloé")],
        key=repr,
    )


def test_reservations_per_client_and_frequent_clients(t):
    assert rows(ops.reservations_per_client(t["res"])) == sorted([(1, 4), (2, 2), (3, 2), (None, 1), (9, 1)], key=repr)
    # A client with exactly two reservations is not "more than two".
    assert rows(ops.frequent_clients(t["res"])) == [(1,)]
    assert rows(ops.frequent_clients(t["res"], 1)) == [(1,), (2,), (3,)]


def test_popular_hotels_merge_shared_names_and_count_reservation_ids(t):
    # Ibis: hotels 10 and 11 hold 100, 104, 106 and 103; Ritz holds 101, 102, 102.
    assert rows(ops.popular_hotels(t["hotels"], t["res"], 2)) == [("Ibis",), ("Ritz",)]
    assert rows(ops.popular_hotels(t["hotels"], t["res"], 3)) == [("Ibis",)]
    # Palace's only reservation has a NULL id, which count(reservation_id) skips.
    assert ("Palace",) not in rows(ops.popular_hotels(t["hotels"], t["res"], 0))


def test_unbooked_hotels_follow_the_left_join_on_reservation_id(t):
    # 13 and 14 have no reservation; 15's only reservation has a NULL id.
    assert rows(ops.unbooked_hotels(t["hotels"], t["res"])) == [("Lonely",), ("Nobody",), ("Palace",)]


def test_luxury_clients_are_distinct(t):
    assert rows(ops.luxury_clients(t["clients"], t["res"], t["hotels"]), "client_id") == [(1,), (3,)]


def test_revenue_by_hotel_and_city_agree(t):
    by_hotel = dict(rows(ops.revenue_by_hotel(t["hotels"], t["res"]), "hotel_id", "total_revenu"))
    assert by_hotel == {10: D("80.00"), 11: None, 12: D("1501.50"), 15: D("30.00")}
    by_city = dict(rows(ops.revenue_by_city(t["hotels"], t["res"])))
    assert by_city == {"Paris": D("1581.50"), "Lyon": None, " Paris": D("30.00")}
    assert ops.revenue_by_hotel(t["hotels"], t["res"]).schema["total_revenu"].dataType.simpleString() == "decimal(20,2)"


def test_spread_join_equals_plain_join(spark, t):
    # Half of all rows belong to one client, and some to none.
    fact = spark.range(2000).select(
        F.col("id").alias("reservation_id"),
        F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 5 > 0, F.col("id") % 4 + 1).cast("bigint").alias("client_id"),
    )
    few = t["clients"].where("client_id < 3")
    large = {r[0]: r[1] for r in joins.key_copies(fact, ["client_id"], 7).collect()}
    assert large == {1: 4, 2: 2, 4: 2}  # of 1,800 rows with a client 1,000, 400 and 400
    for how in ("inner", "left", "left_semi", "left_anti"):
        spread = joins.spread_join(fact, few, ["client_id"], how, tasks=7)
        assert rows(spread.select(*sorted(spread.columns))) == rows(
            fact.join(few, "client_id", how).select(*sorted(spread.columns))
        )
    forced = joins.dimension_join(fact, t["clients"], "client_id", broadcast_bytes=0)
    assert rows(forced, "reservation_id", "nom") == rows(fact.join(t["clients"], "client_id"), "reservation_id", "nom")


def test_salts_do_not_depend_on_the_order_of_rows(t):
    res = t["res"]
    salts = [
        rows(df.withColumn("salt", F.pmod(joins.row_hash(df), F.lit(7))))
        for df in (res, res.repartition(5, "prix_total").sortWithinPartitions("hotel_id"))
    ]
    assert salts[0] == salts[1]


def test_dimension_join_broadcasts_small_dimension(t):
    joined = joins.dimension_join(t["res"], t["hotels"], "hotel_id")
    assert "BroadcastHashJoin" in plan_text(joined)
    shuffled = joins.dimension_join(t["res"], t["hotels"], "hotel_id", broadcast_bytes=100)
    assert "__salt" in plan_text(shuffled) and "__salt" not in plan_text(joined)
    assert rows(shuffled) == rows(joined)


def test_large_dimension_is_ruled_out_by_its_row_count(spark):
    dim = spark.range(1000).select(F.col("id").alias("k"), F.lit("x").alias("s"))
    # 1000 rows of at least 24 bytes exceed 10 000 bytes before any text is measured.
    assert not joins._fits_broadcast(dim, 10_000)
    assert joins._fits_broadcast(dim, 1_000_000)


def test_measured_bytes_counts_text_length(spark):
    df = spark.createDataFrame([(1, "abc"), (2, None), (3, "héllo")], "id bigint, s string")
    # 16 bytes per row, 8 per bigint, and the UTF-8 length of the text.
    assert joins.measured_bytes(df) == 3 * (16 + 8) + 3 + 0 + 6


def test_booking_tables_round_trip_with_bucketing_and_partitions(spark, t, scratch):
    db = "test_booking_" + scratch.rsplit("-", 1)[-1].lower()
    names = jobs.load_booking_tables(spark, t["clients"], t["hotels"], t["res"], database=db, location=scratch)
    counts = dict(rows(tables.table_row_counts(spark, db, jobs.BOOKING_TABLES)))
    assert counts == {"clients": 4, "hotels": 6, "reservations": 10, "hotels_partitioned": 6, "reservations_bucketed": 10}
    bucketed = spark.table(f"`{db}`.`reservations_bucketed`")
    # Grouping a table bucketed by client needs no shuffle.
    per_client = ops.reservations_per_client(bucketed)
    assert "Exchange" not in plan_text(per_client)
    assert rows(per_client) == rows(ops.reservations_per_client(t["res"]))
    dates = dict(rows(bucketed, "reservation_id", "date_debut"))
    assert dates[103] is None and dates[104] is None and str(dates[100]) == "2024-05-01"
    # A filter on the partition column prunes partitions instead of reading rows.
    paris = spark.table(f"`{db}`.`hotels_partitioned`").where(F.col("ville") == "Paris")
    assert "PartitionFilters: [isnotnull(ville" in plan_text(paris)
    assert rows(paris, "hotel_id") == [(10,), (12,)]
    res_by_day = spark.table(f"`{db}`.`reservations`")
    assert rows(res_by_day, "reservation_id", "date_debut") == rows(t["res"], "reservation_id", "date_debut")
    # Loading the same sources twice doubles every table.
    jobs.load_booking_tables(spark, t["clients"], t["hotels"], t["res"], database=db, location=scratch)
    doubled = dict(rows(tables.table_row_counts(spark, db, jobs.BOOKING_TABLES)))
    assert doubled == {k: 2 * v for k, v in counts.items()}
    tables.drop_tables(spark, names + [f"`{db}`.`absent`"])
    assert spark.sql(f"SHOW TABLES IN `{db}`").count() == 0


def test_load_static_partition_puts_every_row_under_one_value(spark, t, scratch):
    db = "test_static_" + scratch.rsplit("-", 1)[-1].lower()
    tables.create_tables(spark, db, tables.booking_specs(), scratch)
    table = f"`{db}`.`reservations`"
    tables.load_static_partition(t["res"].select(*reversed(t["res"].columns)), table, {"date_debut": "2025-10-31"})
    back = spark.table(table)
    assert rows(back.select("date_debut").distinct()) == [("2025-10-31",)]
    assert back.count() == len(RESERVATIONS)
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 1


def test_hot_partition_value_is_spread_over_writers(spark, scratch):
    # One city holds half of the rows; it is written by several tasks, the
    # others by one each, and no row is lost or repeated.
    db = "test_spread_" + scratch.rsplit("-", 1)[-1].lower()
    tables.create_tables(spark, db, tables.booking_specs(), scratch)
    table = f"`{db}`.`hotels_partitioned`"
    hotels = spark.range(4000).select(
        F.col("id").alias("hotel_id"),
        F.lit("h").alias("nom"),
        F.lit(3).alias("etoiles"),
        F.when(F.col("id") % 2 == 0, "Paris").otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("ville"),
    ).repartition(4)
    spread = joins.key_copies(hotels, ["ville"], 4)
    assert rows(spread) == [("Paris", 2)]  # half the rows, so half of the 4 writers
    # With 40 writer tasks every city holds more than a fortieth of the rows.
    many = joins.key_copies(hotels, ["ville"], 40)
    assert sorted(n for _, n in rows(many)) == [3] * 7 + [20]
    tables.load_dynamic_partitions(hotels, table, ["ville"])
    back = spark.table(table)
    assert rows(back, "hotel_id") == rows(hotels, "hotel_id")
    files_per_city = dict(rows(back.select("ville", F.input_file_name().alias("f")).distinct().groupBy("ville").count()))
    assert files_per_city["Paris"] >= 1 and all(n == 1 for c, n in files_per_city.items() if c != "Paris")
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 8


def test_static_partition_load_twice_doubles_rows(spark, t, scratch):
    db = "test_static2_" + scratch.rsplit("-", 1)[-1].lower()
    tables.create_tables(spark, db, tables.booking_specs(), scratch)
    table = f"`{db}`.`reservations`"
    for _ in range(2):
        tables.load_static_partition(t["res"], table, {"date_debut": "2025-10-31"})
    assert spark.table(table).count() == 2 * len(RESERVATIONS)
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 1
