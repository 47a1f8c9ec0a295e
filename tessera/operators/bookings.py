"""Hotel-booking analyses over clients, hotels and reservations.

Inputs have the shapes ``clients(client_id, nom, email, telephone)``,
``hotels(hotel_id, nom, ville, etoiles)`` and ``reservations(reservation_id,
client_id, hotel_id, date_debut, date_fin, prix_total)``.

Reservations are the fact table: it is large and its keys are skewed (one
travel agency holds a large share of the rows, a few hotels most of the
bookings). Every aggregate over a join is therefore computed on reservations
first, per hotel or client, so the shuffle carries one partial row per key and
task instead of every booking; row-preserving joins go through
:func:`tessera.operators.joins.dimension_join`.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables named
``guests``, ``hotels`` and ``reservations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import dimension_join
from tessera.session import materialize, new_work_path


def list_clients(clients: DataFrame) -> DataFrame:
    """Every client row, unchanged."""
    return clients.select("client_id", "nom", "email", "telephone")


LIST_CLIENTS_SQL = "SELECT client_id, nom, email, telephone FROM guests"


def hotels_in_city(hotels: DataFrame, city: str = "Paris") -> DataFrame:
    """Hotels whose ``ville`` equals ``city`` exactly (case and spaces count)."""
    return hotels.where(F.col("ville") == F.lit(city)).select("hotel_id", "nom", "ville", "etoiles")


HOTELS_IN_CITY_SQL = "SELECT hotel_id, nom, ville, etoiles FROM hotels WHERE ville = 'Paris'"


def reservation_details(res: DataFrame, hotels: DataFrame, clients: DataFrame) -> DataFrame:
    """Each reservation with its hotel's and its client's name.

    Reservations whose hotel or client is unknown or NULL are dropped.
    """
    hotel_names = hotels.select("hotel_id", F.col("nom").alias("hotel_nom"))
    client_names = clients.select("client_id", F.col("nom").alias("client_nom"))
    with_hotel = dimension_join(res, hotel_names, "hotel_id")
    both = dimension_join(with_hotel, client_names, "client_id")
    return both.select(
        "reservation_id", "client_id", "hotel_id", "date_debut", "date_fin", "prix_total",
        "hotel_nom", "client_nom",
    )


def reservations_per_client(res: DataFrame) -> DataFrame:
    """Reservation rows per client id; NULL is a group of its own."""
    return res.groupBy("client_id").agg(F.count(F.lit(1)).alias("nb_reservations"))


RESERVATIONS_PER_CLIENT_SQL = """
SELECT client_id, count(*) AS nb_reservations FROM reservations GROUP BY client_id
"""


def frequent_clients(res: DataFrame, more_than: int = 2) -> DataFrame:
    """Client ids with strictly more than ``more_than`` reservation rows."""
    return (
        reservations_per_client(res)
        .where(F.col("nb_reservations") > F.lit(more_than))
        .select("client_id")
    )


FREQUENT_CLIENTS_SQL = """
SELECT client_id FROM reservations GROUP BY client_id HAVING count(*) > 2
"""


def client_hotels(res: DataFrame, hotels: DataFrame) -> DataFrame:
    """Client id and booked hotel's name, one row per matched reservation."""
    hotel_names = hotels.select("hotel_id", F.col("nom").alias("hotel_nom"))
    return dimension_join(res.select("client_id", "hotel_id"), hotel_names, "hotel_id").select(
        "client_id", "hotel_nom"
    )


def _bookings_per_hotel(res: DataFrame) -> DataFrame:
    """One row per booked hotel id: reservation ids counted, revenue summed."""
    return (
        res.where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id")
        .agg(
            F.count("reservation_id").alias("n_ids"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("prix_total").alias("revenue"),
        )
    )


def popular_hotels(hotels: DataFrame, res: DataFrame, more_than: int = 1) -> DataFrame:
    """Hotel names with more than ``more_than`` reservations.

    Hotels that share a name are merged; reservations are counted per hotel
    before the join so that a heavily booked hotel costs one row.
    """
    per_hotel = _bookings_per_hotel(res)
    return (
        hotels.select("hotel_id", "nom")
        .join(per_hotel, "hotel_id")
        .groupBy("nom")
        .agg(F.sum("n_ids").alias("n"))
        .where(F.col("n") > F.lit(more_than))
        .select("nom")
    )


def unbooked_hotels(hotels: DataFrame, res: DataFrame) -> DataFrame:
    """Names of hotels no reservation refers to.

    As in a left join filtered on a NULL ``reservation_id``, a hotel also
    appears once per matching reservation whose id is NULL. The two parts
    are an anti-join against the booked hotel ids and a join with the
    NULL-id reservations, whose filter reaches the scan (Parquet statistics
    skip every row group without NULL ids, so that side is usually empty).
    """
    names = hotels.select("hotel_id", "nom")
    booked = res.select("hotel_id").where(F.col("hotel_id").isNotNull()).distinct()
    never_booked = names.join(booked, "hotel_id", "left_anti")
    null_ids = res.where(F.col("reservation_id").isNull() & F.col("hotel_id").isNotNull()).select("hotel_id")
    null_id_stays = null_ids.join(names, "hotel_id")
    return never_booked.select("nom").unionByName(null_id_stays.select("nom"))


def luxury_clients(clients: DataFrame, res: DataFrame, hotels: DataFrame, above_stars: int = 4) -> DataFrame:
    """Distinct clients with a stay in a hotel of more than ``above_stars`` stars."""
    luxury = hotels.where(F.col("etoiles") > F.lit(above_stars)).select("hotel_id")
    stays = dimension_join(res.select("client_id", "hotel_id"), luxury, "hotel_id", "left_semi")
    client_ids = stays.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    cols = ["client_id", "nom", "email", "telephone"]
    return clients.select(*cols).join(client_ids, "client_id", "left_semi").distinct()


def revenue_by_hotel(hotels: DataFrame, res: DataFrame) -> DataFrame:
    """Exact decimal revenue per booked hotel; unbooked hotels are absent."""
    per_hotel = _bookings_per_hotel(res)
    return hotels.select("hotel_id", "nom").join(per_hotel, "hotel_id").select(
        "hotel_id", "nom", F.col("revenue").cast("decimal(20,2)").alias("total_revenu")
    )


def revenue_by_city(hotels: DataFrame, res: DataFrame) -> DataFrame:
    """Exact decimal revenue per city value as stored (NULL is one city).

    Meant to read the hotels table partitioned by ``ville``: the grouping key
    is then the partition column.
    """
    per_hotel = _bookings_per_hotel(res)
    return (
        hotels.select("hotel_id", "ville")
        .join(per_hotel, "hotel_id")
        .groupBy("ville")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenu"))
    )


REVENUE_BY_CITY_SQL = """
SELECT h.ville, CAST(sum(r.prix_total) AS DECIMAL(20,2)) AS total_revenu
FROM hotels h JOIN reservations r ON h.hotel_id = r.hotel_id
GROUP BY h.ville
"""

# The bucketed table holds every reservation row, so the answer equals the
# plain per-client count.
RESERVATIONS_PER_CLIENT_BUCKETED_SQL = RESERVATIONS_PER_CLIENT_SQL


def hotel_occupancy(res: DataFrame) -> DataFrame:
    """Reservations staying in each hotel on each night; a stay ends on the morning of ``date_fin``.

    ``res`` has the dates as dates. Arrivals and departures are added up per hotel and day, and a running
    sum over the days gives the number of guests. The work grows with the reservations and with the
    nights in the result, not with the length of all stays.
    """
    stays = res.where("hotel_id IS NOT NULL AND date_debut < date_fin")
    moves = F.array(
        F.struct(F.col("date_debut").alias("day"), F.lit(1).alias("guests")),
        F.struct(F.col("date_fin").alias("day"), F.lit(-1).alias("guests")),
    )
    days = stays.select("hotel_id", F.inline(moves)).groupBy("hotel_id", "day").agg(F.sum("guests").alias("change"))
    # A hotel has at most one row for each day here.
    in_order = Window.partitionBy("hotel_id").orderBy("day")
    spells = days.select(
        "hotel_id", "day", F.sum("change").over(in_order).alias("guests"), F.lead("day").over(in_order).alias("until")
    ).where("guests > 0")
    nights = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return spells.select("hotel_id", nights.alias("nuit"), F.col("guests").alias("nb_reservations"))


def overlaps(stays: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``stays`` with column ``name``: how many stays of equal ``keys`` share a night with each of them, itself included.

    A stay meets all those that begin before it ends, but for those that end before it begins. Both counts are
    running sums over the days on which the key has an arrival or departure, so no two stays are ever compared.
    """
    moves = F.array(
        F.struct(F.col("date_debut").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("date_fin").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )
    days = stays.select(*keys, F.inline(moves)).groupBy(*keys, "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    # A key has at most one row for each day here.
    upto = Window.partitionBy(*keys).orderBy("day")
    sums = days.select(*keys, "day", (F.sum("begun").over(upto) - F.col("begun")).alias("begun"), F.sum("ended").over(upto).alias("ended"))
    begun = sums.select(*keys, F.col("day").alias("date_fin"), "begun")
    ended = sums.select(*keys, F.col("day").alias("date_debut"), "ended")
    met = stays.join(begun, [*keys, "date_fin"]).join(ended, [*keys, "date_debut"])
    return met.withColumn(name, F.col("begun") - F.col("ended")).select(*stays.columns, name)


def sharing_a_night(stays: DataFrame, keys: list[str]) -> DataFrame:
    """The ``stays`` that share a night with another one of equal ``keys``.

    Stays are added up per day of arrival. Those of one day share its night; a single one meets another if an earlier stay
    ends after that day or the next one begins before it ends.
    """
    arrivals = stays.groupBy(*keys, "date_debut").agg(F.count(F.lit(1)).alias("n"), F.max("date_fin").alias("until"))
    in_order = Window.partitionBy(*keys).orderBy("date_debut")
    shared = arrivals.select(
        *keys,
        "date_debut",
        "n",
        "until",
        F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before_until"),
        F.lead("date_debut").over(in_order).alias("next_debut"),
    ).where("n > 1 OR before_until > date_debut OR next_debut < until")
    return stays.join(shared, [*keys, "date_debut"], "left_semi").select(*stays.columns)


def double_bookings(res: DataFrame) -> DataFrame:
    """Reservations of a client who has another hotel for the same night, with the number of such reservations.

    ``res`` has each reservation once and the dates as dates. A stay ends on the morning of ``date_fin``. Stays without a client,
    a hotel or a night are left out.
    """
    stays = res.where("client_id IS NOT NULL AND hotel_id IS NOT NULL AND date_debut < date_fin").select(
        "reservation_id", "client_id", "hotel_id", "date_debut", "date_fin"
    )
    # Few stays share a night with another one of their client. Each count reads them several times, so they are stored.
    spark = res.sparkSession
    some = materialize(sharing_a_night(stays, ["client_id"]), new_work_path(spark, "shared_nights"))
    met = materialize(overlaps(some, ["client_id"], "in_all"), new_work_path(spark, "met_stays"))
    own = overlaps(met, ["client_id", "hotel_id"], "in_hotel")
    return own.withColumn("nb_clashes", F.col("in_all") - F.col("in_hotel")).where("nb_clashes > 0").drop("in_all", "in_hotel")


REVENUE_DIMENSIONS = ["etoiles", "mois", "ville"]


def revenue_report(res: DataFrame, hotels: DataFrame) -> DataFrame:
    """Reservations and revenue by city, stars and month of arrival, with every subtotal.

    ``res`` has each reservation once and the dates as dates. ``dimensions`` names what a row is broken down by, which tells a
    total from a row of unknown city, stars or month. Reservations are added up per hotel and month before
    they meet the hotels; all levels then follow from these sums in one pass.
    """
    price = F.sum("prix_total").alias("total")
    monthly = res.groupBy("hotel_id", F.trunc("date_debut", "month").alias("mois")).agg(F.count(F.lit(1)).alias("n"), price)
    placed = dimension_join(monthly, hotels.select("hotel_id", "ville", "etoiles"), "hotel_id")
    levels = F.array_compact(F.array(*(F.when(F.grouping(d) == 0, F.lit(d)) for d in REVENUE_DIMENSIONS)))
    report = placed.cube(*REVENUE_DIMENSIONS).agg(
        levels.alias("dimensions"), F.sum("n").alias("nb_reservations"), F.sum("total").cast("decimal(20,2)").alias("total_revenu")
    )
    return report.select("dimensions", "ville", "etoiles", "mois", "nb_reservations", "total_revenu")


def check_reservations(res: DataFrame, hotels: DataFrame, clients: DataFrame) -> DataFrame:
    """Each reservation with ``problems``, the names of its faulty columns in alphabetical order.

    ``res`` has the dates as dates. A client or hotel is faulty when it is null or not listed, a date when it is null, an end
    also when it lies before the start, and a price when it is null.
    """
    known_clients = clients.select("client_id", F.lit(True).alias("client_known")).distinct()
    known_hotels = hotels.select("hotel_id", F.lit(True).alias("hotel_known")).distinct()
    found = dimension_join(dimension_join(res, known_clients, "client_id", "left"), known_hotels, "hotel_id", "left")
    faults = {
        "client_id": F.col("client_known").isNull(),
        "date_debut": F.col("date_debut").isNull(),
        "date_fin": F.col("date_fin").isNull() | (F.col("date_fin") < F.col("date_debut")),
        "hotel_id": F.col("hotel_known").isNull(),
        "prix_total": F.col("prix_total").isNull(),
    }
    problems = F.array_compact(F.array(*(F.when(fault, F.lit(c)) for c, fault in faults.items())))
    return found.select(*res.columns, problems.alias("problems"))
