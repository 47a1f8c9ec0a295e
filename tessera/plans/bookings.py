"""Booking jobs: each reads the tables of a folder and runs one analysis or load.

Loads go to a database of their own, created under the shared checkpoint
folder, so repeated runs never append to each other's tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tessera.functions.text import parse_iso_date
from tessera.operators import bookings as ops
from tessera.plans import inputs
from tessera.session import materialize, new_work_path, remove_work_path, run_concurrently, store_apart, unique_name
from tessera.sources import tables
from tessera.sources.files import read_delimited

CLIENTS_SCHEMA = StructType(
    [
        StructField("client_id", LongType()),
        StructField("nom", StringType()),
        StructField("email", StringType()),
        StructField("telephone", StringType()),
    ]
)
HOTELS_SCHEMA = StructType(
    [
        StructField("hotel_id", LongType()),
        StructField("nom", StringType()),
        StructField("ville", StringType()),
        StructField("etoiles", IntegerType()),
    ]
)
RESERVATIONS_SCHEMA = StructType(
    [
        StructField("reservation_id", LongType()),
        StructField("client_id", LongType()),
        StructField("hotel_id", LongType()),
        StructField("date_debut", StringType()),
        StructField("date_fin", StringType()),
        StructField("prix_total", DecimalType(10, 2)),
    ]
)


def fresh_booking_database(spark: SparkSession, buckets: int = 4) -> str:
    """Create a new, uniquely named booking database with its five tables."""
    name = unique_name("hotel_booking")
    tables.create_tables(spark, name, tables.booking_specs(buckets), new_work_path(spark, name))
    return name


# ------------------------------------------------------------ analyses


def list_clients(spark: SparkSession, root: str) -> DataFrame:
    return ops.list_clients(inputs.guests(spark, root))


def hotels_in_city(spark: SparkSession, root: str, city: str = "Paris") -> DataFrame:
    return ops.hotels_in_city(inputs.hotels(spark, root), city)


def reservation_details(spark: SparkSession, root: str) -> DataFrame:
    return ops.reservation_details(
        inputs.reservations(spark, root), inputs.hotels(spark, root), inputs.guests(spark, root)
    )


def reservations_per_client(spark: SparkSession, root: str) -> DataFrame:
    return ops.reservations_per_client(inputs.reservations(spark, root))


def frequent_clients(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    return ops.frequent_clients(inputs.reservations(spark, root), more_than)


def client_hotels(spark: SparkSession, root: str) -> DataFrame:
    return ops.client_hotels(inputs.reservations(spark, root), inputs.hotels(spark, root))


def popular_hotels(spark: SparkSession, root: str, more_than: int = 1) -> DataFrame:
    return ops.popular_hotels(inputs.hotels(spark, root), inputs.reservations(spark, root), more_than)


def unbooked_hotels(spark: SparkSession, root: str) -> DataFrame:
    return ops.unbooked_hotels(inputs.hotels(spark, root), inputs.reservations(spark, root))


def luxury_clients(spark: SparkSession, root: str, above_stars: int = 4) -> DataFrame:
    return ops.luxury_clients(
        inputs.guests(spark, root), inputs.reservations(spark, root), inputs.hotels(spark, root), above_stars
    )


def revenue_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_by_hotel(inputs.hotels(spark, root), inputs.reservations(spark, root))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per city, read from a hotels table partitioned by city."""
    db = fresh_booking_database(spark)
    table = f"`{db}`.`hotels_partitioned`"
    tables.load_dynamic_partitions(inputs.hotels(spark, root), table, ["ville"])
    return ops.revenue_by_city(spark.table(table), inputs.reservations(spark, root))


def reservations_per_client_bucketed(spark: SparkSession, root: str, buckets: int = 4) -> DataFrame:
    """Reservations per client, grouped straight off the bucketed table.

    The table is hashed by ``client_id``, so the grouping needs no shuffle.
    """
    db = fresh_booking_database(spark, buckets)
    table = f"`{db}`.`reservations_bucketed`"
    tables.load_bucketed(inputs.reservations(spark, root), table)
    return ops.reservations_per_client(spark.table(table))


# ------------------------------------------------------------ loads


def _dated_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Each reservation once, with its dates as dates."""
    res = inputs.reservations(spark, root).dropDuplicates(["reservation_id"])
    return res.withColumns({c: parse_iso_date(c) for c in ("date_debut", "date_fin")})


def hotel_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return ops.hotel_occupancy(_dated_reservations(spark, root))


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    stays = _dated_reservations(spark, root).drop("prix_total")  # a price would be shuffled and stored for nothing
    return ops.double_bookings(materialize(stays, new_work_path(spark, "reservations")))


def revenue_report(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bookings and revenue with all subtotals, stored as the new table ``table``."""
    table = table or unique_name("revenue_report")
    report = ops.revenue_report(_dated_reservations(spark, root), inputs.hotels(spark, root))
    report.write.option("path", new_work_path(spark, "revenue_report")).saveAsTable(table)
    return spark.table(table)


def reservation_intake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Type the reservations, drop copies, check them, and store good and faulty ones apart.

    They go to the new folder ``store``: good ones to ``accepted=true``, faulty ones with their
    problems to ``accepted=false``. Returns all of them.
    """
    res = materialize(_dated_reservations(spark, root), new_work_path(spark, "reservations"))
    checked = ops.check_reservations(res, inputs.hotels(spark, root), inputs.guests(spark, root))
    flagged = checked.withColumn("accepted", F.size("problems") == 0)
    return store_apart(flagged, "accepted", store or new_work_path(spark, "intake")).drop("accepted")


def load_table(spark: SparkSession, root: str) -> DataFrame:
    """Hotels appended to the empty plain hotels table, read back."""
    db = fresh_booking_database(spark)
    table = f"`{db}`.`hotels`"
    tables.load_table(inputs.hotels(spark, root), table)
    return spark.table(table)


def load_static_partition(spark: SparkSession, root: str, date_debut: str = "2025-10-31") -> DataFrame:
    """Every reservation appended under one start-date partition, read back."""
    db = fresh_booking_database(spark)
    table = f"`{db}`.`reservations`"
    tables.load_static_partition(inputs.reservations(spark, root), table, {"date_debut": date_debut})
    return spark.table(table)


def load_dynamic_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Hotels written under their own city partitions, read back."""
    db = fresh_booking_database(spark)
    table = f"`{db}`.`hotels_partitioned`"
    tables.load_dynamic_partitions(inputs.hotels(spark, root), table, ["ville"])
    return spark.table(table)


def load_reservations_by_start_date(spark: SparkSession, root: str) -> DataFrame:
    """Reservations written under their own start-date text, read back."""
    db = fresh_booking_database(spark)
    table = f"`{db}`.`reservations`"
    tables.load_dynamic_partitions(inputs.reservations(spark, root), table, ["date_debut"])
    return spark.table(table)


def load_bucketed(spark: SparkSession, root: str, buckets: int = 4) -> DataFrame:
    """Reservations hashed into buckets by client with real dates, read back."""
    db = fresh_booking_database(spark, buckets)
    table = f"`{db}`.`reservations_bucketed`"
    tables.load_bucketed(inputs.reservations(spark, root), table)
    return spark.table(table)


# ------------------------------------------------------------ whole jobs


def read_booking_files(
    spark: SparkSession, clients_path: str, hotels_path: str, reservations_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three comma files with a header line, columns matched by header name.

    Quoted values may hold line breaks, so each file is parsed whole by one
    task (multi-line mode); write the sources as many part files, as Spark's
    writer does, to keep the load parallel.
    """

    def read(path: str, schema: StructType) -> DataFrame:
        return read_delimited(spark, path, schema, sep=",", header=True, quote='"', multiline=True)

    return (
        read(clients_path, CLIENTS_SCHEMA),
        read(hotels_path, HOTELS_SCHEMA),
        read(reservations_path, RESERVATIONS_SCHEMA),
    )


BOOKING_TABLES = ["clients", "hotels", "reservations", "hotels_partitioned", "reservations_bucketed"]


def load_booking_tables(
    spark: SparkSession,
    clients: DataFrame,
    hotels: DataFrame,
    reservations: DataFrame,
    database: str = "hotel_booking",
    location: str | None = None,
    buckets: int = 4,
) -> list[str]:
    """Create the booking database if absent and append the sources to its
    five tables: plain clients and hotels, reservations partitioned by their
    own start date, hotels partitioned by their own city and reservations
    bucketed by client with dates cast to DATE."""
    tables.create_tables(spark, database, tables.booking_specs(buckets), location)
    q = {name: f"`{database}`.`{name}`" for name in BOOKING_TABLES}
    # The five loads write different tables, so they run side by side.
    run_concurrently(
        {
            "clients": lambda: tables.load_table(clients, q["clients"]),
            "hotels": lambda: tables.load_table(hotels, q["hotels"]),
            "reservations": lambda: tables.load_dynamic_partitions(reservations, q["reservations"], ["date_debut"]),
            "hotels_partitioned": lambda: tables.load_dynamic_partitions(hotels, q["hotels_partitioned"], ["ville"]),
            "reservations_bucketed": lambda: tables.load_bucketed(reservations, q["reservations_bucketed"]),
        }
    )
    return list(q.values())


def create_tables(spark: SparkSession, root: str, database: str = "hotel_booking") -> DataFrame:
    """Create the booking database and its five tables, fill them from the folder's
    tables, and report each table's partition and bucket columns and row count."""
    sources = inputs.guests(spark, root), inputs.hotels(spark, root), inputs.reservations(spark, root)
    location = None if spark.catalog.databaseExists(database) else new_work_path(spark, database)
    load_booking_tables(spark, *sources, database=database, location=location)
    return tables.table_layouts(spark, database, BOOKING_TABLES)


def drop_tables(spark: SparkSession, database: str, names: Iterable[str] = BOOKING_TABLES) -> DataFrame:
    """Drop the named tables, absent ones included, and report the tables left with their row counts."""
    tables.drop_tables(spark, (f"`{database}`.`{name}`" for name in names))
    left = [t.name for t in spark.catalog.listTables(f"`{database}`") if not t.isTemporary]
    if not left:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return tables.table_row_counts(spark, database, left)


def hotel_booking_load(
    spark: SparkSession,
    clients_path: str,
    hotels_path: str,
    reservations_path: str,
    database: str = "hotel_booking",
    location: str | None = None,
    buckets: int = 4,
) -> DataFrame:
    """The whole load job; returns ``(table_name, row_count)`` per table.

    Running it twice without dropping the tables doubles every count.
    """
    sources = read_booking_files(spark, clients_path, hotels_path, reservations_path)
    _load_from_typed_copies(spark, sources, database, location, buckets)
    return tables.table_row_counts(spark, database, BOOKING_TABLES)


def _load_from_typed_copies(
    spark: SparkSession,
    sources: tuple[DataFrame, DataFrame, DataFrame],
    database: str,
    location: str | None,
    buckets: int,
) -> list[str]:
    """Parse each comma file once into a typed Parquet copy, load the five
    tables from the copies, then remove them.

    Hotels feed two tables and reservations three (and a count of rows per
    start date before their partitioned load), so parsing the text once
    saves two parses of the largest file.
    """
    work = new_work_path(spark, "booking_sources")
    names = ("clients", "hotels", "reservations")
    typed = [materialize(df, f"{work}/{name}") for name, df in zip(names, sources, strict=True)]
    try:
        return load_booking_tables(spark, *typed, database=database, location=location, buckets=buckets)
    finally:
        remove_work_path(spark, work)


def booking_queries(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The twelve booking analyses over the tables of ``database``."""
    t = {name: spark.table(f"`{database}`.`{name}`") for name in BOOKING_TABLES}
    clients, hotels, res = t["clients"], t["hotels"], t["reservations"]
    return {
        "list_clients": ops.list_clients(clients),
        "hotels_in_city": ops.hotels_in_city(hotels),
        "reservation_details": ops.reservation_details(res, hotels, clients),
        "reservations_per_client": ops.reservations_per_client(res),
        "frequent_clients": ops.frequent_clients(res),
        "client_hotels": ops.client_hotels(res, hotels),
        "popular_hotels": ops.popular_hotels(hotels, res),
        "unbooked_hotels": ops.unbooked_hotels(hotels, res),
        "luxury_clients": ops.luxury_clients(clients, res, hotels),
        "revenue_by_hotel": ops.revenue_by_hotel(hotels, res),
        "revenue_by_city": ops.revenue_by_city(t["hotels_partitioned"], res),
        "reservations_per_client_bucketed": ops.reservations_per_client(t["reservations_bucketed"]),
    }


def hotel_booking_script(
    spark: SparkSession,
    clients_path: str,
    hotels_path: str,
    reservations_path: str,
    output: str,
    database: str | None = None,
    buckets: int = 4,
) -> DataFrame:
    """Create and load the tables, store the twelve analyses under
    ``output/<name>`` as Parquet, then drop the tables, and the database if this
    run created it.

    Returns ``(query, rows)`` read from the stored results, which outlive the
    dropped tables.
    """
    database = database or unique_name("hotel_booking")
    is_new = not spark.catalog.databaseExists(database)
    sources = read_booking_files(spark, clients_path, hotels_path, reservations_path)
    names = _load_from_typed_copies(spark, sources, database, f"{output}/_warehouse", buckets)
    results = booking_queries(spark, database)

    def store(name: str, df: DataFrame) -> Callable[[], None]:
        return lambda: df.write.mode("errorifexists").parquet(f"{output}/{name}")

    # The first result lists the files of the reservations table; the
    # others then reuse that listing instead of each listing it again.
    first = "reservations_per_client"
    store(first, results[first])()
    run_concurrently({name: store(name, df) for name, df in results.items() if name != first})
    tables.drop_tables(spark, names)
    if is_new:
        spark.sql(f"DROP DATABASE `{database}`")
    counts = [
        spark.read.parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("query"), "rows"
        )
        for name in results
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------ DuckDB forms
# The same results over tables named guests, hotels and reservations.

LOAD_TABLE_SQL = "SELECT hotel_id, nom, ville, etoiles FROM hotels"
LOAD_STATIC_PARTITION_SQL = """
SELECT reservation_id, client_id, hotel_id, date_fin, prix_total, '2025-10-31' AS date_debut FROM reservations
"""
LOAD_DYNAMIC_PARTITIONS_SQL = "SELECT hotel_id, nom, etoiles, nullif(ville, '') AS ville FROM hotels"
LOAD_RESERVATIONS_BY_START_DATE_SQL = """
SELECT reservation_id, client_id, hotel_id, date_fin, prix_total, nullif(date_debut, '') AS date_debut
FROM reservations
"""
_DATE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
    "'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN TRY_CAST(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DATE) END"
)
LOAD_BUCKETED_SQL = f"""
SELECT reservation_id, client_id, hotel_id, {_DATE_SQL.format(c='date_debut')} AS date_debut,
       {_DATE_SQL.format(c='date_fin')} AS date_fin, prix_total
FROM reservations
"""
_DATED_SQL = f"""
SELECT DISTINCT ON (reservation_id) reservation_id, client_id, hotel_id, {_DATE_SQL.format(c='date_debut')} AS date_debut,
       {_DATE_SQL.format(c='date_fin')} AS date_fin, prix_total
FROM reservations
"""
HOTEL_OCCUPANCY_SQL = f"""
SELECT hotel_id, CAST(nuit AS DATE) AS nuit, count(*) AS nb_reservations
FROM (SELECT hotel_id, unnest(range(date_debut, date_fin, INTERVAL 1 DAY)) AS nuit
      FROM ({_DATED_SQL}) r WHERE hotel_id IS NOT NULL AND date_debut < date_fin) nights
GROUP BY ALL
"""
DOUBLE_BOOKINGS_SQL = f"""
WITH stays AS (SELECT * EXCLUDE prix_total FROM ({_DATED_SQL}) r WHERE date_debut < date_fin)
SELECT a.reservation_id, a.client_id, a.hotel_id, a.date_debut, a.date_fin, count(*) AS nb_clashes
FROM stays a JOIN stays b ON a.client_id = b.client_id AND a.hotel_id <> b.hotel_id
 AND a.date_debut < b.date_fin AND b.date_debut < a.date_fin
GROUP BY ALL
"""
REVENUE_REPORT_SQL = f"""
SELECT list_filter([CASE WHEN grouping(etoiles) = 0 THEN 'etoiles' END, CASE WHEN grouping(mois) = 0 THEN 'mois' END,
                    CASE WHEN grouping(ville) = 0 THEN 'ville' END], lambda x: x IS NOT NULL) AS dimensions,
       ville, etoiles, mois, count(*) AS nb_reservations, CAST(sum(prix_total) AS DECIMAL(20,2)) AS total_revenu
FROM (SELECT CAST(date_trunc('month', date_debut) AS DATE) AS mois, prix_total, ville, etoiles
      FROM ({_DATED_SQL}) r JOIN hotels USING (hotel_id)) booked
GROUP BY CUBE (ville, etoiles, mois)
"""
RESERVATION_INTAKE_SQL = f"""
SELECT *, list_filter([
    CASE WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM guests) THEN 'client_id' END,
    CASE WHEN date_debut IS NULL THEN 'date_debut' END,
    CASE WHEN date_fin IS NULL OR date_fin < date_debut THEN 'date_fin' END,
    CASE WHEN hotel_id IS NULL OR hotel_id NOT IN (SELECT hotel_id FROM hotels) THEN 'hotel_id' END,
    CASE WHEN prix_total IS NULL THEN 'prix_total' END], lambda x: x IS NOT NULL) AS problems
FROM ({_DATED_SQL}) r
"""
