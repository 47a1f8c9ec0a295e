"""Catalog tables for the booking data: plain, partitioned and bucketed.

Tables are Parquet data-source tables in the session catalog. A database is
created with an explicit location, so the tables live wherever the caller
puts them (on a cluster, a shared folder). Loads select columns by name and
then insert by position, which is what ``insertInto`` expects, so a source
may list its columns in any order.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import parse_iso_date
from tessera.operators.joins import COPIES, key_copies, row_hash

_PART_HASH = "__partition_hash"
_WRITERS = "__writers"


@dataclass(frozen=True)
class TableSpec:
    """A table to create: columns in order, partition columns, buckets."""

    name: str
    columns: list[tuple[str, str]]
    partitioned_by: list[str] = field(default_factory=list)
    bucketed_by: list[str] = field(default_factory=list)
    buckets: int = 0

    def ddl(self, database: str) -> str:
        cols = ", ".join(f"`{c}` {t}" for c, t in self.columns)
        sql = f"CREATE TABLE IF NOT EXISTS `{database}`.`{self.name}` ({cols}) USING parquet"
        if self.partitioned_by:
            sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in self.partitioned_by) + ")"
        if self.bucketed_by:
            by = ", ".join(f"`{c}`" for c in self.bucketed_by)
            sql += f" CLUSTERED BY ({by}) INTO {self.buckets} BUCKETS"
        return sql


def booking_specs(buckets: int = 4) -> list[TableSpec]:
    """The five booking tables: clients and hotels as loaded, reservations
    partitioned by start date, hotels partitioned by city, and reservations
    hashed into ``buckets`` buckets by client with real dates.

    ``buckets`` bounds the parallelism of a bucketed read; on a cluster pick
    at least the number of task slots.
    """
    res_cols = [
        ("reservation_id", "BIGINT"),
        ("client_id", "BIGINT"),
        ("hotel_id", "BIGINT"),
        ("date_fin", "STRING"),
        ("prix_total", "DECIMAL(10,2)"),
        ("date_debut", "STRING"),
    ]
    return [
        TableSpec(
            "clients",
            [("client_id", "BIGINT"), ("nom", "STRING"), ("email", "STRING"), ("telephone", "STRING")],
        ),
        TableSpec(
            "hotels",
            [("hotel_id", "BIGINT"), ("nom", "STRING"), ("ville", "STRING"), ("etoiles", "INT")],
        ),
        TableSpec("reservations", res_cols, partitioned_by=["date_debut"]),
        TableSpec(
            "hotels_partitioned",
            [("hotel_id", "BIGINT"), ("nom", "STRING"), ("etoiles", "INT"), ("ville", "STRING")],
            partitioned_by=["ville"],
        ),
        TableSpec(
            "reservations_bucketed",
            [
                ("reservation_id", "BIGINT"),
                ("client_id", "BIGINT"),
                ("hotel_id", "BIGINT"),
                ("date_debut", "DATE"),
                ("date_fin", "DATE"),
                ("prix_total", "DECIMAL(10,2)"),
            ],
            bucketed_by=["client_id"],
            buckets=buckets,
        ),
    ]


def create_tables(
    spark: SparkSession,
    database: str,
    specs: Iterable[TableSpec],
    location: str | None = None,
) -> list[str]:
    """Create ``database`` if absent, then every table of ``specs`` if absent.

    Returns the qualified table names.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    names = []
    for spec in specs:
        spark.sql(spec.ddl(database))
        names.append(f"`{database}`.`{spec.name}`")
    return names


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def load_table(df: DataFrame, table: str) -> None:
    """Append ``df``'s rows to ``table``, matching columns by name."""
    cols = _table_columns(df.sparkSession, table)
    df.select(*cols).write.insertInto(table)


def load_static_partition(df: DataFrame, table: str, partition: dict[str, str]) -> None:
    """Append every row of ``df`` under one constant partition value.

    The row's own value of a partition column, if it has one, is ignored.
    """
    cols = _table_columns(df.sparkSession, table)
    filled = df.withColumns({k: F.lit(v) for k, v in partition.items()})
    filled.select(*cols).write.insertInto(table)


def load_dynamic_partitions(
    df: DataFrame,
    table: str,
    by: list[str],
    balance: bool = True,
) -> None:
    """Append ``df`` to a table partitioned by ``by``, each row under its own values.

    Rows are shuffled by the partition values so that each value is written
    by as few tasks as possible instead of by every task (which would make
    one file per task and value). One task per value would leave a value
    holding a large share of the rows (a city with a quarter of all hotels,
    or every day of a large table) to a single writer, so with ``balance`` a
    first pass over the partition columns counts the rows of each value and
    gives every value about its share of the writer tasks: a value with
    ``n`` of ``total`` rows gets ``ceil(n * tasks / total)`` writers.
    """
    spark = df.sparkSession
    cols = _table_columns(spark, table)
    # An explicit count keeps adaptive execution from merging the shuffle
    # into a single writer when the data is small but the values are many.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = df.select(*cols)
    keys = [F.col(c) for c in by]
    if balance:
        hashed = rows.withColumn(_PART_HASH, F.xxhash64(*keys))
        large = key_copies(hashed, [_PART_HASH], tasks).withColumnRenamed(COPIES, _WRITERS)
        # Fewer than ``tasks`` values need several writers. A row's writer follows
        # from its own values, so a repeated task deals it as before.
        rows = hashed.join(F.broadcast(large), _PART_HASH, "left")
        keys.append(F.pmod(row_hash(df.select(*cols)), F.coalesce(_WRITERS, F.lit(1))))
    rows.repartition(tasks, *keys).select(*cols).write.insertInto(table)


def load_bucketed(df: DataFrame, table: str, date_columns: Iterable[str] = ("date_debut", "date_fin")) -> None:
    """Insert ``df`` into a bucketed table, turning date text into dates.

    Text that is not a real ``yyyy-m-d`` date becomes NULL; the row is kept.
    Spark hashes each row into the table's buckets as it writes.
    """
    converted = df.withColumns({c: parse_iso_date(c) for c in date_columns})
    load_table(converted, table)


def drop_tables(spark: SparkSession, tables: Iterable[str]) -> None:
    """Drop each table, ignoring tables that do not exist."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def table_row_counts(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """``(table_name, row_count)`` for tables of ``database``, in one job."""
    parts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_layouts(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """``(table_name, partition_columns, bucket_columns, row_count)`` for tables of ``database``."""
    names = list(names)
    layouts = []
    for name in names:
        columns = spark.catalog.listColumns(f"`{database}`.`{name}`")
        layouts.append((name, [c.name for c in columns if c.isPartition], [c.name for c in columns if c.isBucket]))
    layout = spark.createDataFrame(
        layouts, "table_name string, partition_columns array<string>, bucket_columns array<string>"
    )
    return layout.join(table_row_counts(spark, database, names), "table_name")
