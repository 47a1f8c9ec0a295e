"""Readers for the tables a job folder holds, one Parquet file or folder each.

``root`` is a folder with ``guests``, ``hotels``, ``reservations``,
``employees``, ``departments``, ``film_lines``, ``text_lines``,
``tally_lines``, ``stream_records`` and ``cell_puts``. Columns are selected by
name so that Parquet reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def guests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "guests").select("client_id", "nom", "email", "telephone")


def hotels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hotels").select("hotel_id", "nom", "ville", "etoiles")


def reservations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reservations").select(
        "reservation_id", "client_id", "hotel_id", "date_debut", "date_fin", "prix_total"
    )


def employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees").select(
        "emp_id", "name", "gender", "salary", "dept_id", "city", "country"
    )


def departments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments").select("dept_id", "dept_name")


def film_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "film_lines").select("value")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines").select("path", "line_no", "value")


def tally_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tally_lines").select("value")


def stream_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_records")


def cell_puts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_puts").select("row_key", "family", "qualifier", "value", "version")
