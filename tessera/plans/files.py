"""File jobs over a folder's tables: stores and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import bookings, inputs
from tessera.session import new_work_path
from tessera.sources import files


def write_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Hotels stored as headerless comma text and read back with their types."""
    path = new_work_path(spark, "hotels_csv")
    files.write_delimited(inputs.hotels(spark, root), path)
    return files.read_delimited(spark, path, bookings.HOTELS_SCHEMA, quote='"', multiline=True)


def write_lines_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """All text lines written to a new path; a second write of the first
    lines of each file to the same path leaves it untouched."""
    path = new_work_path(spark, "lines")
    lines = inputs.text_lines(spark, root)
    files.write_lines_if_absent(lines, path)
    files.write_lines_if_absent(lines.where("line_no = 1"), path)
    return files.read_lines(spark, path)


# DuckDB forms of the round trips over the tables hotels and text_lines.
WRITE_DELIMITED_SQL = "SELECT hotel_id, nom, ville, etoiles FROM hotels"
WRITE_LINES_IF_ABSENT_SQL = "SELECT value FROM text_lines"
