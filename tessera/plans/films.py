"""Film jobs over the raw JSON lines of a folder's ``film_lines`` table.

Films are extracted with the pattern loader
(:func:`tessera.sources.files.extract_records`), which keeps the catalogue's
own reading of ids, titles and genres; :func:`read_json_lines` is the strict
JSON reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.operators import films as ops
from tessera.plans import inputs
from tessera.session import new_work_path, run_concurrently
from tessera.sources import files

FILMS_BY_YEAR_SCHEMA = StructType(
    [
        StructField("annee", StringType()),
        StructField("nb_films", LongType()),
        StructField(
            "films",
            ArrayType(StructType([StructField("title", StringType()), StructField("genres", StringType())])),
        ),
    ]
)


def films(spark: SparkSession, root: str) -> DataFrame:
    return files.extract_records(inputs.film_lines(spark, root))


def extract_records(spark: SparkSession, root: str) -> DataFrame:
    return films(spark, root)


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The films of the accepted lines; rejected lines are kept in a folder of their own."""
    accepted, rejected = files.read_json_lines(inputs.film_lines(spark, root))
    rejected.write.text(new_work_path(spark, "rejected_film_lines"))
    return accepted


# DuckDB form of the strict JSON lines load over a table named film_lines.
READ_JSON_LINES_SQL = r"""
WITH j AS (
  SELECT CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM film_lines
), o AS (
  SELECT doc FROM j
  WHERE json_type(doc) = 'OBJECT'
    AND (json_type(doc, '$._id') IS NULL OR json_type(doc, '$._id') = 'NULL'
         OR (json_type(doc, '$._id') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(doc, '$._id') AS BIGINT) IS NOT NULL))
    AND coalesce(json_type(doc, '$.title'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(doc, '$.genres'), 'NULL') IN ('NULL', 'VARCHAR')
)
SELECT TRY_CAST(json_extract_string(doc, '$._id') AS BIGINT) AS film_id,
       json_extract_string(doc, '$.title') AS title,
       json_extract_string(doc, '$.genres') AS genres
FROM o
"""


def _on_films(op: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        return op(films(spark, root))

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


film_preview = _on_films(ops.film_preview)
film_count = _on_films(ops.film_count)
film_years = _on_films(ops.film_years)
films_by_year = _on_films(ops.films_by_year)
film_genres = _on_films(ops.film_genres)
genre_counts = _on_films(ops.genre_counts)
genre_sets = _on_films(lambda films: ops.genre_sets(ops.film_genres(films)))
top_genres = _on_films(ops.top_genres)
top_year_counts = _on_films(ops.top_year_counts)
comedy_count = _on_films(ops.comedy_count)
action_count = _on_films(ops.action_count)
genre_tag_count = _on_films(ops.genre_tag_count)
multi_genre_count = _on_films(ops.multi_genre_count)
family_animation_count = _on_films(ops.family_animation_count)
family_animation_list = _on_films(ops.family_animation_list)
films_in_year = _on_films(ops.films_in_year)
films_in_year_count = _on_films(ops.films_in_year_count)
top_genre_combinations = _on_films(ops.top_genre_combinations)


def top_years(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` years with most films and their film lists; the films with
    their year are stored once in a work folder and read by both passes."""
    return ops.top_years(films(spark, root), k, work_path=new_work_path(spark, "film_years"))


def write_nested(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Films per year stored as '|'-separated text with the list as JSON,
    read back and parsed."""
    path = output or new_work_path(spark, "films_by_year")
    files.write_nested(ops.films_by_year(films(spark, root)), path, sep="|")
    return files.read_nested(spark, path, FILMS_BY_YEAR_SCHEMA, sep="|")


CATALOGUE_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_count": ops.film_count,
    "films_by_year": ops.films_by_year,
    "genre_counts": ops.genre_counts,
    "top_genres": ops.top_genres,
    "top_years": ops.top_years,
    "comedy_count": ops.comedy_count,
    "action_count": ops.action_count,
    "multi_genre_count": ops.multi_genre_count,
    "family_animation_count": ops.family_animation_count,
    "family_animation_list": ops.family_animation_list,
    "films_in_year_count": ops.films_in_year_count,
    "films_in_year": ops.films_in_year,
    "top_genre_combinations": ops.top_genre_combinations,
}


def store_catalogue(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Extract films from raw lines once and store every catalogue analysis.

    The extracted films are written once under ``output/_films`` and every
    analysis reads that table, so the raw lines are parsed a single time and
    the analyses do not carry the parsing in their lineage. Results holding
    lists are written as '|'-separated text with JSON lists, the others as
    comma text; each result row is one line. Returns ``(analysis, path,
    rows)``.
    """
    films_path = f"{output}/_films"
    files.extract_records(lines).write.mode("errorifexists").parquet(films_path)
    extracted = spark.read.parquet(films_path)
    def store(name: str, op: Callable[[DataFrame], DataFrame]) -> Callable[[], None]:
        def action() -> None:
            result = op(extracted)
            path = f"{output}/{name}"
            if any(isinstance(f.dataType, ArrayType) for f in result.schema.fields):
                files.write_nested(result, path, sep="|")
            else:
                files.write_delimited(result, path)

        return action

    # The analyses are independent small jobs: run a few at a time.
    run_concurrently({name: store(name, op) for name, op in CATALOGUE_ANALYSES.items()})
    parts = [
        spark.read.text(f"{output}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("analysis"), F.lit(f"{output}/{name}").alias("path"), "rows")
        for name in CATALOGUE_ANALYSES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_catalogue_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole film job over the folder's raw film lines."""
    out = output or new_work_path(spark, "film_catalogue")
    return store_catalogue(spark, inputs.film_lines(spark, root), out)
