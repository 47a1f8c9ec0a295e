"""Film-catalogue analyses by release year and genre.

The input is ``films(film_id, title, genres)`` as
:func:`tessera.sources.files.extract_records` produces it from raw JSON lines:
the release year sits in parentheses in the title and the genres are one
pipe-separated string. Counts include repeated rows, as the catalogue gives
them.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a table
named ``film_lines``; ``FILMS_SQL`` is the extraction they share.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import computed_once, genre_tokens, last_group, trim_controls
from tessera.session import materialize

# The release year: four ASCII digits in parentheses, the last such group.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def film_preview(films: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` films with the smallest ids (then by title and genres)."""
    return films.orderBy(
        F.col("film_id").asc_nulls_first(), F.col("title").asc_nulls_first(), F.col("genres").asc_nulls_first()
    ).limit(n)


def film_count(films: DataFrame) -> DataFrame:
    """One row: the number of films; 0 on empty input."""
    return films.agg(F.count("film_id").alias("nombre_total"))


def film_years(films: DataFrame) -> DataFrame:
    """Films with ``year`` (text) read from the title; films without one drop."""
    keep = [c for c in films.columns if c != "year"]
    with_year = computed_once(films, {"year": last_group("title", YEAR_PATTERN)}, keep=keep)
    return with_year.where(F.col("year").isNotNull())


def films_by_year(films: DataFrame) -> DataFrame:
    """Per year: the number of films and their sorted (title, genres) list.

    The list of a year is one value, so it must fit in one task's memory;
    :func:`top_year_counts` is the flat alternative.
    """
    return (
        film_years(films)
        .groupBy(F.col("year").alias("annee"))
        .agg(
            F.count(F.lit(1)).alias("nb_films"),
            F.sort_array(F.collect_list(F.struct("title", "genres"))).alias("films"),
        )
        .orderBy("annee")
    )


def film_genres(films: DataFrame) -> DataFrame:
    """One row per trimmed genre token of each film; the title is trimmed too."""
    return films.select(
        "film_id",
        trim_controls("title").alias("title"),
        F.explode(genre_tokens("genres")).alias("genre"),
    )


def genre_counts(films: DataFrame) -> DataFrame:
    """Genre rows per genre, most frequent first, ties by genre."""
    return (
        film_genres(films)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("nb_films"))
        .orderBy(F.col("nb_films").desc(), F.col("genre").asc())
    )


def top_genres(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent genres."""
    return genre_counts(films).limit(k)


def top_year_counts(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` years with most films, ties by year; counts only."""
    return (
        film_years(films)
        .groupBy(F.col("year").alias("annee"))
        .agg(F.count(F.lit(1)).alias("nombre_films"))
        .orderBy(F.col("nombre_films").desc(), F.col("annee").asc())
        .limit(k)
    )


def top_years(films: DataFrame, k: int = 10, work_path: str | None = None) -> DataFrame:
    """The ``k`` years with most films, each with its full film list.

    The years are chosen from counts first; only their films are then
    collected, so no list is built for the other years. The chosen years are
    at most ``k`` rows, which makes them safe to broadcast. With
    ``work_path`` the films with their year are stored there once, so the
    titles are parsed a single time for both passes.
    """
    years = film_years(films)
    if work_path is not None:
        years = materialize(years, work_path)
    best = (
        years.groupBy(F.col("year").alias("annee"))
        .agg(F.count(F.lit(1)).alias("nombre_films"))
        .orderBy(F.col("nombre_films").desc(), F.col("annee").asc())
        .limit(k)
        .select("annee")
    )
    chosen = years.join(F.broadcast(best), years["year"] == best["annee"], "left_semi")
    return (
        chosen.groupBy(F.col("year").alias("annee"))
        .agg(
            F.count(F.lit(1)).alias("nb_films"),
            F.sort_array(F.collect_list(F.struct("title", "genres"))).alias("films"),
        )
        .orderBy(F.col("nb_films").desc(), F.col("annee").asc())
    )


def _distinct_films_with_genre(films: DataFrame, genre: str) -> DataFrame:
    return (
        film_genres(films)
        .where(F.col("genre") == F.lit(genre))
        .select("film_id", "title")
        .distinct()
    )


def comedy_count(films: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Distinct (id, title) pairs tagged exactly ``genre``; NULL titles count."""
    return _distinct_films_with_genre(films, genre).agg(F.count(F.lit(1)).alias("nb_comedies"))


def action_count(films: DataFrame, genre: str = "Action") -> DataFrame:
    """As :func:`comedy_count`, for Action."""
    return _distinct_films_with_genre(films, genre).agg(F.count(F.lit(1)).alias("nb_actions"))


def genre_tag_count(films: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Genre rows equal to ``genre``, repeats counted."""
    return (
        film_genres(films)
        .where(F.col("genre") == F.lit(genre))
        .agg(F.count(F.lit(1)).alias("nombre_comedies"))
    )


def multi_genre_count(films: DataFrame) -> DataFrame:
    """(id, title) groups holding more than one genre row."""
    return (
        film_genres(films)
        .groupBy("film_id", "title")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("nb_films_multi_genres"))
    )


def _family_animation(films: DataFrame) -> DataFrame:
    g = F.col("genres")
    return films.where(g.contains("Animation") & g.contains("Children"))


def family_animation_count(films: DataFrame) -> DataFrame:
    """Films whose raw genres contain both 'Animation' and 'Children'."""
    return _family_animation(films).agg(F.count(F.lit(1)).alias("nb_animation_children"))


def family_animation_list(films: DataFrame) -> DataFrame:
    """The films counted by :func:`family_animation_count`."""
    return _family_animation(films).select("film_id", "title", "genres")


def films_in_year(films: DataFrame, year: str = "1995") -> DataFrame:
    """Films released in ``year``."""
    return film_years(films).where(F.col("year") == F.lit(year)).select("film_id", "title", "genres")


def films_in_year_count(films: DataFrame, year: str = "1995") -> DataFrame:
    """One row: the number of films released in ``year``."""
    return films_in_year(films, year).agg(F.count(F.lit(1)).alias(f"nb_films_{year}"))


def genre_sets(genres: DataFrame, min_percent: float = 1) -> DataFrame:
    """All sets of genres that at least ``min_percent`` percent of the films have, with the exact number of films.

    ``genres`` has a row for each genre of a film, repeats included. A film has a set when it has all its genres. Larger sets are
    only looked for within frequent ones, in trees of shared genres that are dealt over the tasks.
    """
    films = genres.where("genre <> ''").groupBy("film_id").agg(F.collect_set("genre").alias("items"))
    n = films.count()
    # The miner rounds its limit; half a film less keeps sets that meet it exactly.
    found = FPGrowth(minSupport=max(min_percent / 100 - 0.5 / max(n, 1), 0)).fit(films.select("items")).freqItemsets
    return found.where(F.col("freq") * 100 >= F.lit(min_percent * n)).select(
        F.array_sort("items").alias("genres"), F.col("freq").alias("nb_films")
    )


def top_genre_combinations(films: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common raw genre strings (NULL is one group)."""
    return (
        films.groupBy(F.col("genres").alias("combinaison_genres"))
        .agg(F.count(F.lit(1)).alias("nb_films"))
        .orderBy(F.col("nb_films").desc(), F.col("combinaison_genres").asc_nulls_first())
        .limit(k)
    )


# DuckDB form of the film extraction: the last match of each field pattern.
FILMS_SQL = r"""
WITH f AS (
  SELECT TRY_CAST(nullif(regexp_extract(value, '(?s).*"_id"\s*:\s*([0-9]+)', 1), '') AS BIGINT) AS film_id,
         nullif(regexp_extract(value, '(?s).*"title"\s*:\s*"([^"]+)"', 1), '') AS title,
         nullif(regexp_extract(value, '(?s).*"genres"\s*:\s*"([^"]+)"', 1), '') AS genres
  FROM film_lines
)
SELECT * FROM f WHERE film_id IS NOT NULL
"""
_FILMS = f"({FILMS_SQL})"
_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_YEARS = (
    f"(SELECT *, nullif(regexp_extract(title, '(?s).*\\(([0-9]{{4}})\\)', 1), '') AS year FROM {_FILMS} f)"
)
_YEARS_KEPT = f"(SELECT * FROM {_YEARS} y WHERE year IS NOT NULL)"
_GENRES = f"""(
  SELECT film_id, {_TRIM.format(c='title')} AS title, {_TRIM.format(c='g')} AS genre
  FROM {_FILMS} f, unnest(string_split(genres, '|')) AS t(g)
  WHERE genres IS NOT NULL AND g <> ''
)"""

EXTRACT_RECORDS_SQL = FILMS_SQL
FILM_COUNT_SQL = f"SELECT count(film_id) AS nombre_total FROM {_FILMS} f"
FILM_YEARS_SQL = f"SELECT film_id, title, genres, year FROM {_YEARS_KEPT} y"
FILM_GENRES_SQL = f"SELECT film_id, title, genre FROM {_GENRES} g"
GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS nb_films FROM {_GENRES} g GROUP BY genre ORDER BY nb_films DESC, genre
"""
TOP_GENRES_SQL = GENRE_COUNTS_SQL.strip() + " LIMIT 10"
TOP_YEAR_COUNTS_SQL = f"""
SELECT year AS annee, count(*) AS nombre_films FROM {_YEARS_KEPT} y
GROUP BY year ORDER BY nombre_films DESC, annee LIMIT 10
"""
COMEDY_COUNT_SQL = f"""
SELECT count(*) AS nb_comedies FROM (SELECT DISTINCT film_id, title FROM {_GENRES} g WHERE genre = 'Comedy')
"""
ACTION_COUNT_SQL = f"""
SELECT count(*) AS nb_actions FROM (SELECT DISTINCT film_id, title FROM {_GENRES} g WHERE genre = 'Action')
"""
GENRE_TAG_COUNT_SQL = f"SELECT count(*) AS nombre_comedies FROM {_GENRES} g WHERE genre = 'Comedy'"
MULTI_GENRE_COUNT_SQL = f"""
SELECT count(*) AS nb_films_multi_genres FROM
  (SELECT film_id, title FROM {_GENRES} g GROUP BY film_id, title HAVING count(*) > 1)
"""
FAMILY_ANIMATION_COUNT_SQL = f"""
SELECT count(*) AS nb_animation_children FROM {_FILMS} f
WHERE contains(genres, 'Animation') AND contains(genres, 'Children')
"""
FAMILY_ANIMATION_LIST_SQL = f"""
SELECT film_id, title, genres FROM {_FILMS} f
WHERE contains(genres, 'Animation') AND contains(genres, 'Children')
"""
FILMS_IN_YEAR_SQL = f"SELECT film_id, title, genres FROM {_YEARS_KEPT} y WHERE year = '1995'"
FILMS_IN_YEAR_COUNT_SQL = f"SELECT count(*) AS nb_films_1995 FROM {_YEARS_KEPT} y WHERE year = '1995'"
TOP_GENRE_COMBINATIONS_SQL = f"""
SELECT genres AS combinaison_genres, count(*) AS nb_films FROM {_FILMS} f
GROUP BY genres ORDER BY nb_films DESC, combinaison_genres ASC NULLS FIRST LIMIT 20
"""
FILM_PREVIEW_SQL = f"""
SELECT film_id, title, genres FROM {_FILMS} f
ORDER BY film_id ASC NULLS FIRST, title ASC NULLS FIRST, genres ASC NULLS FIRST LIMIT 5
"""
