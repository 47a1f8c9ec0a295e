"""Film extraction and catalogue analyses on made-up JSON lines with junk,
titles without or with two years, and awkward genre lists."""

from __future__ import annotations

import json
import os

import pytest
from helpers import rows

from tessera.operators import films as ops
from tessera.plans import films as jobs
from tessera.sources import files

# Made-up film lines, including junk and malformed records.
LINES = [
    '{"_id": 1, "title": "Paper Boats (1995)", "genres": "Animation|Children\'s|Comedy"}',
    '{"_id": 2, "title": "Heat (1995)", "genres": "Action|Crime|Thriller"}',
    '{"_id": 3, "title": "Two Years (1994) (1996)", "genres": "Comedy|Comedy| Drama"}',
    '{"_id": 4, "title": "No Year", "genres": "Drama||  |Action"}',
    '{"_id": 5, "title": "Big (19955)", "genres": null}',
    '{  "genres" : "Comedy" , "title" :  "Spaced (2001)",   "_id" : 6 }',
    '{"_id": 7, "title": "Say \\"Hi\\" (2001)", "genres": "Drama|Comedy"}',
    '{"_id": 8, "title": "", "genres": "Animation|Children"}',
    '{"_id": 9, "title": "Loud, Proud (2001)", "genres": "Action"}',
    '{"_id": 9, "title": "Loud, Proud (2001)", "genres": "Action"}',
    '{"_id": -3, "title": "Negative (1999)", "genres": "Drama"}',
    '{"_id": "10", "title": "String id (1999)", "genres": "Drama"}',
    '{"title": "No id (1999)", "genres": "Drama"}',
    "",
    "[",
    "plain text",
    "﻿{",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


@pytest.fixture(scope="module")
def films(lines):
    return files.extract_records(lines)


def test_extract_records_keeps_lines_with_an_unsigned_id(films):
    got = rows(films)
    ids = sorted(r[0] for r in got)
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    by_id = {r[0]: r for r in got}
    assert by_id[6] == (6, "Spaced (2001)", "Comedy")
    assert by_id[7][1] == "Say \\"  # the pattern stops at the escaped quote
    assert by_id[8][1] is None and by_id[5][2] is None


def test_read_json_lines_is_strict_and_decodes(lines):
    accepted, rejected = files.read_json_lines(lines)
    got = {r["film_id"]: (r["title"], r["genres"]) for r in accepted.collect()}
    assert accepted.count() == 12
    assert got[7] == ('Say "Hi" (2001)', "Drama|Comedy")
    assert got[-3] == ("Negative (1999)", "Drama")
    assert got[None] == ("No id (1999)", "Drama")
    assert got[5] == ("Big (19955)", None)
    assert sorted(r["value"] for r in rejected.collect()) == sorted(
        ['{"_id": "10", "title": "String id (1999)", "genres": "Drama"}', "", "[", "plain text", "﻿{"]
    )


def test_film_years_take_the_last_four_digit_group(films):
    got = dict(rows(ops.film_years(films), "film_id", "year"))
    # Film 7's title was cut at its escaped quote, so it has no year left.
    assert got == {1: "1995", 2: "1995", 3: "1996", 6: "2001", 9: "2001"}


def test_films_by_year_lists_sorted_films_and_repeats(films):
    got = {r["annee"]: (r["nb_films"], [tuple(f) for f in r["films"]]) for r in ops.films_by_year(films).collect()}
    assert got["2001"] == (
        3,
        [("Loud, Proud (2001)", "Action"), ("Loud, Proud (2001)", "Action"), ("Spaced (2001)", "Comedy")],
    )
    assert [r["annee"] for r in ops.films_by_year(films).collect()] == ["1995", "1996", "2001"]


def test_top_years_keep_full_lists(films):
    got = [(r["annee"], r["nb_films"], len(r["films"])) for r in ops.top_years(films, 2).collect()]
    assert got == [("2001", 3, 3), ("1995", 2, 2)]
    assert rows(ops.top_year_counts(films, 2)) == [("1995", 2), ("2001", 3)]
    assert ops.top_year_counts(films, 10).count() == 3


def test_film_genres_split_trim_and_keep_repeats(films):
    got = sorted(r["genre"] for r in ops.film_genres(films).where("film_id IN (3, 4)").collect())
    assert got == ["", "Action", "Comedy", "Comedy", "Drama", "Drama"]


def test_genre_counts_and_top_genres(films):
    counts = ops.genre_counts(films).collect()
    assert counts[0]["genre"] == "Comedy" and counts[0]["nb_films"] == 5
    # Ties are broken by genre name.
    top = [tuple(r) for r in ops.top_genres(films, 3).collect()]
    assert top == [("Comedy", 5), ("Action", 4), ("Drama", 3)]


def test_genre_token_counts(films):
    assert ops.comedy_count(films).first()[0] == 4
    assert ops.genre_tag_count(films).first()[0] == 5
    # Film 9 appears twice but is one (id, title) pair.
    assert ops.action_count(films).first()[0] == 3
    # Films 1, 2, 3, 4, 7 and 8 list several genres; film 9's two copies give two rows.
    assert ops.multi_genre_count(films).first()[0] == 7


def test_family_animation_matches_substrings(films):
    assert ops.family_animation_count(films).first()[0] == 2
    assert rows(ops.family_animation_list(films), "film_id") == [(1,), (8,)]


def test_films_in_year(films):
    assert rows(ops.films_in_year(films), "film_id") == [(1,), (2,)]
    assert ops.films_in_year_count(films).columns == ["nb_films_1995"]
    assert ops.films_in_year_count(films, "1980").first()[0] == 0


def test_top_genre_combinations_key_on_raw_text(films):
    got = [tuple(r) for r in ops.top_genre_combinations(films, 2).collect()]
    assert got == [("Action", 2), (None, 1)]


def test_film_preview_and_count(films):
    assert [r["film_id"] for r in ops.film_preview(films, 3).collect()] == [1, 2, 3]
    assert ops.film_count(films).first()["nombre_total"] == 10


def test_empty_input_counts_zero(spark):
    empty = spark.createDataFrame([], "film_id bigint, title string, genres string")
    assert ops.film_count(empty).first()[0] == 0
    assert ops.top_genres(empty).count() == 0


def test_write_nested_round_trip(spark, films, scratch):
    path = os.path.join(scratch, "by_year")
    by_year = ops.films_by_year(films)
    files.write_nested(by_year, path)
    back = files.read_nested(spark, path, jobs.FILMS_BY_YEAR_SCHEMA)
    assert rows(back) == rows(by_year)
    with pytest.raises(Exception):
        files.write_nested(by_year, path)
    # Each line holds the list as a JSON array of objects.
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    first = text.splitlines()[0].split("|", 2)
    assert isinstance(json.loads(first[2].strip('"').replace('""', '"')), list)


def test_film_catalogue_report_stores_every_analysis(spark, lines, scratch):
    out = jobs.store_catalogue(spark, lines, os.path.join(scratch, "report"))
    got = dict((r["analysis"], r["rows"]) for r in out.collect())
    assert got["total_count"] == 1 and got["films_by_year"] == 3 and got["top_years"] == 3
    assert set(got) == set(jobs.CATALOGUE_ANALYSES)


def _py_accepts(line):
    """Whether a line is one JSON object with _id an integer in 64 bits (or
    absent or null) and title and genres strings (or absent or null)."""
    import math

    try:
        obj = json.loads(line, parse_constant=lambda c: math.nan)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    fid, title, genres = obj.get("_id"), obj.get("title"), obj.get("genres")
    if fid is not None and (isinstance(fid, bool) or not isinstance(fid, int) or not -(2**63) <= fid < 2**63):
        return None
    if any(v is not None and not isinstance(v, str) for v in (title, genres)):
        return None
    return (fid, title, genres)


def test_read_json_lines_agree_with_python_json_on_film_lines(spark, small_dir):
    import pyarrow.parquet as pq

    values = pq.read_table(os.path.join(small_dir, "film_lines.parquet")).column("value").to_pylist()
    want = sorted((r for r in map(_py_accepts, values) if r is not None), key=repr)
    lines = spark.read.parquet(os.path.join(small_dir, "film_lines.parquet"))
    accepted, rejected = files.read_json_lines(lines)
    assert rows(accepted) == want
    assert accepted.count() + rejected.count() == len(values)


def test_film_preview_orders_equal_ids_by_title_then_genres_nulls_first(spark):
    films = spark.createDataFrame(
        [(2, "B", "x"), (1, "A", None), (1, None, "z"), (1, "A", "a"), (3, "C", "c")],
        "film_id bigint, title string, genres string",
    )
    got = [tuple(r) for r in ops.film_preview(films, 4).collect()]
    assert got == [(1, None, "z"), (1, "A", None), (1, "A", "a"), (2, "B", "x")]
    assert ops.film_preview(films, 10).count() == 5
