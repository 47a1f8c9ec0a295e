"""Rankings, percentiles, genre sets, phrase search, as-of values and folder comparison against plain Python."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict

from helpers import plan_text, rows
from pyspark.sql import functions as F

from tessera.operators import bookings, cells, field_lines, films, words, workforce
from tessera.plans import inputs
from tessera.plans import words as word_jobs
from tessera.sources import files


def test_call_ranking(spark, small_dir):
    calls = field_lines.parse_calls(inputs.read_table(spark, small_dir, "call_lines")).where("accepted")
    pairs = [(r["subscriber"], r["number"]) for r in calls.collect()]
    score = {s: 1.0 for s, _ in pairs}
    for _ in range(7):
        for taker in (1, 0):
            sums = defaultdict(float)
            for pair in pairs:
                sums[pair[taker]] += score[pair[1 - taker]]
            given, score = score, {name: x / max(sums.values()) for name, x in sums.items()}
    want = {("subscriber", s): x for s, x in score.items()} | {("number", n): x for n, x in given.items()}
    calls_of = Counter(("subscriber", s) for s, _ in pairs) + Counter(("number", n) for _, n in pairs)
    got = {(r["role"], r["name"]): (r["nb_calls"], r["score"]) for r in field_lines.call_ranking(calls, rounds=7).collect()}
    assert got.keys() == want.keys()
    assert all(n == calls_of[k] and abs(x - want[k]) < 1e-9 for k, (n, x) in got.items())


def test_salary_percentiles_stay_within_their_error(spark, monkeypatch):
    emp = spark.range(30_000).selectExpr(
        "CASE WHEN id % 50 = 0 THEN NULL ELSE id % 3 END AS dept_id", "CASE WHEN id % 7 = 0 THEN NULL ELSE concat('c', id % 2) END AS city",
        "CAST(CASE WHEN id % 11 = 0 THEN NULL ELSE pmod(hash(id), 900) * 10 END AS int) AS salary",
    )
    groups = defaultdict(list)
    for d, c, s in emp.where("salary IS NOT NULL").collect():
        for key in (("dept_city", d, c), ("dept", d, None), ("city", None, c), ("all", None, None)):
            groups[key].append(s)
    got = {(r["level"], r["dept_id"], r["city"]): r for r in workforce.salary_percentiles(emp).collect()}
    assert got.keys() == groups.keys()
    for key, r in got.items():
        values, n = groups[key], len(groups[key])
        assert r["nb_salaries"] == n
        for x, p in ((r["p10"], 0.1), (r["median"], 0.5), (r["p90"], 0.9)):
            assert x in values
            assert sum(v <= x for v in values) >= (p - 0.01) * n and sum(v < x for v in values) <= (p + 0.01) * n
    assert workforce.salary_percentiles(emp.limit(0)).count() == 0


def test_genre_sets(spark):
    # Made-up films: repeats, an empty genre, a film without genres.
    genres = {1: "ABC", 2: "AB", 3: "ABBC", 4: "C", 5: "D", 6: "AB", 7: ["", "D"], 8: [""]}
    df = spark.createDataFrame([(i, g) for i, all_of in genres.items() for g in all_of], "film_id long, genre string")
    counts = Counter()
    for all_of in genres.values():
        own = sorted(set(all_of) - {""})
        for k in range(1, len(own) + 1):
            counts.update(itertools.combinations(own, k))
    for percent in (1, 25, 200 / 7, 60):
        want = sorted((list(s), n) for s, n in counts.items() if n * 100 >= percent * 7)
        assert sorted(map(tuple, films.genre_sets(df, percent).collect())) == want
    assert films.genre_sets(df.limit(0)).count() == 0


def _places(lines, phrases):
    texts = defaultdict(list)
    for path, line_no, found in sorted(lines):
        texts[path] += [(w, line_no) for w in found]
    for path, text in texts.items():
        for at in range(len(text)):
            for phrase in phrases:
                if tuple(w for w, _ in text[at : at + len(phrase)]) == phrase:
                    yield " ".join(phrase), path, at + 1, text[at][1]


def test_phrase_search(spark, small_dir, monkeypatch):
    lines = inputs.text_lines(spark, small_dir)
    split = [tuple(r) for r in lines.select("path", "line_no", word_jobs.whitespace_tokens("value")).collect()]
    phrases = {tuple(ws) for _, _, ws in split if 2 <= len(ws) <= 4}
    assert rows(word_jobs.phrase_search(spark, small_dir)) == sorted(_places(split, phrases), key=repr)
    # Made-up lines: overlapping places, phrases across lines, blocks of one line.
    monkeypatch.setattr(words, "LINES_AT_ONCE", 1)
    made = [("a", 1, "x x x"), ("a", 2, " "), ("a", 3, "y x x y"), ("b", 7, "x y"), ("b", 8, "x x y x x")]
    sought = [("x", "x"), ("x", "x", "y"), ("x", "y", "x", "x", "y"), ("y", "z")]
    places = words.word_places(spark.createDataFrame(made, "path string, line_no int, value string"))
    found = words.find_phrases(places, spark.createDataFrame([(list(p),) for p in sought], "words array<string>"))
    assert rows(found) == sorted(_places([(p, n, v.split()) for p, n, v in made], sought), key=repr)


def test_phrases_that_share_words_cost_no_more_places(spark, scratch, monkeypatch):
    # Made-up text: one pair of words nearly everywhere, in many phrases.
    spark.createDataFrame([("a", n, "x x x x") for n in range(50)], "path string, line_no int, value string").write.parquet(f"{scratch}/text_lines.parquet")
    phrases = spark.createDataFrame([(["x", "x", f"y{i}"],) for i in range(40)] + [(["x"] * 5,)], "words array<string>")
    stored = []

    def materialize(df, path, keep=words.materialize):
        stored.append(keep(df, path))
        return stored[-1]

    monkeypatch.setattr(words, "materialize", materialize)
    found = word_jobs.phrase_search(spark, scratch, phrases, "shared_word_places")
    assert rows(found, "phrase", "position") == sorted((("x x x x x", p) for p in range(1, 197)), key=repr)
    assert [df.count() for df in stored[1:]] == [199, 197]
    # The index is looked up by pairs where it lies.
    assert "Exchange" not in plan_text(spark.table("shared_word_places").groupBy("word", "next", "share").count())


def test_parts_of_phrases_meet_after_one_shuffle(spark, monkeypatch):
    # Made-up text of few words, with blank lines; most phrases reach over the end of a stretch.
    text = "x x y x x x y z x x y x x y y x z z x y x x x x".split()
    made = [(path, n, " ".join(some)) for path, size in (("a", 2), ("b", 7)) for n, some in enumerate(itertools.batched(text, size))] + [("a", 99, " "), ("c", 1, "")]
    df = spark.createDataFrame(made, "path string, line_no int, value string")
    sought = {tuple(text[at : at + n]) for n in (2, 3, 4, 5, 7, 9, 17) for at in range(0, len(text) - n + 1, 2)} | {("x", "y", "z"), ("z", "z", "z", "x")}
    phrases = spark.createDataFrame([(list(p),) for p in sought], "words array<string>")
    want = sorted(_places([(p, n, v.split()) for p, n, v in made], sought), key=repr)
    places = words.word_places(df)
    assert rows(words.find_phrases(places, phrases)) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        assert plan_text(words.find_phrases(places, phrases.where("size(words) < 5"))).count("Exchange hashpartitioning(path") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(words, "WORDS_AT_ONCE", 3)
    assert rows(words.find_phrases(places, phrases)) == want


def test_values_as_of_in_slices(spark):
    # Made-up puts: one row key holds most of them, some values are null or tie.
    puts = [("busy" if i % 4 else f"r{i}", i * 7 % 50, "ab"[i % 2], None if i % 9 == 0 else f"v{i % 13}") for i in range(400)]
    asked = {(k, v + d) for k, v, *_ in puts[::5] for d in (0, 1)}

    def value(key, version, qualifier):
        held = [(v, x is not None, x or "") for k, v, q, x in puts if k == key and q == qualifier and v <= version]
        return max(held)[2] or None if held else None

    want = sorted(((k, v, value(k, v, "a"), value(k, v, "b")) for k, v in asked), key=repr)
    df = spark.createDataFrame(puts, "row_key string, version long, qualifier string, value string")
    requests = spark.createDataFrame([*asked, *asked], "row_key string, version long")
    for length in (10, 86_400_000):
        assert rows(cells.values_as_of(df, requests, ["a", "b"], length)) == want


def test_overlaps_count_each_pair_once(spark):
    stays = [(i, i % 3, i * 5 % 17, i * 5 % 17 + i % 4 + 1) for i in range(60)]
    df = spark.createDataFrame(stays, "id int, client int, a int, b int").select(
        "id", "client", *(F.date_add(F.lit("2025-01-01").cast("date"), F.col(c)).alias(n) for c, n in (("a", "date_debut"), ("b", "date_fin")))
    )
    want = sorted((i, sum(c == d and a < y and x < b for _, d, x, y in stays)) for i, c, a, b in stays)
    assert sorted(map(tuple, bookings.overlaps(df, ["client"], "n").select("id", "n").collect())) == want


def test_only_stays_that_share_a_night_are_counted(spark, monkeypatch):
    # Made-up stays: changes of hotel on one day, a long stay over short ones, equal days, null keys, dates and ids.
    stays = [
        (1, 1, 10, 0, 3), (2, 1, 11, 3, 5), (3, 1, 12, 5, 6), (4, 2, 10, 0, 30), (5, 2, 11, 4, 5), (6, 2, 10, 5, 6), (7, 2, 12, 30, 31),
        (8, 3, 10, 1, 2), (9, 3, 10, 1, 4), (10, 3, 11, 3, 4), (11, None, 10, 0, 9), (12, None, 11, 0, 9), (13, 4, None, 0, 9), (14, 4, 10, 0, 9),
        (15, 5, 10, 4, 4), (16, 5, 11, 3, 5), (17, 6, 10, None, 5), (18, 6, 11, 3, 5), (None, 7, 10, 1, 3), (20, 7, 11, 2, 3),
    ]
    df = spark.createDataFrame(stays, "reservation_id long, client_id long, hotel_id long, a int, b int").select(
        "reservation_id", "client_id", "hotel_id", *(F.date_add(F.lit("2025-01-01").cast("date"), F.col(c)).alias(n) for c, n in (("a", "date_debut"), ("b", "date_fin")))
    )
    valid = [s for s in stays if None not in s[1:] and s[3] < s[4]]
    met = {s[0]: [t[2] for t in valid if t[1] == s[1] and s[3] < t[4] and t[3] < s[4]] for s in valid}
    counted = []

    def overlaps(stays, keys, name, count=bookings.overlaps):
        counted.append(rows(stays, "reservation_id"))
        return count(stays, keys, name)

    monkeypatch.setattr(bookings, "overlaps", overlaps)
    found = bookings.double_bookings(df)
    assert found.columns == [*df.columns, "nb_clashes"]
    clashes = [(s[0], sum(h != s[2] for h in met[s[0]])) for s in valid]
    assert rows(found, "reservation_id", "nb_clashes") == sorted(((i, n) for i, n in clashes if n), key=repr)
    assert counted == [sorted(((i,) for i, hotels in met.items() if len(hotels) > 1), key=repr)] * 2
    assert bookings.double_bookings(df.limit(0)).count() == 0


def test_folder_changes(spark, scratch):
    # Made-up files: equal contents, names with spaces and accents.
    old = {"same": "1", "a/changed": "1", "gone": "2", "b 1/é.txt": "twin", "b 1/f.txt": "twin"}
    new = {"same": "1", "a/changed": "2", "new": "3", "c/1": "twin"}
    for name, state in (("old", old), ("new", new)):
        for path, text in state.items():
            target = os.path.join(scratch, name, path)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "w", encoding="utf-8") as out:
                out.write(text)
    want = [
        ("added", None, "new"), ("changed", "a/changed", "a/changed"), ("moved", "b 1/f.txt", "c/1"),
        ("removed", "b 1/é.txt", None), ("removed", "gone", None),
    ]
    assert rows(files.folder_changes(spark, f"{scratch}/old", f"{scratch}/new")) == sorted(want, key=repr)
    assert files.folder_changes(spark, f"{scratch}/old", f"{scratch}/old/").count() == 0
