"""Batch word counts, tally sums and the word-count estimates."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators import words
from tessera.plans import inputs
from tessera.plans import words as word_jobs

from helpers import rows

# Made-up lines with odd spacing, punctuation and scripts.
LINES = [
    "The cat  sat\ton the mat.",
    "the CAT, the cat!",
    "",
    "   ",
    "!!!",
    "café été naïve espace",
    "l'été — c'est ça",
    "日本　語",
    "x_1 2024 (paren) \"quoted\" a*b",
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_pairs_one_row_per_token(spark):
    got = rows(words.word_pairs(_lines(spark, LINES)))
    want = sorted(((w, 1) for line in LINES for w in line.split()), key=repr)
    assert got == want


def test_word_count_equals_python_counter(spark):
    got = dict(words.word_count(_lines(spark, LINES)).collect())
    assert got == dict(Counter(w for line in LINES for w in line.split()))


def _clean_tokens(line):
    import re

    return [t for t in re.split(r'[ ",()*\r\n]+', line) if t and re.fullmatch(r"[A-Za-z0-9_]+", t)]


def test_word_count_clean_matches_brute_force(spark):
    got = dict(words.word_count_clean(_lines(spark, LINES)).collect())
    assert got == dict(Counter(t for line in LINES for t in _clean_tokens(line)))
    # Punctuated tokens are dropped whole, never cut into fragments.
    assert "mat" not in got and "l" not in got and "s" not in got


# Made-up tally lines: good, padded, malformed and unusual counts.
TALLY = [
    "cat\t3",
    "dog\t 4",
    "cat\t-1",
    "cat \t5",
    "\t7",  # the leading tab is stripped with the padding, so no tab is left
    "bird\tx",
    "bird\t1.5",
    "bird\t",
    "bird\tNaN",
    "bird\t1e3",
    "bird\t99999999999999999999",
    "fish\t٣",
    "notab",
    "eel\t3\textra",
    "  owl\t2  ",
    "only\tbad",
]


def test_sum_counts_skips_malformed_and_sums_in_any_order(spark):
    got = dict(words.sum_counts(_lines(spark, list(reversed(TALLY)))).collect())
    assert got == {"cat": 2, "dog": 4, "cat ": 5, "fish": 3, "owl": 2}


def test_sum_counts_empty_input_gives_no_rows(spark):
    assert words.sum_counts(_lines(spark, [])).count() == 0


def _py_tally(values):
    out = Counter()
    seen = set()
    for v in values:
        line = v.strip()
        if "\t" not in line:
            continue
        word, rest = line.split("\t", 1)
        rest = rest.strip()
        body = rest[1:] if rest[:1] in "+-" else rest
        if not body or not all(ch.isdecimal() for ch in body):
            continue
        n = int(rest)
        if not -(2**63) <= n < 2**63:
            continue
        out[word] += n
        seen.add(word)
    return {w: out[w] for w in seen}


def test_sum_counts_matches_brute_force_on_tally_table(spark, small_dir):
    values = pq.read_table(os.path.join(small_dir, "tally_lines.parquet")).column("value").to_pylist()
    got = dict(word_jobs.sum_counts(spark, small_dir).collect())
    assert got == _py_tally(values)


def test_distinct_words_estimate_within_five_percent(spark, small_dir):
    exact = word_jobs.word_count(spark, small_dir).count()
    est = word_jobs.distinct_words_estimate(spark, small_dir).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_estimate_bounds(spark, small_dir):
    records = inputs.stream_records(spark, small_dir).where(F.col("topic") == "text-in")
    exact = dict(words.record_word_count(records).collect())
    total = sum(exact.values())
    got = dict(word_jobs.frequent_words_estimate(spark, small_dir).collect())
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.009 * total:
            assert w not in got
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total
    # Without a work folder the total is a second pass; the answer is the same.
    assert dict(words.frequent_words(records).collect()) == got


def test_word_count_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "in", "sub")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES[:5]) + "\n")
    with open(os.path.join(scratch, "in", "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES[5:]) + "\n")
    got = dict(word_jobs.word_count_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect())
    assert got == dict(Counter(w for line in LINES for w in line.split()))


def test_word_count_clean_files_round_trip(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    got = dict(word_jobs.word_count_clean_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect())
    assert got == dict(Counter(t for line in LINES for t in _clean_tokens(line)))
    written = "".join(
        open(os.path.join(scratch, "out", f), encoding="utf-8").read()
        for f in os.listdir(os.path.join(scratch, "out"))
        if f.startswith("part-")
    )
    assert all(line.count("\t") == 1 for line in written.splitlines())
