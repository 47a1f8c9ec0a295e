"""Column helpers for trimming, tokenising and parsing text."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import text


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def _many(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["r"] for r in df.select("i", expr(F.col("s")).alias("r")).orderBy("i").collect()]


def test_trim_controls_strips_tabs_cr_and_spaces_only_at_the_ends(spark):
    got = _many(spark, ["\t Lyon \r", "  ", "a b", "\x00x\x1f", None, " x "], text.trim_controls)
    # The no-break space is above U+0020, so it stays.
    assert got == ["Lyon", "", "a b", "x", None, " x "]


# Characters Python's str.split() separates on: the oracle for the tokenizer.
def _py_tokens(s):
    return s.split()


# Made-up lines with mixed spacing, scripts and separators.
ODD_LINES = [
    "Hello, world!  It's   café\tété",
    "no break　ideographic em",
    "",
    "   ",
    " line para\x1cfile\x1dsep",
    "trailing - dash -- and … ellipsis",
    "日本語 テキスト",
]


def test_whitespace_tokens_match_python_split(spark):
    got = _many(spark, ODD_LINES, text.whitespace_tokens)
    assert got == [_py_tokens(s) for s in ODD_LINES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x30FF), max_size=30), min_size=1, max_size=20))
def test_whitespace_tokens_agree_with_python_on_random_text(spark, values):
    got = _many(spark, values, text.whitespace_tokens)
    assert got == [v.split() for v in values]


def _java_split_lower(s):
    """Lower-case, then split on ASCII non-word runs as Java's split("\\W+") does:
    a leading empty token is kept, trailing empty tokens are dropped, and an
    empty string gives one empty token."""
    low = s.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_stream_word_tokens_follow_java_split(spark):
    values = ["Hello World", "  leading space", "!!!", "", " ", "café été", "a--b__c", "Don't stop", "123 456"]
    got = _many(spark, values, text.stream_word_tokens)
    assert got == [_java_split_lower(v) for v in values]


def test_stream_word_tokens_skip_null(spark):
    assert _one(spark, None, text.stream_word_tokens) == []


def test_clean_word_tokens_drop_punctuated_tokens_whole(spark):
    got = _one(spark, 'Hello, (world) don\'t "quoted" a*b x_1 café\r\nnext', text.clean_word_tokens)
    assert got == ["Hello", "world", "quoted", "a", "b", "x_1", "next"]


def test_genre_tokens_split_on_pipe_drop_empty_then_trim(spark):
    got = _many(spark, ["Comedy|Comedy| Drama||  |Children's", None, "", "Action"], text.genre_tokens)
    assert got == [["Comedy", "Comedy", "Drama", "", "Children's"], None, [], ["Action"]]


def test_last_group_takes_the_last_match_and_null_for_none(spark):
    pattern = r"\(([0-9]{4})\)"
    got = _many(spark, ["Heat (1995)", "Two (1994) (1996)", "No year", "Five (19955)", None], lambda c: text.last_group(c, pattern))
    assert got == ["1995", "1996", None, None, None]


def test_parse_integer_accepts_signs_padding_and_any_script_digits(spark):
    values = [" 4", "-7", "+3", "٣", "x", "1.5", "", "NaN", "1e3", "99999999999999999999", "9223372036854775807", "4 2"]
    got = _many(spark, values, text.parse_integer)
    assert got == [4, -7, 3, 3, None, None, None, None, None, None, 9223372036854775807, None]


def test_decimal_digit_table_maps_every_unicode_digit():
    src, dst = text.decimal_digit_table()
    assert len(src) == len(dst)
    for ch, d in zip(src, dst, strict=True):
        assert unicodedata.decimal(ch) == int(d)


def test_parse_iso_date_is_strict(spark):
    values = ["2024-05-01", " 2024-05-01", "2024-6-7", "2024-02-30", "15/03/2024", "", "n/a", None, "2024", "2024-05-01T10:00"]
    got = [None if d is None else d.isoformat() for d in _many(spark, values, text.parse_iso_date)]
    assert got == ["2024-05-01", "2024-05-01", "2024-06-07", None, None, None, None, None, None, None]
