"""Word counts over text lines and over keyed records.

Tokens are produced by one array expression per line and exploded, and the
counts are a ``groupBy`` whose partial aggregation adds up each task's
occurrences before the shuffle, so a frequent word costs one row per task,
however frequent it is.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
``text_lines``, ``tally_lines`` and ``stream_records``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    clean_word_tokens,
    computed_once,
    decimal_digit_table,
    parse_integer,
    stream_word_tokens,
    trim_whitespace,
    whitespace_tokens,
)
from tessera.operators.joins import spread_join
from tessera.session import materialize, new_work_path


def word_pairs(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, 1)`` per white-space separated token; case and punctuation kept."""
    return lines.select(F.explode(whitespace_tokens(column)).alias("word")).withColumn(
        "count", F.lit(1).cast("bigint")
    )


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each white-space separated token."""
    return (
        lines.select(F.explode(whitespace_tokens(column)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def file_index(lines: DataFrame, counts_path: str, column: str = "value", file: str = "path") -> DataFrame:
    """For each word the files that hold it: ``word, path, count, nb_files, weight``.

    ``weight`` is the count times the natural logarithm of the number of files over ``nb_files``, so a
    word of every file weighs 0. The counts per word and file are stored in the new folder ``counts_path``,
    since they give both ``nb_files`` and the rows. Files without words count as files.
    """
    words = lines.select(F.col(file).alias("path"), F.explode(whitespace_tokens(column)).alias("word"))
    counts = materialize(words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("count")), counts_path)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("nb_files"))
    files = lines.select(F.count_distinct(file).alias("files"))
    # A common word has a row for every file, too many for one task.
    return spread_join(counts, spread, ["word"]).join(F.broadcast(files)).select(  # ``files`` is one row
        "word", "path", "count", "nb_files", (F.col("count") * F.log(F.col("files") / F.col("nb_files"))).alias("weight")
    )


LINES_AT_ONCE = 10_000
# Found parts of phrases meet in stretches of so many words, which spreads a very long file over tasks.
WORDS_AT_ONCE = 10_000
# The files are dealt into so many shares, which spreads the places of a common pair of words over tasks.
FILE_SHARES = 8


def word_places(lines: DataFrame) -> DataFrame:
    """An index of word places: ``word, next, share, path, position, line_no``, with ``next`` the word after it in the file.

    ``lines`` has ``path, line_no, value``. Positions count the words of a file from 1. A file is read in blocks of
    ``LINES_AT_ONCE`` lines, so a very long one is spread over many tasks. The last word of a file has no next one.
    """
    blocked = lines.select("path", "line_no", "value", F.floor(F.col("line_no") / LINES_AT_ONCE).alias("block"))

    def filled(some: DataFrame) -> DataFrame:
        return computed_once(some, {"words": whitespace_tokens("value")}, ["path", "line_no", "block"]).where(F.size("words") > 0)

    first = F.get("words", F.lit(0))
    blocks = filled(blocked).groupBy("path", "block").agg(F.sum(F.size("words")).alias("n"), F.min(F.struct("line_no", first.alias("word"))).alias("first"))
    in_file = Window.partitionBy("path").orderBy("block")
    starts = blocks.select(
        "path",
        "block",
        (F.sum("n").over(in_file) - F.col("n")).alias("before_block"),
        F.lead("first.word").over(in_file).alias("after_block"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("line_no")
    # Lines are dealt out before they are split, as a list of words takes several times the room of its text.
    placed = filled(blocked.repartition("path", "block")).select(
        "*", (F.sum(F.size("words")).over(in_block) - F.size("words")).alias("before_line"), F.lead(first).over(in_block).alias("after_line")
    ).join(starts, ["path", "block"])
    each = placed.select("*", F.posexplode("words").alias("at", "word"))
    return each.select(
        "word",
        F.coalesce(F.get("words", F.col("at") + 1), "after_line", "after_block").alias("next"),
        F.pmod(F.xxhash64("path"), F.lit(FILE_SHARES)).cast("int").alias("share"),
        "path",
        (F.col("before_block") + F.col("before_line") + F.col("at") + 1).alias("position"),
        "line_no",
    )


def _sought(phrases: DataFrame, longest: int) -> list[tuple[int, DataFrame]]:
    """The texts to find, by length: ``(1, pairs)``, ``(2, texts of 3 or 4 words)``, ``(4, texts of 5 to 8)`` and so on.

    A text of more than ``size`` words is found by its first and its last ``size`` words, which are sought in turn. ``whole``
    marks phrases, ``apart`` lists how far behind a text the last words may start that complete a longer one, and ``last`` marks such last words.
    """
    size = 1
    while 2 * size < longest:
        size *= 2
    by_size: list[tuple[int, DataFrame]] = []
    no_offset = F.lit(None).cast("int")
    while size:
        texts = phrases.where(F.size("words").between(size + 1, 2 * size)).select("words", F.lit(True).alias("whole"), no_offset.alias("apart"), F.lit(False).alias("last"))
        if by_size:
            apart = F.size("words") - 2 * size
            ends = F.array(
                F.struct(F.slice("words", 1, 2 * size).alias("words"), F.lit(False).alias("whole"), apart.alias("apart"), F.lit(False).alias("last")),
                F.struct(F.slice("words", apart + 1, F.lit(2 * size)).alias("words"), F.lit(False).alias("whole"), no_offset.alias("apart"), F.lit(True).alias("last")),
            )
            texts = texts.unionByName(by_size[0][1].select(F.inline(ends)))
        marked = texts.groupBy("words").agg(F.max("whole").alias("whole"), F.collect_set("apart").alias("apart"), F.max("last").alias("last"))
        by_size.insert(0, (size, marked))
        size //= 2
    return by_size


def find_phrases(places: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every place of many phrases: ``phrase, path, position, line_no``.

    ``places`` comes from :func:`word_places`; ``phrases`` has ``words``, lists of two or more. Pairs of neighbouring words are
    looked up first, then texts of up to 4, 8 and more words are put together from two found parts. At most one text of each length starts at a
    place, so the work grows with the number of places, however many phrases share their words.
    """
    spark = places.sparkSession
    text = F.array_join("words", " ").alias("text")
    # A word that is null or holds a space is in no text.
    possible = phrases.select("words").distinct().where(F.size(F.split(text, " ")) == F.size("words"))
    stored = materialize(possible, new_work_path(spark, "phrases"))
    by_size = _sought(stored, stored.agg(F.max(F.size("words"))).first()[0] or 0)
    marks = ["path", "position", "line_no", "whole", "apart", "last"]
    found: list[DataFrame] = []
    for size, sought in by_size:
        if size == 1:
            pairs = sought.select(F.get("words", F.lit(0)).alias("word"), F.get("words", F.lit(1)).alias("next"), "whole", "apart", "last")
            each_share = pairs.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(FILE_SHARES - 1))))
            hits = places.join(each_share, ["word", "next", "share"]).select(F.concat_ws(" ", "word", "next").alias("text"), *marks)
        else:
            # How far behind a place the last words of a longer text may start; 0 if the place may hold such last words itself.
            offsets = F.when(F.col("last"), F.array_append("apart", F.lit(0))).otherwise(F.col("apart"))
            parts = found[-1].select("text", "path", "position", "line_no", offsets.alias("offsets")).where(F.size("offsets") > 0)
            # A place is shuffled once for all its offsets, to the stretch of its file where they lead; few lead to more than one.
            stretches = F.sequence(*(F.floor((F.col("position") + n) / WORDS_AT_ONCE) for n in (F.array_min("offsets"), F.array_max("offsets"))))
            near = parts.select("*", F.explode(stretches).alias("stretch")).repartition("path", "stretch")
            each = near.select("text", "path", "stretch", "line_no", "position", F.explode("offsets").alias("apart"))
            led = each.select("text", "path", "stretch", "line_no", "apart", (F.col("position") + F.col("apart")).alias("at"))
            there = Window.partitionBy("path", "stretch", "at").orderBy("apart")
            met = led.where(F.col("stretch") == F.floor(F.col("at") / WORDS_AT_ONCE)).select(
                "*", F.first("apart").over(there).alias("least"), F.first("text").over(there).alias("end")
            )
            joined = met.where("least = 0 AND apart > 0").select(
                F.expr("concat(text, ' ', substring_index(end, ' ', -apart))").alias("text"), "path", (F.col("at") - F.col("apart")).alias("position"), "line_no"
            )
            hits = joined.join(sought.select(text, "whole", "apart", "last"), "text").select("text", *marks)
        # The places found are read up to three times.
        found.append(materialize(hits, new_work_path(spark, "phrase_places")) if size < by_size[-1][0] else hits)
    return reduce(DataFrame.unionByName, (f.where("whole").select(F.col("text").alias("phrase"), "path", "position", "line_no") for f in found))


def word_count_clean(lines: DataFrame, column: str = "value") -> DataFrame:
    """Case-sensitive count of tokens made only of ASCII word characters.

    Lines are split at runs of space, double quote, comma, parentheses,
    asterisk and line breaks; a token holding any other character is dropped
    whole.
    """
    return (
        lines.select(F.explode(clean_word_tokens(column)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sum_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Sum ``word<TAB>count`` lines per word, in any order.

    The line is stripped of surrounding white space and cut at its first tab.
    Lines without a tab, and lines whose count is not an integer that fits in
    64 bits, are skipped; the word is kept exactly as written. A sum that does
    not fit in 64 bits is NULL.
    """
    line = trim_whitespace(column)
    tab = F.instr(line, "\t")
    pairs = computed_once(
        lines,
        {
            "word": F.when(tab > 0, F.substring(line, F.lit(1), tab - 1)),
            "n": F.when(tab > 0, parse_integer(F.substring(line, tab + 1, F.length(line)))),
        },
    )
    return (
        pairs.where(F.col("n").isNotNull())
        .groupBy("word")
        .agg(F.sum(F.col("n").cast("decimal(38,0)")).try_cast("bigint").alias("count"))
    )


def distinct_words_estimate(lines: DataFrame, column: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct tokens.

    Each task keeps a fixed-size sketch and the sketches are merged, so memory
    does not grow with the vocabulary. ``rsd`` is the relative standard error.
    """
    return lines.select(F.explode(whitespace_tokens(column)).alias("word")).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )


def record_words(records: DataFrame, column: str = "value") -> DataFrame:
    """One row (``word``) per token of each record value, stream tokenizer."""
    return records.select(F.explode(stream_word_tokens(column)).alias("word"))


def record_word_count(records: DataFrame, column: str = "value") -> DataFrame:
    """Batch word count of record values with the stream tokenizer."""
    return record_words(records, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(
    records: DataFrame,
    share: float = 0.01,
    column: str = "value",
    work_path: str | None = None,
) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts.

    Counts are exact (aggregated per task before the shuffle). The threshold
    needs the total number of tokens: with ``work_path`` the per-word counts
    are stored there once and the total is summed from that copy, so the
    records are tokenized a single time; without it the total is a second
    pass over the records. The total is a scalar subquery, so only the
    frequent words leave the executors.
    """
    counts = record_words(records, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    if work_path is not None:
        counts = materialize(counts, work_path)
        total = counts.agg(F.sum("count")).scalar()
    else:
        total = record_words(records, column).agg(F.count(F.lit(1))).scalar()
    # ``total`` is a scalar subquery, evaluated by Spark, not on the driver.
    return counts.where(F.col("count") >= total * F.lit(share))


_WS = (
    "[\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
    "\\x{202f}\\x{205f}\\x{3000}]"
)
_TOKENS = f"(SELECT unnest(regexp_extract_all(value, '[^{_WS[1:-1]}]+')) AS word FROM text_lines)"

WORD_PAIRS_SQL = f"SELECT word, 1::BIGINT AS count FROM {_TOKENS} t"
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS} t GROUP BY word"
TEXT_FILE_INDEX_SQL = f"""
WITH counts AS (
  SELECT word, path, count(*) AS count
  FROM (SELECT path, unnest(regexp_extract_all(value, '[^{_WS[1:-1]}]+')) AS word FROM text_lines) t GROUP BY ALL
), spread AS (SELECT word, count(*) AS nb_files FROM counts GROUP BY word)
SELECT word, path, count, nb_files, count * ln((SELECT count(DISTINCT path) FROM text_lines) / nb_files) AS weight
FROM counts JOIN spread USING (word)
"""
WORD_COUNT_CLEAN_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(value, '[^ ",()*\\r\\n]+')) AS word FROM text_lines
) t WHERE regexp_full_match(word, '[A-Za-z0-9_]+') GROUP BY word
"""
_RECORD_TOKENS = """(
  SELECT "timestamp", unnest(CASE
    WHEN lower(value) = '' THEN ['']
    WHEN regexp_matches(lower(value), '^[^A-Za-z0-9_]')
         AND len(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) > 0
      THEN list_concat([''], regexp_extract_all(lower(value), '[A-Za-z0-9_]+'))
    ELSE regexp_extract_all(lower(value), '[A-Za-z0-9_]+') END) AS word
  FROM stream_records WHERE topic = 'text-in' AND value IS NOT NULL
)"""
RECORD_WORD_COUNT_BATCH_SQL = f"SELECT word, count(*) AS count FROM {_RECORD_TOKENS} t GROUP BY word"
STREAM_WORD_COUNT_SQL = RECORD_WORD_COUNT_BATCH_SQL
STREAM_TOKENIZE_SQL = f"SELECT word FROM {_RECORD_TOKENS} t"
STREAM_CHANGELOG_SQL = (
    f"SELECT word AS key, CAST(count(*) AS VARCHAR) AS value FROM {_RECORD_TOKENS} t GROUP BY word"
)
STREAM_RESUME_SQL = RECORD_WORD_COUNT_BATCH_SQL
HOURLY_WORD_COUNTS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, word, count(*) AS count FROM {_RECORD_TOKENS} t GROUP BY ALL
"""


# Digits of every script and their ASCII values, by the Unicode rule, for
# the DuckDB form of the tally sum.
_DIGITS_FROM, _DIGITS_TO = decimal_digit_table()
_WS_RE2 = (
    "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
    "\\x{202f}\\x{205f}\\x{3000}"
)


def _trim_sql(expr: str) -> str:
    return "regexp_replace(" + expr + ", '^[" + _WS_RE2 + "]+|[" + _WS_RE2 + "]+$', '', 'g')"


_COUNT_TEXT = _trim_sql("substr(line, instr(line, chr(9)) + 1)")
_COUNT_VALUE = f"TRY_CAST(translate(n, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS BIGINT)"
SUM_COUNTS_SQL = f"""
WITH l AS (SELECT {_trim_sql('value')} AS line FROM tally_lines),
p AS (
  SELECT substr(line, 1, instr(line, chr(9)) - 1) AS word, {_COUNT_TEXT} AS n
  FROM l WHERE instr(line, chr(9)) > 0
)
SELECT word, CAST(sum({_COUNT_VALUE}) AS BIGINT) AS count
FROM p WHERE regexp_full_match(n, '[+-]?\\p{{Nd}}+') AND {_COUNT_VALUE} IS NOT NULL
GROUP BY word
"""
