"""Word-count jobs over a folder's ``text_lines``, ``tally_lines`` and
``stream_records`` tables, and the file-to-file batch word count."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import computed_once, whitespace_tokens
from tessera.operators import words as ops
from tessera.plans import inputs
from tessera.session import new_work_path, unique_name
from tessera.sources.files import read_lines

TEXT_TOPIC = "text-in"


def _records(spark: SparkSession, root: str, topic: str = TEXT_TOPIC) -> DataFrame:
    return inputs.stream_records(spark, root).where(F.col("topic") == F.lit(topic)).select("value")


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_pairs(inputs.text_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count(inputs.text_lines(spark, root))


def text_file_index(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The words of all text files with the files that hold them, stored as the new table ``table``.

    The table is sorted by word, so looking up a few words reads few row groups.
    """
    table = table or unique_name("text_file_index")
    index = ops.file_index(inputs.text_lines(spark, root), new_work_path(spark, "word_files"))
    ordered = index.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    ordered.write.option("path", new_work_path(spark, "text_file_index")).saveAsTable(table)
    return spark.table(table)


def phrase_search(spark: SparkSession, root: str, phrases: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Every place of ``phrases`` (column ``words``) in the folder's text files; by default, of all lines of two to four words.

    The index of word places is stored as the new table ``table``, bucketed and sorted by pairs of words. With
    :func:`tessera.operators.words.find_phrases` it answers further phrases without reading the texts or shuffling the index again.
    """
    lines = inputs.text_lines(spark, root)
    table = table or unique_name("word_places")
    buckets, pair = int(spark.conf.get("spark.sql.shuffle.partitions")), ["word", "next", "share"]
    dealt = ops.word_places(lines).repartition(buckets, *pair)  # each bucket is written by one task
    ordered = dealt.write.bucketBy(buckets, *pair).sortBy(*pair, "path", "position")
    ordered.option("path", new_work_path(spark, "word_places")).saveAsTable(table)
    if phrases is None:
        phrases = computed_once(lines.select("value"), {"words": whitespace_tokens("value")}).where(F.size("words").between(2, 4))
    return ops.find_phrases(spark.table(table), phrases)


def word_count_clean(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_clean(inputs.text_lines(spark, root))


def sum_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.sum_counts(inputs.tally_lines(spark, root))


def distinct_words_estimate(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_words_estimate(inputs.text_lines(spark, root))


def record_word_count_batch(spark: SparkSession, root: str) -> DataFrame:
    return ops.record_word_count(_records(spark, root))


def frequent_words_estimate(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return ops.frequent_words(_records(spark, root), share, work_path=new_work_path(spark, "word_counts"))


def _count_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    counter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count the words of every text file under ``input_path`` with
    ``counter`` and write ``word<TAB>count`` lines to ``output_path`` (which
    must not exist). Returns the written lines read back as ``(word, count)``.
    Words never hold a tab, so the first tab of a line separates the fields.
    """
    counts = counter(read_lines(spark, input_path))
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(output_path)
    back = spark.read.text(output_path)
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("count"))


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The batch word count job: white-space separated words of every text
    file under ``input_path``, written as ``word<TAB>count`` lines."""
    return _count_files(spark, input_path, output_path, ops.word_count)


def word_count_clean_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The clean word count job: case-sensitive tokens made only of word
    characters, from every text file under ``input_path``, written as
    ``word<TAB>count`` lines."""
    return _count_files(spark, input_path, output_path, ops.word_count_clean)
