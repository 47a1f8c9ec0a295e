"""Mixing sources to target weights.

Sources share as many words as all documents hold, by weight; no source gives more
than ``MOST_EPOCHS`` times its own words, and what it cannot give is shared
among the others by weight. A source first gives complete epochs of all its documents. The rest of its
target is drawn without replacement by Efraimidis and Spirakis' scheme: every document
gets the key ``-ln(u) / weight``, with ``u`` uniform from a hash of the document and ``weight`` its
quality, and documents are taken by rising key until their running total reaches the
rest. The last one is taken in part, so that a source meets its target to the word.

Null and empty texts have no words and are taken zero times. Documents without a source
form a source of their own, the last in order. Repeated rows count each. Equal input gives an equal mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ranks import default_buckets, running_sums
from tessera.llm.text import count_of
from tessera.session import materialize, new_work_path

MOST_EPOCHS = 3
# Sources in order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = 3
LEAST_WEIGHT = 0.05
_UNIT = 2.0**53


def quality_weight(text: str) -> Column:
    """A weight from ``LEAST_WEIGHT`` to 1 that falls with the share of symbols in a text."""
    share = F.coalesce(F.try_divide(count_of(text, "#*$%&|<>"), F.length(text)), F.lit(0.0))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - 5 * share)


def source_targets(sizes: DataFrame) -> DataFrame:
    """The target of each source, from ``source, source_size`` with one row per source.

    With the sources sorted by the level at which they give all they can, the common
    level follows from running sums. Sources are far fewer than documents, so one task
    may hold this table.
    """
    sized = sizes.withColumn("most", F.col("source_size") * MOST_EPOCHS).withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % WEIGHTS + 1
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    levels = sized.select(
        "*",
        # The level if every source before this one gives all it can, and no other.
        (
            (
                F.sum("source_size").over(everything)
                - F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            )
            / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
        ).alias("level"),
    )
    fits = F.col("level") * F.col("weight") <= F.col("most")
    # From the first source that fits on, levels only fall.
    common = F.coalesce(F.max(F.when(fits, F.col("level"))).over(everything), F.lit(0.0))
    return levels.select(
        "source", "source_size", F.least(common * F.col("weight"), F.col("most").cast("double")).alias("target")
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``doc_id``, ``source``, ``text`` and ``row``, a unique number. Returns
    ``row, doc_id, size, source_size, target, taken``.
    """
    spark = docs.sparkSession
    body = docs.select("row", "doc_id", "source", F.coalesce("text", F.lit("")).alias("body"))
    rows = materialize(
        body.select(
            "row",
            "doc_id",
            "source",
            F.regexp_count("body", F.lit(r"[^ \t-\r]+")).cast("bigint").alias("size"),
            quality_weight("body").alias("weight"),
            F.xxhash64(F.lit("mix"), "doc_id", "body").alias("hash"),
        ),
        new_work_path(spark, "mix-rows"),
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    uniform = (F.shiftrightunsigned("hash", 11) + 0.5) / _UNIT
    keyed = rows.withColumn("key", -F.log(uniform) / F.col("weight"))
    # Buckets rise with the key, so bucket order is key order. Keys of documents that weigh w are spread evenly by
    # 1 - exp(-w * key); the mean over the possible weights spreads those of any source over most buckets.
    buckets, spread = default_buckets(rows), (1.0, 0.5, 0.25, 0.12, LEAST_WEIGHT)
    bucket = F.floor(sum(1 - F.exp(-w * F.col("key")) for w in spread) * (buckets / len(spread)))
    order = [F.col("key"), F.col("doc_id"), F.col("size"), F.col("row")]
    drawn = running_sums(keyed, ["source"], bucket, order, F.col("size"), "before", targets)
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rest = F.round(F.col("target") - epochs * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return drawn.select(
        "row", "doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("bigint").alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, with the columns of ``docs``.

    A document taken in part comes with the words up to its budget. ``n_chars``, if
    present, follows the text.
    """
    spark = docs.sparkSession
    numbered = materialize(
        docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
        new_work_path(spark, "mix-documents"),
    )
    plan = mix_plan(numbered.select("row", "doc.doc_id", "doc.source", "doc.text")).where("taken > 0")
    joined = numbered.join(plan.select("row", "size", "taken"), "row")
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    part = F.col("taken") % F.col("size")
    first_words = F.expr(r"regexp_substr(doc.text, concat('^(?:[ \\t-\\r]*+[^ \\t-\\r]++){', taken % size, '}+'))")
    copies = F.concat(
        F.array_repeat(F.lit(None).cast("string"), whole), F.when(part > 0, F.array(first_words)).otherwise(F.array().cast("array<string>"))
    )
    mixed = joined.select("doc", F.explode(copies).alias("cut"))
    text = F.coalesce("cut", "doc.text")
    values = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return mixed.select(*(values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mix_digest(docs: DataFrame) -> DataFrame:
    """One row per document with its size, its source's size and target, and the words taken."""
    numbered = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return mix_plan(numbered).drop("row")
