"""Quality rules whose thresholds limit how many good documents they reject.

Every document gets a few measures of junk, such as the share of symbols in its
words. A rule rejects documents whose measure exceeds a cutoff. Labelled
documents decide the cutoffs, for each stratum (a language, say) on its own:

* A cutoff is *certified* when the exact binomial test shows, from the good
  labelled documents it would reject, that it rejects at most ``ALPHA / rules``
  of all good documents.
* Cutoffs of a rule are tested from the mildest to the strictest and testing stops
  at the first that fails, so the sequence needs no correction of its own; the
  error level ``DELTA`` is divided among rules and strata (Bonferroni). With
  probability ``1 - DELTA`` these rules reject at most ``ALPHA`` of any stratum's
  good documents. The fixed rules, which reject more, are outside this promise.
* Of the certified cutoffs a rule takes the one that best separates bad from good
  labelled documents, the mildest among equals. A rule that has none, for lack
  of labels, rejects nothing.

Null and empty texts have no words and fail the fixed rules. Documents of a stratum
without labels are judged by the fixed rules only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import count_of, let, words
from tessera.session import materialize, new_work_path

# Good documents that may be rejected, as a share of each stratum, and the
# probability that some stratum loses more.
ALPHA = 0.05
DELTA = 0.05
WINDOW = 8
# A rule's measure is a share from 0 to 1; these are the cutoffs it may take.
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
RULES = ("symbol_share", "repeat_share", "duplicate_line_share", "upper_share")


def repeated_words(all_words: Column, width: int = WINDOW) -> Column:
    """Words inside a window of ``width`` words that occurs twice or more in the text."""
    zero = F.lit(0).cast("bigint")

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def has_twin(s: Column, x: Column, i: Column) -> Column:
            before, after = (F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False)) for j in (i - 1, i + 1))
            return before | after

        starts = let(
            ordered,
            lambda s: F.array_sort(
                F.transform(F.filter(s, lambda x, i: has_twin(s, x, i)), lambda x: x["at"].cast("bigint"))
            ),
        )
        # Overlapping windows share words: count from where the last one ended.
        total = F.aggregate(
            starts,
            F.struct(zero.alias("n"), zero.alias("end")),
            lambda acc, at: F.struct(
                (acc["n"] + at + width - F.greatest(acc["end"], at)).alias("n"), (at + width).alias("end")
            ),
        )
        return total["n"]

    # Hash each word once, then each window from the hashes of its words.
    hashes = let(
        F.transform(all_words, lambda w: F.xxhash64(w)),
        lambda w: F.transform(
            F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(width)))
        ),
    )
    return F.when(
        F.size(all_words) > width,
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(zero)),
    ).otherwise(zero)


def share(part: str, whole: str) -> Column:
    """A column's share of another, 0 where the other is 0."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    """One row per document with its counts and the measure of every rule."""
    body = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", F.col(stratum).alias("stratum"), body.alias("body"), words(body).alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^ \t-\r]")))
    counted = split.select(
        "doc_id",
        "stratum",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        count_of("body", "#*$%&|<>").alias("n_symbols"),
        count_of("body", "A-Z").alias("n_upper"),
        let(
            lines,
            lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")),
        ).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    return counted.select(
        "doc_id",
        "stratum",
        "n_words",
        "word_chars",
        "n_symbols",
        F.col("lines.repeated").cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("lines.repeated", "lines.n").alias("duplicate_line_share"),
        share("n_upper", "word_chars").alias("upper_share"),
    )


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) of a binomial count of ``n`` trials with chance ``p``, exact.

    The terms are summed as multiples of the largest so far, kept as a
    logarithm, since the first underflows for large ``n``.
    """
    odds = math.log(p / (1 - p))
    first = F.struct((n * math.log(1 - p)).alias("log_term"), (n * math.log(1 - p)).alias("log_sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["log_term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, acc["log_sum"]), F.least(term, acc["log_sum"])
        return F.struct(term.alias("log_term"), (high + F.log1p(F.exp(low - high))).alias("log_sum"))

    terms = F.when(k >= 1, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(terms, first, add)["log_sum"])


def certified_cutoffs(labelled: DataFrame, alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """The cutoff of each stratum and rule, from measures with a ``quality`` of 1 (good) or 0.

    Returns ``stratum``, ``rule``, ``cutoff``; strata and rules without a certified
    cutoff have no row.
    """
    # Counting per cutoff in the map side keeps one row per stratum, rule and cutoff.
    long = labelled.select(
        "stratum",
        "quality",
        F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES))).alias("m"),
    ).select("stratum", "quality", "m.rule", "m.value")
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    counts = long.groupBy("stratum", "rule").agg(
        F.count_if(good).alias("n_good"),
        F.count_if(bad).alias("n_bad"),
        F.array(
            *(
                F.struct(
                    F.lit(c).alias("cutoff"),
                    F.count_if(good & (F.col("value") > c)).alias("lost"),
                    F.count_if(bad & (F.col("value") > c)).alias("caught"),
                )
                for c in CUTOFFS
            )
        ).alias("tests"),
    )
    strata = counts.select("stratum").distinct().agg(F.count(F.lit(1)).alias("n_strata"))
    allowed = alpha / len(RULES)
    tests = (
        counts.crossJoin(F.broadcast(strata))  # one row
        .select("stratum", "rule", "n_good", "n_bad", "n_strata", F.inline("tests"))
        .withColumn(
            "passes",
            (F.col("lost") < allowed * F.col("n_good"))
            & (binomial_tail(F.col("n_good"), F.col("lost"), allowed) <= delta / len(RULES) / F.col("n_strata")),
        )
    )
    mild_first = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    gain = F.try_divide(F.col("caught"), F.col("n_bad")) - F.col("lost") / F.col("n_good")
    return (
        tests.withColumn("all_pass", F.min("passes").over(mild_first))
        .where(F.col("all_pass") & (F.col("caught") > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: its counts, whether the fixed rules fail it, and the verdict.

    ``labels`` holds ``doc_id`` and ``quality``. The fixed rules fail documents of
    under 20 words and those with over 30 % of their words in repeated windows.
    ``rejected_by`` names the certified rules that reject a document.
    """
    spark = docs.sparkSession
    measured = materialize(measure(docs, stratum), new_work_path(spark, "quality"))
    holdout = measured.join(
        labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"
    )
    # One row for each stratum: a map from rule to cutoff.
    cutoffs = (
        certified_cutoffs(holdout)
        .groupBy(F.col("stratum").alias("cut_stratum"))
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = F.array_compact(
        F.array(*(F.when(F.col(r) > F.col("cutoffs").getItem(r), F.lit(r)) for r in RULES))
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size(rejected) == 0)).alias("kept"),
        F.array_join(rejected, ",").alias("rejected_by"),
    )
