"""License notices in whole texts.

Two searches, whose labels are joined:

* fixed phrases ("MIT License" and the like), whose words must follow each other;
* an exact set-similarity join with notice templates: a block of words, ``SLACK`` times as long as the template, matches it when it
  holds at least ``CONTAINMENT`` of the template's distinct words and the words that name the license, one after the other. All
  words of the templates are put in one order, the rarest in the corpus first. A passage with a matching block must
  share one of the few rarest words of the template (prefix filter), hold enough words (length filter), and leave
  enough words after the first shared one (positional filter). Only in passages that pass are the blocks compared.

Notices are often wrapped. A text is therefore cut into pieces of whole lines, each longer than any
template, and a passage is a piece with the next one, so that every notice lies in one passage.

Null text counts as empty and has no labels. Every row gives one row, repeated rows included.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import let
from tessera.session import materialize, new_work_path

CONTAINMENT = 0.8
# How much longer than its template a notice may be, for words put in between and marks at the start of lines.
SLACK = 1.5
# The score of a text that has a fixed phrase but matches no template.
PHRASE_SCORE = 0.5

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The customary wording of common notices, with the words that tell a license from others of
# like wording.
TEMPLATES: list[tuple[str, ...]] = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("apache-2.0", "you may not use this file except in compliance with the License", "apache"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4"),
    ("all-rights-reserved", "All rights reserved", "all rights reserved"),
]

_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def _words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{_WORD}]+")).cast("bigint")


def _phrases(text: Column) -> Column:
    """How many places hold a phrase, where the first and last start, and their labels."""
    any_phrase = "|".join(p.replace(" ", f"[^{_WORD}]+") for p in PHRASES)
    pattern = f"(?i)(?<![{_WORD}])(?:{any_phrase})(?![{_WORD}])"
    none = F.lit(None)

    def label(hit: Column) -> Column:
        out = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            out = F.when(F.startswith(F.lower(hit), F.lit(phrase.split()[0])), F.lit(name)).otherwise(out)
        return out

    def found(hits: Column) -> Column:
        pieces = F.split(text, pattern, -1)
        edges = let(
            pieces,
            lambda p: F.struct(
                _words_in(F.get(p, F.lit(0))).alias("first"),
                (_words_in(F.element_at(hits, -1)) + _words_in(F.element_at(p, -1))).alias("from_end"),
            ),
        )
        return F.struct(
            F.size(hits).cast("bigint").alias("n"),
            F.when(F.size(hits) > 0, edges).otherwise(none).alias("edges"),
            F.array_sort(F.array_distinct(F.transform(hits, label))).alias("labels"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def _template_words(text: str) -> list[str]:
    return list(dict.fromkeys(re.findall(r"[0-9a-z]+", text.lower())))


def license_labels(docs: DataFrame, templates: list[tuple[str, ...]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document with its words, phrases, labels and score.

    ``templates`` are a label, a text and, if any, the words that no match may lack; the score is
    the highest share of a template found.
    """
    spark = docs.sparkSession
    templates = TEMPLATES if templates is None else templates
    wanted = [(label, _template_words(text), _template_words(" ".join(names))) for label, text, *names in templates]
    need = [math.ceil(containment * len(w) - 1e-9) for _, w, _ in wanted]
    vocabulary = F.array(*(F.lit(w) for w in _all_words(wanted))).cast("array<string>")
    # Half as long again as the longest template leaves room for what starts each line of a comment.
    least = max((len(text) for _, text, *_ in templates), default=1) * 3 // 2

    naming = F.array(*(F.array(*map(F.lit, names)).cast("array<string>") for names in sorted({tuple(n) for *_, n in wanted})))

    def possible(passage: Column) -> Column:
        # No template is satisfied by fewer words, or without the words that name a license.
        named = F.exists(naming, lambda names: F.size(F.array_except(names, passage["words"])) == 0)
        return (F.size(passage["words"]) >= min(need, default=1)) & named

    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    pieces = F.transform(
        F.regexp_extract_all(F.lower("body"), F.lit(rf"(?s).{{{least}}}[^\n]*+\n?|.+"), F.lit(0)),
        lambda piece: F.struct(piece.alias("text"), F.array_intersect(F.split(piece, f"[^{_WORD}]+"), vocabulary).alias("words")),
    )
    none = F.array().cast("array<string>")

    def with_next(ps: Column) -> Column:
        def passage(p: Column, i: Column) -> Column:
            after = F.get(ps, i + 1)
            return F.struct(
                F.concat(p["text"], F.coalesce(after["text"], F.lit(""))).alias("text"),
                F.array_union(p["words"], F.coalesce(after["words"], none)).alias("words"),
            )

        return F.transform(ps, passage)

    passages = let(pieces, with_next)
    rows = materialize(
        body.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _words_in(F.col("body")).alias("n_words"),
            _phrases(F.col("body")).alias("base"),
            F.filter(passages, possible).alias("passages"),
        ),
        new_work_path(spark, "license-passages"),
    )
    matches = _matching_passages(rows, wanted, need)
    of_row = matches.groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share")  # one label for each template at most
    )
    base = F.col("base.labels")
    return rows.drop("passages").join(of_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.col("base.n").alias("n_base"),
        F.col("base.edges.first").alias("first_word"),
        (F.col("n_words") - F.col("base.edges.from_end")).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.col("base.n") > 0, PHRASE_SCORE).otherwise(0.0)).alias("score"),
    )


def _all_words(wanted: list[tuple[str, list[str], list[str]]]) -> list[str]:
    return sorted({w for _, words, names in wanted for w in (*words, *names)})


def _matching_passages(rows: DataFrame, wanted: list[tuple[str, list[str], list[str]]], need: list[int]) -> DataFrame:
    """``row, label, share`` for each passage and template that match."""
    spark = rows.sparkSession
    passages = rows.where(F.size("passages") > 0).select("row", F.inline("passages"))
    # One count for each word of the templates.
    counts = dict(passages.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    order = sorted(_all_words(wanted), key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    prefixes = [
        (label, len(words), need[t], rank[w], i, sorted(rank[x] for x in words), words, f" {' '.join(names)} ")
        for t, (label, words, names) in enumerate(wanted)
        for i, w in enumerate(sorted(words, key=rank.get)[: len(words) - need[t] + 1])
    ]
    index = spark.createDataFrame(
        prefixes, "label string, size int, need int, word int, at int, words array<int>, template array<string>, names string"
    )
    ordered = F.array(*(F.lit(w) for w in order)).cast("array<string>")
    ranked = passages.select(
        "row",
        "text",
        F.array_sort(F.transform("words", lambda w: (F.array_position(ordered, w) - 1).cast("int"))).alias("held"),
    )
    tokens = ranked.select("row", "text", "held", F.posexplode("held").alias("held_at", "word"))
    met = (
        tokens.join(F.broadcast(index), "word")  # a few rows for each template
        .where(F.least(F.col("size") - F.col("at"), F.size("held") - F.col("held_at")) >= F.col("need"))
    )
    close = met.where(F.size(F.array_intersect("held", "words")) >= F.col("need"))
    length = F.ceil(F.size("template") * SLACK).cast("int")

    def held_by(block: Column) -> Column:
        named = F.contains(F.concat(F.lit(" "), F.array_join(block, " "), F.lit("  ")), F.col("names"))
        return F.when(named, F.size(F.array_intersect(block, F.col("template")))).otherwise(0)

    # The most words of the template that any block of the passage holds.
    best = let(
        F.array_remove(F.split("text", f"[^{_WORD}]+"), ""),
        lambda found: F.array_max(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(found) - length + 1, F.lit(1))),
                lambda i: let(F.slice(found, i, length), held_by),
            )
        ),
    )
    return close.withColumn("share", best).where("share >= need").select("row", "label", (F.col("share") / F.col("size")).alias("share"))
