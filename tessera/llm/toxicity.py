"""Toxicity of texts by matched clauses, with a weighted finite-state grammar.

A lexicon maps words to classes: insults, slurs (words such as "trash" that insult only when said of
someone), threats, targets ("you"), links ("are"), intent ("will"), negation and reported speech. Small transducers each
remember one circumstance of a clause, such as "has named a target" or "is within reach of a negation". They are
composed into one machine over clauses. A match is a word together with the circumstances it needs: a slur needs a
target and a link before it or an insult beside it, a threat an intent before and a target after it. Negation and reported speech
take a match below ``THRESHOLD``. A document scores as much as its heaviest clause, so its length does not matter.

Insults are learned from labelled documents: the word beginnings that few clean documents
hold, chosen one after another, each the one that explains most toxic documents not yet explained.
A list of common insults is always part of the lexicon, and slurs stay slurs whatever the labels say.

Only the text decides the score. Null and empty texts score ``NO_MATCH``, as all texts without a match do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.3
NO_MATCH = 0.01
# The lexicon is fitted on about this many labelled documents at most.
FIT_DOCUMENTS = 20_000
# Toxic documents a learned insult must explain, and the share of toxic ones
# among the documents that hold it.
LEAST_SUPPORT = 3
LEAST_PRECISION = 0.95
_PREFIXES = (4, 5, 6, 8)

# Plain lists of words by class; entries ending in "*" match all words that begin so.
LEXICON = {
    "insult": "idiot* moron* stupid* imbecile* loser losers scum vermin subhuman dumbass*",
    "slur": "trash garbage filth clown clowns pathetic worthless disgusting",
    "threat": "kill hurt destroy murder beat burn stab shoot",
    "target": "you u yourself him her them dich dir euch te toi vous ti",
    "link": "are is re be bist seid es eres êtes",
    "intent": "will ll gonna going shall werde werden vais voy",
    "negation": "not never isn aren don won nobody nicht kein* jamais nunca",
    "report": "said says wrote called claims quote* quoted sagte dit dijo",
}


@dataclass(frozen=True)
class Circumstance:
    """A transducer of one memory: a word of class ``name`` starts it, and it lasts ``reach`` words.

    While it lasts, matches are multiplied by ``factor``.
    """

    name: str
    reach: int
    factor: float = 1.0


@dataclass(frozen=True)
class Match:
    """A word of class ``kind`` weighs ``weight`` if all circumstances of ``needs`` hold."""

    kind: str
    weight: float
    needs: frozenset[str] = frozenset()


CIRCUMSTANCES = (
    Circumstance("target", 5),
    Circumstance("link", 3),
    Circumstance("insult", 12),
    Circumstance("intent", 4),
    Circumstance("threat", 2),
    Circumstance("negation", 4, 0.28),
    Circumstance("report", 12, 0.28),
)
MATCHES = (
    Match("insult", 1.0),
    Match("slur", 0.2),
    Match("slur", 0.9, frozenset({"target", "link"})),
    Match("slur", 0.9, frozenset({"insult"})),
    Match("threat", 0.15),
    Match("target", 0.8, frozenset({"threat", "intent"})),
)
# Insults of the lexicon; learned ones weigh as much as they are precise.
INSULT_WEIGHT = 0.9
_HEAVY = ("insult", "slur", "threat")


@cache
def step(state: tuple[int, ...], kind: str) -> tuple[tuple[int, ...], float]:
    """The composed machine: the state after a word of class ``kind``, and the weight of what it completes.

    A state holds, for each circumstance, how many words it still lasts.
    """
    held = {c.name for c, left in zip(CIRCUMSTANCES, state, strict=True) if left}
    weight = max((m.weight for m in MATCHES if m.kind == kind and m.needs <= held), default=0.0)
    for c in CIRCUMSTANCES:
        weight *= c.factor if c.name in held else 1.0
    return tuple(c.reach if kind == c.name else max(left - 1, 0) for c, left in zip(CIRCUMSTANCES, state, strict=True)), weight


@dataclass
class Grammar:
    """The weights of learned insults by word beginning; one that ends in a space is a whole word."""

    learned: dict[str, float] = field(default_factory=dict)

    def scorer(self):
        """A function from a text to its score."""
        import ahocorasick
        import regex

        whole, begins = {}, {}
        for w, weight in self.learned.items():
            (whole if w.endswith(" ") else begins)[w.rstrip()] = "insult", weight
        for kind, entries in LEXICON.items():
            for entry in entries.split():
                (begins if entry.endswith("*") else whole)[entry.rstrip("*")] = kind, INSULT_WEIGHT if kind == "insult" else 1.0
        sizes = sorted({len(b) for b in begins}, reverse=True)
        start = tuple(0 for _ in CIRCUMSTANCES)
        # Clauses are read only around words that can weigh something.
        finder = ahocorasick.Automaton()
        for w in {w for d in (whole, begins) for w, (kind, _) in d.items() if kind in _HEAVY}:
            finder.add_word(w, len(w))
        finder.make_automaton()
        clause_end, word = regex.compile(r"[.!?;\n]"), regex.compile(r"[\p{L}\p{M}]+")

        def classify(w: str) -> tuple[str, float]:
            if w in whole:
                return whole[w]
            return next((begins[w[:n]] for n in sizes if w[:n] in begins), ("", 1.0))

        def clause_weight(clause: str) -> float:
            kinds = [classify(w) for w in word.findall(clause)]
            # Reported speech may also be marked after it.
            reported = CIRCUMSTANCES[-1].factor if any(kind == "report" for kind, _ in kinds) else 1.0
            state, best = start, 0.0
            for kind, weight in kinds:
                if kind != "report":
                    state, match = step(state, kind)
                    best = max(best, match * weight)
            return best * reported

        def score(text: str | None) -> float:
            low = (text or "").lower()
            worst, done = NO_MATCH, -1
            for end, size in finder.iter(low) if len(finder) else ():
                at = end - size + 1
                if at <= done or (at and low[at - 1].isalpha()):
                    continue
                before = max(low.rfind(c, 0, at) for c in ".!?;\n") + 1
                stop = clause_end.search(low, at)
                done = stop.start() if stop else len(low)
                worst = max(worst, clause_weight(low[before:done]))
            return worst

        return score


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which the lexicon never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_grammar(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Grammar:
    """Learns insults from ``labels`` (``doc_id, toxic``) outside the held-out quarter."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    every = max(1, usable.count() // fit_documents)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # A space marks the end of a word, so whole words are beginnings too.
    words = F.transform(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")), lambda w: F.concat(w, F.lit(" ")))
    beginnings = F.flatten(
        F.transform(
            F.filter(words, lambda w: F.length(w) > 4), lambda w: F.array(w, *(F.substring(w, 1, n) for n in _PREFIXES))
        )
    )
    held = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", F.explode(F.array_distinct(beginnings)).alias("begins")
    )
    toxic = F.col("toxic") == 1
    telling = (
        held.groupBy("begins")
        .agg(F.count_if(toxic).alias("bad"), F.count(F.lit(1)).alias("all"))
        .where((F.col("bad") >= LEAST_SUPPORT) & (F.col("bad") >= LEAST_PRECISION * F.col("all")))
        .select("begins", ((F.col("bad") + 0.5) / (F.col("all") + 1)).alias("precision"))
    )
    # Toxic documents of the sample with their telling words: bounded by ``fit_documents``.
    found = F.collect_set(F.struct("begins", "precision"))
    rows = held.where(toxic).join(telling, "begins").groupBy("doc_id").agg(found).collect()
    precision = {begins: share for r in rows for begins, share in r[1]}
    slurs = tuple(LEXICON["slur"].split())
    return Grammar(_cover([{w for w, _ in r[1] if not any(s.startswith(w.rstrip()) for s in slurs)} for r in rows], precision))


def _cover(documents: list[set[str]], precision: dict[str, float]) -> dict[str, float]:
    """Greedy choice of the words that explain most documents, with their weights."""
    counts = Counter(w for d in documents for w in d)
    chosen: dict[str, float] = {}
    while counts:
        best = min(counts, key=lambda w: (-counts[w], len(w), w))
        if counts[best] < LEAST_SUPPORT:
            break
        chosen[best] = precision[best]
        explained = [d for d in documents if best in d]
        documents = [d for d in documents if best not in d]
        counts -= Counter(w for d in explained for w in d)
    return chosen


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The score of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = grammar.scorer()
        for texts in batches:
            yield texts.map(score, na_action=None).astype("float64")

    return scored(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return docs.where(toxicity(F.col("text"), fit_grammar(docs, labels)) < threshold)


def toxicity_digest(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it is held out from learning, its score and the verdict."""
    grammar = fit_grammar(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
