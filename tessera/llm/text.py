"""Column expressions over whole texts that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, return.
GAP = r"[ \t-\r]+"

# Running totals are built in blocks of this many values, so their cost stays
# linear in the number of values up to millions of them.
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text`` between white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def count_of(text: str, characters: str) -> Column:
    """How many characters of column ``text`` belong to a regular expression's class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("bigint")


def running_totals(lengths: Column) -> Column:
    """For an array of longs, the totals before each value, then the full total."""

    def within(block: Column, start: Column) -> Column:
        return F.aggregate(
            block, F.array(start), lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
        )

    n_blocks = F.ceil(F.size(lengths) / F.lit(_BLOCK)).cast("int")
    blocks = F.when(
        n_blocks > 0,
        F.transform(
            F.sequence(F.lit(0), n_blocks - 1), lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK)
        ),
    ).otherwise(F.array(F.slice(lengths, 1, 1)))
    zero = F.lit(0).cast("bigint")

    def joined(parts: Column) -> Column:
        starts = within(F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, x: a + x)), zero)
        inner = F.flatten(
            F.transform(parts, lambda p, i: F.slice(within(p, F.get(starts, i)), 1, F.size(p)))
        )
        return F.array_append(inner, F.element_at(starts, -1))

    return let(blocks, joined)


@dataclass(frozen=True)
class SpanRule:
    """A kind of span: what proposes it and what a match must satisfy.

    ``needs`` is a text every match contains; texts without it are skipped.
    ``accept`` takes the matched text.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    needs: str | None = None


SPAN_TYPE = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def find_spans(text: Column, rule: SpanRule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule as an array of spans.

    Positions count code points from 0, the end is exclusive. ``rank`` orders
    kinds that start at the same place. Matches that ``accept`` refuses are
    dropped; their characters are not searched again.
    """
    pattern = F.lit(rule.pattern)
    none = F.array().cast(SPAN_TYPE)

    def placed(hits: Column) -> Column:
        # The text is piece, hit, piece, hit, ..., piece.
        pieces = F.split(text, rule.pattern, -1)
        lengths = F.zip_with(
            F.slice(pieces, 1, F.size(hits)),
            hits,
            lambda piece, hit: F.struct(
                F.length(piece).cast("bigint").alias("gap"), F.length(hit).cast("bigint").alias("own")
            ),
        )

        def at(parts: Column) -> Column:
            totals = let(F.transform(parts, lambda p: p["gap"] + p["own"]), running_totals)
            return let(
                totals,
                lambda before: F.transform(
                    hits,
                    lambda hit, i: F.struct(
                        (F.get(before, i) + F.get(parts, i)["gap"]).alias("start"),
                        F.lit(rank).alias("rank"),
                        F.get(before, i + 1).alias("end"),
                        F.lit(rule.kind).alias("kind"),
                        hit.alias("value"),
                    ),
                ),
            )

        found = let(lengths, at)
        return F.filter(found, lambda s: rule.accept(s["value"])) if rule.accept else found

    spans = let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda hits: F.when(F.size(hits) == 0, none).otherwise(placed(hits).cast(SPAN_TYPE)),
    )
    if rule.needs is not None:
        spans = F.when(F.contains(text, F.lit(rule.needs)), spans).otherwise(none)
    return spans


def all_spans(text: Column, rules: Sequence[SpanRule], first_rank: int = 0) -> Column:
    """The spans of every rule, by start and then in the order of the rules."""
    return F.array_sort(
        F.flatten(F.array(*(find_spans(text, r, first_rank + i) for i, r in enumerate(rules))))
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
