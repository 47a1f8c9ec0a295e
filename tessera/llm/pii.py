"""Personal data in whole texts.

Regular expressions propose spans, checksums confirm them (Luhn for card
numbers, mod-97 for bank accounts), and words near a span raise or lower its
score. Four kinds have a fixed definition and are always kept: ``email``,
``ip``, ``card`` and ``phone``. Three more catch what those leave out, when
their score reaches ``min_score`` and they lie outside the fixed kinds' spans:

* ``card_number``: one unbroken or evenly grouped card number that stands next to
  other digits, such as a telephone number;
* ``phone_number``: an international number directly followed by other digits, or a
  national one near a word such as "phone";
* ``iban``: an international bank account number.

Null text counts as empty. Every row gives one row, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import SpanRule, all_spans, count_kind, let, span_text

_LOCAL = "A-Za-z0-9._%+-"
MIN_SCORE = 0.5
# Characters before and after a span that are searched for context words.
CONTEXT = 40

# Words near a span that make it likelier (first) or less likely (second).
CONTEXT_WORDS = {
    "card_number": ("card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta", "order|serial|isbn|tracking"),
    "phone_number": (
        "phone|telephone|tel|call|mobile|fax|whatsapp|telefon|handy|mobil|téléphone|tél|teléfono|móvil",
        "version|order|serial|isbn",
    ),
    "iban": ("iban|bank|account|konto|compte|cuenta", "serial|part|model"),
}
# A checksum, or the leading plus of an international number, is evidence of its own.
BASE_SCORE = {"card_number": 0.7, "phone_number": 0.3, "iban": 0.8}


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a text of digits passes the Luhn checksum."""
    total = F.aggregate(
        F.transform(
            F.split(F.reverse(number), ""),
            lambda d, i: let(
                d.try_cast("int") * (i % 2 + 1), lambda x: F.coalesce(x - F.when(x > 9, 9).otherwise(0), F.lit(0))
            ),
        ),
        F.lit(0),
        lambda a, x: a + x,
    )
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 with its first four characters last."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.array_remove(F.split(moved, ""), ""),
        F.lit(0),
        # Letters count as 10 to 35, which are two digits.
        lambda a, c: F.when(c.between("0", "9"), a * 10 + c.try_cast("int")).otherwise(a * 100 + F.ascii(c) - 55)
        % 97,
    )
    return rest == 1


def _card(value: Column) -> Column:
    return let(digits(value), lambda d: F.length(d).between(14, 19) & luhn(d))


def _ip(value: Column) -> Column:
    # A part of 255 or less has at most three digits after its leading zeros.
    return F.forall(
        F.split(value, "[.]"),
        lambda p: let(F.regexp_replace(p, "^0+", ""), lambda x: (F.length(x) <= 3) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255)),
    )


# A match may start only where a run starts or where the last match ended:
# starting inside a run would match the same text later, at quadratic cost.
FIXED = (
    SpanRule(
        "email",
        rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    SpanRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, needs="."),
    SpanRule("card", r"[0-9](?:[ -]?[0-9])++", _card),
    SpanRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15), needs="+"),
)
# Numbers that begin with a date: year, month and day, or day, month and year.
_MONTH, _DAY = "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
_DATE = rf"^(?:(?:19|20)[0-9]{{2}}[ .-]{_MONTH}[ .-]{_DAY}|{_DAY}[ .-]{_MONTH}[ .-](?:19|20)[0-9]{{2}})(?![0-9])"
ADDED = (
    SpanRule(
        "card_number",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])",
        lambda v: luhn(digits(v)),
    ),
    SpanRule(
        "phone_number",
        r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-][0-9]{2,4}){2,4}+(?![0-9])"
        r"|\+[0-9]{1,3}[ .-]?\([0-9]{2,4}\)[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda v: F.length(digits(v)).between(9, 15) & ~F.regexp_like(v, F.lit(_DATE)),
    ),
    SpanRule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", mod97),
)


def _score(text: Column, span: Column) -> Column:
    """The score of an added span, from its own evidence and the words around it."""
    near = let(
        F.greatest(span["start"] - CONTEXT, F.lit(0)),
        lambda start: F.lower(F.substr(text, (start + 1).cast("int"), (span["end"] - start + CONTEXT).cast("int"))),
    )

    def mentions(alternatives: str) -> Column:
        return F.when(F.regexp_like(near, F.lit(rf"\b(?:{alternatives})\b")), 0.25).otherwise(0.0)

    score = F.lit(0.0)
    for kind, (likelier, less_likely) in CONTEXT_WORDS.items():
        evidence = F.lit(BASE_SCORE[kind])
        if kind == "phone_number":
            evidence += F.when(F.startswith(span["value"], F.lit("+")), 0.3).otherwise(0.0)
        score = F.when(span["kind"] == kind, evidence + mentions(likelier) - mentions(less_likely)).otherwise(score)
    return score


def find_pii(docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``fixed_spans`` and ``added_spans``; columns of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    has_digits = F.regexp_like(body, F.lit("[0-9]"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>")
    fixed = F.when(has_digits | F.contains(body, F.lit("@")), all_spans(body, FIXED)).otherwise(none)
    # A text in which no rule sees nine digits can hold none of the added kinds.
    proposed = F.when(
        F.regexp_like(body, F.lit(r"[0-9](?:[^0-9\n]{0,3}[0-9]){8}")), all_spans(body, ADDED, len(FIXED))
    ).otherwise(none)

    def outside(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda s: ~F.exists(F.col("fixed_spans"), lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
            & (_score(body, s) >= min_score),
        )

    return docs.withColumn("fixed_spans", fixed).withColumn("added_spans", outside(proposed))


def pii_digest(docs: DataFrame) -> DataFrame:
    """One row per document: how many spans of each fixed kind, and where all spans lie."""
    found = find_pii(docs.select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("fixed_spans"), r.kind).alias(f"n_{r.kind}") for r in FIXED),
        F.sha2(span_text(F.col("fixed_spans")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("fixed_spans", "added_spans"))).alias("spans"),
        F.size("added_spans").cast("bigint").alias("n_added"),
    )
