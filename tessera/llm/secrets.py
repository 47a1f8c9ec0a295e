"""Secrets in whole texts, told apart by who owns them.

Patterns propose credentials: assignments such as ``password=...``, access keys, long hexadecimal strings, and
the token formats of well-known services. The hashes of all proposed values are then
counted over the whole corpus by distinct repositories and owners. A value found at ``MANY_OWNERS`` or
more owners is an example that people copy; one that belongs to few owners looks live.

The first three kinds have a fixed definition and are always reported. Service tokens are reported (kind
``service``) only when they look live. Null text counts as empty. Documents without an
owner share one. Every row gives one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.text import SpanRule, all_spans, count_kind, span_text
from tessera.operators.joins import spread_join
from tessera.session import materialize, new_work_path

MANY_OWNERS = 10
_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?)([A-Za-z0-9+/_.=-]+)"""
HIDDEN = "[SECRET]"

FIXED = (
    SpanRule("assign", _ASSIGN, lambda v: F.length(F.regexp_extract(v, _ASSIGN, 2)) >= 6),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    SpanRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)
# A private key reaches to its END line, whatever its lines are wrapped in. Without one it
# is what follows of header lines and key characters. Line breaks may be escaped.
_BREAK = r"(?:\s|\\++[nr])"
_PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+(?:[A-Za-z0-9+/=]|{_BREAK})*+)"
)
# Private key blocks and the tokens of code hosts, chat and payment services, and JSON web tokens.
SERVICE = SpanRule(
    "service",
    _PRIVATE_KEY + r"|\b(?:gh[pousr]_[A-Za-z0-9]{36,255}+|xox[abeoprs]-[A-Za-z0-9-]{10,255}+|[rs]k_live_[A-Za-z0-9]{16,255}+"
    r"|eyJ[A-Za-z0-9_-]{10,8192}+\.eyJ[A-Za-z0-9_-]{10,8192}+\.[A-Za-z0-9_-]{10,1024}+)",
)


def _credential(span: Column) -> Column:
    """The secret itself, without the name it is assigned to or the lines around a key."""
    value = span["value"]
    key = F.regexp_replace(value, rf"-----[A-Z ]++-----|{_BREAK}|[^A-Za-z0-9+/=]", "")
    return (
        F.when(span["kind"] == "assign", F.regexp_extract(value, _ASSIGN, 2))
        .when(F.startswith(value, F.lit("-----BEGIN ")), key)
        .otherwise(value)
    )


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", many_owners: int = MANY_OWNERS) -> DataFrame:
    """One row per document: ``doc_id, text_key, fixed, live``.

    ``fixed`` are the spans of the fixed kinds, ``live`` all spans whose secret looks live.
    ``text_key`` is a hash of the text.
    """
    spark = docs.sparkSession
    body = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64(body).alias("text_key"),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            all_spans(body, (*FIXED, SERVICE)).alias("spans"),
        ),
        new_work_path(spark, "secret-spans"),
    )
    proposed = rows.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span"))
    hashed = proposed.withColumn("secret", F.sha2(_credential(F.col("span")), 256))
    # Distinct places first, so that a secret copied everywhere is one row for each task and place.
    places = hashed.select("secret", F.coalesce("owner", F.lit("")).alias("owner"), "repository").distinct()
    by_owner = places.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    few = (F.col("owners") < many_owners) | (F.col("repositories") < many_owners)
    live = (
        spread_join(hashed.select("row", "span", "secret"), spread.where(few).select("secret"), ["secret"], "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("live"))  # spans of one text
    )
    return rows.join(live, "row", "left").select(
        "doc_id",
        "text_key",
        F.filter("spans", lambda s: s["kind"] != SERVICE.kind).alias("fixed"),
        F.coalesce("live", F.slice("spans", 1, 0)).alias("live"),
    )


@F.pandas_udf(StringType())
def _hidden(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The texts with ``HIDDEN`` in these places, given as pairs of start and end; places that overlap are hidden as one."""

    def hide(text: str | None, spans: Iterable[dict] | None) -> str | None:
        if text is None or spans is None:
            return None
        parts, done = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if start >= done:
                parts += [text[done:start], HIDDEN]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    return pd.Series([hide(t, s) for t, s in zip(texts, places, strict=True)], dtype="object")


def hide_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets that look live replaced by ``HIDDEN``; ``n_chars`` follows the text.

    Copied examples stay, and so do all documents. Secrets are hidden where they were found, so equal characters elsewhere stay too.
    """
    found = find_secrets(docs).where(F.size("live") > 0)

    # The secret is the end of an assignment.
    def place(span: Column) -> Column:
        start = F.when(span["kind"] == "assign", span["end"] - F.length(_credential(span))).otherwise(span["start"])
        return F.struct(start.cast("bigint").alias("start"), span["end"].alias("end"))

    hidden = found.groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("key")).agg(
        F.first(F.transform("live", place)).alias("places")
    )
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    joined = keyed.join(hidden, F.col("of").eqNullSafe(F.col("doc.doc_id")) & (F.col("key") == F.col("text_key")), "left")
    # Only texts with secrets are sent to Python.
    changed = joined.withColumn("clean", _hidden(F.when(F.col("places").isNotNull(), F.col("doc.text")), F.col("places")))
    values = {
        "text": F.coalesce("clean", "doc.text"),
        "n_chars": F.length("clean").cast("bigint"),
    }
    if "n_chars" in docs.columns:
        values["n_chars"] = F.coalesce(values["n_chars"], "doc.n_chars")
    return changed.select(*(values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def secret_digest(docs: DataFrame) -> DataFrame:
    """One row per document: how many secrets of each fixed kind, where all lie, and how many look live."""
    found = find_secrets(docs)
    service = F.filter("live", lambda s: s["kind"] == SERVICE.kind)
    return found.select(
        "doc_id",
        *(count_kind(F.col("fixed"), r.kind).alias(f"n_{r.kind}") for r in FIXED),
        F.sha2(span_text(F.col("fixed")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("fixed", service))).alias("spans"),
        F.size("live").cast("bigint").alias("n_live"),
    )
