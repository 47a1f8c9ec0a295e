"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near-duplicates stays (those that share 80 % of their
five-word shingles), secrets that look live are hidden, sources are mixed to their target weights, and the
result is packed into token sequences. Each stage's result is stored before the next one reads it
and deleted once that one is stored too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import mixing, near_text, packing, secrets, toxicity
from tessera.plans.inputs import read_table
from tessera.session import materialize, new_work_path, passing_work, remove_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_text.drop_near_duplicates(docs, similarity=80, width=5)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return secrets.hide_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents in the folder ``root``."""
    docs, former = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus-{name.replace(' ', '-')}")
        with passing_work(spark):
            docs = materialize(stage(spark, docs, root), path)
        if former:
            remove_work_path(spark, former)
        former = path
    return docs
