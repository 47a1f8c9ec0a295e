"""The operators applied to a folder of Parquet tables, with production parameters.

Each function takes a session and a folder that holds ``documents``, ``labels`` or ``embeddings``, and returns one
row per document, piece or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (
    licenses,
    mixing,
    near_text,
    near_vectors,
    packing,
    pii,
    quality,
    secrets,
    sharding,
    token_counts,
    toxicity,
)
from tessera.plans.inputs import read_table


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    return pii.pii_digest(read_table(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    return sharding.shard_digest(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    return licenses.license_labels(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mix_digest(read_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    return secrets.secret_digest(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    return packing.packing_digest(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.toxicity_digest(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    return near_text.near_duplicate_digest(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    return near_vectors.link_vectors(read_table(spark, root, "embeddings"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    return token_counts.token_limit_digest(read_table(spark, root, "documents"))
