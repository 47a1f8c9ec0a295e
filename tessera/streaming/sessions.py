"""Periods of activity per source: records that follow each other without a long pause.

A late record may lengthen a session or join two, so finished sessions are never stored. What is kept is each record's
key, place and time, once however often it was delivered; sessions are cut when the table is read, with any pause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.streaming.kept import KeptTable
from tessera.streaming.records import run_to_end

STAMPS_SCHEMA = "key string, topic string, partition int, offset bigint, timestamp timestamp"
_DAY_SECONDS = 24 * 3600


def sessions(records: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """``key, session_start, session_end, nb_records`` of records with ``key`` and ``timestamp``.

    A record less than the pause after the key's former one belongs to the same session. Records without a key are left out.

    Time is cut into slots as long as the pause. Records of one key and slot are always in one session, so each task first
    adds up its slots, and only these are put in order: a busy key costs as many rows as it has slots, however many records.
    """
    if pause_seconds <= 0:
        raise ValueError("the pause must be longer than zero")
    pause = pause_seconds * 1_000_000
    at = F.unix_micros("timestamp")
    slots = (
        records.where("key IS NOT NULL")
        .groupBy("key", F.floor(at / F.lit(pause)).alias("slot"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("key").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= pause, F.lit(True))
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum(F.col("starts").cast("int")).over(in_order))
    return (
        numbered.groupBy("key", "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("nb_records"))
        .select(
            "key",
            F.timestamp_micros("first").alias("session_start"),
            F.timestamp_micros("last").alias("session_end"),
            "nb_records",
        )
    )


def _stamps(spark: SparkSession, path: str) -> KeptTable:
    # One section for each day, named by its number: a late record touches the rows of its day only.
    day = F.floor(F.unix_seconds("timestamp") / _DAY_SECONDS).cast("string")
    return KeptTable(spark, path, STAMPS_SCHEMA, lambda rows: rows.distinct(), section=day)


def stream_sessions(records: DataFrame, checkpoint: str, path: str) -> None:
    """Bring the table of record times in folder ``path`` up to date with what has arrived, then stop.

    :func:`stored_sessions` reads the sessions. A record delivered again, with the same topic, partition and offset,
    counts once, also in a later run.
    """
    columns = [name.split()[0] for name in STAMPS_SCHEMA.split(", ")]
    table = _stamps(records.sparkSession, path)
    writer = records.where("key IS NOT NULL").select(*columns).writeStream
    run_to_end(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(table.add).start())


def stored_sessions(spark: SparkSession, path: str, pause_seconds: int = 1800) -> DataFrame:
    """The sessions of all records that :func:`stream_sessions` has seen."""
    return sessions(_stamps(spark, path).read(), pause_seconds)
