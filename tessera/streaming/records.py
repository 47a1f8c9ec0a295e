"""Keyed record streams: consume, tokenize, count and publish.

The running word count is a Structured Streaming aggregation in ``update``
mode: every micro-batch emits one record per word whose count changed, the
state store keeps the totals, and the checkpoint folder keeps both the state
and the source offsets, so a restarted query reads only new records and keeps
earlier totals. No watermark is set: a word's count never expires, and late
or replayed records count like any other.

Sources and sinks are named by format. ``kafka`` subscribes to or writes a
topic; any file format (``parquet``, ``json``...) reads a folder of record
files, which is how the jobs are exercised without a broker. A file "topic"
is the folder ``<path>/<topic>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.text import stream_word_tokens
from tessera.operators.words import record_words
from tessera.streaming.kept import KeptTable

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset"]


def stream_consume(
    spark: SparkSession,
    topic: str,
    format: str = "kafka",
    options: dict[str, str] | None = None,
    starting_offsets: str = "earliest",
    path: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """A streaming DataFrame of one topic's records: key, value (as text),
    topic, partition and offset.

    For ``kafka``, ``options`` carry ``kafka.bootstrap.servers`` and the
    like, and ``starting_offsets`` is ``earliest`` or ``latest``. For a file
    format, ``path`` is a folder of record files with at least the record
    columns; only ``earliest`` applies, as a folder has no end to start from.
    """
    reader = spark.readStream.format(format).options(**(options or {}))
    if format == "kafka":
        raw = reader.option("subscribe", topic).option("startingOffsets", starting_offsets).load()
    else:
        if starting_offsets != "earliest":
            raise ValueError("a file source can only start from the earliest record")
        if schema is not None:
            reader = reader.schema(schema)
        raw = reader.load(path).where(F.col("topic") == F.lit(topic))
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
    )


def stream_tokenize(records: DataFrame) -> DataFrame:
    """Lower-case each value, split it into words and re-key by word."""
    return record_words(records)


def stream_word_count(records: DataFrame) -> DataFrame:
    """Running count per word (``word``, ``count``), never expired."""
    return stream_tokenize(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def as_changelog(counts: DataFrame) -> DataFrame:
    """Count rows as records: the word as key, the count as decimal text."""
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def stream_changelog(
    counts: DataFrame,
    checkpoint: str,
    topic: str,
    format: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start publishing every changed count as a ``(key, value)`` record.

    Progress and state live in ``checkpoint``; starting again with the same
    checkpoint resumes where the last run stopped. With ``available_now`` the
    query processes what has arrived and stops. For a file format the
    records of micro-batch ``n`` go to ``<path>/<topic>/batch_id=n``; read
    the latest value per key with :func:`latest_changelog`.
    """
    writer = (
        as_changelog(counts)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if format == "kafka":
        return writer.format("kafka").options(**(options or {})).option("topic", topic).start()
    return writer.foreachBatch(_write_batch(f"{path}/{topic}")).start()


def stream_resume(
    records: DataFrame,
    checkpoint: str,
    topic: str,
    format: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> None:
    """One run of the whole word-count job: tokenize the records, count each
    word and publish the changed counts, then stop.

    ``records`` is a stream from :func:`stream_consume`. Run it again with
    the same ``checkpoint`` after new records arrive: the source offsets in
    the checkpoint make it read only the new records, and the state store
    keeps the earlier totals, so nothing is counted twice or lost. A run
    with nothing new publishes nothing.
    """
    query = stream_changelog(
        stream_word_count(records), checkpoint, topic, format=format, options=options, path=path
    )
    run_to_end(query)


CHANGELOG_SCHEMA = "key string, value string, batch_id bigint"
LATEST_SCHEMA = "topic string, key string, value string, partition int, offset bigint, timestamp timestamp"


def latest_changelog(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The value of each key's latest record in a file changelog topic.

    One aggregate keeps, per key, the value of the highest micro-batch; each
    task pre-aggregates before the shuffle.
    """
    log = spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{path}/{topic}")
    return log.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def newest(records: DataFrame) -> DataFrame:
    """The latest record of each topic and key: the greatest timestamp, then offset, then partition.

    Records without a key are left out. A null value counts like any other.
    """
    latest = F.max(F.struct("timestamp", "offset", "partition", "value"))
    return (
        records.where("key IS NOT NULL")
        .groupBy("topic", "key")
        .agg(latest.alias("latest"))
        .select("topic", "key", "latest.value", "latest.partition", "latest.offset", "latest.timestamp")
    )


def stream_latest(records: DataFrame, checkpoint: str, path: str) -> None:
    """Bring the table of latest records in folder ``path`` up to date with what has arrived, then stop.

    :func:`latest_records` reads the table. The latest of latest records does not depend on how they were
    split or ordered, so no state is kept besides the source's progress in ``checkpoint``.
    """
    KeptTable(records.sparkSession, path, LATEST_SCHEMA, newest).follow(records, checkpoint)


def latest_records(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`stream_latest` keeps in ``path``."""
    return KeptTable(spark, path, LATEST_SCHEMA, newest).read()


def compact_topics(records: DataFrame, checkpoint: str, path: str) -> None:
    """Bring the compacted copy of stored topics in folder ``path`` up to date with what has arrived, then stop.

    Of each key only the record with the greatest offset of its topic and partition stays. Records without a key cannot be
    compacted; they are set aside in ``<path>/unkeyed``. :func:`compacted_records` reads the copy.
    """
    spark = records.sparkSession
    table = KeptTable(spark, f"{path}/keyed", LATEST_SCHEMA, last_by_offset)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        # Overwriting the batch's own folder makes a repeated batch harmless.
        batch.where("key IS NULL").write.mode("overwrite").parquet(f"{path}/unkeyed/batch_id={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    run_to_end(writer.foreachBatch(add).start())


def last_by_offset(records: DataFrame) -> DataFrame:
    """Each key's record with the greatest offset of its topic and partition; records without a key are left out.

    A record with a null value stays too: it deletes the key, also from records that arrive later but are older.
    """
    last = F.max(F.struct("offset", "value", "timestamp")).alias("last")
    keyed = records.where("key IS NOT NULL").groupBy("topic", "partition", "key").agg(last)
    return keyed.select("topic", "key", "last.value", "partition", "last.offset", "last.timestamp")


def compacted_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`compact_topics` keeps in ``path``, without deleted keys."""
    kept = KeptTable(spark, f"{path}/keyed", LATEST_SCHEMA, last_by_offset).read()
    return kept.where("value IS NOT NULL").select("topic", "partition", "key", "value", "offset", "timestamp")


HOURLY_SCHEMA = "hour timestamp, word string, count bigint"
_HOUR = 3600


def _hourly_table(spark: SparkSession, path: str) -> KeptTable:
    def added_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour", "word").agg(F.sum("count").alias("count"))

    # One section for each day, named by its number.
    day = F.floor(F.unix_seconds("hour") / (24 * _HOUR)).cast("string")
    return KeptTable(spark, path, HOURLY_SCHEMA, added_up, section=day)


def count_by_hour(records: DataFrame) -> DataFrame:
    """``hour, word, count`` of records with ``timestamp`` and ``value``; hours are those of UTC."""
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / (_HOUR * 1_000_000)) * _HOUR)
    words = records.select(hour.alias("hour"), F.explode(stream_word_tokens("value")).alias("word"))
    return words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))


def stream_hourly_counts(records: DataFrame, checkpoint: str, path: str) -> None:
    """Bring the table of word counts per hour in folder ``path`` up to date with what has arrived, then stop.

    A record counts in its own hour however late it comes. No hour is held in memory between batches:
    a late record's count is added to the stored ones, which touches the rows of its day only.
    """
    table = _hourly_table(records.sparkSession, path)
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    run_to_end(writer.foreachBatch(lambda batch, batch_id: table.add(count_by_hour(batch), batch_id)).start())


def hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`stream_hourly_counts` keeps in ``path``."""
    return _hourly_table(spark, path).read()


def stream_publish(
    df: DataFrame,
    topic: str,
    key: str,
    value: str,
    format: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery | None:
    """Publish ``(key, value)`` text records from a table or a stream.

    A batch DataFrame is written at once (returns ``None``); a streaming one
    starts a query that processes what has arrived and stops. For a file
    format the records go to ``<path>/<topic>``.
    """
    records = df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    if not df.isStreaming:
        writer = records.write.options(**(options or {}))
        if format == "kafka":
            writer.format("kafka").option("topic", topic).save()
        else:
            writer.mode("append").format(format).save(f"{path}/{topic}")
        return None
    writer = (
        records.writeStream.options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if format == "kafka":
        return writer.format("kafka").option("topic", topic).start()
    return writer.format(format).start(f"{path}/{topic}")


def read_topic(spark: SparkSession, path: str, topic: str, format: str = "parquet") -> DataFrame:
    """The records of a file topic written by :func:`stream_publish`."""
    return spark.read.format(format).load(f"{path}/{topic}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
