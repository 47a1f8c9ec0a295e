"""Stream jobs over a folder's ``stream_records`` table, read as a stream.

The table, a file or a folder of part files, is the stream source; each job runs with an available-now trigger, so it processes every
record present and stops, and its checkpoint lets a later run continue with
new files only. Results go to new folders under the shared checkpoint folder
and are returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import inputs
from tessera.session import new_work_path
from tessera.streaming import records as rec
from tessera.streaming import sessions

TEXT_TOPIC = "text-in"
CHANGELOG_TOPIC = "word-counts"


def stream_path(root: str) -> str:
    """The folder's stream records as a pattern, which a stream accepts for a single file too."""
    return f"{root.rstrip('/')}/{{stream_records.parquet}}"


def record_stream(
    spark: SparkSession, root: str, topic: str = TEXT_TOPIC, options: dict[str, str] | None = None
) -> DataFrame:
    """The folder's stream records of ``topic`` as a streaming DataFrame.

    ``options`` go to the source, ``maxFilesPerTrigger`` for example.
    """
    schema = inputs.stream_records(spark, root).schema
    return rec.stream_consume(
        spark,
        topic,
        format="parquet",
        path=stream_path(root),
        schema=schema,
        options=options,
    )


def _append_to_files(stream: DataFrame, name: str) -> DataFrame:
    spark = stream.sparkSession
    out = new_work_path(spark, name)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/data")
    )
    rec.run_to_end(query)
    return spark.read.parquet(f"{out}/data")


def stream_consume(spark: SparkSession, root: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """Every record of ``topic``, consumed from the earliest one."""
    return _append_to_files(record_stream(spark, root, topic), "consume").select(*rec.RECORD_COLUMNS)


def stream_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every record value of the text topic."""
    return _append_to_files(rec.stream_tokenize(record_stream(spark, root)), "tokens")


def word_count_run(
    spark: SparkSession,
    records: DataFrame,
    checkpoint: str,
    sink: str,
    topic: str = CHANGELOG_TOPIC,
) -> None:
    """One run of the running word count: count what has arrived since the
    last run with this checkpoint and publish the changed counts to files."""
    rec.stream_resume(records, checkpoint, topic, format="parquet", path=sink)


def stream_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The latest published ``(key, value)`` record per word."""
    out = new_work_path(spark, "changelog")
    word_count_run(spark, record_stream(spark, root), f"{out}/_checkpoint", out)
    return rec.latest_changelog(spark, out, CHANGELOG_TOPIC)


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The final running count per word."""
    log = stream_changelog(spark, root)
    return log.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def _all_records(spark: SparkSession, root: str) -> DataFrame:
    """The folder's stream records of all topics as a stream, with all their columns."""
    return spark.readStream.schema(inputs.stream_records(spark, root).schema).parquet(stream_path(root))


def stream_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The latest record of every topic and key.

    The table and its progress are kept in the folder ``store``; a later run with the same folder reads new records only.
    """
    store = store or new_work_path(spark, "latest")
    rec.stream_latest(_all_records(spark, root), f"{store}/_checkpoint", f"{store}/records")
    return rec.latest_records(spark, f"{store}/records")


def topic_compaction(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All topics with only the newest record of each key and partition, without deleted keys; ``store`` as in :func:`stream_latest`."""
    store = store or new_work_path(spark, "compacted")
    rec.compact_topics(_all_records(spark, root), f"{store}/_checkpoint", f"{store}/topics")
    return rec.compacted_records(spark, f"{store}/topics")


def hourly_word_counts(spark: SparkSession, root: str, store: str | None = None, topic: str = TEXT_TOPIC) -> DataFrame:
    """How often each word occurs in each hour's records of ``topic``; ``store`` as in :func:`stream_latest`."""
    store = store or new_work_path(spark, "hourly")
    records = _all_records(spark, root).where(F.col("topic") == topic)
    rec.stream_hourly_counts(records, f"{store}/_checkpoint", f"{store}/counts")
    return rec.hourly_counts(spark, f"{store}/counts")


def record_sessions(spark: SparkSession, root: str, store: str | None = None, pause_seconds: int = 1800) -> DataFrame:
    """Each source's periods of activity over all topics, cut where it paused for ``pause_seconds``; ``store`` as in :func:`stream_latest`."""
    store = store or new_work_path(spark, "sessions")
    sessions.stream_sessions(_all_records(spark, root), f"{store}/_checkpoint", f"{store}/times")
    return sessions.stored_sessions(spark, f"{store}/times", pause_seconds)


def stream_publish(spark: SparkSession, root: str, topic: str = "lines-out") -> DataFrame:
    """Text lines published as ``(path, value)`` records to a new topic,
    read back from the topic."""
    out = new_work_path(spark, "publish")
    rec.stream_publish(inputs.text_lines(spark, root), topic, "path", "value", format="parquet", path=out)
    return rec.read_topic(spark, out, topic).select("key", "value")


# DuckDB forms over the tables stream_records and text_lines.
STREAM_CONSUME_SQL = """
SELECT key, value, topic, "partition", "offset" FROM stream_records WHERE topic = 'text-in'
"""
STREAM_PUBLISH_SQL = "SELECT path AS key, value FROM text_lines"
STREAM_LATEST_SQL = """
SELECT topic, key, value, "partition", "offset", "timestamp" FROM stream_records WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) = 1
"""
TOPIC_COMPACTION_SQL = """
SELECT topic, "partition", key, value, "offset", "timestamp" FROM (
  SELECT * FROM stream_records WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
) last WHERE value IS NOT NULL
"""
RECORD_SESSIONS_SQL = """
WITH once AS (
  SELECT DISTINCT key, "timestamp" AS moment, topic, "partition", "offset" FROM stream_records WHERE key IS NOT NULL
), cut AS (
  SELECT *, coalesce(moment - lag(moment) OVER in_order >= INTERVAL 30 MINUTE, true) AS starts FROM once
  WINDOW in_order AS (PARTITION BY key ORDER BY moment, topic, "partition", "offset")
), numbered AS (
  SELECT key, moment, sum(starts::INT) OVER (PARTITION BY key ORDER BY moment, topic, "partition", "offset") AS session FROM cut
)
SELECT key, min(moment) AS session_start, max(moment) AS session_end, count(*) AS nb_records
FROM numbered GROUP BY key, session
"""
