"""Record streams: consuming, tokenising, the running word count, its
changelog and a restart from the checkpoint, checked against the batch count.

Streams read folders of Parquet record files, which stand in for a topic."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import rows
from pyspark.sql import functions as F

from tessera.operators import words
from tessera.streaming import records as rec
from tessera.streaming import sessions
from tessera.streaming.kept import KeptTable

SCHEMA = "key string, value string, topic string, partition int, offset bigint"
# Made-up records of two topics; values with leading punctuation, accents,
# digits, an empty and a NULL value, and a record sent twice.
BATCH_ONE = [
    ("k1", "Hello world", "text-in", 0, 0),
    ("k1", "hello, again!", "text-in", 0, 1),
    ("k2", "!!!", "text-in", 1, 0),
    ("k2", "", "text-in", 1, 1),
    ("k3", "chat only", "chat-in", 0, 0),
]
BATCH_TWO = [
    ("k1", "Hello world", "text-in", 0, 2),
    ("k4", "  café été 123", "text-in", 2, 0),
    (None, None, "text-in", 2, 1),
    ("k4", "  café été 123", "text-in", 2, 0),
]


def _stage(spark, folder, records, name):
    spark.createDataFrame(records, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return rec.stream_consume(spark, "text-in", format="parquet", path=folder, schema=SCHEMA,
                              options={"maxFilesPerTrigger": "1"})


def _run_count(spark, folder, checkpoint, sink):
    query = rec.stream_changelog(rec.stream_word_count(_stream(spark, folder)), checkpoint, "counts",
                                 format="parquet", path=sink)
    rec.run_to_end(query)
    return {r["key"]: int(r["value"]) for r in rec.latest_changelog(spark, sink, "counts").collect()}


def _batch_count(spark, records):
    df = spark.createDataFrame(records, SCHEMA).where(F.col("topic") == "text-in")
    return dict(words.record_word_count(df).collect())


def test_consume_keeps_only_the_topic_and_repeats(spark, scratch):
    folder = os.path.join(scratch, "src")
    _stage(spark, folder, BATCH_ONE + BATCH_TWO, "all")
    out = os.path.join(scratch, "out")
    query = (_stream(spark, folder).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(scratch, "cp")).trigger(availableNow=True).start(out))
    rec.run_to_end(query)
    got = rows(spark.read.parquet(out))
    want = sorted((r for r in BATCH_ONE + BATCH_TWO if r[2] == "text-in"), key=repr)
    assert got == want


def test_file_source_cannot_start_from_latest(spark, scratch):
    with pytest.raises(ValueError):
        rec.stream_consume(spark, "text-in", format="parquet", path=scratch, schema=SCHEMA, starting_offsets="latest")


def test_running_count_equals_batch_count_across_a_restart(spark, scratch):
    folder, checkpoint, sink = (os.path.join(scratch, n) for n in ("src", "cp", "sink"))
    _stage(spark, folder, BATCH_ONE, "one")
    first = _run_count(spark, folder, checkpoint, sink)
    assert first == _batch_count(spark, BATCH_ONE)
    # The empty value gives one empty word; '!!!' holds no word and gives none.
    assert first[""] == 1
    _stage(spark, folder, BATCH_TWO, "two")
    second = _run_count(spark, folder, checkpoint, sink)
    assert second == _batch_count(spark, BATCH_ONE + BATCH_TWO)
    assert second["hello"] == 3 and second["caf"] == 2
    # A run with nothing new changes nothing.
    assert _run_count(spark, folder, checkpoint, sink) == second


def test_changelog_values_are_count_text(spark, scratch):
    folder, checkpoint, sink = (os.path.join(scratch, n) for n in ("src", "cp", "sink"))
    _stage(spark, folder, BATCH_ONE, "one")
    _stage(spark, folder, BATCH_TWO, "two")
    _run_count(spark, folder, checkpoint, sink)
    log = spark.read.parquet(os.path.join(sink, "counts"))
    assert dict((f.name, f.dataType.simpleString()) for f in log.schema.fields)["value"] == "string"
    # One micro-batch per file: a word seen in both batches is published twice.
    assert log.where(F.col("key") == "hello").count() == 2


def test_replayed_batch_overwrites_its_own_output(spark, scratch):
    sink = os.path.join(scratch, "sink")
    write = rec._write_batch(os.path.join(sink, "counts"))
    batch = spark.createDataFrame([("a", "1")], "key string, value string")
    write(batch, 0)
    write(batch, 0)
    assert spark.read.parquet(os.path.join(sink, "counts")).count() == 1


def test_publish_batch_and_stream(spark, scratch):
    lines = spark.createDataFrame([("f1", "héllo"), ("f1", "héllo"), ("f2", "")], "path string, value string")
    rec.stream_publish(lines, "out", "path", "value", format="parquet", path=scratch)
    assert rows(rec.read_topic(spark, scratch, "out")) == [("f1", "héllo"), ("f1", "héllo"), ("f2", "")]
    folder = os.path.join(scratch, "src")
    _stage(spark, folder, BATCH_ONE, "one")
    query = rec.stream_publish(_stream(spark, folder), "echo", "key", "value", format="parquet", path=scratch,
                               checkpoint=os.path.join(scratch, "cp-echo"))
    rec.run_to_end(query)
    assert rec.read_topic(spark, scratch, "echo").count() == 4


def test_latest_records_survive_restarts_late_and_repeated_records(spark, scratch):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    day = [dt.datetime(2025, 3, d) for d in range(1, 5)]
    first = [("k", "new", "t", 0, 5, day[2]), ("k", "other topic", "u", 0, 1, day[0]), (None, "no key", "t", 0, 2, day[3])]
    second = [("k", "late", "t", 1, 9, day[1]), ("k", "new", "t", 0, 5, day[2]), ("j", "x", "t", 0, 7, day[0]), ("j", None, "t", 1, 8, day[0])]

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        rec.stream_latest(stream, f"{scratch}/checkpoint", f"{scratch}/latest")
        return rows(rec.latest_records(spark, f"{scratch}/latest"), "topic", "key", "value", "offset")

    for records in (first, second):
        spark.createDataFrame(records, schema).repartition(2).write.mode("append").parquet(f"{scratch}/in")
        got = run()
    assert got == [("t", "j", None, 8), ("t", "k", "new", 5), ("u", "k", "other topic", 1)]
    batches = os.listdir(f"{scratch}/latest")
    assert run() == got and os.listdir(f"{scratch}/latest") == batches


def test_kept_table_counts_each_batch_once_and_stays_compact(spark, scratch):
    def added_up(rows):
        return rows.groupBy("day", "k").agg(F.sum("n").alias("n"))

    def open_table():
        return KeptTable(spark, f"{scratch}/kept", "day int, k string, n long", added_up, section=F.col("day").cast("string"), every=3)

    want, table = {}, open_table()
    for batch_id in range(13):
        # Made-up rows: every day is touched in some batches only, one batch is empty.
        batch = [] if batch_id == 5 else [(batch_id // 4, f"k{batch_id % 2}", 1), (0, "late", 10)]
        frame = spark.createDataFrame(batch, "day int, k string, n long")
        table.add(frame, batch_id)
        if batch_id % 4 == 2:
            # A run that ended before its progress was noted adds its last batch again.
            table = open_table()
            table.add(frame, batch_id)
        for day, k, n in batch:
            want[day, k] = want.get((day, k), 0) + n
        if batch_id % 3 == 0:
            assert {(d, k): n for d, k, n in open_table().read().collect()} == want
    assert {(d, k): n for d, k, n in table.read().collect()} == want
    assert len(os.listdir(f"{scratch}/kept/recent")) == 3 and len(os.listdir(f"{scratch}/kept/main")) == 2


def test_compacted_topics_and_hourly_counts_do_not_depend_on_batches(spark, scratch):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    at = dt.datetime(2025, 3, 1, 9, 59, 59, 999999)
    # Made-up records: a deleted key whose older record comes last, a key in two partitions, an empty value, a late record.
    records = [
        [("a", "one two", "t", 0, 1, at), ("b", "x", "t", 0, 2, at), (None, "no key", "t", 0, 3, at)],
        [("a", None, "t", 0, 9, at), ("b", "", "t", 0, 5, at + dt.timedelta(microseconds=1))],
        [("a", "one", "t", 0, 4, at), ("b", "x", "t", 1, 1, at), ("b", "", "t", 0, 5, at + dt.timedelta(microseconds=1))],
    ]

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        rec.compact_topics(stream, f"{scratch}/c1", f"{scratch}/compact")
        rec.stream_hourly_counts(stream, f"{scratch}/c2", f"{scratch}/hourly")

    for part in records:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run()
    run()
    kept = rows(rec.compacted_records(spark, f"{scratch}/compact"), "topic", "partition", "key", "value", "offset")
    assert kept == [("t", 0, "b", "", 5), ("t", 1, "b", "x", 1)]
    assert rows(spark.read.parquet(f"{scratch}/compact/unkeyed"), "value") == [("no key",)]
    hours = {(r["hour"].hour, r["word"]): r["count"] for r in rec.hourly_counts(spark, f"{scratch}/hourly").collect()}
    assert hours == {(9, "one"): 2, (9, "two"): 1, (9, "x"): 2, (9, "no"): 1, (9, "key"): 1, (10, ""): 2}


def _plain_sessions(records, pause):
    """Sessions by a loop over each key's sorted times; ``records`` as in the stream, copies included."""
    found = []
    times = {}
    for key, _, topic, partition, offset, at in set(records):
        if key is not None:
            times.setdefault(key, []).append(at)
    for key, all_at in times.items():
        last = None
        for at in sorted(all_at):
            if last is None or at - last >= pause:
                found.append([key, at, at, 0])
            found[-1][2:] = [at, found[-1][3] + 1]
            last = at
    return sorted(map(tuple, found))


def test_sessions_join_when_late_records_fill_the_pause(spark, scratch):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    start = dt.datetime(2025, 3, 1, 23, 40)

    def made_up(key, offset, minutes, micros=0):
        return (key, None, "t", 0, offset, start + dt.timedelta(minutes=minutes, microseconds=micros))

    # Made-up records: a pause of exactly 30 minutes and one a microsecond shorter, equal times, a copy that is
    # delivered again in a later batch, no key, an empty key, and a late record that joins two sessions over midnight.
    parts = [
        [made_up("a", 1, 0), made_up("a", 2, 30), made_up("b", 3, 0), made_up("b", 4, 29, 59_999_999), made_up(None, 5, 1)],
        [made_up("a", 1, 0), made_up("c", 6, 0), made_up("c", 7, 50), made_up("c", 8, 50), made_up("", 9, 5)],
        [made_up("c", 10, 25), made_up("a", 11, 500), made_up("a", 1, 0)],
    ]
    seen = []
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        sessions.stream_sessions(stream, f"{scratch}/c", f"{scratch}/times")
        seen += part
        for pause in (1800, 60):
            got = rows(sessions.stored_sessions(spark, f"{scratch}/times", pause))
            assert sorted(got) == _plain_sessions(seen, dt.timedelta(seconds=pause))
    with pytest.raises(ValueError):
        sessions.sessions(spark.createDataFrame(seen, schema), 0)
