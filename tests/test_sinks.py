"""Sinks: relational ledgers, text archive and topics round trip and survive replays."""

import pathlib
import tempfile

from pyspark.sql import types as T

from room_rows import at
from roomflow.sinks import text_archive
from roomflow.sinks.versioned import ChangeTable
from roomflow.sources.topics import publish, read_topic_table


def _url():
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"


def test_change_table_reads_a_few_runs(spark):
    """After many batches the newest values per key stand in a few runs, also after a batch is written again."""
    path = tempfile.mkdtemp(prefix="changes-") + "/t"
    make = lambda: ChangeTable(spark, path, T.StructType().add("k", "integer").add("v", "integer"), ["k"], runs_per_level=3)
    table, want = make(), {}
    for batch_id in range(14):
        changed = {batch_id % 5: batch_id, 7: -batch_id}
        want |= changed
        for _ in range(1 + batch_id % 2):
            table.write(spark.createDataFrame(list(changed.items()), "k INT, v INT"), batch_id)
        if batch_id == 8:
            table = make()  # as after a restart
        assert dict(map(tuple, table.latest().collect())) == want
        assert dict(map(tuple, table.changes(batch_id).collect())) == changed
    # Batches 0-8, 9-11, 12 and 13.
    assert len(table.latest().inputFiles()) <= 4 * 2 + 2


def test_topic_round_trip_keeps_payloads(spark):
    topic = tempfile.mkdtemp(prefix="topic-") + "/t"
    # Invented payloads, blank and invalid ones included.
    rows = [(1, at(0), None), (2, at(1), " "), (3, at(2), "like,1"), (4, at(3), "{\"a\":1}")]
    df = spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, value STRING")
    publish(df, topic, 2)
    assert sorted(tuple(r) for r in read_topic_table(spark, topic).collect()) == sorted(rows)


def test_text_archive_hour_folders(spark):
    folder = tempfile.mkdtemp(prefix="archive-")
    topic = f"{folder}/topic"
    rows = [(1, at(0), "a\rz"), (2, at(3600 * 5 + 1), "b"), (3, at(3600 * 5 + 2), "b")]
    publish(spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, value STRING"), topic, 1)
    stream = spark.readStream.schema("seq BIGINT, arrival_ts TIMESTAMP, value STRING").parquet(topic)
    text_archive.archive(stream, f"{folder}/out", f"{folder}/ckpt", text_archive.FAST)
    got = sorted(tuple(r) for r in text_archive.read_archive(spark, f"{folder}/out").collect())
    assert got == [("2024-01-01--00", "a\rz"), ("2024-01-01--05", "b"), ("2024-01-01--05", "b")]


def test_archive_files_keep_their_size(spark):
    """Made-up lines of very different lengths: a file is at most one line over the limit, and a batch run again changes nothing."""
    folder = tempfile.mkdtemp(prefix="archive-")
    rows = [(i, at(i * 40), "é" * (i * 37 % 400)) for i in range(300)]
    batch = spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, value STRING").repartition(5)
    policy = text_archive.RollingPolicy("1 second", "1 second", 2000)
    files = lambda: {f: (f.stat().st_size, f.stat().st_mtime_ns) for f in pathlib.Path(folder).rglob("*.txt")}
    text_archive.archive_batch(batch, folder, 0, policy)
    once = files()
    assert max(size for size, _ in once.values()) <= 2000 + 801
    assert len(once) <= sum(len(v.encode()) + 1 for _, _, v in rows) / 2000 + 2 * 4
    text_archive.archive_batch(batch, folder, 0, policy)
    assert files() == once
    assert sorted(r["line"] for r in text_archive.read_archive(spark, folder).collect()) == sorted(v for _, _, v in rows)
