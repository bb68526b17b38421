"""Jobs over large topics: batches keep all cores busy, do not grow in number with the files, and are computed once."""

import glob
import tempfile

from room_rows import raw_rows
from roomflow.sinks import text_archive
from roomflow.sources import topics
from roomflow.streaming import jobs


def counted(spark, df):
    """The same rows, and an accumulator of how often they are computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), seen


def likes(spark, n):
    return raw_rows(spark, ['{"event_type":"like","user_id":"u1"}'] * n)


def test_large_topics_have_more_files(spark, monkeypatch):
    monkeypatch.setattr(topics, "_FILE_ROWS", 10)
    topic = topics.publish(likes(spark, 100).coalesce(1), tempfile.mkdtemp(prefix="topic-"), 2)
    assert len(glob.glob(f"{topic}/*.parquet")) == 10


def test_archive_computes_a_batch_once(spark):
    batch, seen = counted(spark, likes(spark, 50))
    text_archive.archive_batch(batch, folder := tempfile.mkdtemp(prefix="archive-"), 0)
    assert text_archive.read_archive(spark, folder).count() == seen.value == 50


def test_archive_drops_copies_without_a_state_row_or_python(spark):
    folder = tempfile.mkdtemp(prefix="archive-")
    topic = topics.publish(likes(spark, 50).union(likes(spark, 60)), f"{folder}/topic")
    assert jobs.archive_text(spark, topic, folder).count() == 60
    assert glob.glob(f"{folder}/checkpoint/commits/*") and not glob.glob(f"{folder}/checkpoint/state/*")


def test_fan_out_computes_a_batch_once(spark, monkeypatch):
    raw_stream, seen = jobs._raw_stream, []

    def counted_stream(*args):
        stream, n = counted(spark, raw_stream(*args))
        seen.append(n)
        return stream

    monkeypatch.setattr(jobs, "_raw_stream", counted_stream)
    folder = tempfile.mkdtemp(prefix="fan-out-")
    topics.publish(likes(spark, 50), f"{folder}/topic")
    assert jobs.fan_out(spark, f"{folder}/topic", folder).count() == 100
    assert seen[0].value == 50


def test_fan_out_writes_both_branches_in_one_pass(spark, monkeypatch):
    """Each part of a batch is asked for by one task, also with a record that has no type, no user or neither."""
    write, parts = jobs.write_batch, []

    def noted(df, *where):
        parts.append((df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
        write(df, *where)

    monkeypatch.setattr(jobs, "write_batch", noted)
    folder = tempfile.mkdtemp(prefix="fan-out-")
    payloads = ['{"event_type":"like","user_id":"u1"}', '{"event_type":null,"user_id":7}', '{"event_type":""}', "{}", "no event", " ", None]
    topics.publish(raw_rows(spark, payloads), f"{folder}/topic")  # made-up payloads
    got = jobs.fan_out(spark, f"{folder}/topic", folder).collect()
    assert sorted(map(tuple, got)) == [("type", 1, "like", 1), ("type", 3, "", 1), ("user", 1, "u1", 1), ("user", 2, "7", 1)]
    assert parts and all(found <= most for found, most in parts)


def test_statistics_drop_copies_without_payloads(spark, monkeypatch):
    drop_copies, columns = jobs.one_per_seq_stream, []

    def noted(stream):
        columns.append(stream.columns)
        return drop_copies(stream)

    monkeypatch.setattr(jobs, "one_per_seq_stream", noted)
    folder = tempfile.mkdtemp(prefix="stats-")
    topics.publish(likes(spark, 3).union(likes(spark, 3)), f"{folder}/topic")
    assert "".join(r["message"] for r in jobs.live_stats(spark, f"{folder}/topic", folder).collect()).count('"like":') == 2
    assert columns[0] == ["seq", "arrival_ts", "event_type"]


def test_statistics_look_up_only_changed_windows(spark, monkeypatch):
    """Counts of other windows go before the counts are grouped, also when the changed windows are too many to broadcast."""
    send, plans = jobs.publish, []

    def noted(messages, *where):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        return send(messages, *where)

    monkeypatch.setattr(jobs, "publish", noted)
    folder, most = tempfile.mkdtemp(prefix="stats-"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        topics.publish(likes(spark, 4), f"{folder}/topic")
        assert jobs.live_stats(spark, f"{folder}/topic", folder).count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert plans and all(p.rindex("max_by") < p.index("LeftSemi") for p in plans)
