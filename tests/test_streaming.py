"""Streaming jobs replayed over a table in several micro-batches equal the batch reports."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from room_rows import at, raw_rows
from roomflow.functions import KNOWN_TYPES
from roomflow.operators import events
from roomflow.plans import batch, jobs, streams
from roomflow.session import run_dir
from roomflow.sources import tables
from roomflow.sources.topics import publish
from roomflow.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def base(odd):
    return odd


def _same(a, b):
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def test_live_stats_job(spark, base):
    _same(jobs.live_stats_job(spark, base), batch.live_stats(spark, base))


def test_dashboard_totals_job(spark, base):
    _same(jobs.dashboard_totals_job(spark, base), batch.dashboard_totals(spark, base))


def test_minute_counts_job(spark, base):
    _same(jobs.minute_counts_job(spark, base), batch.minute_counts(spark, base))


def test_stream_views(spark, base):
    _same(streams.stream_online_viewers(spark, base), batch.online_viewers(spark, base))
    _same(streams.stream_distinct_viewers(spark, base), batch.distinct_viewers(spark, base))
    _same(streams.stream_latest_comments(spark, base), batch.latest_comments(spark, base))
    _same(streams.stream_running_totals(spark, base), batch.running_totals(spark, base))
    _same(streams.stream_count_by_user(spark, base), batch.count_by_user(spark, base))


def test_copies_and_quarantine(spark, base):
    records = tables.one_per_seq(tables.live_events(spark, base))
    _same(jobs.tail_topic_job(spark, base), records)
    _same(jobs.source_replay(spark, base), records)
    rejects = batch.split_rejects(spark, base).where("status != 'ok'")
    quarantined = streams.stream_reject_quarantine(spark, base)
    _same(quarantined.select("seq", "status", "value"), rejects.select("seq", "status", "value"))


def test_counts_to_db_job(spark, base):
    stored = {r["event_type"]: r["count"] for r in tables.event_counts(spark, base).collect()}
    added = {r["event_type"]: r["count"] for r in batch.count_by_type(spark, base).collect()}
    want = {t: (stored.get(t, 0) + added.get(t, 0)) if stored.get(t, 0) is not None else None for t in stored.keys() | added.keys()}
    got = {r["event_type"]: r["count"] for r in jobs.counts_to_db_job(spark, base).collect()}
    assert got == want


def test_lines_and_branches(spark, base):
    lines = batch.extract_event_type_snake(spark, base).select("seq", F.concat("event_type", F.lit(",1")))
    _same(jobs.forward_type_lines_job(spark, base), lines)
    fan = jobs.fan_out_job(spark, base)
    assert fan.where("branch = 'type'").count() == lines.count()
    assert fan.where("branch = 'user'").count() == batch.extract_user_id(spark, base).count()


def test_wall_clock_and_watermarked_counts(spark, base):
    typed = batch.typed_records(spark, base).count()
    messages = jobs.live_stats_wall_clock(spark, base).collect()
    assert sum(sum(json.loads(m["message"]).values()) for m in messages) == typed
    assert len({m["window_start"] for m in messages}) == len(messages)
    exact = {(r[0], r[2]): r[3] for r in batch.tumbling_count_by_type(spark, base).collect()}
    for r in jobs.watermarked_minute_counts(spark, base).collect():
        assert r["count"] <= exact[(r["window_start"], r["event_type"])]


@pytest.mark.parametrize("cut", ["2026-04-13 00:00:00+00:00", "2026-01-01 00:00:00+00:00"])
def test_live_dashboard(spark, base, cut):
    """Both stretches are counted without a restart, and the older statistics messages are not."""
    early = tables.live_events(spark, base).where(F.col("arrival_ts") < F.lit(cut).cast("timestamp"))
    typed = tables.one_per_seq(events.extract_types(early, "main")).groupBy("event_type").count().collect()
    first = {r["event_type"]: r["count"] for r in typed}
    rows = [tuple(r) for r in jobs.live_dashboard_job(spark, base, cut).collect()]
    assert rows == [(1, *[first.get(t, 0) for t in KNOWN_TYPES]), (2, *batch.cumulative_totals(spark, base).first())]


def test_messages_of_changed_windows_only(spark):
    """A late record sends the message of its window again, in full; the others stay as they are."""
    state = run_dir(spark, "keyed-topic")
    topic, out = f"{state}/events", f"{state}/messages"
    like, share = '{"eventType":"like"}', '{"eventType":"share"}'  # made up for the test
    publish(raw_rows(spark, [like, like, like, share, like]), topic)
    messages = stream_jobs.live_stats(spark, topic, state, out=out)
    sent = spark.read.parquet(out).count()
    assert (messages.count(), sent) == (3, 3)
    late = spark.createDataFrame([(9, at(1), like)], "seq BIGINT, arrival_ts TIMESTAMP, value STRING")
    publish(late, topic)
    publish(late, topic)
    messages = stream_jobs.live_stats(spark, topic, state, out=out)
    assert spark.read.parquet(out).count() == 4
    rows = {r["window_start"]: (r["window_end"], json.loads(r["message"])) for r in messages.collect()}
    assert rows[at(0)] == (at(2), {"comment": 0, "like": 3, "send_gift": 0, "user_join": 0})
    assert rows[at(2)] == (at(4), {"comment": 0, "like": 1, "send_gift": 0, "share": 1, "user_join": 0})


def test_start_at_the_end_skips_old_files_unread(spark):
    """The old file cannot be read at all, so a job that opened it would fail."""
    state = run_dir(spark, "from-end")
    publish(raw_rows(spark, []), f"{state}/old")
    old = raw_rows(spark, ["old"]).select("value")
    old.write.text(f"{state}/messages")  # text in place of parquet, made up for the test
    run = lambda: stream_jobs.dashboard_totals(spark, f"{state}/messages", f"{state}/totals", from_end=True).first()["like"]
    assert run() == 0
    publish(raw_rows(spark, ['{"like":3}']), f"{state}/messages")
    assert run() == 3
    publish(raw_rows(spark, ['{"like":3}', '{"like":4}']), f"{state}/messages")
    assert run() == 7


def test_stamping_keeps_every_record(spark, base):
    stamped = jobs.stamp_arrival_time(spark, base)
    _same(stamped.select("seq", "value"), tables.one_per_seq(tables.live_events(spark, base)).select("seq", "value"))
    assert stamped.where("proc_ts IS NULL").isEmpty()


def test_jobs_run_until_stopped(spark, base):
    """Statistics go from topic to topic to the dashboard totals while records arrive."""
    rows = tables.live_events(spark, base).withColumn("part", F.col("seq") % 2).persist()
    state = run_dir(spark, "continuous")
    topic, messages = f"{state}/events", f"{state}/messages"
    for folder in (topic, messages):
        publish(rows.limit(0).drop("part"), folder)
    stream_jobs.stats_to_topic(spark, topic, f"{state}/stats", messages, every="1 second")
    stream_jobs.dashboard_totals(spark, messages, f"{state}/totals", every="1 second")
    queries, seen = spark.streams.active, []
    try:
        for part in (0, 1):
            publish(rows.where(F.col("part") == part).drop("part"), topic)
            for _ in range(2):  # the second query reads what the first one sends
                for query in queries:
                    query.processAllAvailable()
            seen.append(stream_jobs.totals_so_far(spark, f"{state}/totals").collect())
    finally:
        for query in queries:
            query.stop()
    assert seen[0] != seen[1]
    counts = {r["event_type"]: r["n"] for r in batch.tumbling_count_by_type(spark, base).groupBy("event_type").agg(F.sum("count").alias("n")).collect()}
    assert {t: seen[1][0][t] for t in KNOWN_TYPES} == {t: counts[t] for t in KNOWN_TYPES}
