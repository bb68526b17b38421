"""The event history and session engagement against plain versions, and under overlapping loads."""

import random
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from room_rows import at, raw_rows
from roomflow.operators.ordered import last_marked
from roomflow.plans import batch
from roomflow.session import shared_dir
from roomflow.sinks.history import EventHistory


def expected_history(spark, base):
    """One row per event, worked out record by record."""
    values = {r["seq"]: r["value"] for r in batch.raw_events(spark, base).collect()}
    found = defaultdict(list)
    for r in batch.decode_events(spark, base).collect():
        found[values[r["seq"]] if r["event_ts"] else r["seq"]].append(r)
    rows = set()
    for copies in found.values():
        first = min(copies, key=lambda r: (r["arrival_ts"], r["seq"]))
        rows.add((first["arrival_ts"].date(), *first, len(copies)))
    return rows


def test_history_job(spark, odd):
    got = batch.event_history(spark, odd)
    rows = got.collect()
    assert len(rows) == got.select("seq").distinct().count()
    assert {tuple(r) for r in rows} == expected_history(spark, odd)


def test_any_order_and_overlap_of_loads(spark):
    """Parts loaded out of order, twice, and with copies that move an event to an earlier day."""
    day = 86400
    like = '{"eventType":"like","userId":"u","timestamp":1704067200000}'  # made-up payloads
    other = '{"eventType":"like","userId":"v"}'
    rows = [(1, at(0), like), (2, at(day), like), (3, at(3 * day), like), (4, at(3 * day), other), (5, at(3 * day), other), (6, at(5 * day), "no event")]
    parts = [spark.createDataFrame(p, "seq BIGINT, arrival_ts TIMESTAMP, value STRING") for p in (rows[2:], rows[1:4], rows[:2] * 2, rows[:0], rows)]
    results = []
    for order in ([0, 1, 2, 3, 4], [4, 2, 0], [2, 2, 0, 1]):
        history = EventHistory(spark, tempfile.mkdtemp(prefix="history-"))
        for part in order:
            history.load(parts[part])
        results.append(sorted((str(r["event_date"]), r["seq"], r["sends"]) for r in history.read().collect()))
    assert results == [[("2024-01-01", 1, 3), ("2024-01-04", 4, 1), ("2024-01-04", 5, 1)]] * 3


def test_loading_again_writes_nothing(spark):
    path = tempfile.mkdtemp(prefix="history-")
    part = spark.createDataFrame([(1, at(0), '{"eventType":"like","timestamp":0}')], "seq BIGINT, arrival_ts TIMESTAMP, value STRING")
    EventHistory(spark, path).load(part)
    files = EventHistory(spark, path).read().inputFiles()
    EventHistory(spark, path).load(part)
    assert EventHistory(spark, path).read().inputFiles() == files


def test_load_sets_each_new_record_aside_once(spark):
    """Made-up likes: ten records come twice, then again with ten new ones."""
    schema, like = "seq BIGINT, arrival_ts TIMESTAMP, value STRING", '{{"eventType":"like","userId":"u","timestamp":{}}}'
    rows = [(n, at(n), like.format(n)) for n in range(20)]
    history, shared = EventHistory(spark, tempfile.mkdtemp(prefix="history-")), Path(shared_dir(spark))
    for part in (rows[:10] * 2, rows):
        before = set(shared.glob("history-load-*"))
        history.load(spark.createDataFrame(part, schema))
        folders = [str(f) for load in set(shared.glob("history-load-*")) - before for f in load.iterdir()]
        assert sum(spark.read.parquet(f).count() for f in folders) == 10
    assert history.read().count() == 20


def test_first_load_reads_its_input_once(spark):
    """Made-up likes, counted as they are read."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = raw_rows(spark, [f'{{"eventType":"like","timestamp":{n}}}' for n in range(20)])
    history = EventHistory(spark, tempfile.mkdtemp(prefix="history-"))
    history.load(rows.mapInPandas(counted, rows.schema))
    assert read.value == history.read().count() == 20


@pytest.mark.parametrize("partitions", [1, 9])
def test_last_marked_row(spark, partitions):
    """Made-up rows: one key holds most of them and has few marked rows, so its value crosses many partitions."""
    rng = random.Random(4)
    rows = [(i, "hot" if rng.random() < 0.7 else rng.choice("abxyz"), rng.random() < 0.01 or i % 7 == 0 and i > 2500) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "t BIGINT, key STRING, mark BOOLEAN")
    last, want = {}, {}
    for t, key, mark in sorted(rows):
        if mark:
            last[key] = t
        want[t] = last.get(key)
    got = last_marked(df, "key", ["t"], "mark", ["t"], partitions)
    assert dict(map(tuple, got.select("t", "last_t").collect())) == want


def test_session_engagement(spark, odd):
    sessions = batch.watch_sessions(spark, odd).collect()
    acts = batch.decode_events(spark, odd).where("shape = 'browser' AND user_id IS NOT NULL").collect()
    of_user = defaultdict(list)
    for a in acts:
        of_user[a["user_id"]].append(a)
    want = set()
    for s in sessions:
        held = [a for a in of_user[s["user_id"]] if s["session_start"] <= a["arrival_ts"] and (s["session_end"] is None or a["arrival_ts"] < s["session_end"])]
        count = lambda t: sum(a["event_type"] == t for a in held)
        value = sum(a["amount"] or 0 for a in held if a["event_type"] == "send_gift")
        want.add((*s[:4], count("like"), count("comment"), count("send_gift"), value))
    got = batch.session_engagement(spark, odd).collect()
    assert len(got) == len(sessions)
    assert {tuple(r) for r in got} == want
    assert sum(r["likes"] for r in got) > 0


def test_session_length_quantiles(spark, odd):
    lengths = defaultdict(list)
    for s in batch.watch_sessions(spark, odd).where("session_end IS NOT NULL").collect():
        lengths[s["session_start"].date()].append(s["duration_ms"])
    rows = batch.session_length_quantiles(spark, odd).collect()
    assert sorted((r["day"], r["q"]) for r in rows) == sorted((day, q) for day in lengths for q in (0.5, 0.9, 0.99))
    for r in rows:
        day, n = lengths[r["day"]], r["sessions"]
        assert n == len(day) and r["duration_ms"] in day
        error = max(1, 0.01 * n)
        assert sum(d <= r["duration_ms"] for d in day) >= r["q"] * n - error
        assert sum(d < r["duration_ms"] for d in day) <= r["q"] * n + error


def test_viewer_retention(spark, odd):
    days = defaultdict(set)
    for r in batch.join_records(spark, odd).collect():
        days[r["user_id"]].add(r["arrival_ts"].date())
    came = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    want = {(first, since, n, n / came[first, 0]) for (first, since), n in came.items()}
    rows = [tuple(r) for r in batch.viewer_retention(spark, odd).collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert sum(r[2] for r in rows if r[1] == 0) == batch.distinct_viewers(spark, odd).first()["viewers"]
