"""A hand-worked timeline of twelve made-up records through the window and audience jobs."""

import pytest

from room_rows import at
from roomflow.functions import KNOWN_TYPES
from roomflow.operators import events, quality, totals, windows


def _browser(user, kind):
    return f'{{"userId":"{user}","eventType":"{kind}","timestamp":1704067200000}}'


def _flat(user, kind):
    return f'{{"user_id":"{user}","event_type":"{kind}","value":1,"ts":1704067200}}'


TIMELINE = [
    (1, 0.100, _browser("user_a", "user_join")),
    (2, 0.500, _browser("user_b", "user_join")),
    (3, 1.999, _browser("user_a", "like")),
    (4, 2.000, _browser("user_b", "like")),
    (5, 2.400, _browser("user_a", "comment")),
    (6, 3.000, _flat("u1", "enter_room")),
    (7, 4.500, '{"eventType":'),
    (8, 6.100, _browser("user_b", "send_gift")),
    (9, 6.200, _browser("user_a", "user_join")),
    (10, 59.999, _flat("u1", "like")),
    (11, 60.000, _flat("u2", "like")),
    (12, 62.500, _flat("u2", "enter_room")),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(s, at(t), v) for s, t, v in TIMELINE]
    return spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, value STRING")


def _secs(ts):
    return round((ts - at(0)).total_seconds(), 3)


def test_two_second_stats_and_running_totals(raw):
    typed = events.extract_types(raw)
    stats = windows.stats_wide(typed, "2 seconds")
    got = {_secs(r["window_start"]): tuple(r[t] for t in KNOWN_TYPES) for r in stats.collect()}
    assert got == {0: (2, 1, 0, 0), 2: (0, 1, 1, 0), 6: (1, 0, 0, 1), 58: (0, 1, 0, 0), 60: (0, 1, 0, 0), 62: (0, 0, 0, 0)}
    running = totals.running_totals(stats.select("window_start", *KNOWN_TYPES), ["window_start"])
    got = [tuple(r[t] for t in KNOWN_TYPES) for r in running.orderBy("window_start").collect()]
    assert got == [(2, 1, 0, 0), (2, 2, 1, 0), (3, 2, 1, 1), (3, 3, 1, 1), (3, 4, 1, 1), (3, 4, 1, 1)]


def test_stats_map_extra_keys(raw):
    stats = windows.stats_map(events.extract_types(raw), "2 seconds")
    got = {_secs(r["window_start"]): r["stats"] for r in stats.collect()}
    assert got[2] == {"user_join": 0, "like": 1, "comment": 1, "send_gift": 0, "enter_room": 1}
    assert got[62] == {"user_join": 0, "like": 0, "comment": 0, "send_gift": 0, "enter_room": 1}


def test_minute_counts_snake_rule(raw):
    counts = windows.count_by_window_and_type(events.extract_types(raw, "null_text"), "1 minute")
    got = sorted((_secs(r["window_start"]), r["event_type"], r["count"]) for r in counts.collect())
    assert got == [(0, "enter_room", 1), (0, "like", 1), (60, "enter_room", 1), (60, "like", 1)]


def test_empty_input_gives_zero_totals(spark):
    empty = spark.createDataFrame([], "user_join INT, like INT, comment INT, send_gift INT")
    assert tuple(totals.totals(empty).first()) == (0, 0, 0, 0)


def test_long_durations_do_not_wrap(spark):
    rows = [(1, at(0), "x"), (2, at(719 * 3600 + 59.9), "y")]
    df = spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, value STRING")
    assert quality.stream_duration(df).first()["duration"] == "719:00:59"
