"""Payload rules on made-up payloads: blank filter, type rules, user rule, statuses."""

import pytest
from pyspark.sql import functions as F
from room_rows import raw_rows

from roomflow.functions.text import js_trim
from roomflow.operators import events, totals

# (payload, main rule, snake rule, null-text rule, status); None means no row.
# All payloads are invented for the test.
CASES = [
    ('{"eventType":"like"}', "like", None, None, "ok"),
    ('{"event_type":"like"}', "like", "like", "like", "ok"),
    ('{"eventType":"like","event_type":"comment"}', "like", "comment", "comment", "ok"),
    ('{"eventType":null,"event_type":"like"}', None, "like", "like", "missing_type"),
    ('{"event_type":null}', None, None, "null", "missing_type"),
    ('{"event_type":"null"}', "null", "null", "null", "ok"),
    ('{"event_type":""}', "", "", "", "ok"),
    ('{"event_type":" Like "}', " Like ", " Like ", " Like ", "ok"),
    ('{"event_type":7}', "7", "7", "7", "ok"),
    ('{"event_type":true}', "true", "true", "true", "ok"),
    ('{"event_type":{"a":1}}', "", "", "", "ok"),
    ('{"event_type":[1]}', "", "", "", "ok"),
    ('{"event_type":"a","event_type":"b"}', "b", "b", "b", "ok"),
    ('{"event_type":"like"} junk', "like", "like", "like", "ok"),
    ('{"EVENT_TYPE":"like"}', None, None, None, "missing_type"),
    ('[{"event_type":"like"}]', None, None, None, "missing_type"),
    ("{}", None, None, None, "missing_type"),
    ("42", None, None, None, "missing_type"),
    ("{'event_type':'like'}", None, None, None, "malformed"),
    ('{"event_type":"like"', None, None, None, "malformed"),
    ("like,1", None, None, None, "malformed"),
    ('{"event_type":"like",}', None, None, None, "malformed"),
    ('{"event_type":NaN}', None, None, None, "malformed"),
    ("　", None, None, None, "malformed"),
    (" ", None, None, None, "malformed"),
    ("﻿", None, None, None, "malformed"),
    ('{"data":{"text":"a","text":"b"},"eventType":"comment"}', "comment", None, None, "ok"),
    ('{"eventType":"like","eventType":null}', None, None, None, "missing_type"),
    (None, None, None, None, "blank"),
    ("", None, None, None, "blank"),
    (" \t", None, None, None, "blank"),
    ("\r\n", None, None, None, "blank"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, [c[0] for c in CASES])


def _by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("rule,column", [("main", 1), ("snake", 2), ("null_text", 3)])
def test_type_rules(raw, rule, column):
    got = _by_seq(events.extract_types(raw, rule), "event_type")
    for i, case in enumerate(CASES, start=1):
        assert got.get(i) == case[column], (rule, case[0])


def test_statuses(raw):
    got = _by_seq(events.split_rejects(raw), "status")
    for i, case in enumerate(CASES, start=1):
        assert got[i] == case[4], case[0]


def test_split_keeps_payload_and_ok_type(raw):
    rows = {r["seq"]: r for r in events.split_rejects(raw).collect()}
    assert len(rows) == len(CASES)
    for i, case in enumerate(CASES, start=1):
        assert rows[i]["value"] == case[0]
        assert rows[i]["event_type"] == (case[1] if case[4] == "ok" else None)


def test_drop_blank_keeps_unicode_spaces(spark):
    raw = raw_rows(spark, [None, "", " ", "\t\r\n", "　", " ", "﻿", "x"])
    kept = [r["value"] for r in events.drop_blank(raw).orderBy("seq").collect()]
    assert kept == ["　", " ", "﻿", "x"]


def test_user_rule(spark):
    raw = raw_rows(spark, ['{"user_id":7}', '{"user_id":null}', '{"userId":"a"}', '{"user_id":"u1"}', '{"user_id":[1]}'])
    got = _by_seq(events.extract_users(raw), "user_id")
    assert got == {1: "7", 4: "u1", 5: ""}


def test_decode_both_shapes(spark):
    payloads = [
        '{"userId":"user_a","eventType":"comment","data":{"text":"hi \\u00e9"},"timestamp":1704067202400}',
        '{"userId":"user_a","eventType":"send_gift","data":{"giftId":"rocket","value":10},"timestamp":1704067206100}',
        '{"user_id":"u1","event_type":"enter_room","value":42,"ts":1704067203}',
        '{"userId":7,"eventType":"like","timestamp":"1704067203000"}',
        '{"user_id":"u2","event_type":"like","value":3000000000,"ts":1.5}',
        '{"eventType":"send_gift","data":{"giftId":5,"value":"10"}}',
        '{"userId":1234567890123456789012345,"eventType":"like"}',
        '{"userId":7.5,"eventType":"like"}',
    ]
    rows = {r["seq"]: r for r in events.decode(raw_rows(spark, payloads)).collect()}
    assert rows[1]["shape"] == "browser" and rows[1]["text"] == "hi é"
    assert rows[1]["event_ts"].isoformat() == "2024-01-01T00:00:02.400000"
    assert (rows[2]["gift_id"], rows[2]["amount"]) == ("rocket", 10)
    assert rows[3]["shape"] == "flat" and rows[3]["amount"] == 42 and rows[3]["text"] is None
    assert rows[3]["event_ts"].isoformat() == "2024-01-01T00:00:03"
    assert rows[4]["user_id"] == "7" and rows[4]["event_ts"] is None
    assert rows[5]["amount"] is None and rows[5]["event_ts"] is None
    assert rows[6]["gift_id"] is None and rows[6]["amount"] is None and rows[6]["user_id"] is None
    assert rows[7]["user_id"] == "1234567890123456789012345"
    assert rows[8]["user_id"] is None


def test_numbers_keep_their_form(spark):
    # Invented payloads: only whole numbers are ids, and only plain numbers are counts.
    ids = raw_rows(spark, ['{"userId":7.0,"eventType":"like"}', '{"userId":7,"eventType":"like"}'])
    assert [r.user_id for r in events.decode(ids).orderBy("seq").collect()] == [None, "7"]
    counts = raw_rows(spark, ['{"like":"3d","comment":"0x1p3","user_join":"3.9","send_gift":"1e2"}'])
    row = totals.decode_window_stats(counts).first()
    assert (row["like"], row["comment"], row["user_join"], row["send_gift"]) == (0, 0, 3, 100)


def test_trimming_keeps_inner_characters(spark):
    df = spark.createDataFrame([(" a \u0085",)], "text STRING")
    assert df.select(js_trim(F.col("text"))).first()[0] == "a \u0085"
