"""Message codecs: statistics counters, overlay content, lines, payload round trips."""

import json

from room_rows import raw_rows
from roomflow.operators import codecs, events, feeds, totals, windows


def test_counters_read_leniently(spark):
    # Invented statistics messages; the third is a line-forwarder record.
    payloads = [
        '{"like":3,"comment":"3","send_gift":3.9,"user_join":"3.9"}',
        '{"like":true,"comment":false,"send_gift":null,"user_join":"x"}',
        "like,1",
        '{"like":[1],"comment":{"a":1},"user_join":3000000000,"other":5}',
        '{"like":-2.7,"comment":"-0.5","send_gift":" 4 ","user_join":1e2}',
        "[1,2]",
        None,
        '{"like":1,"like":6}',
    ]
    rows = {r["seq"]: r for r in totals.decode_window_stats(raw_rows(spark, payloads)).collect()}

    def four(r):
        return (r["user_join"], r["like"], r["comment"], r["send_gift"])

    assert rows[1]["status"] == "ok" and four(rows[1]) == (3, 3, 3, 3)
    assert four(rows[2]) == (0, 1, 0, 0)
    assert rows[3]["status"] == "rejected" and four(rows[3]) == (0, 0, 0, 0)
    assert four(rows[4]) == (3000000000, 0, 0, 0)
    assert four(rows[5]) == (100, -2, 0, 4)
    assert rows[6]["status"] == "ok" and four(rows[6]) == (0, 0, 0, 0)
    assert rows[7]["status"] == "rejected"
    assert rows[8]["like"] == 6


def test_overlay_content(spark):
    # Invented overlay request bodies.
    bodies = [
        '{"content":"  hi  "}',
        '{"content":12}',
        '{"content":true}',
        '{"content":null}',
        '{"content":{"a":1}}',
        '{"Content":"x"}',
        '{"text":"x"}',
        '{"content":"a","content":"b"}',
        "content=hi",
        None,
        '{"content":""}',
        '{"content":"x","color":"#fff"} tail',
    ]
    df = raw_rows(spark, bodies).withColumnRenamed("value", "body")
    rows = {r["seq"]: (r["status"], r["content"]) for r in codecs.overlay_content(df).collect()}
    assert rows[1] == ("ok", "  hi  ")
    assert rows[2] == ("ok", "12") and rows[3] == ("ok", "true")
    for seq in (4, 5, 6, 7, 9, 10):
        assert rows[seq] == ("rejected", None)
    assert rows[8] == ("ok", "b") and rows[11] == ("ok", "") and rows[12] == ("ok", "x")


def test_count_lines_are_unquoted(spark):
    counts = spark.createDataFrame([("a,b", 1), ("", 4), ('q"x', 2)], "event_type STRING, count BIGINT")
    lines = {r["event_type"]: r["line"] for r in codecs.format_count_lines(counts).collect()}
    assert lines == {"a,b": "a,b,1", "": ",4", 'q"x': 'q"x,2'}


def test_comment_trim(spark):
    texts = ["\t hi　", "  ", "​hi", "﻿ a b  ", "x\ny"]
    payloads = [json.dumps({"userId": "u", "eventType": "comment", "data": {"text": t}}) for t in texts]
    payloads.append('{"userId":"u","eventType":"comment","data":{"text":null}}')
    got = {r["seq"]: r["text"] for r in feeds.clean_comments(events.browser_events(raw_rows(spark, payloads))).collect()}
    assert got == {1: "hi", 3: "​hi", 4: "a b", 5: "x\ny"}


def test_encoded_events_decode_back(spark):
    payloads = [
        '{"userId":"user_a","eventType":"comment","data":{"text":"q\\"uote \\\\ 你好"},"timestamp":1704067202400}',
        '{"userId":"user_a","eventType":"send_gift","data":{"giftId":"rocket","value":10},"timestamp":1704067206100}',
        '{"userId":"user_b","eventType":"user_join","timestamp":1704067200100}',
        '{"userId":"user_b","eventType":"like"}',
    ]
    decoded = events.decode(raw_rows(spark, payloads))
    encoded = codecs.encode_events(decoded)
    cols = ["user_id", "event_type", "event_ts", "text", "gift_id", "amount"]
    again = events.decode(
        encoded.join(decoded.select("seq", "arrival_ts"), "seq").select("seq", "arrival_ts", encoded["payload"].alias("value"))
    )
    assert sorted(tuple(r) for r in again.select("seq", *cols).collect()) == sorted(
        tuple(r) for r in decoded.select("seq", *cols).collect()
    )
    like = json.loads([r["payload"] for r in encoded.collect() if r["seq"] == 4][0])
    assert like == {"userId": "user_b", "eventType": "like"}
    gift = json.loads([r["payload"] for r in encoded.collect() if r["seq"] == 2][0])
    assert list(gift) == ["userId", "eventType", "data", "timestamp"] and gift["data"] == {"giftId": "rocket", "value": 10}


def test_window_stats_messages_sorted_and_seeded(spark):
    payloads = ['{"event_type":"like"}', '{"event_type":""}', '{"event_type":"LIKE"}', '{"event_type":"enter_room"}']
    typed = events.extract_types(raw_rows(spark, payloads, step=0.1))
    stats = windows.stats_map(typed, "2 seconds")
    msg = codecs.encode_window_stats(stats).first()["message"]
    assert msg == '{"":1,"LIKE":1,"comment":0,"enter_room":1,"like":1,"send_gift":0,"user_join":0}'
    assert json.loads(msg) == stats.first()["stats"]
