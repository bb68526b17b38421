"""Plan shape: one parse per payload, pruned scans, no row-at-a-time Python."""

from room_rows import at, raw_rows
from roomflow.operators import engagement, events
from roomflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_parse_per_payload(spark, sf001):
    for name in ("tumbling_stats", "decode_events", "count_by_type", "activity_feed", "hourly_stats"):
        plan = _plan(getattr(batch, name)(spark, sf001))
        assert plan.count("from_json") == 1, name


def test_types_are_worked_out_once(spark):
    """Once per key that may hold the type, though records without a type are filtered."""
    typed = events.extract_types(raw_rows(spark, ['{"event_type":"like"}', '{"event_type":{"a":1}}', "{}"]))
    assert [r["event_type"] for r in typed.collect()] == ["like", ""]
    assert _plan(typed).split("== Initial Plan ==")[0].count("schemaOfVariant(") == 2


def test_decoding_takes_each_field_out_once(spark):
    """A field's JSON type is asked for a few times at most, and odd fields give NULL (made-up payloads)."""
    numbers = [2**31 - 1, -(2**31), 2**31, -(2**31) - 1, 2**70, 1.5, '"7"', "null", "[1]", "true"]
    browser = [f'{{"eventType":"send_gift","timestamp":{n},"data":{{"value":{n},"text":{n}}}}}' for n in numbers]
    flat = [f'{{"event_type":"like","ts":{n},"value":{n}}}' for n in numbers]
    decoded = events.decode(raw_rows(spark, browser + flat + ['{"eventType":null,"event_type":"like"}', '{"eventType":"like","data":3}']))
    rows = {r["seq"]: r for r in decoded.collect()}
    assert [rows[i]["amount"] for i in range(1, 23) if i != 21] == ([2**31 - 1, -(2**31)] + [None] * 8) * 2 + [None]
    assert [i for i in range(1, 21) if rows[i]["event_ts"]] == [1, 2, 3, 4, 11, 12, 13, 14]
    assert [rows[i]["text"] for i in range(1, 21) if rows[i]["text"]] == ["7"] and 21 not in rows
    plan = _plan(decoded).split("== Initial Plan ==")[0]
    assert plan.count("schemaOfVariant(") <= 10 and plan.count("try_variant_get(") <= 5


def test_no_python_udf(spark, sf001):
    for name in ("tumbling_stats_map", "decode_events", "split_rejects", "top_active_users", "online_viewers"):
        plan = _plan(getattr(batch, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(batch.online_viewers(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,arrival_ts:timestamp,user_id:string,action:string>" in plan
    plan = _plan(batch.stream_duration(spark, sf001))
    assert "ReadSchema: struct<arrival_ts:timestamp>" in plan


def test_comments_are_not_broadcast(spark):
    # Chat made up for the test.
    comments = [(seq, at(seq), "ann", "hello") for seq in range(4)]
    floods = engagement.comment_floods(spark.createDataFrame(comments, "seq BIGINT, arrival_ts TIMESTAMP, user_id STRING, text STRING"))
    assert [(r["first_seq"], r["comments"]) for r in floods.collect()] == [(0, 4)]
    texts = [line for line in _plan(floods).splitlines() if "Join" in line and "_part" not in line]
    assert texts and not any("Broadcast" in line for line in texts)


def test_viewers_of_minutes_are_not_merged_into_few_tasks(spark):
    # Viewers made up for the test.
    acts = spark.createDataFrame([(seq, at(20 * seq), f"viewer {seq % 3}") for seq in range(60)], "seq BIGINT, arrival_ts TIMESTAMP, user_id STRING")
    log = spark.createDataFrame([], "seq BIGINT, arrival_ts TIMESTAMP, user_id STRING, action STRING")
    minutes = engagement.audience_minutes(log, acts)
    assert minutes.count() == 20
    exchanges = [line for line in _plan(minutes).splitlines() if "Exchange hashpartitioning(minute" in line and "user_id" in line]
    assert exchanges and all("REPARTITION_BY_NUM" in line for line in exchanges)
