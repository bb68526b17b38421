"""The room's streaming jobs, each a Structured Streaming query over a topic.

Every job reads its topic from the position stored in its checkpoint (the
earliest record on a first run), drops re-delivered records by
their id however late they come, and writes through ``foreachBatch`` to
outputs keyed by batch id, so a micro-batch replayed after a failure rewrites
its own output instead of adding to it. ``state`` is a folder in the cluster's
shared file system holding the checkpoint and the job's tables.

A job reads what its topic holds and returns its output. The jobs that take
``every`` can instead run at that interval until they are stopped (their queries
are in ``spark.streams.active``); they return at once, with the output so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.functions import KNOWN_TYPES
from roomflow.operators import codecs, events, feeds, totals
from roomflow.operators.ordered import running_sum
from roomflow.operators.windows import count_by_window_and_type, maps_from_counts
from roomflow.sinks import console, jdbc, text_archive
from roomflow.sinks.versioned import BATCH, ChangeTable, read_batches, read_last_batch, write_batch
from roomflow.sources.topics import OVERLAY_SCHEMA, PRESENCE_SCHEMA, RAW_SCHEMA, end_position, newest_per_key, publish, read_topic, since
from roomflow.streaming.runtime import one_per_seq_stream, run
from roomflow.streaming.seen_ids import SeenIds

STATS_WINDOW = "2 seconds"
MINUTE_WINDOW = "1 minute"

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
COUNT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TOTALS_SCHEMA = T.StructType([T.StructField(t, T.LongType()) for t in KNOWN_TYPES])


def _raw_stream(spark: SparkSession, topic: str, files_per_batch: int | None) -> DataFrame:
    return one_per_seq_stream(read_topic(spark, topic, RAW_SCHEMA, files_per_batch))


def _seen_ids(spark: SparkSession, state: str) -> SeenIds:
    """For jobs that keep every record: they drop copies as they write, with a bit per id."""
    return SeenIds(spark, f"{state}/seen-ids")


# -- statistics -------------------------------------------------------------------


def _counts_table(spark: SparkSession, state: str) -> ChangeTable:
    return ChangeTable(spark, f"{state}/counts", COUNT_ROW_SCHEMA, ["window_start", "window_end", "event_type"])


def _per_window(typed: DataFrame, size: str) -> DataFrame:
    """The count of every (window, type) of a stream, however late a record is.

    In update mode each batch gives the counts that it changed, in full.
    """
    counts = typed.groupBy(F.window("arrival_ts", size).alias("w"), "event_type").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "count")


def counts_so_far(spark: SparkSession, state: str) -> DataFrame:
    """What :func:`minute_counts` or :func:`live_stats` has counted per window and type."""
    return _counts_table(spark, state).latest()


def live_stats(
    spark: SparkSession, topic: str, state: str, size: str = STATS_WINDOW, files_per_batch: int | None = None, every: str | None = None, out: str | None = None
) -> DataFrame:
    """Raw topic to one statistics message per window on a keyed topic; returns the newest messages.

    After each batch the windows that it changed are sent to the topic ``out``
    (by default one inside ``state``) with their full counts and the window as
    the key, so the newest message of a key replaces earlier ones. Blank
    payloads are dropped before parsing. A second query with a position of its
    own writes every record without a type, with its status and payload, to
    ``state/quarantine``.
    """
    out, counts = out or f"{state}/stats-topic", _counts_table(spark, state)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        counts.write(changed, batch_id)
        windows = counts.changes(batch_id).select("window_start", "window_end").distinct()
        full = maps_from_counts(counts.latest(among=windows))
        publish(full.select(*_keyed_record(batch_id), F.to_json("stats").alias("value")), out)

    # Copies are dropped after parsing, so that types are shuffled and not whole payloads.
    typed = one_per_seq_stream(events.extract_types(events.drop_blank(read_topic(spark, topic, RAW_SCHEMA, files_per_batch)), "main"))
    run(_per_window(typed, size), f"{state}/checkpoint", on_batch, output_mode="update", every=every)
    reject_quarantine(spark, topic, f"{state}/rejects", files_per_batch, every)
    return stats_messages(spark, out)


def _keyed_record(batch_id: int) -> list:
    """Record id, stamp and key of a window's message; ids grow with the batch, and a batch that runs again repeats them."""
    start, end = F.unix_millis("window_start"), F.unix_millis("window_end")
    seq = F.lit(batch_id).cast("long") * F.lit(1 << 34) + F.unix_seconds("window_start")
    return [seq.alias("seq"), F.current_timestamp().alias("arrival_ts"), F.concat_ws("/", start, end).alias("key")]


def stats_messages(spark: SparkSession, topic: str) -> DataFrame:
    """``window_start, window_end, message``: the newest message of each window on the keyed topic of :func:`live_stats`."""
    bounds = F.split("key", "/").cast("array<bigint>")
    return newest_per_key(spark, topic).select(
        F.timestamp_millis(bounds[0]).alias("window_start"), F.timestamp_millis(bounds[1]).alias("window_end"), F.col("value").alias("message")
    )


def stats_to_topic(spark: SparkSession, topic: str, state: str, out: str, size: str = STATS_WINDOW, files_per_batch: int | None = None, every: str | None = None) -> None:
    """Send statistics messages to the topic ``out``, a folder or a Kafka topic.

    A message counts the records that one micro-batch adds to a window, so the
    sum of all messages is exact however late a record is. A batch that is run
    again sends the same ``seq`` per message, by which readers drop the copy.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count_by_window_and_type(batch, size)
        seq = F.xxhash64("window_start", F.lit(batch_id)).alias("seq")
        publish(maps_from_counts(counts).select(seq, F.current_timestamp().alias("arrival_ts"), F.to_json("stats").alias("value")), out)

    typed = events.extract_types(events.drop_blank(_raw_stream(spark, topic, files_per_batch)), "main")
    run(typed, f"{state}/checkpoint", on_batch, every=every)


def _null_text_types(stream: DataFrame) -> DataFrame:
    typed = events.parsed(stream, ["event_type"]).select("seq", "arrival_ts", events.null_text_type().alias("event_type"))
    return typed.where(F.col("event_type").isNotNull())


def minute_counts(
    spark: SparkSession,
    topic: str,
    state: str,
    size: str = MINUTE_WINDOW,
    files_per_batch: int | None = None,
    every: str | None = None,
    label: str | None = "minute_counts",
) -> DataFrame:
    """Per-minute counts under the snake-case rule, JSON null counted as ``null``.

    There is no blank filter: blank payloads fail to parse and drop out. The
    counts are printed to the console when the input has been read.
    """
    changed = _per_window(_null_text_types(_raw_stream(spark, topic, files_per_batch)), size)
    run(changed, f"{state}/checkpoint", _counts_table(spark, state).write, output_mode="update", every=every)
    counts = counts_so_far(spark, state)
    if label and not every:
        console.tap(counts.select("event_type", "count"), label)
    return counts


def dashboard_totals(
    spark: SparkSession,
    topic: str,
    state: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    from_end: bool = False,
) -> DataFrame:
    """Statistics messages to lifetime totals with a JSON snapshot table.

    With ``from_end`` a job without a stored position starts at the topic's
    end: it neither counts nor reads the messages sent before its first start.

    Each batch adds its decoded counters to the previous snapshot and writes
    the result as the batch's snapshot; a message that is not JSON goes to
    ``state/rejects`` alone, its neighbours still count.
    """
    snapshots = f"{state}/snapshots"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = totals.decode_window_stats(batch).persist()
        bad = decoded.where(F.col("status") == "rejected").join(batch.select("seq", "value"), "seq")
        write_batch(bad.select("seq", "arrival_ts", "status", "value"), f"{state}/rejects", batch_id)
        previous = read_last_batch(spark, snapshots, TOTALS_SCHEMA, before=batch_id)
        both = decoded.select(*KNOWN_TYPES).unionByName(previous)
        write_batch(totals.totals(both), snapshots, batch_id)
        decoded.unpersist()

    messages = read_topic(spark, topic, RAW_SCHEMA, files_per_batch, from_end=state if from_end else None)
    run(one_per_seq_stream(messages), f"{state}/checkpoint", on_batch, every=every)
    return totals_so_far(spark, state)


def totals_so_far(spark: SparkSession, state: str) -> DataFrame:
    """The newest snapshot of :func:`dashboard_totals`."""
    return totals.snapshot(totals.totals(read_last_batch(spark, f"{state}/snapshots", TOTALS_SCHEMA)))


def running_totals(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Totals after each statistics message, in order of arrival.

    The stream keeps every message's counters. A late message changes the
    totals of all that follow it, so they are summed when the view is read.
    """
    path = f"{state}/counters"
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()), *TOTALS_SCHEMA.fields])
    stream = one_per_seq_stream(read_topic(spark, topic, RAW_SCHEMA, files_per_batch))
    counters = totals.decode_window_stats(stream).select("seq", "arrival_ts", *KNOWN_TYPES)
    run(counters, f"{state}/checkpoint", lambda b, i: write_batch(b, path, i))
    return running_sum(read_batches(spark, path, schema).drop(BATCH), ["arrival_ts", "seq"], list(KNOWN_TYPES))


def wall_clock_stats(
    spark: SparkSession,
    topic: str,
    state: str,
    size: str = STATS_WINDOW,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Statistics on processing time: records are stamped as read and windowed on that clock.

    All records of a micro-batch share one stamp, so each batch adds its
    counts to the window of its stamp without keeping state; batches
    sharing a window are summed when the messages are read.
    """
    deltas = f"{state}/deltas"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        typed = events.split_rejects(batch).where(F.col("status") == "ok")
        stamped = typed.withColumn("proc_ts", F.current_timestamp())
        w = F.window("proc_ts", size)
        per_type = stamped.groupBy(w.alias("w"), "event_type").agg(F.count(F.lit(1)).alias("count"))
        per_type = per_type.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "count"
        )
        write_batch(per_type, deltas, batch_id)

    stream = one_per_seq_stream(read_topic(spark, topic, RAW_SCHEMA, files_per_batch))
    run(stream, f"{state}/checkpoint", on_batch, every=every)
    return wall_clock_messages(spark, state)


def wall_clock_messages(spark: SparkSession, state: str) -> DataFrame:
    """The processing-time statistics messages written so far, one per window."""
    counts = read_batches(spark, f"{state}/deltas", COUNT_ROW_SCHEMA).groupBy("window_start", "window_end", "event_type")
    summed = counts.agg(F.sum("count").cast("bigint").alias("count"))
    return maps_from_counts(summed).select("window_start", "window_end", F.to_json("stats").alias("message"))


def watermarked_minute_counts(
    spark: SparkSession,
    topic: str,
    state: str,
    delay: str = "10 minutes",
    size: str = MINUTE_WINDOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per-minute type counts with an opt-in watermark.

    A window is written once the watermark passes its end; records arriving
    more than ``delay`` behind the newest are dropped. Windows still open when
    the input stops are not written, as with any append-mode aggregation.
    """
    out = f"{state}/counts"
    stream = read_topic(spark, topic, RAW_SCHEMA, files_per_batch).withWatermark("arrival_ts", delay)
    stream = stream.dropDuplicatesWithinWatermark(["seq"])
    typed = events.extract_types(stream, "main")
    counts = (
        typed.groupBy(F.window("arrival_ts", size).alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "count")
    )
    run(counts, f"{state}/checkpoint", lambda b, i: write_batch(b, out, i), output_mode="append")
    return read_batches(spark, out, COUNT_ROW_SCHEMA).drop(BATCH)


# -- forwarding and copying ------------------------------------------------------------


def forward_type_lines(
    spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None, every: str | None = None
) -> DataFrame:
    """One ``type,1`` line per record with a snake-case type, to a line topic of its own."""
    out = f"{state}/line-topic"
    lines = codecs.type_lines(events.extract_types(_raw_stream(spark, topic, files_per_batch), "snake"))
    run(lines, f"{state}/checkpoint", lambda b, i: write_batch(b, out, i), every=every)
    return read_batches(spark, out, lines.schema).drop(BATCH)


def tail(spark: SparkSession, topic: str, state: str, label: str | None = None, files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Copy the topic to the console unchanged; the copied records are also kept."""
    out = f"{state}/copied"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, out, batch_id)
        console.tap(batch, label)
        batch.unpersist()

    records = read_topic(spark, topic, RAW_SCHEMA, files_per_batch)
    run(records, f"{state}/checkpoint", _seen_ids(spark, state).once(on_batch), every=every)
    return read_batches(spark, out, RAW_SCHEMA).drop(BATCH)


def replay(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None, from_end: bool = False) -> DataFrame:
    """Read the topic from the stored position; returns all records read so far.

    Without a stored position it starts at the earliest record, or with
    ``from_end`` at the end. The records before that end are then not returned,
    nor are later copies of them, so their ids are read once. (A Kafka topic is
    not read before its end, and such copies count as new.)
    """
    out, records = f"{state}/records", read_topic(spark, topic, RAW_SCHEMA, files_per_batch)
    end = end_position(spark, topic, state) if from_end else None
    if end is not None:
        # Old records pass through as their ids alone.
        new = since(end)
        records = records.select("seq", *[F.when(new, F.col(c)).alias(c) for c in ("arrival_ts", "value")], new.alias("new"))
    elif from_end:
        records = read_topic(spark, topic, RAW_SCHEMA, files_per_batch, from_end=state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch if end is None else batch.where("new").drop("new"), out, batch_id)

    run(records, f"{state}/checkpoint", _seen_ids(spark, state).once(on_batch))
    return read_batches(spark, out, RAW_SCHEMA).drop(BATCH)


FAN_OUT_SCHEMA = T.StructType(
    [
        T.StructField("branch", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def fan_out(spark: SparkSession, topic: str, state: str, taps: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """One read of the topic feeding a type branch, a user branch and console taps."""
    out = f"{state}/branches"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept for the taps, which would otherwise drop the batch's copies all over again.
        kept = events.drop_blank(batch).select("seq", "value").persist()
        parsed = events.parsed(kept, ["event_type", "user_id"])
        # Both branches come out of one pass; a union would ask for every part of the batch in two tasks.
        pairs = parsed.select("seq", F.explode(F.create_map(F.lit("type"), events.snake_type(), F.lit("user"), events.snake_user())).alias("branch", "key"))
        branches = pairs.where(F.col("key").isNotNull()).select("branch", "seq", "key", F.lit(1).cast("bigint").alias("count")).persist()
        write_batch(branches, out, batch_id)
        type_branch = branches.where(F.col("branch") == "type")
        if taps:
            console.tap(kept.select("value"), "raw")
            console.tap(type_branch.select("key", "count"), "type")
            console.tap(codecs.type_lines(type_branch.withColumnRenamed("key", "event_type")).select("line"), "line")
        branches.unpersist()
        kept.unpersist()

    run(_raw_stream(spark, topic, files_per_batch), f"{state}/checkpoint", on_batch)
    return read_batches(spark, out, FAN_OUT_SCHEMA).drop(BATCH)


OVERLAY_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("content", T.StringType())])


def overlay_comments(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Forward the bare content of each overlay request to the overlay topic.

    Rejected requests are kept with their body in ``state/rejects`` and
    printed as a report.
    """
    out = f"{state}/overlay-topic"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        content = codecs.overlay_content(batch).persist()
        write_batch(content.where(F.col("status") == "ok").select("seq", "content"), out, batch_id)
        bad = content.where(F.col("status") == "rejected").select("seq", "arrival_ts", "body")
        write_batch(bad, f"{state}/rejects", batch_id)
        console.tap(bad.select("seq", "body"), "rejected overlay request")
        content.unpersist()

    stream = one_per_seq_stream(read_topic(spark, topic, OVERLAY_SCHEMA, files_per_batch))
    run(stream, f"{state}/checkpoint", on_batch)
    return read_batches(spark, out, OVERLAY_OUT).drop(BATCH)


def stamp_arrival_time(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Stamp each record with the processing time of its micro-batch."""
    out = f"{state}/stamped"
    schema = T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()), T.StructField("proc_ts", T.TimestampType())]
    )
    stream = read_topic(spark, topic, RAW_SCHEMA, files_per_batch).select("seq", "value", F.current_timestamp().alias("proc_ts"))
    run(stream, f"{state}/checkpoint", _seen_ids(spark, state).once(lambda b, i: write_batch(b, out, i)))
    return read_batches(spark, out, schema).drop(BATCH)


def archive_text(
    spark: SparkSession,
    topic: str,
    state: str,
    policy: text_archive.RollingPolicy = text_archive.STANDARD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Archive every non-blank record as a text line in hourly folders; returns the lines."""
    path = f"{state}/archive"
    stream = events.drop_blank(read_topic(spark, topic, RAW_SCHEMA, files_per_batch))
    text_archive.archive(stream, path, f"{state}/checkpoint", policy, seen=_seen_ids(spark, state))
    return text_archive.read_archive(spark, path)


# -- relational tables -------------------------------------------------------------------


def counts_to_db(
    spark: SparkSession,
    topic: str,
    state: str,
    url: str,
    table: str = "EVENT_COUNTS",
    ledger: str = "APPLIED_BATCHES",
    query_id: str = "counts_to_db",
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Add each record's snake-case type to the stored counter table, once per batch."""
    jdbc.ensure_ledger(spark, url, ledger)
    typed = events.extract_types(_raw_stream(spark, topic, files_per_batch), "snake")
    pairs = typed.select("event_type", F.lit(1).cast("bigint").alias("count"))
    run(pairs, f"{state}/checkpoint", lambda b, i: jdbc.upsert_add_batch(b, url, table, ledger, query_id, i), every=every)
    return jdbc.read_table(spark, url, table)


def minute_counts_to_table(
    spark: SparkSession, topic: str, state: str, url: str, table: str, ledger: str = "APPLIED_BATCHES", files_per_batch: int | None = None
) -> DataFrame:
    """Keep a relational table with one (event_type, count) row per minute and type.

    Each batch sends only the counts that it changed: new minutes are inserted,
    and a late record updates the row of its minute, which the table tells by
    its column ``window_start``. Make the table with ``jdbc.create_window_table``.
    """
    jdbc.ensure_ledger(spark, url, ledger)
    changed = _per_window(_null_text_types(_raw_stream(spark, topic, files_per_batch)), MINUTE_WINDOW)
    run(changed, f"{state}/checkpoint", lambda b, i: jdbc.put_counts_batch(b, url, table, ledger, "minute_counts", i), output_mode="update")
    return jdbc.read_table(spark, url, table).select("event_type", "count")


def minute_counts_added(
    spark: SparkSession, topic: str, state: str, url: str, table: str, ledger: str = "APPLIED_BATCHES", files_per_batch: int | None = None
) -> DataFrame:
    """Add the per-minute counts of every type into the counter table.

    Sums over minutes are sums over records, so each batch adds its records'
    types directly, once.
    """
    jdbc.ensure_ledger(spark, url, ledger)
    types = _null_text_types(_raw_stream(spark, topic, files_per_batch)).select("event_type", F.lit(1).cast("bigint").alias("count"))
    run(types, f"{state}/checkpoint", lambda b, i: jdbc.upsert_add_batch(b, url, table, ledger, "minute_counts_added", i))
    return jdbc.read_table(spark, url, table)


# -- stateful views of a live stream --------------------------------------------------


def _keyed_view(stream: DataFrame, key: str, value, table_path: str, checkpoint: str) -> DataFrame:
    """One value per key, kept up to date in the state store; returns its newest values."""
    grouped = stream.groupBy(key).agg(value)
    table = ChangeTable(stream.sparkSession, table_path, grouped.schema, [key])
    run(grouped, checkpoint, table.write, output_mode="update")
    return table.latest()


def distinct_viewers(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct viewers and joins, with per-user join counts kept in the state store."""
    from roomflow.operators.audience import joins

    join_rows = joins(events.browser_events(_raw_stream(spark, topic, files_per_batch)))
    latest = _keyed_view(join_rows, "user_id", F.count(F.lit(1)).alias("joins"), f"{state}/viewers", f"{state}/checkpoint")
    return latest.agg(
        F.count(F.lit(1)).cast("bigint").alias("viewers"), F.coalesce(F.sum("joins"), F.lit(0)).cast("bigint").alias("joins")
    )


def count_by_user(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-user event counts from the snake-case user_id key, kept in the state store."""
    users = events.extract_users(_raw_stream(spark, topic, files_per_batch))
    return _keyed_view(users, "user_id", F.count(F.lit(1)).alias("count"), f"{state}/users", f"{state}/checkpoint")


def online_viewers(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Online and seen users, keeping each user's latest action by (arrival_ts, seq)."""
    stream = read_topic(spark, topic, PRESENCE_SCHEMA, files_per_batch).where(F.col("user_id").isNotNull())
    latest = _keyed_view(stream, "user_id", F.max(F.struct("arrival_ts", "seq", "action")).alias("last"), f"{state}/latest", f"{state}/checkpoint")
    return latest.agg(
        F.count_if(F.col("last.action") == "join").cast("bigint").alias("online"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
    )


COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def latest_comments(
    spark: SparkSession, topic: str, state: str, n: int = feeds.LATEST_COMMENTS, files_per_batch: int | None = None
) -> DataFrame:
    """The latest-comments feed, written as a snapshot of at most ``n`` rows after every batch.

    Each batch merges its comments with the previous snapshot and keeps the
    latest ``n`` by (arrival_ts, seq); copies are dropped within that merge,
    so a comment arriving late, or twice, lands in its place.
    """
    path = f"{state}/feed"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = feeds.clean_comments(events.browser_events(batch))
        kept = read_last_batch(spark, path, COMMENT_SCHEMA, before=batch_id).select("seq", "arrival_ts", "user_id", "text")
        candidates = fresh.unionByName(kept).dropDuplicates()
        write_batch(feeds.latest_comments(candidates, n), path, batch_id)

    run(read_topic(spark, topic, RAW_SCHEMA, files_per_batch), f"{state}/checkpoint", on_batch)
    return read_last_batch(spark, path, COMMENT_SCHEMA)


def reject_quarantine(spark: SparkSession, topic: str, state: str, files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Divert every non-ok record with its status and payload to a quarantine table.

    Copies are dropped among the rejects alone, so only their ids are kept.
    """
    path = f"{state}/quarantine"
    rejects = events.split_rejects(read_topic(spark, topic, RAW_SCHEMA, files_per_batch)).where(F.col("status") != "ok")
    run(one_per_seq_stream(rejects.select("seq", "arrival_ts", "status", "value")), f"{state}/checkpoint", lambda b, i: write_batch(b, path, i), every=every)
    return read_batches(spark, path, REJECT_SCHEMA).drop(BATCH)
