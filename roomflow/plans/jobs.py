"""The room's jobs run end to end over the stored tables.

Each function takes ``(spark, base)``: it bulk-loads the stored table into a
fresh topic under the cluster's shared folder (``spark.checkpoint.dir``), runs
the streaming job over it in several micro-batches with a durable checkpoint,
and returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES
from roomflow.operators import events, totals
from roomflow.plans import batch
from roomflow.session import run_dir
from roomflow.sinks import jdbc, text_archive
from roomflow.sources import tables
from roomflow.sources.topics import files_for, publish, read_topic_table
from roomflow.streaming import jobs as stream_jobs

# Micro-batches that a stored table is read in, about.
BATCHES = 4


def load_topic(df: DataFrame, state: str, name: str) -> str:
    """Publish a stored table, copies included, as a topic, in the order of its files."""
    return publish(df, f"{state}/{name}", BATCHES)


def derby_url(state: str) -> str:
    """An embedded database inside the job's folder, seen only by this JVM."""
    return f"jdbc:derby:{state}/db;create=true"


def live_stats_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "live-stats")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.live_stats(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def dashboard_totals_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "dashboard-totals")
    topic = load_topic(tables.agg_messages(spark, base), state, "live-events-agg")
    return stream_jobs.dashboard_totals(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def live_dashboard_job(spark: SparkSession, base: str, cut: str = "2026-04-13 00:00:00+00:00") -> DataFrame:
    """The dashboard totals after the events before ``cut``, and after all others.

    The statistics job and the totals job run side by side, joined by the
    statistics topic. What that topic holds before they start is not counted.
    """
    state = run_dir(spark, "live-dashboard")
    topic, messages = f"{state}/live-events", f"{state}/live-events-agg"
    raw = tables.live_events(spark, base)
    early = F.col("arrival_ts") < F.lit(cut).cast("timestamp")
    publish(tables.agg_messages(spark, base), messages)
    publish(raw.limit(0), topic)
    started = {query.id for query in spark.streams.active}
    stream_jobs.dashboard_totals(spark, messages, f"{state}/totals", every="0 seconds", from_end=True)
    stream_jobs.stats_to_topic(spark, topic, f"{state}/stats", messages, every="0 seconds")
    queries, shown = [q for q in spark.streams.active if q.id not in started], []
    try:
        for stretch, rows in enumerate((raw.where(early), raw.where(~early)), 1):
            publish(rows, topic)
            for query in queries * 2:  # one of them reads what the other sends
                query.processAllAvailable()
            # One row of four numbers.
            shown.append((stretch, *stream_jobs.totals_so_far(spark, f"{state}/totals").select(*KNOWN_TYPES).first()))
    finally:
        for query in queries:
            query.stop()
    return spark.createDataFrame(shown, f"stretch INT, {', '.join(f'{t} BIGINT' for t in KNOWN_TYPES)}")


def minute_counts_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "minute-counts")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.minute_counts(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def forward_type_lines_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "forward-lines")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.forward_type_lines(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def _seed_counter_table(spark: SparkSession, base: str, url: str, table: str) -> None:
    jdbc.write_table(tables.event_counts(spark, base), url, table)


def counts_to_db_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "counts-to-db")
    url = derby_url(state)
    _seed_counter_table(spark, base, url, "EVENT_COUNTS")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.counts_to_db(spark, topic, state, url, "EVENT_COUNTS", files_per_batch=files_for(spark, topic, BATCHES))


def tail_topic_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "tail")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.tail(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def fan_out_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "fan-out")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.fan_out(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def overlay_comment_job(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "overlay")
    topic = load_topic(tables.overlay_requests(spark, base), state, "overlay-requests")
    return stream_jobs.overlay_comments(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def publish_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """Publish each payload once, unchanged, and read the topic back."""
    state = run_dir(spark, "publish")
    payloads = tables.one_per_seq(tables.live_events(spark, base))
    topic = load_topic(payloads, state, "live-events")
    return read_topic_table(spark, topic).dropDuplicates(["seq"]).select("seq", "value")


def source_replay(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "replay")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.replay(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def sink_topic(spark: SparkSession, base: str) -> DataFrame:
    """Write the statistics messages to a topic as keyless records and read them back."""
    messages = batch.live_stats(spark, base).select(F.unix_millis("window_start").alias("seq"), F.current_timestamp().alias("arrival_ts"), F.col("message").alias("value"))
    topic = publish(messages, f"{run_dir(spark, 'sink-topic')}/stats-topic")
    return read_topic_table(spark, topic).select("value")


def sink_rolling_text(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "archive")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.archive_text(spark, topic, state, text_archive.STANDARD, files_per_batch=files_for(spark, topic, BATCHES))


def totals_rebuild_job(spark: SparkSession, base: str, cut: str = "2026-04-13 00:00:00+00:00") -> DataFrame:
    """Lifetime counters per type, from the text archive before ``cut`` and from the topic after it.

    ``cut`` is a full UTC hour, as the archive keeps its lines by the hour. The
    archive also has the later hours and a topic may still hold earlier records;
    neither is counted. The counters are written to a table.
    """
    state = run_dir(spark, "totals-rebuild")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    lines = stream_jobs.archive_text(spark, topic, state, text_archive.STANDARD, files_per_batch=files_for(spark, topic, BATCHES))
    since = F.lit(cut).cast("timestamp")
    # A line has no id; equal lines are different records.
    early = lines.where(F.col("bucket") < text_archive.bucket(since)).select(F.lit(None).alias("seq"), F.lit(None).alias("arrival_ts"), F.col("line").alias("value"))
    late = read_topic_table(spark, topic).where(F.col("arrival_ts") >= since)
    counters = totals.rebuilt_totals(events.extract_types(early), tables.one_per_seq(events.extract_types(late)))
    counters.write.parquet(f"{state}/counters")
    return spark.read.parquet(f"{state}/counters")


def sink_jdbc_append(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "jdbc-append")
    url = derby_url(state)
    jdbc.create_window_table(spark, url, "TEST_EVENT_AGGREGATION")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.minute_counts_to_table(spark, topic, state, url, "TEST_EVENT_AGGREGATION", files_per_batch=files_for(spark, topic, BATCHES))


def sink_jdbc_upsert_add(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "jdbc-upsert")
    url = derby_url(state)
    _seed_counter_table(spark, base, url, "EVENT_COUNTS")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.minute_counts_added(spark, topic, state, url, "EVENT_COUNTS", files_per_batch=files_for(spark, topic, BATCHES))


def sink_console(spark: SparkSession, base: str, label: str = "live-events") -> DataFrame:
    """Print the raw stream with a stage label; returns the printed rows."""
    state = run_dir(spark, "console")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    printed = stream_jobs.tail(spark, topic, state, label=label, files_per_batch=files_for(spark, topic, BATCHES))
    return printed.select(F.lit(label).alias("label"), "seq", "arrival_ts", "value")


def stamp_arrival_time(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stamp")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.stamp_arrival_time(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def watermarked_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "watermarked")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.watermarked_minute_counts(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def live_stats_wall_clock(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "wall-clock")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.wall_clock_stats(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))
