"""Live views kept current while a stored table is replayed as a stream.

Each function publishes the table to a fresh topic under the shared folder,
runs the stateful streaming job over it in several micro-batches and returns
the view after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.plans.jobs import BATCHES, load_topic
from roomflow.session import run_dir
from roomflow.sources import tables
from roomflow.sources.topics import files_for
from roomflow.streaming import jobs as stream_jobs


def stream_distinct_viewers(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stream-viewers")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.distinct_viewers(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def stream_online_viewers(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stream-online")
    topic = load_topic(tables.presence_log(spark, base), state, "presence")
    return stream_jobs.online_viewers(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def stream_latest_comments(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stream-comments")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.latest_comments(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def stream_running_totals(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stream-totals")
    topic = load_topic(tables.agg_messages(spark, base), state, "live-events-agg")
    return stream_jobs.running_totals(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def stream_count_by_user(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stream-users")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.count_by_user(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))


def stream_reject_quarantine(spark: SparkSession, base: str) -> DataFrame:
    state = run_dir(spark, "stream-quarantine")
    topic = load_topic(tables.live_events(spark, base), state, "live-events")
    return stream_jobs.reject_quarantine(spark, topic, state, files_per_batch=files_for(spark, topic, BATCHES))
