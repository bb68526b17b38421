"""Readers for the room's stored tables.

Each raw table is a topic landed by an at-least-once exporter: a record
delivered twice keeps its ``seq`` and is an exact copy. Readers return the
rows as stored; :func:`one_per_seq` drops copies, and jobs call it after they
have narrowed a table to the columns they need, so the de-duplicating shuffle
moves as little data as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.session import configure

LIVE_EVENTS = "live_events"
PRESENCE_LOG = "presence_log"
AGG_MESSAGES = "agg_messages"
OVERLAY_REQUESTS = "overlay_requests"
EVENT_COUNTS = "event_counts"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base, name))


def live_events(spark: SparkSession, base: str) -> DataFrame:
    """Raw event topic: seq, arrival_ts, value."""
    return read_table(spark, base, LIVE_EVENTS).select("seq", "arrival_ts", "value")


def presence_log(spark: SparkSession, base: str) -> DataFrame:
    """Gateway connections: seq, arrival_ts, user_id, action."""
    return read_table(spark, base, PRESENCE_LOG).select("seq", "arrival_ts", "user_id", "action")


def agg_messages(spark: SparkSession, base: str) -> DataFrame:
    """Window-statistics topic: seq, arrival_ts, value."""
    return read_table(spark, base, AGG_MESSAGES).select("seq", "arrival_ts", "value")


def overlay_requests(spark: SparkSession, base: str) -> DataFrame:
    """Overlay-comment request bodies: seq, arrival_ts, body."""
    return read_table(spark, base, OVERLAY_REQUESTS).select("seq", "arrival_ts", "body")


def event_counts(spark: SparkSession, base: str) -> DataFrame:
    """The lifetime counter table: event_type, count."""
    return read_table(spark, base, EVENT_COUNTS).select("event_type", "count")


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per record id.

    Copies of a record are identical, and so is every column derived from
    them, so dropping rows equal in all columns keeps exactly one row per
    ``seq``. Grouping on all (narrow) columns runs as a hash aggregate with a
    map-side pre-pass, where dropping on ``seq`` alone would need a sort-based
    ``first()`` aggregate for string columns.
    """
    return df.dropDuplicates()
