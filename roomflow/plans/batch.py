"""Batch jobs over the stored tables, one function per report.

Every function takes ``(spark, base)``, where ``base`` is the folder holding
the room's parquet tables, and returns a DataFrame; the ordered reports and
``split_rejects`` run jobs while they build it. They read whole tables; copies of a record (same ``seq``) are dropped after each job has
narrowed the rows to the columns it needs, so the de-duplicating shuffle moves
a few small columns rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES, js_trim
from roomflow.operators import audience, codecs, engagement, events, feeds, payloads, quality, rankings, totals, windows
from roomflow.session import run_dir, shared_dir
from roomflow.sinks.history import EventHistory, identified
from roomflow.sources import tables
from roomflow.sources.tables import one_per_seq

STATS_WINDOW = "2 seconds"
MINUTE_WINDOW = "1 minute"


# -- shared inputs --------------------------------------------------------------


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    return tables.live_events(spark, base)


def typed_records(spark: SparkSession, base: str, rule: str = "main") -> DataFrame:
    """seq, arrival_ts, event_type: one row per record with a type under ``rule``."""
    return one_per_seq(events.extract_types(raw_events(spark, base), rule))


def decoded_records(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Decoded events, one per record; with ``columns``, only these and ``seq``."""
    decoded = events.decode(raw_events(spark, base))
    return one_per_seq(decoded.select("seq", *columns) if columns else decoded)


def browser_records(spark: SparkSession, base: str) -> DataFrame:
    return one_per_seq(events.browser_events(raw_events(spark, base)))


def join_records(spark: SparkSession, base: str) -> DataFrame:
    return one_per_seq(audience.joins(events.browser_events(raw_events(spark, base))))


def presence_records(spark: SparkSession, base: str) -> DataFrame:
    return one_per_seq(tables.presence_log(spark, base))


def stats_messages(spark: SparkSession, base: str) -> DataFrame:
    return one_per_seq(totals.decode_window_stats(tables.agg_messages(spark, base)))


# -- payload rules ----------------------------------------------------------------


def drop_blank(spark: SparkSession, base: str) -> DataFrame:
    return one_per_seq(events.drop_blank(raw_events(spark, base)))


def split_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its status; those that are not ok are also written to a reject table."""
    labelled = one_per_seq(events.split_rejects(raw_events(spark, base))).select("seq", "status", "event_type", "value")
    labelled.where(F.col("status") != "ok").select("seq", "status", "value").write.parquet(f"{run_dir(spark, 'rejects')}/rejects")
    return labelled


def _pairs(df: DataFrame, key: str) -> DataFrame:
    return df.select("seq", key, F.lit(1).cast("bigint").alias("count"))


def extract_event_type(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(typed_records(spark, base, "main"), "event_type")


def extract_event_type_snake(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(typed_records(spark, base, "snake"), "event_type")


def extract_event_type_null_text(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(typed_records(spark, base, "null_text"), "event_type")


def extract_user_id(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(one_per_seq(events.extract_users(raw_events(spark, base))), "user_id")


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    return decoded_records(spark, base)


def clean_comments(spark: SparkSession, base: str) -> DataFrame:
    return feeds.clean_comments(browser_records(spark, base))


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    return feeds.activity_feed(browser_records(spark, base))


def viewer_feed(spark: SparkSession, base: str, viewer: str = feeds.DEFAULT_VIEWER, older: bool = False) -> DataFrame:
    return feeds.viewer_feed(activity_feed(spark, base), viewer, older)


def extract_comment_content(spark: SparkSession, base: str) -> DataFrame:
    out = codecs.overlay_content(tables.overlay_requests(spark, base))
    return one_per_seq(out.select("seq", "status", "content"))


# -- windows and totals ------------------------------------------------------------


def tumbling_count_by_type(spark: SparkSession, base: str, size: str = MINUTE_WINDOW) -> DataFrame:
    return windows.count_by_window_and_type(typed_records(spark, base), size)


def tumbling_stats(spark: SparkSession, base: str, size: str = STATS_WINDOW) -> DataFrame:
    return windows.stats_wide(typed_records(spark, base), size)


def tumbling_stats_map(spark: SparkSession, base: str, size: str = STATS_WINDOW) -> DataFrame:
    return windows.stats_map(typed_records(spark, base), size)


def hourly_stats(spark: SparkSession, base: str) -> DataFrame:
    return windows.stats_wide(typed_records(spark, base), "1 hour", other=True)


def event_time_minute_counts(spark: SparkSession, base: str, size: str = MINUTE_WINDOW) -> DataFrame:
    decoded = decoded_records(spark, base, "event_ts", "event_type").where(F.col("event_ts").isNotNull())
    return windows.count_by_window_and_type(decoded, size, time_col="event_ts")


def cumulative_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime totals of the four known types.

    Summing the per-window rows equals counting the records directly, for
    any window size, so the windows are skipped and the count is one
    aggregate over the typed records.
    """
    typed = typed_records(spark, base)
    per_type = typed.select(*[(F.col("event_type") == t).cast("int").alias(t) for t in KNOWN_TYPES])
    return totals.totals(per_type)


def totals_timeline_from_raw(spark: SparkSession, base: str, size: str = STATS_WINDOW) -> DataFrame:
    stats = tumbling_stats(spark, base, size).select("window_start", *KNOWN_TYPES)
    return totals.running_totals(stats, ["window_start"])


def decode_window_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats_messages(spark, base).select("seq", "status", *KNOWN_TYPES)


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    msgs = stats_messages(spark, base).select("seq", "arrival_ts", *KNOWN_TYPES)
    return totals.running_totals(msgs, ["arrival_ts", "seq"])


def encode_totals(spark: SparkSession, base: str) -> DataFrame:
    return totals.snapshot(running_totals(spark, base)).select("seq", "snapshot")


def dashboard_totals(spark: SparkSession, base: str) -> DataFrame:
    """The four lifetime totals of all statistics messages, with a JSON snapshot."""
    return totals.snapshot(totals.totals(stats_messages(spark, base)))


def live_stats(spark: SparkSession, base: str, size: str = STATS_WINDOW) -> DataFrame:
    """window_start, window_end, message: the statistics message of each window."""
    stats = tumbling_stats_map(spark, base, size)
    return stats.select("window_start", "window_end", F.to_json("stats").alias("message"))


def encode_window_stats(spark: SparkSession, base: str) -> DataFrame:
    return codecs.encode_window_stats(tumbling_stats_map(spark, base))


def minute_counts(spark: SparkSession, base: str, size: str = MINUTE_WINDOW) -> DataFrame:
    """Per-minute counts under the snake-case rule with JSON null counted as ``null``."""
    return windows.count_by_window_and_type(typed_records(spark, base, "null_text"), size)


# -- counts and rankings ------------------------------------------------------------


def count_by_type(spark: SparkSession, base: str) -> DataFrame:
    return rankings.count_by(typed_records(spark, base, "snake"), "event_type")


def count_by_user(spark: SparkSession, base: str) -> DataFrame:
    users = one_per_seq(events.extract_users(raw_events(spark, base)))
    return rankings.count_by(users, "user_id")


def count_by_user_and_type(spark: SparkSession, base: str) -> DataFrame:
    decoded = decoded_records(spark, base, "user_id", "event_type").where(F.col("user_id").isNotNull())
    return rankings.count_by(decoded, "user_id", "event_type")


def format_count_lines(spark: SparkSession, base: str) -> DataFrame:
    return codecs.format_count_lines(count_by_type(spark, base))


def extra_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return rankings.extra_type_counts(typed_records(spark, base))


def _browser_gifts(spark: SparkSession, base: str) -> DataFrame:
    decoded = decoded_records(spark, base)
    return decoded.where((F.col("shape") == "browser") & (F.col("event_type") == "send_gift"))


def top_gifters(spark: SparkSession, base: str, k: int = rankings.TOP_K) -> DataFrame:
    return rankings.top_gifters(_browser_gifts(spark, base), k)


def gift_totals_by_gift(spark: SparkSession, base: str) -> DataFrame:
    return rankings.gift_totals_by_gift(_browser_gifts(spark, base))


def gift_value_by_minute(spark: SparkSession, base: str, size: str = MINUTE_WINDOW) -> DataFrame:
    """Per-minute browser gift count next to the summed declared gift value."""
    return rankings.gift_value_by_window(_browser_gifts(spark, base), size)


def top_active_users(spark: SparkSession, base: str, k: int = rankings.TOP_K) -> DataFrame:
    return rankings.top_active_users(decoded_records(spark, base, "user_id"), k)


def heavy_hitter_users(spark: SparkSession, base: str) -> DataFrame:
    return rankings.heavy_hitter_users(decoded_records(spark, base, "user_id"))


def bot_share_by_hour(spark: SparkSession, base: str, percent: float = 1) -> DataFrame:
    return rankings.heavy_hitter_share(decoded_records(spark, base, "arrival_ts", "user_id"), percent)


# -- audience ---------------------------------------------------------------------


def distinct_viewers(spark: SparkSession, base: str) -> DataFrame:
    return audience.distinct_viewers(join_records(spark, base))


def approx_distinct_viewers(spark: SparkSession, base: str) -> DataFrame:
    # The sketch ignores repeats: no need to drop copies first.
    return audience.approx_distinct_viewers(audience.joins(events.browser_events(raw_events(spark, base))))


def join_counter(spark: SparkSession, base: str) -> DataFrame:
    return audience.join_counter(join_records(spark, base))


def distinct_viewers_by_day(spark: SparkSession, base: str) -> DataFrame:
    return audience.distinct_viewers_by_day(join_records(spark, base))


def new_viewers_by_day(spark: SparkSession, base: str) -> DataFrame:
    return audience.new_viewers_by_day(join_records(spark, base))


def _browser_active(decoded: DataFrame) -> DataFrame:
    return decoded.where((F.col("shape") == "browser") & F.col("user_id").isNotNull())


def viewers_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return audience.viewers_per_minute(_browser_active(decoded_records(spark, base, "arrival_ts", "shape", "user_id")))


def approx_viewers_per_minute(spark: SparkSession, base: str) -> DataFrame:
    # Copies fall in the same window as the original: the sketch needs no dedup.
    return audience.approx_viewers_per_minute(_browser_active(events.decode(raw_events(spark, base))))


def online_viewers(spark: SparkSession, base: str) -> DataFrame:
    # The latest action per user is the same with or without exact copies.
    return audience.online_viewers(tables.presence_log(spark, base))


def online_viewers_timeline(spark: SparkSession, base: str) -> DataFrame:
    return audience.online_viewers_timeline(presence_records(spark, base))


def peak_online_viewers(spark: SparkSession, base: str) -> DataFrame:
    return audience.peak_online_viewers(online_viewers_timeline(spark, base))


def watch_sessions(spark: SparkSession, base: str) -> DataFrame:
    return audience.watch_sessions(presence_records(spark, base))


def session_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return audience.session_length_quantiles(watch_sessions(spark, base))


def viewer_retention(spark: SparkSession, base: str) -> DataFrame:
    return audience.viewer_retention(join_records(spark, base))


def session_engagement(spark: SparkSession, base: str) -> DataFrame:
    """What each viewer did on the room page during each watch session."""
    acts = decoded_records(spark, base, "arrival_ts", "shape", "user_id", "event_type", "amount").where(F.col("shape") == "browser")
    return audience.session_engagement(watch_sessions(spark, base), acts)


def audience_minutes(spark: SparkSession, base: str, longest_silence: str = engagement.LONGEST_SILENCE) -> DataFrame:
    """Viewers in each minute, from connections and page events together."""
    acts = _browser_active(decoded_records(spark, base, "arrival_ts", "shape", "user_id"))
    return engagement.audience_minutes(presence_records(spark, base), acts, longest_silence)


def gift_funnel(spark: SparkSession, base: str) -> DataFrame:
    return engagement.gift_funnel(_browser_active(decoded_records(spark, base, "arrival_ts", "shape", "user_id", "event_type")))


def highlight_clips(spark: SparkSession, base: str, clips: int = engagement.CLIPS, distance: str = engagement.CLIP_DISTANCE) -> DataFrame:
    acts = _browser_active(decoded_records(spark, base, "arrival_ts", "shape", "user_id", "event_type"))
    return engagement.highlight_clips(acts, clips, distance)


def comment_floods(spark: SparkSession, base: str, gap: str = engagement.FLOOD_GAP, least: int = engagement.FLOOD_COMMENTS) -> DataFrame:
    """Runs of equal comments by one viewer; a comment that was merely sent again counts once."""
    written = (F.col("shape") == "browser") & (F.col("event_type") == "comment") & F.col("user_id").isNotNull() & F.col("text").isNotNull()
    sent = identified(raw_events(spark, base)).where(written)
    once = sent.groupBy("event", "user_id", "text").agg(F.min(F.struct("arrival_ts", "seq")).alias("first"))
    comments = once.select("first.seq", "first.arrival_ts", "user_id", js_trim(F.col("text")).alias("text")).where(F.length("text") > 0)
    # Written once, so that payloads are parsed once though the comments are read twice.
    shared_dir(spark)
    return engagement.comment_floods(comments.checkpoint(), gap, least)


def event_history(spark: SparkSession, base: str) -> DataFrame:
    """The typed event history by day, loaded in two stretches of arrival that overlap, the later one first."""
    raw = raw_events(spark, base)
    cuts = raw.select(F.percentile_approx(F.unix_micros("arrival_ts"), [0.4, 0.6])).first()[0] or [0, 0]
    history = EventHistory(spark, run_dir(spark, "event-history"))
    history.load(raw.where(F.unix_micros("arrival_ts") >= cuts[0]))
    history.load(raw.where(F.unix_micros("arrival_ts") <= cuts[1]))
    return history.read()


# -- feeds and data quality ------------------------------------------------------------


def latest_comments(spark: SparkSession, base: str, n: int = feeds.LATEST_COMMENTS) -> DataFrame:
    return feeds.latest_comments(clean_comments(spark, base), n)


def comment_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Comments per hour and script."""
    comments = feeds.clean_comments(events.browser_events(raw_events(spark, base)))
    return feeds.comments_by_script(one_per_seq(comments.select("seq", "arrival_ts", feeds.comment_script(F.col("text")).alias("script"))))


def payload_profile(spark: SparkSession, base: str) -> DataFrame:
    return payloads.payload_profile(one_per_seq(payloads.payload_shapes(raw_events(spark, base))))


def stats_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Statistics messages against the raw events they should count."""
    return quality.reconcile_stats(typed_records(spark, base), stats_messages(spark, base))


def stream_duration(spark: SparkSession, base: str) -> DataFrame:
    # min and max are unchanged by exact copies, and need no parsing: read the
    # table as stored.
    return quality.stream_duration(tables.live_events(spark, base))


def reject_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    labelled = one_per_seq(events.split_rejects(raw_events(spark, base)).select("seq", "arrival_ts", "status"))
    return quality.reject_rate_by_hour(labelled)


def sample_raw_events(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return quality.sample_records(raw_events(spark, base), fraction, seed)


def arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return quality.arrival_lag_quantiles(decoded_records(spark, base, "shape", "arrival_ts", "event_ts"))


def encode_events(spark: SparkSession, base: str) -> DataFrame:
    decoded = decoded_records(spark, base).where(F.col("shape") == "browser")
    return codecs.encode_events(decoded)
