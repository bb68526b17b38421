"""Payload and message encoders: browser events, count lines, stats and totals JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES, is_blank, parse_object
from roomflow.functions.json_fields import CORRUPT, kind


def encode_events(decoded: DataFrame) -> DataFrame:
    """seq, payload: browser-shaped JSON for joins, likes, comments and gifts.

    Members in order userId, eventType, data (comments {text}, gifts
    {giftId, value}), timestamp in epoch milliseconds. NULL members are left
    out, and so is ``data`` when all of its members are NULL.
    """
    et = F.col("event_type")
    none = F.lit(None)

    def data_struct(text, gift, value):
        return F.struct(text.cast("string").alias("text"), gift.cast("string").alias("giftId"), value.cast("int").alias("value"))

    data = F.when(
        (et == "comment") & F.col("text").isNotNull(), data_struct(F.col("text"), none, none)
    ).when(
        (et == "send_gift") & (F.col("gift_id").isNotNull() | F.col("amount").isNotNull()),
        data_struct(none, F.col("gift_id"), F.col("amount")),
    )
    body = F.struct(
        F.col("user_id").alias("userId"),
        et.alias("eventType"),
        data.alias("data"),
        F.unix_millis("event_ts").alias("timestamp"),
    )
    return decoded.where(et.isin(*KNOWN_TYPES)).select("seq", F.to_json(body).alias("payload"))


def format_count_lines(counts: DataFrame) -> DataFrame:
    """event_type, line: ``type,count`` with no quoting or escaping."""
    return counts.select("event_type", F.concat(F.col("event_type"), F.lit(","), F.col("count").cast("string")).alias("line"))


def type_lines(typed: DataFrame) -> DataFrame:
    """seq, line: one unaggregated ``type,1`` line per record."""
    return typed.select("seq", F.concat(F.col("event_type"), F.lit(",1")).alias("line"))


def encode_window_stats(stats: DataFrame) -> DataFrame:
    """window_start, message: each window's map as compact JSON with sorted keys."""
    return stats.select("window_start", F.to_json("stats").alias("message"))


def overlay_content(requests: DataFrame) -> DataFrame:
    """seq, arrival_ts, status, content, body for overlay-comment requests.

    ``content`` is the exact-case key: strings are kept exactly, numbers and
    booleans become their JSON text. NULL, blank, invalid and non-object bodies
    and content that is missing, null, an object or an array are ``rejected``.
    """
    blank = is_blank(F.col("body"))
    p = F.when(~blank, parse_object(F.col("body"), ["content"]))
    df = requests.select("seq", "arrival_ts", "body", p.alias("p"))
    v = F.col("p.content")
    k = kind(v)
    usable = F.col("p").isNotNull() & F.col(f"p.{CORRUPT}").isNull() & v.isNotNull() & ~F.is_variant_null(v)
    content = F.when(usable & ~(k.startswith("OBJECT") | k.startswith("ARRAY")), v.cast("string"))
    out = df.select("seq", "arrival_ts", "body", content.alias("content"))
    return out.select(
        "seq",
        "arrival_ts",
        F.when(F.col("content").isNotNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "content",
        "body",
    )
