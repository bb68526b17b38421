"""Display feeds of the room page: activity feed, viewer feed, comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES, js_trim, tumbling
from roomflow.functions.text import JS_TRIM_CHARS

# The room page keeps this many recent comments; the older page kept 10.
LATEST_COMMENTS = 15
# Characters of the user id shown as the display name.
DISPLAY_NAME_CHARS = 8
# The viewer whose feed is shown when none is named.
DEFAULT_VIEWER = "user_q7h2m9x4k"


def clean_comments(browser: DataFrame) -> DataFrame:
    """seq, arrival_ts, user_id, text: comments trimmed, empty ones dropped."""
    text = js_trim(F.col("text"))
    return (
        browser.where((F.col("event_type") == "comment") & F.col("text").isNotNull())
        .select("seq", "arrival_ts", "user_id", text.alias("text"))
        .where(F.length("text") > 0)
    )


# Scripts written with Chinese, Japanese or Korean fonts.
_CJK = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsBopomofo}]"
_EMOJI = r"\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{1F000}-\x{1FAFF}"


def comment_script(text: Column) -> Column:
    """``latin``, ``cjk``, ``mixed`` (both), ``emoji`` (nothing else but joiners and white space) or ``other``."""
    latin, cjk = text.rlike(r"\p{IsLatin}"), text.rlike(_CJK)
    only_emoji = text.rlike(f"[{_EMOJI}]") & ~text.rlike(rf"[^{_EMOJI}\x{{200D}}\x{{FE0F}}{JS_TRIM_CHARS}]")
    return F.when(latin & cjk, "mixed").when(latin, "latin").when(cjk, "cjk").when(only_emoji, "emoji").otherwise("other")


def comments_by_script(scripts: DataFrame, size: str = "1 hour") -> DataFrame:
    """window_start, script, comments from one row per comment with its ``script``."""
    counts = scripts.groupBy(tumbling(F.col("arrival_ts"), size).alias("w"), "script").agg(F.count("*").alias("comments"))
    return counts.select(F.col("w.start").alias("window_start"), "script", "comments")


def activity_feed(browser: DataFrame) -> DataFrame:
    """seq, arrival_ts, event_type, user_id, display_name, detail for the four known types."""
    detail = F.when(F.col("event_type") == "comment", F.col("text")).when(
        F.col("event_type") == "send_gift", F.col("gift_id")
    )
    return browser.where(F.col("event_type").isin(*KNOWN_TYPES) & F.col("user_id").isNotNull()).select(
        "seq",
        "arrival_ts",
        "event_type",
        "user_id",
        F.substring("user_id", 1, DISPLAY_NAME_CHARS).alias("display_name"),
        detail.alias("detail"),
    )


def viewer_feed(feed: DataFrame, viewer: str = DEFAULT_VIEWER, older: bool = False) -> DataFrame:
    """The activity feed as one viewer sees it.

    Other users' rows are always shown. The viewer's own joins are shown unless
    ``older`` asks for the older page's rule, which hides all of them.
    """
    others = F.col("user_id") != F.lit(viewer)
    keep = others if older else (others | (F.col("event_type") == "user_join"))
    return feed.where(keep)


def latest_comments(comments: DataFrame, n: int = LATEST_COMMENTS) -> DataFrame:
    """position, seq, arrival_ts, user_id, text: the last ``n`` comments, oldest first.

    The top-n is taken per task and merged (no global sort of all comments);
    numbering then runs over at most ``n`` rows.
    """
    last = comments.orderBy(F.col("arrival_ts").desc(), F.col("seq").desc()).limit(n)
    pos = F.row_number().over(Window.orderBy("arrival_ts", "seq"))
    return last.select(pos.cast("int").alias("position"), "seq", "arrival_ts", "user_id", "text")
