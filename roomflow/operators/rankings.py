"""Counts per type and user, and the top-k reports built on them.

Every count is a ``groupBy`` with partial aggregation, so the bot account that
sends a tenth of all records is pre-summed in each task before the shuffle.
Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k and a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES

TOP_K = 10
# Share of all decoded events that makes a user a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """keys..., count: records per distinct key tuple."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def extra_type_counts(typed: DataFrame) -> DataFrame:
    """event_type, count, first_seen for types other than the four known ones."""
    return (
        typed.where(~F.col("event_type").isin(*KNOWN_TYPES))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"), F.min("arrival_ts").alias("first_seen"))
    )


def _ranked(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), *cols)


def top_active_users(decoded: DataFrame, k: int = TOP_K) -> DataFrame:
    """rank, user_id, events: the k users with the most records."""
    counts = decoded.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events")
    )
    return _ranked(counts, [F.col("events").desc(), F.col("user_id").asc()], k, ["user_id", "events"])


def top_gifters(gifts: DataFrame, k: int = TOP_K) -> DataFrame:
    """rank, user_id, gifts, value_sum: the k users who sent the most gifts."""
    counts = gifts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("gifts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("value_sum"),
    )
    order = [F.col("gifts").desc(), F.col("value_sum").desc(), F.col("user_id").asc()]
    return _ranked(counts, order, k, ["user_id", "gifts", "value_sum"])


def gift_totals_by_gift(gifts: DataFrame) -> DataFrame:
    """gift_id, gifts, value_sum, givers per gift name (NULL name is one group)."""
    return gifts.groupBy("gift_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("gifts"),
        F.sum("amount").cast("bigint").alias("value_sum"),
        F.count_distinct("user_id").cast("bigint").alias("givers"),
    )


def heavy_hitter_users(decoded: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """user_id, events_estimate for users sending at least ``share`` of all records.

    Counts are exact per-user sums with map-side combining; the total is a
    scalar subquery, so no row ever meets all others in one task.
    """
    users = decoded.where(F.col("user_id").isNotNull())
    total = users.select(F.count(F.lit(1))).scalar()
    counts = users.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("events_estimate"))
    return counts.where(F.col("events_estimate") >= F.lit(share) * total)


def heavy_hitter_share(decoded: DataFrame, percent: float = 100 * HEAVY_HITTER_SHARE, size: str = "1 hour") -> DataFrame:
    """window_start, records, bot_records, bot_share: how much of each window comes from heavy hitters.

    These are users who send at least ``percent`` of all records that name a
    user. There are at most 100 / ``percent`` of them, so they are broadcast.
    """
    per_user = decoded.groupBy(F.window("arrival_ts", size).alias("w"), "user_id").agg(F.count("*").alias("n"))
    named = per_user.where(F.col("user_id").isNotNull())
    total = named.select(F.sum("n")).scalar()
    heavy = named.groupBy("user_id").agg(F.sum("n").alias("sent")).where(F.col("sent") * 100 >= F.lit(percent) * total)
    marked = per_user.join(F.broadcast(heavy), "user_id", "left")
    sent = F.sum(F.when(F.col("sent").isNotNull(), F.col("n")).otherwise(0))
    counts = marked.groupBy("w").agg(F.sum("n").alias("records"), sent.alias("bot_records"))
    return counts.select(F.col("w.start").alias("window_start"), "records", "bot_records", (F.col("bot_records") / F.col("records")).alias("bot_share"))


def gift_value_by_window(gifts: DataFrame, size: str = "1 minute") -> DataFrame:
    """window_start, window_end, gifts, value_sum, givers per arrival window.

    ``gifts`` counts gift records (what the dashboard's gift tile shows) and
    ``value_sum`` adds their declared values (0 when none is declared), so the
    two can be compared side by side.
    """
    w = F.window("arrival_ts", size)
    return (
        gifts.groupBy(w.alias("w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("gifts"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("value_sum"),
            F.count_distinct("user_id").cast("bigint").alias("givers"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "gifts", "value_sum", "givers")
    )
