"""Tumbling-window counts over typed events.

Inputs are one row per record (copies already dropped) with ``arrival_ts`` (or
another time column) and ``event_type``. Every aggregate is a plain
``groupBy``, so Spark pre-aggregates in each task before the shuffle and a hot
window or type costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES, tumbling


def count_by_window_and_type(typed: DataFrame, size: str = "1 minute", time_col: str = "arrival_ts") -> DataFrame:
    """window_start, window_end, event_type, count: one row per non-empty pair."""
    w = tumbling(F.col(time_col), size)
    return (
        typed.groupBy(w.alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "count")
    )


def _known_counts(extra_other: bool = False) -> list:
    cols = [F.count_if(F.col("event_type") == t).alias(t) for t in KNOWN_TYPES]
    if extra_other:
        cols.append(F.count_if(~F.col("event_type").isin(*KNOWN_TYPES)).alias("other"))
    return cols


def stats_wide(typed: DataFrame, size: str = "2 seconds", other: bool = False) -> DataFrame:
    """One row per window with a typed record: the four known counts (and ``other``)."""
    w = tumbling(F.col("arrival_ts"), size)
    return (
        typed.groupBy(w.alias("w"))
        .agg(*_known_counts(other))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *KNOWN_TYPES,
            *(["other"] if other else []),
        )
    )


def stats_map(typed: DataFrame, size: str = "2 seconds") -> DataFrame:
    """window_start, window_end, stats: the window's counts as a map.

    The four known types are always present (0 when absent); every other type
    seen in the window is present with its count. Entries are in ascending
    key order, so ``to_json`` of the map writes sorted keys.
    """
    return maps_from_counts(count_by_window_and_type(typed, size))


def maps_from_counts(per_type: DataFrame) -> DataFrame:
    """window_start, window_end, stats from (window, event_type, count) rows."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("event_type").alias("key"), F.col("count").alias("value"))))
    grouped = per_type.groupBy("window_start", "window_end").agg(entries.alias("entries"))
    seeds = F.filter(
        F.array(*[F.lit(t) for t in KNOWN_TYPES]),
        lambda k: ~F.exists(F.col("entries"), lambda e: e["key"] == k),
    )
    seeded = F.array_sort(
        F.concat(
            F.col("entries"),
            F.transform(seeds, lambda k: F.struct(k.alias("key"), F.lit(0).cast("bigint").alias("value"))),
        )
    )
    return grouped.select("window_start", "window_end", F.map_from_entries(seeded).alias("stats"))
