"""Data-quality views of the raw topic: reject rates, samples, lags, span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES, hms, tumbling

LAG_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Accuracy of the quantile sketch: rank error about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def reject_rate_by_hour(labelled: DataFrame) -> DataFrame:
    """window_start, ok, blank, malformed, missing_type, reject_share per UTC hour."""
    w = tumbling(F.col("arrival_ts"), "1 hour")
    counts = [F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in ("ok", "blank", "malformed", "missing_type")]
    return (
        labelled.groupBy(w.alias("w"))
        .agg(*counts, F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("w.start").alias("window_start"),
            "ok",
            "blank",
            "malformed",
            "missing_type",
            ((F.col("_n") - F.col("ok")) / F.col("_n")).cast("double").alias("reject_share"),
        )
    )


def reconcile_stats(typed: DataFrame, messages: DataFrame) -> DataFrame:
    """window_start, event_type, raw_count, reported_count, difference: events against statistics messages, hour by hour.

    ``messages`` are decoded statistics messages. Each was sent just after its
    2-second window, so it belongs to the hour two seconds before its arrival.
    """

    def by_type(hours: DataFrame, raw: bool) -> DataFrame:
        found = lambda t, wanted: F.col(t) if wanted else F.lit(0).cast("bigint")
        rows = [F.struct(F.lit(t).alias("event_type"), found(t, raw).alias("raw_count"), found(t, not raw).alias("reported_count")) for t in KNOWN_TYPES]
        return hours.select(F.col("w.start").alias("window_start"), F.inline(F.array(*rows)))

    sent = typed.where(F.col("event_type").isin(*KNOWN_TYPES)).groupBy(tumbling(F.col("arrival_ts"), "1 hour").alias("w"))
    sent = sent.agg(*[F.count_if(F.col("event_type") == t).alias(t) for t in KNOWN_TYPES])
    closed = F.col("arrival_ts") - F.expr("INTERVAL 2 SECONDS")
    reported = messages.where(F.col("status") == "ok").groupBy(tumbling(closed, "1 hour").alias("w")).agg(*[F.sum(t).alias(t) for t in KNOWN_TYPES])
    both = by_type(sent, True).unionByName(by_type(reported, False)).groupBy("window_start", "event_type")
    return both.agg(F.sum("raw_count").alias("raw_count"), F.sum("reported_count").alias("reported_count")).withColumn(
        "difference", F.col("reported_count") - F.col("raw_count")
    )


def sample_records(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record with probability ``fraction``, decided by a hash of (seed, seq).

    The decision depends only on the record id, so copies of a record are kept
    or dropped together, the same seed gives the same sample on any layout, and
    copies are removed only among the kept rows.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.lit(buckets))
    return raw.where(u < F.lit(int(fraction * buckets))).dropDuplicates(["seq"])


def arrival_lag_quantiles(decoded: DataFrame, quantiles=LAG_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """shape, q, lag_ms: approximate quantiles of arrival minus event time."""
    lag = ((F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1000).cast("double")
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_shape = (
        decoded.where(F.col("event_ts").isNotNull())
        .groupBy("shape")
        .agg(F.percentile_approx(lag, qs, accuracy).alias("values"))
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("values").alias("lag_ms"))
    return per_shape.select("shape", F.inline(pairs)).select("shape", F.col("q").cast("double"), F.col("lag_ms").cast("double"))


def stream_duration(raw: DataFrame) -> DataFrame:
    """first_arrival, last_arrival, duration (HH:MM:SS, hours unbounded)."""
    span = raw.agg(F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    secs = F.floor((F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 1_000_000)
    return span.select("first_arrival", "last_arrival", hms(secs).alias("duration"))


# Plain SQL statement of the stream span over a table ``live_events``.
STREAM_DURATION_SQL = """
WITH s AS (SELECT min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival FROM live_events),
d AS (SELECT *, CAST(floor((epoch_us(last_arrival) - epoch_us(first_arrival)) / 1000000) AS BIGINT) AS secs FROM s)
SELECT first_arrival, last_arrival,
       printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS duration
FROM d
"""
