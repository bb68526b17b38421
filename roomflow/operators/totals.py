"""Dashboard totals: statistics messages, lifetime sums and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES, as_counter, is_blank, is_json_value, parse_object
from roomflow.functions.json_fields import CORRUPT
from roomflow.operators.ordered import running_sum


def decode_window_stats(messages: DataFrame) -> DataFrame:
    """seq, arrival_ts, status, and the four counters of each statistics message.

    NULL, blank and non-JSON values are ``rejected`` with four zeros; any other
    value is ``ok``. Counters read leniently (see :func:`as_counter`); a value
    that is JSON but not an object gives four zeros. Other keys are ignored.
    """
    blank = is_blank(F.col("value"))
    p = F.when(~blank, parse_object(F.col("value"), list(KNOWN_TYPES)))
    df = messages.select("seq", "arrival_ts", "value", blank.alias("blank"), p.alias("p"))
    rejected = F.col("blank") | (F.col(f"p.{CORRUPT}").isNotNull() & ~is_json_value(F.col("value")))
    is_object = F.col("p").isNotNull() & F.col(f"p.{CORRUPT}").isNull()
    return df.select(
        "seq",
        "arrival_ts",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        *[
            F.when(is_object, as_counter(F.col("p").getField(t))).otherwise(F.lit(0)).cast("bigint").alias(t)
            for t in KNOWN_TYPES
        ],
    )


def totals(counts: DataFrame) -> DataFrame:
    """One row: each known counter summed over all input rows, 0 when none."""
    return counts.agg(*[F.coalesce(F.sum(t), F.lit(0)).cast("bigint").alias(t) for t in KNOWN_TYPES])


def snapshot(df: DataFrame) -> DataFrame:
    """Add ``snapshot``: the four totals as one JSON object."""
    return df.withColumn("snapshot", F.to_json(F.struct(*[F.col(t) for t in KNOWN_TYPES])))


def running_totals(counts: DataFrame, order_cols: list[str]) -> DataFrame:
    """The four totals after each row, rows taken in ``order_cols`` order."""
    return running_sum(counts, order_cols, list(KNOWN_TYPES))


def rebuilt_totals(archived: DataFrame, live: DataFrame) -> DataFrame:
    """event_type, archived, live, total: records per type in two parts of the history that do not overlap."""
    parts = archived.select("event_type", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(live.select("event_type", F.lit(0).alias("a"), F.lit(1).alias("b")))
    return parts.groupBy("event_type").agg(F.sum("a").alias("archived"), F.sum("b").alias("live"), F.count("*").alias("total"))
