"""Raw payloads to typed rows: blank filter, reject split, type and user rules, decoder.

All functions take the raw topic (``seq, arrival_ts, value``) as stored, copies
included, and parse each payload once. They return rows per stored row; callers
narrow the columns and then drop copies with
:func:`roomflow.sources.tables.one_per_seq`, so the de-duplicating shuffle carries
only the few columns a job needs.

Type rules
----------
``main``      ``eventType`` when that key exists (even if null), else ``event_type``.
``snake``     ``event_type`` only.
``null_text`` ``event_type`` only, a JSON null counted as the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.functions import (
    as_id_text,
    as_int32,
    as_long,
    as_string,
    as_text,
    field,
    is_blank,
    is_json_value,
    parse_object,
)
from roomflow.functions.json_fields import CORRUPT

# Top-level keys read from either payload shape: browser events
# {userId, eventType, data{text, giftId, value}, timestamp} in epoch ms, and
# simulator events {user_id, event_type, value, ts} in epoch seconds.
EVENT_KEYS = ["eventType", "event_type", "userId", "user_id", "timestamp", "ts", "data", "value"]

STATUSES = ("ok", "blank", "malformed", "missing_type")

# Epoch values beyond these would overflow a microsecond timestamp.
_MAX_MILLIS = 9_223_372_036_854
_MAX_SECONDS = 9_223_372_036


def parsed(raw: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw rows plus ``blank`` and ``p``, the parsed struct (NULL for blank rows).

    The struct comes out of a one-element ``explode``. Filters on columns
    derived from it then stay above the generator; from a plain projection
    Catalyst would push them down by copying the whole ``from_json`` into each
    predicate, parsing every payload several times.
    """
    blank = is_blank(F.col("value"))
    p = F.when(~blank, parse_object(F.col("value"), keys or EVENT_KEYS))
    return raw.select("*", blank.alias("blank"), F.explode(F.array(p)).alias("p"))


def _p(name: str) -> Column:
    return F.col("p").getField(name)


def _object() -> Column:
    """True when the payload parsed as a JSON object."""
    return F.col("p").isNotNull() & _p(CORRUPT).isNull()


def main_type() -> Column:
    """The main type rule over a parsed frame."""
    chosen = F.when(_p("eventType").isNotNull(), as_text(_p("eventType"))).otherwise(as_text(_p("event_type")))
    return F.when(_object(), chosen)


def snake_type() -> Column:
    return F.when(_object(), as_text(_p("event_type")))


def null_text_type() -> Column:
    v = _p("event_type")
    return F.when(_object(), F.when(F.is_variant_null(v), F.lit("null")).otherwise(as_text(v)))


def snake_user() -> Column:
    return F.when(_object(), as_text(_p("user_id")))


def drop_blank(raw: DataFrame) -> DataFrame:
    """Rows whose payload is not blank, unchanged."""
    return raw.where(~is_blank(F.col("value")))


def split_rejects(raw: DataFrame) -> DataFrame:
    """Every row labelled: seq, arrival_ts, status, event_type (ok rows only), value."""
    df = parsed(raw, ["eventType", "event_type"])
    # The main type is NULL for blank, malformed and untyped rows alike, so it
    # is already the ok rows' type.
    df = df.select("seq", "arrival_ts", "value", "blank", "p", main_type().alias("event_type"))
    return df.select("seq", "arrival_ts", status_from_type(F.col("event_type")).alias("status"), "event_type", "value")


def status_from_type(event_type: Column) -> Column:
    return (
        F.when(F.col("blank"), F.lit("blank"))
        .when(_p(CORRUPT).isNotNull() & ~is_json_value(F.col("value")), F.lit("malformed"))
        .when(event_type.isNull(), F.lit("missing_type"))
        .otherwise(F.lit("ok"))
    )


def extract_types(raw: DataFrame, rule: str = "main") -> DataFrame:
    """seq, arrival_ts, event_type for rows that get a type under ``rule``."""
    rules = {"main": main_type, "snake": snake_type, "null_text": null_text_type}
    keys = ["eventType", "event_type"] if rule == "main" else ["event_type"]
    df = drop_blank(raw).select("seq", "arrival_ts", parse_object(F.col("value"), keys).alias("p"))
    # Exploded like the struct in parsed(), so that the filter does not work out every type again.
    out = df.select("seq", "arrival_ts", F.explode(F.array(rules[rule]())).alias("event_type"))
    return out.where(F.col("event_type").isNotNull())


def extract_users(raw: DataFrame) -> DataFrame:
    """seq, arrival_ts, user_id from the snake-case ``user_id`` key only."""
    df = parsed(drop_blank(raw), ["user_id"])
    out = df.select("seq", "arrival_ts", snake_user().alias("user_id"))
    return out.where(F.col("user_id").isNotNull())


def decode(raw: DataFrame, *kept: Column) -> DataFrame:
    """Typed rows for every ok record of both payload shapes.

    Columns: seq, arrival_ts, shape, user_id, event_type, event_ts, text,
    gift_id, amount. Browser fields come from userId, timestamp (ms) and data;
    simulator fields from user_id, ts (s) and value. ``kept`` adds columns of
    the raw rows.
    """
    df, browser, data = parsed(drop_blank(raw)), _p("eventType").isNotNull(), _p("data")

    def chosen(of_browser: Column, of_simulator: Column) -> Column:
        return F.when(browser, of_browser).otherwise(of_simulator)

    # Exploded as in extract_types(), so that the filter does not work out every type again.
    typed = df.select("*", F.explode(F.array(main_type())).alias("event_type")).where(F.col("event_type").isNotNull())
    # The next step uses these more than once; as columns they are taken out of a payload only once.
    fields = typed.select(
        *kept,
        "seq",
        "arrival_ts",
        "event_type",
        browser.alias("browser"),
        chosen(_p("userId"), _p("user_id")).alias("user"),
        as_long(chosen(_p("timestamp"), _p("ts"))).alias("time"),
        F.when(browser, field(data, "$.text")).alias("text"),
        F.when(browser, field(data, "$.giftId")).alias("gift"),
        chosen(field(data, "$.value"), _p("value")).alias("number"),
    )
    time = F.col("time")
    return fields.select(
        "seq",
        "arrival_ts",
        F.when(F.col("browser"), F.lit("browser")).otherwise(F.lit("flat")).alias("shape"),
        as_id_text(F.col("user")).alias("user_id"),
        "event_type",
        F.when(F.col("browser"), F.when(F.abs(time) <= _MAX_MILLIS, F.timestamp_millis(time)))
        .otherwise(F.when(F.abs(time) <= _MAX_SECONDS, F.timestamp_seconds(time)))
        .alias("event_ts"),
        as_string(F.col("text")).alias("text"),
        as_string(F.col("gift")).alias("gift_id"),
        as_int32(F.col("number")).alias("amount"),
        *fields.columns[: len(kept)],
    )


def browser_events(raw: DataFrame) -> DataFrame:
    """Main-rule typed rows with the browser fields the room page reads.

    Columns: seq, arrival_ts, event_type, user_id (userId only when a JSON
    string), text and gift_id (data members only when JSON strings).
    """
    df = parsed(drop_blank(raw), ["eventType", "event_type", "userId", "data"])
    data = _p("data")
    out = df.select(
        "seq",
        "arrival_ts",
        main_type().alias("event_type"),
        as_string(_p("userId")).alias("user_id"),
        as_string(field(data, "$.text")).alias("text"),
        as_string(field(data, "$.giftId")).alias("gift_id"),
    )
    return out.where(F.col("event_type").isNotNull())
