"""A typed event history by day that overlapping loads correct in place.

Two tables lie side by side. ``deliveries`` has one narrow row per record, so
that a record is counted once however often it is loaded. ``history`` has one
row per event under the day on which its first record arrived. A load reads and
replaces only the days that its new records touch.

A load that fails half-way is repeated: until its deliveries are written, which
comes last, it finds the same events changed and replaces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions.time import utc_day
from roomflow.operators import events
from roomflow.session import run_dir
from roomflow.sources.tables import one_per_seq

EVENT_COLUMNS = ["shape", "user_id", "event_type", "event_ts", "text", "gift_id", "amount"]
HISTORY_SCHEMA = (
    "seq BIGINT, arrival_ts TIMESTAMP, shape STRING, user_id STRING, event_type STRING, event_ts TIMESTAMP, "
    "text STRING, gift_id STRING, amount INT, sends BIGINT, event_date DATE"
)
DELIVERY_SCHEMA = "event BINARY, seq BIGINT, arrival_ts TIMESTAMP, sent_date DATE"
_ID_BYTES = 16
# Event times outside these years are mistakes; they share one folder.
_FIRST_DAY, _LAST_DAY = "2000-01-01", "2100-01-01"


def identified(raw: DataFrame) -> DataFrame:
    """Decoded records with their event: equal payloads with an event time are one event, any other record is its own.

    All records of an event have its time, so they share ``sent_date``.
    """
    return one_per_seq(_with_event(raw))


def _id(text: Column) -> Column:
    """The first half of the text's SHA-256: no two texts are known to share it, and it is moved and stored with every record."""
    return F.substring(F.unhex(F.sha2(text.cast("binary"), 256)), 1, _ID_BYTES)


def _with_event(raw: DataFrame) -> DataFrame:
    """The rows of :func:`identified`, copies of a record included."""
    payload = _id(F.col("value")).alias("payload")
    found = events.decode(raw, payload).withColumn("event_day", utc_day(F.coalesce("event_ts", "arrival_ts")))
    own = _id(F.concat(F.lit("record "), F.col("seq")))
    in_range = F.col("event_day").between(F.lit(_FIRST_DAY).cast("date"), F.lit(_LAST_DAY).cast("date"))
    return found.select(
        F.when(F.col("event_ts").isNull(), own).otherwise(F.col("payload")).alias("event"),
        *["seq", "arrival_ts", *EVENT_COLUMNS],
        F.when(in_range, F.col("event_day")).otherwise(F.lit(_FIRST_DAY).cast("date")).alias("sent_date"),
    )


class EventHistory:
    """The history under ``path``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def load(self, raw: DataFrame) -> None:
        """Add raw records (``seq, arrival_ts, value``) in any order, repeats of earlier ones included."""
        scratch = run_dir(self.spark, "history-load")
        # Tables of earlier versions have ids of twice the length.
        deliveries = self._table("deliveries", DELIVERY_SCHEMA).withColumn("event", F.substring("event", 1, _ID_BYTES))
        # Copies of a record arrived together. Payloads are smaller than what is parsed from them, so copies go first.
        new = one_per_seq(raw.select("seq", "arrival_ts", "value").repartition("seq"))
        if self._stored("deliveries"):
            first, last = raw.agg(F.min("arrival_ts"), F.max("arrival_ts")).select(F.unix_micros("min(arrival_ts)"), F.unix_micros("max(arrival_ts)")).first()
            if first is None:
                return
            known = deliveries.where(F.col("arrival_ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))).select("seq")
            new = new.join(known, "seq", "left_anti")
        fresh = self._kept(_with_event(new), f"{scratch}/fresh")
        # There are few days, so they are listed in the plans.
        day = utc_day(F.col("arrival_ts"))
        sent_days, days = fresh.agg(F.collect_set("sent_date"), F.collect_set(day)).first()
        if not days:
            return
        columns = ["event", "seq", "arrival_ts", "sent_date"]
        earlier = deliveries.where(F.col("sent_date").isin(sent_days)).join(fresh.select("event"), "event", "left_semi")
        earlier = self._kept(earlier.select(*columns), f"{scratch}/earlier")
        # Copies of an event differ in their id and arrival alone, so any new one has all other columns.
        sent, content = F.struct("arrival_ts", "seq").alias("sent"), F.struct(*EVENT_COLUMNS).alias("e")
        sends = fresh.select("event", sent, content).unionByName(earlier.select("event", sent), allowMissingColumns=True)
        rows = sends.groupBy("event").agg(F.min("sent").alias("first"), F.min("e").alias("e"), F.count("*").alias("sends"))
        rows = rows.select("first.seq", "first.arrival_ts", "e.*", "sends", utc_day(F.col("first.arrival_ts")).alias("event_date"))
        # An event stands on a day on which it was sent.
        days = sorted({*days, *earlier.agg(F.collect_set(day)).first()[0]})
        stays = self._table("history", HISTORY_SCHEMA).where(F.col("event_date").isin(days) & F.col("seq").isNotNull())
        stays = stays.join(fresh.select("seq").union(earlier.select("seq")), "seq", "left_anti")
        # A row without an id for each day, so that a day which loses its last event is replaced too.
        marks = self.spark.range(0, 1, 1, 1).select(*[F.lit(None).alias(c) for c in rows.columns if c != "event_date"], F.explode(F.lit(days)).alias("event_date"))
        self._write(rows.unionByName(stays).unionByName(marks), "history", "event_date", "overwrite")
        self._write(fresh.select(*columns), "deliveries", "sent_date", "append")

    def read(self) -> DataFrame:
        """One row per event."""
        history = self._table("history", HISTORY_SCHEMA).where("seq IS NOT NULL")
        return history.select("event_date", *[c for c in history.columns if c != "event_date"])

    def _stored(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self._stored(name):
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it cost nothing
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _kept(self, df: DataFrame, path: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, df: DataFrame, name: str, by: str, mode: str) -> None:
        """Write rows by day, a large day from several tasks; ``overwrite`` replaces the days that have rows."""
        writer = df.hint("rebalance", by).write.mode(mode).partitionBy(by).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        writer.parquet(f"{self.path}/{name}")
