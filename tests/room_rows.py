"""Small invented topic rows for the tests."""

from datetime import datetime, timedelta, timezone

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """A UTC instant ``seconds`` after 2024-01-01 00:00."""
    return (EPOCH + timedelta(seconds=seconds)).replace(tzinfo=None)


def raw_rows(spark, payloads, start=0.0, step=1.0):
    """A raw topic table with one row per payload, seq from 1, one second apart."""
    rows = [(i + 1, at(start + i * step), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, value STRING")
