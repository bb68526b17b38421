"""Whole-table properties of the reports over the supplied tables."""

import math

import pytest
from pyspark.sql import functions as F

from roomflow.functions import KNOWN_TYPES
from roomflow.plans import batch
from roomflow.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _records(spark, base):
    return tables.live_events(spark, base).select("seq").distinct().count()


def test_every_record_gets_one_status(spark, base):
    split = batch.split_rejects(spark, base)
    assert split.count() == _records(spark, base) == split.select("seq").distinct().count()
    assert set(r[0] for r in split.select("status").distinct().collect()) <= {"ok", "blank", "malformed", "missing_type"}
    assert split.where("status = 'ok'").count() == batch.typed_records(spark, base).count()


def test_window_counts_add_up(spark, base):
    typed = batch.typed_records(spark, base).count()
    for size in ("2 seconds", "1 hour"):
        total = batch.tumbling_count_by_type(spark, base, size).agg(F.sum("count")).first()[0]
        assert total == typed
        stats = batch.tumbling_stats_map(spark, base, size)
        assert stats.select(F.aggregate(F.map_values("stats"), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n")).agg(
            F.sum("n")
        ).first()[0] == typed


def test_totals_agree(spark, base):
    cumulative = tuple(batch.cumulative_totals(spark, base).first())
    timeline = batch.totals_timeline_from_raw(spark, base).orderBy(F.desc("window_start")).first()
    assert tuple(timeline[t] for t in KNOWN_TYPES) == cumulative
    hourly = batch.hourly_stats(spark, base).agg(*[F.sum(t) for t in KNOWN_TYPES]).first()
    assert tuple(hourly) == cumulative
    wide = batch.tumbling_stats(spark, base).agg(*[F.sum(t) for t in KNOWN_TYPES]).first()
    assert tuple(wide) == cumulative


def test_running_totals_end_at_dashboard_totals(spark, base):
    last = batch.running_totals(spark, base).orderBy(F.desc("arrival_ts"), F.desc("seq")).first()
    dash = batch.dashboard_totals(spark, base).first()
    assert all(last[t] == dash[t] for t in KNOWN_TYPES)
    assert batch.running_totals(spark, base).count() == tables.agg_messages(spark, base).select("seq").distinct().count()


def test_viewer_figures(spark, base):
    exact = batch.distinct_viewers(spark, base).first()
    new = batch.new_viewers_by_day(spark, base).agg(F.sum("new_viewers")).first()[0]
    assert new == exact["viewers"]
    assert batch.distinct_viewers_by_day(spark, base).agg(F.sum("joins")).first()[0] == exact["joins"]
    estimate = batch.approx_distinct_viewers(spark, base).first()[0]
    assert abs(estimate - exact["viewers"]) <= 0.05 * exact["viewers"]
    per_min = {r[0]: r[1] for r in batch.viewers_per_minute(spark, base).select("window_start", "active").collect()}
    approx = {r[0]: r[1] for r in batch.approx_viewers_per_minute(spark, base).select("window_start", "active_estimate").collect()}
    assert per_min.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in per_min.items())


def test_heavy_hitters_bounds(spark, base):
    decoded = batch.decoded_records(spark, base).where("user_id IS NOT NULL")
    n = decoded.count()
    exact = {r[0]: r[1] for r in decoded.groupBy("user_id").count().collect()}
    got = {r[0]: r[1] for r in batch.heavy_hitter_users(spark, base).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[u] >= 0.005 * n and abs(c - exact[u]) <= 0.005 * n for u, c in got.items())


def test_lag_quantile_ranks(spark, base):
    decoded = batch.decoded_records(spark, base).where("event_ts IS NOT NULL")
    lags = decoded.select("shape", ((F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1000).alias("lag")).toPandas()
    for r in batch.arrival_lag_quantiles(spark, base).collect():
        values = lags[lags["shape"] == r["shape"]]["lag"]
        n = len(values)
        below, at_most = (values < r["lag_ms"]).sum(), (values <= r["lag_ms"]).sum()
        assert below - 0.01 * n <= r["q"] * n <= at_most + 0.01 * n


def test_sample_is_uniform_and_repeatable(spark, base):
    n = _records(spark, base)
    sample = batch.sample_raw_events(spark, base)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sample.select("seq").distinct().count() == k
    again = batch.sample_raw_events(spark, base)
    assert sorted(r[0] for r in sample.select("seq").collect()) == sorted(r[0] for r in again.select("seq").collect())


def test_rankings(spark, base):
    top = batch.top_active_users(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all((a["events"], b["user_id"]) >= (b["events"], a["user_id"]) for a, b in zip(top, top[1:]))
    gifters = batch.top_gifters(spark, base).collect()
    assert len(gifters) <= 10
    extra = {r["event_type"] for r in batch.extra_type_counts(spark, base).collect()}
    assert not extra & set(KNOWN_TYPES)


def test_reject_rates(spark, base):
    hours = batch.reject_rate_by_hour(spark, base).collect()
    assert sum(r["ok"] + r["blank"] + r["malformed"] + r["missing_type"] for r in hours) == _records(spark, base)
    assert all(0 <= r["reject_share"] <= 1 for r in hours)


def test_gift_value_by_minute(spark, base):
    per_minute = batch.gift_value_by_minute(spark, base).agg(F.sum("gifts"), F.sum("value_sum")).first()
    per_gift = batch.gift_totals_by_gift(spark, base).agg(F.sum("gifts"), F.coalesce(F.sum("value_sum"), F.lit(0))).first()
    assert tuple(per_minute) == tuple(per_gift)
