"""Ordered scans and presence figures against brute force, including a hot key."""

import numpy as np
import pandas as pd
import pytest

from room_rows import at
from roomflow.operators import feeds
from roomflow.operators.ordered import previous_in_group, running_sum


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one key holds most rows, some keys are NULL, times repeat.
    rng = np.random.default_rng(7)
    n = 3000
    keys = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c", None], n))
    ts = rng.integers(0, 500, n)
    pdf = pd.DataFrame({"seq": np.arange(n), "t": ts, "key": keys, "v": rng.integers(-3, 9, n)})
    return pdf, spark.createDataFrame(pdf, "seq BIGINT, t BIGINT, key STRING, v BIGINT")


def test_running_sum_matches_cumsum(skewed):
    pdf, df = skewed
    got = running_sum(df, ["t", "seq"], ["v"], partitions=7).toPandas().sort_values(["t", "seq"])
    want = pdf.sort_values(["t", "seq"])["v"].cumsum().to_numpy()
    assert (got["v"].to_numpy() == want).all()


def test_previous_in_group_matches_shift(skewed):
    pdf, df = skewed
    got = previous_in_group(df, "key", ["t", "seq"], ["v", "seq"], partitions=9).toPandas().set_index("seq")
    ordered = pdf.sort_values(["key", "t", "seq"])
    prev = ordered.groupby("key", dropna=True)["seq"].shift(1)
    for seq, p in zip(ordered["seq"], prev):
        row = got.loc[seq]
        if pd.isna(row["key"]) or pd.isna(p):
            assert pd.isna(row["prev_seq"])
        else:
            assert row["prev_seq"] == p


def _presence(spark, rows):
    data = [(i + 1, at(t), u, a) for i, (t, u, a) in enumerate(rows)]
    return spark.createDataFrame(data, "seq BIGINT, arrival_ts TIMESTAMP, user_id STRING, action STRING")


def test_latest_comments_positions(spark):
    rows = [(i, at(i), "u", f"c{i}") for i in range(1, 18)]
    df = spark.createDataFrame(rows, "seq BIGINT, arrival_ts TIMESTAMP, user_id STRING, text STRING")
    got = [(r["position"], r["seq"]) for r in feeds.latest_comments(df, 15).collect()]
    assert sorted(got) == [(i - 2, i) for i in range(3, 18)]
    assert sorted(r["seq"] for r in feeds.latest_comments(df, 10).collect()) == list(range(8, 18))


def test_previous_value_keeps_64_bits(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([("a", 1, big), ("a", 2, big + 1)], "key STRING, t BIGINT, seq BIGINT")
    rows = previous_in_group(df, "key", ["t"], ["seq"], partitions=1).orderBy("t").collect()
    assert [r.prev_seq for r in rows] == [None, big]
