"""The filter audit and the vector searches against brute force on small made-up rows."""

import math
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from roomflow.llm import exact_search, filter_audit, hard_negatives
from roomflow.llm.vector_blocks import whole_components

SPACE = " \t\n\x0b\f\r"


def invented_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)] + ["LOUD", "SHOUT", "a&b", "$5", "naïve", "語"]
    texts = [" ".join(rng.choices(words[: rng.choice([20, 156])], k=rng.choice([0, 3, 99, 100, 130, 400]))) for _ in range(60)]
    return texts + [None, "", " \n", "A" * 5000, " ".join(["x"] * 200), *texts[:25], texts[0], texts[0]]


def failed(text, is_copy):
    words = [w for w in "".join(" " if c in SPACE else c for c in text).split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    found = {"A"} if len(words) < 100 else set()
    found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    found |= {"C"} if 100 * capitals > 10 * len(text) else set()
    found |= {"D"} if set(text) & set("#$%&*|") else set()
    return found | ({"E"} if is_copy else set())


def test_filter_orders(spark):
    texts = invented_texts()
    parts = [None, "", "en", "de"]
    docs = [(i, t, parts[i % 4]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 70, 2)] + [(1, None, None), (1000, 1, 1)]
    first = {}
    for i, t, _ in docs:
        first.setdefault(t or "", i)
    marks = {i: (q, t) for i, q, t in labels}
    masks = [(p or "", failed(t or "", first[t or ""] < i), *marks.get(i, (0, 0))) for i, t, p in docs]
    want = {}
    for part in {m[0] for m in masks}:
        rows = [m[1:] for m in masks if m[0] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                now, before = [r for r in left if f in r[0]], left
                left = [r for r in left if f not in r[0]]
                removed_by[f] += len(now)
                redundant = sum(f in r[0] for r in rows) - len(now)
                counts = len(left), len(before) - len(left), redundant, sum(r[0] == {f} for r in rows), sum(r[1] == 1 for r in now), sum(r[2] == 1 for r in now)
                want[part, "".join(order), step] = counts
        for key in [k for k in want if k[0] == part]:
            want[key] = (*want[key], removed_by[key[1][key[2] - 1]])
    # The rows come in any order, with columns named like those used inside.
    docs = spark.createDataFrame([(*d, 7, "x") for d in reversed(docs)], "doc_id BIGINT, text STRING, lang STRING, n INT, part STRING").repartition(5)
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")
    got = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels, F.col("lang")))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want
    assert len(want) == 3 * 600
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels, F.col("lang"))).count() == 0


def invented_vectors(n=400, width=70):
    """Vectors around a few centres, with copies, short ones and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[10][1], i % 4) for i in range(60)]
    odd = [None, [], [0.5], [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] * width, [0.0] * width]
    rows += [(n + 60 + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1), (n + 99, rows[0][1], None)]
    rng.shuffle(rows)
    return rows


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, score STRING, rows INT"


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*r, "x", 1) for r in invented_vectors()], SCHEMA).repartition(3)


def test_whole_components(vectors):
    got = {r[0]: r[1] for r in vectors.select("vec_id", whole_components(F.col("embedding"))).collect()}
    assert got == {i: whole(v) for i, v, _ in invented_vectors()}


def test_exact_search(spark, vectors):
    usable = {i: whole(v) for i, v, _ in invented_vectors() if i is not None and whole(v) is not None}
    want = set()
    for q in [i for i in usable if i % 9 == 0]:
        best = sorted((-product(usable[q], v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = exact_search.search(vectors, F.col("vec_id") % 9 == 0, 5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == want
    assert exact_search.search(vectors.limit(0), F.col("vec_id") % 9 == 0, 5).count() == 0
    assert exact_search.search(vectors.where("vec_id < 3"), F.col("vec_id") == 0, 5).count() == 2


def test_sparse_postings_score_like_dense_ones():
    import numpy as np

    rng = np.random.default_rng(1)
    rows = rng.integers(-9, 9, (300, 40)) * (rng.random((300, 40)) < np.linspace(0, 1, 40))
    query = rng.integers(-9, 9, 45) * (np.arange(45) % 3 > 0)
    assert (exact_search.scores(query, exact_search.postings(rows), 300) == rows @ query[:40]).all()


def test_hard_negatives(spark, vectors):
    usable = {i: (whole(v), label) for i, v, label in invented_vectors() if i is not None and label is not None and whole(v) is not None}
    want = set()
    for a in [i for i in usable if i % 9 == 0]:
        vector, label = usable[a]
        scored = sorted((-product(vector, v), i, other) for i, (v, other) in usable.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            want |= {(a, p, rank, i, -positive, s) for rank, (i, s) in enumerate(fits, 1)}
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 9 == 0)
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) > 300
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_intervals_hold_the_exact_score():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.standard_normal((500, 70)) / 8).astype(np.int64)
    words, alignments, rest = hard_negatives.encoded(vectors)
    rows = pa.table({"codes": list(words.view(np.int64).reshape(500, -1)), "alignments": list(alignments), "rest": rest})
    codes, ruled_out = hard_negatives.Codes(rows, 70), 0
    for query in vectors[:20]:
        low, high = codes.interval(query, slice(0, 500))
        exact = vectors @ query
        assert ((low <= exact) & (exact <= high)).all()
        ruled_out += int((~hard_negatives.may_be_highest(low, high, -np.inf, np.inf, 5)).sum())
    assert ruled_out > 20 * 500 / 2
