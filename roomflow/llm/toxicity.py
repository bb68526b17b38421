"""Toxic passages: maximum-scoring segments over word log-odds.

Every word scores the log-odds of its most telling prefix between toxic and
clean labelled documents, smoothed by a Dirichlet prior that follows the whole
corpus; other words cost a little. A linear scan then finds every segment whose
score cannot be raised by making it longer or shorter. How often clean text
reaches a score falls off exponentially, which turns the best segment of a
text of any length into a chance under clean text, and that into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.workspace import Workspace

# Labelled documents that the model is fitted on, at most (about).
MAX_LABELLED = 20_000
PREFIXES = range(3, 9)
PRIOR_DOCUMENTS = 20.0
MIN_TOXIC_DOCUMENTS = 5
MIN_LOG_ODDS = 1.0
CONFIDENCE = 1.0
OTHER_WORD = -0.05
SIGNIFICANT = 0.01
# A word says nothing new when it was used at most this many words before.
REPEAT_WORDS = 50

_LETTERS = re.compile(r"[^\W\d_]+")
_TERMS_AT_ONCE = 1_000_000
_WORDS_KEPT = 200_000


def words_of(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def terms_of(word: str) -> list[str]:
    """The prefixes of a word, and the whole word marked with ``$``."""
    return [word[:n] for n in PREFIXES if len(word) >= n] + [word + "$"]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per term, and how they behave on clean text.

    Clean text has ``rate * exp(-decay * s)`` segments of score ``s`` or more
    per word. ``middle`` is the evidence at which both labels are as likely.
    """

    log_odds: dict[str, float]
    rate: float = 1e-3
    decay: float = 1.0
    middle: float = 3.0

    def word_score(self, word: str) -> float:
        return max((self.log_odds.get(t, 0.0) for t in terms_of(word)), default=0.0)

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Minus the logarithm of the chance that clean text of this length has a segment as good as the best."""
        if not segments:
            return 0.0
        return -_log_chance(self.expected(max(s for _, _, s in segments), n_words))

    def expected(self, score: float, n_words: int) -> float:
        return n_words * self.rate * math.exp(-self.decay * score)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(min(50.0, self.middle - evidence)))


def _log_chance(expected: float) -> float:
    return math.log(max(-math.expm1(-expected), 1e-300))


def segments(scores: np.ndarray, other: float = OTHER_WORD) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first word, end, score.

    ``scores`` has a positive number per telling word and 0 for any other,
    which then counts ``other``. Linear in the number of words.
    """
    # Candidates: first word, end, total before, total after, and the nearest
    # earlier candidate that starts from a lower total.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for at in np.flatnonzero(scores).tolist():
        total += other * (at - last)
        first, before, last = at, total, at + 1
        total += scores[at]
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            # Joined with that candidate, the segment scores more than either.
            first, _, before, _, earlier = found[lower]
            del found[lower:]
            lower = earlier
        found.append((first, last, before, total, lower))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _scored(model: ToxicityModel, texts: Iterator[str | None]) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    known: dict[str, float] = {}
    for text in texts:
        words = words_of(text)
        if len(known) > _WORDS_KEPT:
            known.clear()
        for word in set(words).difference(known):
            known[word] = model.word_score(word)
        scores = np.fromiter(map(known.__getitem__, words), float, len(words))
        used: dict[str, int] = {}
        for at in np.flatnonzero(scores).tolist():
            if at - used.get(words[at], -REPEAT_WORDS - 1) <= REPEAT_WORDS:
                scores[at] = 0.0
            used[words[at]] = at
        yield segments(scores), len(words)


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) of each text and its significant ``passages`` (first word, end word, score)."""
    shared = _broadcast(model)

    @F.arrow_udf("struct<score: double, passages: array<struct<first: int, end: int, score: double>>>")
    def find(texts: pa.Array) -> pa.Array:
        m, rows = shared.value, []
        for found, n in _scored(m, (t.as_py() for t in texts)):
            passages = [{"first": a, "end": b, "score": s} for a, b, s in found if m.expected(s, n) <= SIGNIFICANT]
            rows.append({"score": m.probability(m.evidence(found, n)), "passages": passages})
        passage = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return find(text)


def _broadcast(value):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(value)


def _count_terms(batches: Iterator[pa.RecordBatch], wanted: frozenset[str] | None = None) -> Iterator[pa.RecordBatch]:
    """Documents per term and label (0 or 1), summed within the task."""
    counts = (Counter(), Counter())
    known: dict[str, list[str]] = {}

    def summed() -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
        return pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = set(words_of(text.as_py()))
            if len(known) > _WORDS_KEPT:
                known.clear()
            for word in words.difference(known):
                terms = terms_of(word)
                known[word] = terms if wanted is None else [t for t in terms if t in wanted]
            counts[toxic].update(set(chain.from_iterable(map(known.__getitem__, words))))
            if len(counts[0]) + len(counts[1]) > _TERMS_AT_ONCE:
                yield summed()
                for c in counts:
                    c.clear()
    yield summed()


_COUNTS = "term string, clean bigint, toxic bigint"


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on labelled documents (``labels`` has the id and ``toxic``, 0 or 1).

    At most about ``max_labelled`` documents, chosen by a hash of their id, are
    used, and equal texts once; four fifths give the log-odds and the rest the
    behaviour on clean text. The prior counts terms in all of ``docs``.
    Without toxic labels no text is toxic.
    """
    space = Workspace(docs.sparkSession, "toxicity")
    labels = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    part = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) / 1_000_000
    # Bounded by max_labelled short rows, so it can be sent to every task.
    chosen = F.broadcast(labels.where(part < share))
    texts = docs.join(chosen, F.col(id_col) == F.col("_id")).select(F.col(text_col).alias("text"), "toxic", (part / share).alias("part"))
    # Of equal texts the same label and part are taken in any order of the rows.
    sample = space.keep(texts.groupBy("text").agg(F.min("toxic").alias("toxic"), F.min("part").alias("part")), "sample")
    fitted, tested = sample.where("part < 0.8").select("text", "toxic"), sample.where("part >= 0.8").select("text", "toxic")

    n = {r.toxic: r["count"] for r in fitted.groupBy("toxic").count().collect()}
    toxic_n, clean_n = n.get(1, 0), n.get(0, 0)
    counts = fitted.mapInArrow(_count_terms, _COUNTS).groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Terms of a bounded sample that are clearly more common in toxic text.
    telling = counts.where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (F.col("toxic") * max(clean_n, 1) > 2 * F.col("clean") * max(toxic_n, 1)))
    rows = {r.term: (r.clean, r.toxic) for r in telling.collect()}
    if not rows:
        return ToxicityModel({})

    wanted = _broadcast(frozenset(rows))
    everywhere = docs.select(F.col(text_col).alias("text"), F.lit(0).alias("toxic"))
    held = everywhere.mapInArrow(lambda batches: _count_terms(batches, wanted.value), _COUNTS).groupBy("term").agg(F.sum("clean").alias("n"))
    held, all_n = dict(held.collect()), docs.count()

    log_odds = {}
    for term, (clean, toxic) in rows.items():
        prior = PRIOR_DOCUMENTS * held.get(term, 0) / all_n
        a, b = toxic + prior, clean + prior
        odds = math.log(a / (toxic_n + PRIOR_DOCUMENTS)) - math.log(b / (clean_n + PRIOR_DOCUMENTS))
        low = odds - CONFIDENCE * math.sqrt(1 / a + 1 / b)
        if low > MIN_LOG_ODDS:
            log_odds[term] = low
    return _calibrated(ToxicityModel(log_odds), tested)


def _calibrated(model: ToxicityModel, tested: DataFrame) -> ToxicityModel:
    """Fit the tail of clean segments and the even point on labelled texts that gave no log-odds."""
    shared = _broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scored(shared.value, (t.as_py() for t in batch["text"])))
            top = pa.array([max((s for _, _, s in f), default=0.0) for f, _ in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["toxic"], top, pa.array([n for _, n in found], pa.int64())], ["toxic", "top", "n"])

    # A few thousand short rows: a fifth of the bounded sample.
    rows = tested.mapInArrow(best, "toxic int, top double, n bigint").collect()
    clean = [r for r in rows if not r.toxic]
    tops = [r.top for r in clean if r.top > 0]
    # One made-up segment of score 2 keeps the tail finite without any.
    decay = (len(tops) + 1) / (math.fsum(tops) + 2.0)
    rate = (len(tops) + 1) / (sum(r.n for r in clean) + 1000)
    model = ToxicityModel(model.log_odds, rate, decay)
    evidence = sorted((-_log_chance(model.expected(r.top, r.n)) if r.top > 0 else 0.0, r.toxic) for r in rows)
    # The cut with the fewest errors; in a tie, the middle of the widest gap.
    errors, best_cut = sum(1 for _, toxic in evidence if not toxic), None
    for (low, toxic), (high, _) in zip(evidence, [*evidence[1:], (evidence[-1][0] + 2.0, 0)] if evidence else []):
        errors += 1 if toxic else -1
        if high > low and (best_cut is None or (errors, low - high) < best_cut[:2]):
            best_cut = (errors, low - high, (low + high) / 2)
    return ToxicityModel(model.log_odds, rate, decay, best_cut[2] if best_cut else model.middle)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: the id, ``score`` (0 to 1, toxic from 0.5) and the significant ``passages``.

    Null and empty texts and texts without letters score lowest. Only the text
    is looked at, so repeated rows score alike and other columns are left out.
    """
    found = docs.select(id_col, toxic_passages(F.col(text_col), model).alias("_found"))
    return found.select(id_col, "_found.score", "_found.passages")
