"""Finding and removing benchmark passages in training text.

Benchmark items are cut into windows of normalised words, which every task
gets as a hash set. Each document is scanned window by window; a hit in the
set is compared word by word before it counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.llm.workspace import Workspace

WINDOW_WORDS = 13
# Windows sent to the tasks at once; a larger benchmark takes several scans.
MAX_WINDOWS = 200_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Digits, a-z and everything beyond ASCII form words; A-Z is lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_HITS_COL = "_benchmark_hits"
_HITS = "struct<n_words: bigint, spans: array<struct<first: int, end: int>>, items: array<string>>"
_SPAN = pa.struct([("first", pa.int32()), ("end", pa.int32())])
_HITS_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class WindowSet:
    """A hash set of word windows with the items that hold each."""

    def __init__(self, windows: list[tuple[bytes, str | None]]):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(list)
        for window, item in windows:
            self.items[window].update([item] if item is not None else [])
        for window in self.items:
            words = window.split(b" ")
            hashes[len(words)].append(_window_hashes(_word_hashes(words), [len(words)])[len(words)][0])
        # Marks for the leading bits of the hashes: under 1 % are set, so few other windows are looked up.
        self.shift = np.uint64(64 - max(16, (128 * len(self.items)).bit_length()))
        self.marks = {n: np.zeros(1 << int(64 - self.shift), bool) for n in hashes}
        for n, h in hashes.items():
            self.marks[n][np.array(h, np.uint64) >> self.shift] = True

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The runs of hit words as (first, end), and the items found."""
        starts, items = [], set()
        for n, hashes in _window_hashes(_word_hashes(words), list(self.marks)).items():
            for at in np.flatnonzero(self.marks[n][hashes >> self.shift]).tolist():
                found = self.items.get(b" ".join(words[at : at + n]))
                if found is not None:
                    starts.append((at, at + n))
                    items |= found
        return _merged(starts), items


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _window_hashes(words: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Per window size, the hash of the window that starts at each word."""
    found, total = {}, np.zeros(len(words), np.uint64)
    for n in range(1, max(sizes, default=0) + 1):
        if n > len(words):
            break
        total = total[: len(words) - n + 1] * _FACTOR + words[n - 1 :]
        if n in sizes:
            found[n] = total ^ (total >> np.uint64(29)) * _FACTOR
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _windows(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                windows = {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
                yield pa.RecordBatch.from_arrays([pa.array(list(windows), pa.binary()), pa.array([item] * len(windows), pa.string())], ["window", "item"])

    return cut


def _scan(text: Column, windows: list[tuple[bytes, str | None]], earlier: Column | None) -> Column:
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(windows)

    ready: list[WindowSet] = []  # built once in each task

    def find(texts: pa.Array, *before: pa.Array) -> pa.Array:
        if not ready:
            ready.append(WindowSet(shared.value))
        known, rows = ready[0], []
        for i, value in enumerate(texts.cast(pa.binary())):
            words = words_of(value.as_py())
            spans, items = known.hits(words)
            if before:
                old = before[0][i].as_py()
                spans = _merged(spans + [(s["first"], s["end"]) for s in old["spans"]])
                items |= set(old["items"])
            rows.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(items)})
        return pa.array(rows, _HITS_ARROW)

    return F.arrow_udf(find, _HITS)(text, *([] if earlier is None else [earlier]))


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS, max_windows: int = MAX_WINDOWS, hits_col: str = "hits"
) -> DataFrame:
    """``docs`` with a column ``hits_col``: ``n_words``, the hit word ``spans`` and the ``items`` found.

    A document word is hit when it lies in an occurrence of ``window_words``
    consecutive words of an item, or of all words of a shorter item. Null and
    empty texts have no words and no hits, items without words match nothing,
    and items without an id hit words but are not listed. An existing column
    of that name is replaced. Tasks hold at most ``max_windows`` windows: a
    larger benchmark takes several scans, with the hits so far written between.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    windows = items.mapInArrow(_windows(window_words), "window binary, item string").distinct()
    blocks = max(1, math.ceil(windows.count() / max_windows))
    space, docs, earlier = Workspace(docs.sparkSession, "decontamination"), docs.drop(hits_col), None
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block).collect()
        if block:
            docs = space.keep(docs, f"hits{block}")
        if block > 1:
            space.drop(f"hits{block - 1}")
        docs = docs.withColumn(hits_col, _scan(F.col(text_col), [(bytes(r.window), r.item) for r in rows], earlier))
        earlier = F.col(hits_col)
    return docs


def n_hit(hits: str = "hits") -> Column:
    """The number of hit words."""
    return F.aggregate(F.col(f"{hits}.spans"), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def is_contaminated(hits: str = "hits") -> Column:
    """Whether a twentieth of the words or more are hit."""
    return (n_hit(hits) > 0) & (20 * n_hit(hits) >= F.col(f"{hits}.n_words"))


@F.arrow_udf(T.StringType())
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without their hit words and what stands between these."""
    return pa.array([_cut(t.as_py(), s.as_py()) for t, s in zip(text, spans)], pa.string())


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    data = text.encode()
    marks = np.frombuffer(data.translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.view(np.int8), [0]))))
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : edges[2 * span["first"]]])
        at = edges[2 * span["end"] - 1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents, or with all hit ``spans`` cut from their texts."""
    found = with_benchmark_hits(docs, benchmark, text_col, hits_col=_HITS_COL)
    if remove == "documents":
        return found.where(~is_contaminated(_HITS_COL)).drop(_HITS_COL)
    return found.withColumn(text_col, without_spans(text_col, f"{_HITS_COL}.spans")).drop(_HITS_COL)
