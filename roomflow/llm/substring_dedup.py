"""Removing repeated passages: every byte inside a long string that also starts earlier.

Starts are ranked by growing strings, as in prefix doubling, until their rank is
unique or covers ``length`` bytes. To sort fewer rows than the corpus has bytes,
neighbouring starts are ranked together by the core that their passages share.
The first core is an anchor: of the short strings inside any ``length`` bytes,
the one with the lowest hash, so that equal passages have equal anchors. A run of
starts with a unique core is settled. Runs that are equal in all the text that
their passages cover are settled as a whole. Only the first of each goes on: it
is cut into shorter runs, which have longer cores, down to single starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.llm.workspace import Workspace

LENGTH = 100
ANCHOR = 48
# Starts ranked together after the anchors, at most.
WIDTHS = (8, 1)
_CHUNK = 1 << 18  # starts looked at together
_INDEX = np.uint64(_CHUNK * 2 - 1)
_PLACES = np.arange(_CHUNK * 2, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd factor and of its inverse."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    factor = int(rng.integers(1 << 60, 1 << 62)) * 2 + 1

    def powers(x: int) -> np.ndarray:
        factors = np.full(n + 1, x, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return values, powers(factor), powers(pow(factor, -1, 1 << 64))


class Hashes:
    """64-bit hashes of any substrings of some bytes, in constant time each."""

    def __init__(self, data: np.ndarray, seed: int):
        values, powers, self.inverse = _powers(seed, max(2 * _CHUNK, len(data)))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.multiply(values.take(data), powers[: len(data)], out=self.total[1:])
        np.cumsum(self.total, out=self.total)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.total[ends] - self.total[starts]) * self.inverse[starts])

    def of_all(self, length: int) -> np.ndarray:
        """The hash of the substring of this length at each place."""
        h = self.total[length:] - self.total[:-length]
        h *= self.inverse[: len(h)]
        return _mixed(h)


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _chunks(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where each chunk of starts begins, and the bytes that its passages cover."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, _CHUNK):
        yield at, data[at : at + _CHUNK + length - 1]


def anchors(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a chunk: hash, the first and last start whose passage has it, and its place."""
    grams = Hashes(data, 1).of_all(anchor)
    lowest, width, wanted = grams & ~_INDEX, 1, length - anchor + 1
    lowest |= _PLACES[: len(grams)]
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    first = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    place = (lowest[first] & _INDEX).view(np.int64)
    return grams[place], first, np.concatenate((first[1:] - 1, [len(lowest) - 1])), place


def _rows(batches: Iterator[pa.RecordBatch], of: Callable[[dict], Iterator[list[np.ndarray]]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Gather the arrays made of each row into batches of a bounded size."""
    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            for arrays in of({name: batch.column(j)[i] for j, name in enumerate(batch.schema.names)}):
                held.append(arrays)
                size += len(arrays[0])
                if size > 200_000:
                    yield _batch(held, names)
                    held, size = [], 0
    if held:
        yield _batch(held, names)


def _batch(held: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*held)], names)


def _fields(runs: pa.ListScalar, *names: str) -> list[np.ndarray]:
    return [runs.values.field(name).to_numpy() for name in names]


def _pieces(first: np.ndarray, n: np.ndarray, back: np.ndarray, width: int, most: int) -> tuple[np.ndarray, ...]:
    """Cut runs of starts where their distance to the anchor is a multiple of ``width``.

    Per piece: its first and last start and ``back``, and the last and first
    start that a piece at this distance can have in any run.
    """
    low, high = back // width, (back + n - 1) // width
    run = np.repeat(np.arange(len(n)), high - low + 1)
    piece = np.arange(len(run)) - np.searchsorted(run, run) + low[run]
    place, nearest = (first + n - 1 + back)[run], np.maximum(piece * width, back[run])
    furthest = np.minimum(piece * width + width - 1, (back + n - 1)[run])
    return place - furthest, place - nearest, nearest, place - piece * width, place - np.minimum(piece * width + width, most) + 1


def _cut(text: bytes, first: np.ndarray, n: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """The text without the passages at these starts, and how many bytes and runs went."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + n - 1 + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.view(np.int8)))) == 1))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


_KEPT = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
_DOC = ["doc", "version"]
_RUN = ["first", "n", "back"]


def _identified(docs: DataFrame, id_col: str, text_col: str, space: Workspace) -> DataFrame:
    """The texts as bytes under ``doc`` and ``version``, which tells texts that share an id apart."""
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc")
    several = space.keep(docs.groupBy(doc).count().where("count > 1").select("doc", F.lit(True).alias("several")), "several")
    texts = docs.select(F.col(id_col).alias("id"), doc, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    version = F.when(F.col("several"), F.xxhash64("text")).otherwise(0).alias("version")
    return texts.join(several, "doc", "left").select("id", "doc", version, "text")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one. Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining bytes: a cut may fall inside a
    character. A null text counts as empty; texts shorter than ``length`` stay
    whole.

    Ids are integers; a null one comes before all others. Different texts that
    share an id follow each other in a fixed order, and rows that share id and
    text are one document that is returned as often as it is given.
    """
    space = Workspace(docs.sparkSession, "passages")
    texts = _identified(docs, id_col, text_col, space)
    long = texts.where(F.length("text") >= length)

    def only_anchors(row: dict) -> Iterator[list[np.ndarray]]:
        for _, data in _chunks(row["text"].as_py(), length):
            yield [anchors(data, length, anchor)[0]]

    def of_document(row: dict, core: np.ndarray, context: np.ndarray, *run: np.ndarray) -> list[np.ndarray]:
        return [core, context, *(np.full(len(core), row[c].as_py()) for c in _DOC), *run]

    def with_context(row: dict) -> Iterator[list[np.ndarray]]:
        for at, data in _chunks(row["text"].as_py(), length):
            gram, first, last, place = anchors(data, length, anchor)
            n = last - first + 1
            context = Hashes(data, 2).of(first, last + length) + n.astype(np.uint64)
            yield of_document(row, gram, context, first + at, n, place - last)

    def in_pieces(width: int):
        def of(row: dict) -> Iterator[list[np.ndarray]]:
            runs = _pieces(*_fields(row["runs"], *_RUN), width, length - anchor + 1)
            for at, data in _chunks(row["text"].as_py(), length):
                here = (runs[0] >= at) & (runs[0] < at + _CHUNK)
                if here.any():
                    first, last, back, core, core_end = (r[here] for r in runs)
                    n = last - first + 1
                    context = Hashes(data, 2).of(first - at, last - at + length) + n.astype(np.uint64)
                    yield of_document(row, Hashes(data, 1).of(core - at, core_end - at + length), context, first, n, back)

        return of

    def mapped(rows: DataFrame, of, names: list[str]) -> DataFrame:
        return rows.mapInArrow(lambda batches: _rows(batches, of, names), ", ".join(f"{n} bigint" for n in names))

    ranks = ["core", "context", *_DOC, *_RUN]
    repeated = mapped(long.select("text"), only_anchors, ["core"]).groupBy("core").count().where("count > 1").select("core")
    repeated = space.keep(repeated, "repeated")
    ranked = mapped(long.drop("id"), with_context, ranks).join(repeated, "core", "left_semi")
    gone = None
    for step, width in enumerate((*WIDTHS, None)):
        ranked = space.keep(ranked, f"ranked{step}")
        top = F.min(F.struct(*_DOC, *_RUN)).alias("top")
        firsts = space.keep(ranked.groupBy("core", "context").agg(top, F.count("*").alias("size")), f"firsts{step}")
        later = F.struct(*_DOC, "first") != F.struct(*[f"top.{c}" for c in (*_DOC, "first")])
        same = ranked.join(firsts.where("size > 1"), ["core", "context"]).where(later).select(*_DOC, "first", "n")
        same = space.keep(same, f"same{step}")
        gone = same if gone is None else gone.unionByName(same)
        space.drop(f"ranked{step}")
        if width:
            # Where a core has one context only, its first passage has no rival.
            rivals = firsts.groupBy("core").count().where("count > 1").select("core")
            runs = firsts.join(rivals, "core", "left_semi").groupBy(*[f"top.{c}" for c in _DOC]).agg(F.collect_list(F.struct(*[f"top.{c}" for c in _RUN])).alias("runs"))
            runs = space.keep(runs, f"open{step}")
            ranked = mapped(long.drop("id").join(runs, _DOC), in_pieces(width), ranks)
        space.drop(f"firsts{step}")

    @F.arrow_udf(T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
    def without(text: pa.Array, runs: pa.Array) -> pa.Array:
        rows = (_cut(t.as_py(), *_fields(r, "first", "n"), length) if r.is_valid else (t.as_py(), 0, 0) for t, r in zip(text, runs))
        return pa.array([dict(zip(("kept", "n_removed", "n_spans"), r)) for r in rows], _KEPT)

    gone = gone.groupBy(*_DOC).agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    cut = texts.join(gone, _DOC, "left").select(F.col("id").alias(id_col), F.length("text").cast("long").alias("n_bytes"), without("text", "runs").alias("c"))
    return cut.select(id_col, "n_bytes", "c.n_removed", "c.n_spans", "c.kept")
