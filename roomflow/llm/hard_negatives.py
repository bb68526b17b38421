"""Hard negatives: rows of another label that score nearly as high as a positive.

Every vector is rotated and stored as one-bit codes: the signs of its rotated
components, then the signs of what is left, and so on, each code with its
alignment (how far the vector reaches along it) and at last the length of the
rest. Counting bits estimates an anchor's score with each row, and by the
Cauchy-Schwarz inequality the rest bounds the error. Only rows whose interval
can reach the result are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.vector_blocks import compare_blocks, highest, matrix, ranked, whole_components
from roomflow.llm.workspace import Workspace

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive.
LOW_PERCENT, HIGH_PERCENT = 50, 95
CODES = 6
QUERY_BITS = 7
# Room for rounding, as a share of the lengths multiplied.
_SLACK = 1e-9


@lru_cache(maxsize=2)
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation. Results don't depend on it, only how many rows are scored."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


def encoded(vectors: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of each row as 64-bit words, their alignments, and the length of the rest."""
    n, width = vectors.shape
    rest = vectors @ rotation(width)
    words = np.zeros((n, codes, -(-width // 64) * 8), np.uint8)
    alignments = np.zeros((n, codes))
    for level in range(codes):
        bits = rest > 0
        packed = np.packbits(bits, axis=1, bitorder="little")
        words[:, level, : packed.shape[1]] = packed
        alignments[:, level] = np.abs(rest).sum(1) / np.sqrt(max(1, width))
        rest = rest - np.where(bits, 1.0, -1.0) * (alignments[:, level] / np.sqrt(max(1, width)))[:, None]
    return words.view("<u8"), alignments, np.linalg.norm(rest, axis=1)


class Codes:
    """The stored codes of a block of rows."""

    def __init__(self, rows: pa.Table, width: int):
        n = rows.num_rows
        words = matrix(rows["codes"]).view(np.uint64).reshape(n, CODES, -1)
        self.words = np.ascontiguousarray(words.transpose(1, 2, 0))
        self.ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)
        self.alignments = np.ascontiguousarray(pc.list_flatten(rows["alignments"]).to_numpy().reshape(n, CODES).T)
        self.rest, self.width = rows["rest"].to_numpy(), width
        self.length = np.sqrt((self.alignments**2).sum(0) + self.rest**2)

    def interval(self, query: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that a query can have with each row of a part."""
        turned = query @ rotation(self.width)
        top = (1 << QUERY_BITS - 1) - 1
        step = max(np.abs(turned).max(initial=0.0) / top, 1e-300)
        rounded = np.rint(turned / step).astype(np.int64)
        planes = np.zeros((QUERY_BITS, self.words.shape[1] * 8), np.uint8)
        for bit in range(QUERY_BITS):
            packed = np.packbits(((rounded + top) >> bit & 1).astype(bool), bitorder="little")
            planes[bit, : len(packed)] = packed
        words, total = self.words[:, :, part], 0
        for bit, plane in enumerate(planes.view("<u8")):
            total = total + (np.bitwise_count(words & plane[:, None]).sum(1, dtype=np.int64) << bit)
        # Set bits count as +1 and others as -1.
        along = (2 * (total - top * self.ones[:, part]) - rounded.sum()) * (step / np.sqrt(max(1, self.width)))
        estimate = (self.alignments[:, part] * along).sum(0)
        length, lost = np.linalg.norm(turned), np.linalg.norm(turned - rounded * step)
        error = length * self.rest[part] + lost * (self.length[part] + self.rest[part]) + _SLACK * (1 + length) * (1 + self.length[part])
        return estimate - error, estimate + error


def may_be_highest(lowest: np.ndarray, highest_: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
    """Whether each row can be among the ``k`` highest of those that score from ``low`` to ``high``."""
    surely = lowest[(lowest >= low) & (highest_ <= high)]
    if len(surely) >= k:
        low = np.partition(surely, len(surely) - k)[len(surely) - k]
    return (highest_ >= low) & (lowest <= high)


def _best_of_block(k: int, same_label: bool, width: int):
    """For each anchor and range of scores, the best rows of a block with the anchor's label, or with another."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("id", "ascending")])
        ids, labels, vectors, codes = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width), Codes(rows, width)
        found = [[np.array([], np.int64)] * 4]
        for anchor, query in zip(anchors.drop_columns(["vector"]).to_pylist(), matrix(anchors["vector"], width)):
            first, end = (int(np.searchsorted(labels, anchor["label"], side)) for side in ("left", "right"))
            for part in [slice(first, end)] if same_label else [slice(0, first), slice(end, len(ids))]:
                lowest, top = codes.interval(query, part)
                others = ids[part] != anchor["id"]
                for r in anchor["ranges"]:
                    at = part.start + np.flatnonzero(may_be_highest(lowest, top, r["low"], r["high"], k + same_label) & others)
                    scores = vectors[at] @ query
                    fits = (scores >= r["low"]) & (scores <= r["high"])
                    at, scores = at[fits], scores[fits]
                    if not same_label:
                        order = np.argsort(ids[at])
                        at, scores = at[order], scores[order]
                    best = highest(scores, k)
                    found.append([np.full(len(best), anchor["id"]), np.full(len(best), r["positive_id"]), ids[at[best]], scores[best]])
        return pa.Table.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["anchor_id", "positive_id", "id", "score"])

    return compare


_FOUND = "anchor_id bigint, positive_id bigint, id bigint, score bigint"


def mine_hard_negatives(table: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label: Column | None = None) -> DataFrame:
    """For each anchor and each of its positives, the rows of another label that score nearly as high.

    Positives are the ``POSITIVES`` best other rows of the anchor's label.
    Negatives are the ``NEGATIVES`` best rows of other labels among those that
    score from ``LOW_PERCENT`` to ``HIGH_PERCENT`` of the positive. Scores are
    inner products in whole numbers (see ``whole_components``), missing
    components counting 0, and ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without an id, a label or a usable vector take no
    part; ids are unique. A positive without such rows is not returned.
    """
    space = Workspace(table.sparkSession, "hard-negatives")
    label = F.col("label") if label is None else label
    rows = table.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), whole_components(F.col(vector_col)).alias("vector"), is_anchor.alias("is_anchor"))
    rows = space.keep(rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"), "rows")
    width = max(1, rows.select(F.max(F.size("vector"))).first()[0] or 0)

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, alignments, rest = encoded(matrix(pa.chunked_array([batch["vector"]]), width))
            codes = [pa.array(list(words.view(np.int64).reshape(batch.num_rows, -1)), pa.list_(pa.int64())), pa.array(list(alignments), pa.list_(pa.float64())), pa.array(rest)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["vector"], *codes], ["id", "label", "vector", "codes", "alignments", "rest"])

    index = rows.select("id", "label", "vector").mapInArrow(with_codes, "id bigint, label bigint, vector array<bigint>, codes array<bigint>, alignments array<double>, rest double")
    index = space.keep(index, "index")
    anchors = rows.where("is_anchor").select("id", "label", "vector")
    whole = F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("high"))
    any_score = space.keep(anchors.withColumn("ranges", F.array(whole)), "anchors")
    positives = ranked(compare_blocks(any_score, index, _best_of_block(POSITIVES, True, width), _FOUND), ["anchor_id"], "id", POSITIVES)
    positives = space.keep(positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # No score lies in the range of a negative one, whose ends are the wrong way round.
    low, high = F.expr(f"(positive_score * {LOW_PERCENT} + 99) div 100").alias("low"), F.expr(f"positive_score * {HIGH_PERCENT} div 100").alias("high")
    ranges = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", low, high)).alias("ranges"))
    with_ranges = space.keep(anchors.join(ranges, "id"), "ranges")
    negatives = ranked(compare_blocks(with_ranges, index, _best_of_block(NEGATIVES, False, width), _FOUND), ["anchor_id", "positive_id"], "id", NEGATIVES)
    negatives = negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negatives.join(positives, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
