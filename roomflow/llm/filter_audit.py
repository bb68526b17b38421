"""What a chain of document filters removes, for every order in which they can be applied.

A document enters as the set of filters that it fails, its mask. Each mask is
turned into one large integer that packs its outcome at every step of every
order into fields of 64 bits, so that one sum of integers counts all steps at
once. No field can run over, as none exceeds the number of documents.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.llm.workspace import Workspace

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SIGNS = b"#$%&*|"
# The filters: too short, repetitive, shouting, holding signs of markup, and a copy of another text.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_FIELD_BYTES = 8


def failed_by(text: bytes, n_chars: int) -> int:
    """The text filters that a UTF-8 text fails, as bits in the order of ``FILTERS``."""
    words = text.split()
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * n_chars) << 2
        | (len(text.translate(None, SIGNS)) < len(text)) << 3
    )


@F.arrow_udf(T.IntegerType())
def text_failures(text: pa.Array) -> pa.Array:
    """:func:`failed_by` of each text."""
    return pa.array([failed_by(t.as_py(), n) for t, n in zip(text.cast(pa.binary()), pc.utf8_length(text).to_pylist())], pa.int32())


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many documents of each ``part`` fail the same filters: ``part, mask, good, toxic, n``.

    ``good`` and ``toxic`` tell whether ``labels`` (id, ``quality``, ``toxic``)
    has a 1 for the document; one without labels is neither. A null text is
    empty and a null part is the empty string. Of equal texts the row with the
    smallest id passes the copy filter, one without an id last; every
    other row fails it, even one with the same id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), text_failures(text).alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("text"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    group = ["part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]]
    # One row for all copies of a text with the same marks, however many there are.
    texts = read.join(marks, "id", "left").groupBy("text", *group).agg(F.count("*").alias("n"), F.min("id").alias("first"))
    texts = Workspace(docs.sparkSession, "filter-audit").keep(texts, "texts")
    first = texts.groupBy("text").agg(F.min(F.struct(F.col("first").isNull(), "first", "part", "mask", "good", "toxic")).alias("f")).select("f.*")
    copies = texts.select("part", F.col("mask").bitwiseOR(_COPY).alias("mask"), "good", "toxic", "n")
    # The first row of each text moves from the copies to those that are none.
    moved = F.inline(F.array(F.struct(F.col("mask").bitwiseOR(_COPY).alias("mask"), F.lit(-1).cast("long").alias("n")), F.struct("mask", F.lit(1).cast("long").alias("n"))))
    moves = first.select("part", "good", "toxic", moved).select("part", "mask", "good", "toxic", "n")
    return copies.unionByName(moves).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


@lru_cache(maxsize=None)
def packed_outcomes(mask: int, good: bool, toxic: bool, filters: int) -> int:
    """The outcome of one document at each step of each order, packed into one integer.

    Fields follow each other by order, step and ``COUNTS``, the first in the lowest bits.
    """
    fields = []
    for order in permutations(range(filters)):
        gone = False
        for f in order:
            fails = bool(mask >> f & 1)
            removed = fails and not gone
            redundant = fails and gone
            gone |= fails
            fields.append((not gone, removed, redundant, mask == 1 << f, removed and good, removed and toxic))
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def audit_orders(groups: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For every part, order of the filters and step: what the filter of that step does there.

    ``groups`` has the columns of :func:`failure_counts`. ``kept`` documents are
    left after the step; it ``removed`` some, others it would have removed were
    gone already (``redundant``), and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are those removed here with that label.
    ``shapley`` adds up what the step's filter removes over all orders, wherever
    it stands. A step without documents has zeros; no documents give no rows.
    """
    orders = list(permutations(range(len(filters))))
    shape = (len(orders), len(filters), len(COUNTS))
    size = int(np.prod(shape)) * _FIELD_BYTES

    def of_part(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()  # at most four rows for each mask
        total = sum(r["n"] * packed_outcomes(r["mask"], r["good"], r["toxic"], len(filters)) for r in rows)
        counts = np.frombuffer(total.to_bytes(size, "little"), "<u8").reshape(shape).astype(np.int64)
        removed, at = counts[:, :, COUNTS.index("removed")], np.array(orders)
        shapley = np.array([removed[at == f].sum() for f in range(len(filters))])[at]
        n = at.size
        names = ["".join(filters[f] for f in order) for order in orders]
        columns = [pa.array([rows[0]["part"]] * n), pa.array(np.repeat(names, len(filters)), pa.string()), pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))]
        columns += [pa.array(counts[:, :, i].ravel()) for i in range(len(COUNTS))] + [pa.array(shapley.ravel())]
        return pa.Table.from_arrays(columns, ["part", "filter_order", "step", *COUNTS, "shapley"])

    schema = ", ".join(["part string", "filter_order string", "step int", *[f"{c} bigint" for c in (*COUNTS, "shapley")]])
    return groups.groupBy("part").applyInArrow(of_part, schema)
