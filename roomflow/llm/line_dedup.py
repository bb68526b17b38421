"""Dropping lines that many documents share.

The index of lines is kept as levelled sorted runs, like a log-structured
merge tree: each batch of documents adds one sorted run of line digests with
the number of documents and the last document that hold the line; when a level
is full its runs are merged into one run of the next level. A batch is then
joined with the runs, and the lines found there leave the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.llm.text import SPACE, lower_ascii
from roomflow.llm.workspace import Workspace

MIN_CHARS = 40
MIN_DOCUMENTS = 5
RUNS_PER_LEVEL = 4


def line_digests(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Per line of the text: the 128-bit digest of its key, or null for a short key.

    A key is the line without white space at both ends, A-Z in lower case.
    """
    key = lambda line: F.btrim(line, F.lit(SPACE))
    digest = lambda line: F.when(F.length(key(line)) >= min_chars, F.unhex(F.md5(lower_ascii(key(line)).cast("binary"))))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), digest)


def digested(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``_doc, _text, lines`` for each row: its id, a digest of the text that tells rows with the same id apart, and its lines' digests."""
    return docs.select(F.col(id_col).alias("_doc"), F.xxhash64(text_col).alias("_text"), line_digests(F.col(text_col), min_chars).alias("lines"))


class LineRuns:
    """Levelled sorted runs of (line, documents, last_doc) in the shared folder."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.space = Workspace(spark, "line-runs")
        self.runs_per_level = runs_per_level
        self.levels: list[list[str]] = [[]]
        self._made = 0
        self._like: DataFrame | None = None

    def add(self, docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> None:
        """Add one batch of documents as a new run."""
        self.add_digested(digested(docs, id_col, text_col, min_chars))

    def add_digested(self, docs: DataFrame) -> None:
        """Add one batch of :func:`digested` documents as a new run."""
        lines = F.explode(F.array_distinct(F.filter("lines", F.isnotnull)))
        held = docs.select(F.col("_doc").alias("doc"), lines.alias("line"))
        self._write(0, held.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc").alias("last_doc")))

    def lines(self) -> DataFrame | None:
        """Every line of the index with its figures over all runs; None before the first batch."""
        runs = [self.space.table(name, self._like) for level in self.levels for name in level]
        return _merged(runs) if runs else None

    def _write(self, level: int, run: DataFrame) -> None:
        name, self._made = f"level{level}-{self._made}", self._made + 1
        self._like = self.space.keep(run, name, sort_by="line")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(level + 1, _merged([self.space.table(x, self._like) for x in full]))
            for x in full:
                self.space.drop(x)


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    both = runs[0]
    for run in runs[1:]:
        both = both.unionByName(run)
    return both.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(value, positions):
        if positions is None or value is None:
            return value
        gone = set(np.asarray(positions).tolist())
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([kept(t, d) for t, d in zip(text, dropped)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, runs: LineRuns, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, read: DataFrame | None = None
) -> DataFrame:
    """Take lines held by at least ``min_documents`` indexed documents out of all but the last of these.

    ``docs`` must have been added to ``runs``, alone or with earlier batches.
    ``read`` holds their :func:`digested` rows, if these are at hand.
    Returns every input row with its columns, the text without the dropped
    lines, and the new columns ``n_lines`` (before dropping) and ``n_dropped``
    (these replace columns of the same name).

    A null or empty text is one empty line and stays as it is. A line repeated
    within a document counts once for it and goes or stays in all its places.
    Rows sharing an id count as documents of their own, but stay or go alike.
    """
    docs = docs.drop("n_lines", "n_dropped")
    repeated = runs.lines().where(F.col("documents") >= min_documents).select("line", "last_doc")
    read = digested(docs, id_col, text_col, min_chars) if read is None else read
    places = read.select("_doc", "_text", F.posexplode("lines").alias("place", "line")).where(F.col("line").isNotNull())
    dropped = (
        places.join(repeated, "line")
        .where(~F.col("_doc").eqNullSafe(F.col("last_doc")))
        .groupBy("_doc", "_text")
        .agg(F.collect_set("place").alias("_dropped"))
    )
    same = F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text_col) == F.col("_text"))
    text = F.col(text_col)
    found = docs.join(dropped, same, "left").withColumns(
        {
            "n_lines": F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long"),
            "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        }
    )
    return found.withColumn(text_col, _without_lines(text, "_dropped")).drop("_doc", "_text", "_dropped")


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = RUNS_PER_LEVEL
) -> DataFrame:
    """:func:`drop_repeated_lines` over one whole corpus with numeric ids.

    The corpus is indexed in ``batches`` ranges of ids, in order, so that one
    batch's lines at a time are sorted; null ids are in the first range. Texts
    are read twice, for their lines' digests and to take lines out.
    """
    runs = LineRuns(docs.sparkSession)
    read = runs.space.keep(digested(docs, id_col, text_col, min_chars), "digests")
    cuts = read.select(F.percentile_approx("_doc", [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else None
    cuts = sorted(set(cuts or []))
    key = F.col("_doc")
    for low, high in zip([None, *cuts], [*cuts, None]):
        within = F.lit(True) if high is None else (key <= high)
        within = (within | key.isNull()) if low is None else (within & (key > low))
        runs.add_digested(read.where(within))
    return drop_repeated_lines(docs, runs, id_col, text_col, min_chars, min_documents, read)
