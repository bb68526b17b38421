"""Comparing a set of query vectors with every row of a table, in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Components of queries and of rows that a task holds at once, and the fewest blocks of rows.
QUERY_COMPONENTS = 1 << 22
ROW_COMPONENTS = 1 << 20
MIN_BLOCKS = 16


def whole_components(vector: Column, scale: int = 256) -> Column:
    """The vector with each component ``x`` as ``floor(scale * x)``; null if it is null or holds a null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def compare_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(queries, rows)`` for every block of queries and every block of rows.

    Both tables have a column ``vector`` and must be stored ones, so that a
    task that runs again finds the same blocks. Rows are dealt by position:
    neither equal vectors nor equal ids gather in one block.
    """
    components = lambda df: df.select(F.sum(F.size("vector"))).first()[0] or 0
    n_query_blocks = max(1, math.ceil(components(queries) / QUERY_COMPONENTS))
    n_row_blocks = max(MIN_BLOCKS, math.ceil(components(rows) / ROW_COMPONENTS))
    block = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.withColumn("query_block", block(n_query_blocks)).withColumn("row_block", every(n_row_blocks))
    rows = rows.withColumn("row_block", block(n_row_blocks)).withColumn("query_block", every(n_query_blocks))
    keys = ["query_block", "row_block"]
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, schema)


def matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy()
    filled = np.zeros((len(lengths), max(width or 0, lengths.max(initial=0))), np.int64)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
    return filled


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, the highest first; of equal ones the earlier first."""
    if k < len(scores):
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        reached = np.flatnonzero(scores >= least)
    else:
        reached = np.arange(len(scores))
    return reached[np.argsort(-scores[reached], kind="stable")][:k]


def ranked(found: DataFrame, keys: list[str], id_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each of ``keys``, numbered in ``rank``; ties go to the smaller id."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
