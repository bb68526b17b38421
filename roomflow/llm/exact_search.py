"""Exact search for the rows with the highest inner product.

Each component is a term. A query adds up its score with every row of a block
term by term: its weight times the term's postings goes into an array with one
score for each row. The best of every block are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.vector_blocks import compare_blocks, highest, matrix, ranked, whole_components
from roomflow.llm.workspace import Workspace

# Postings that hold this share of the rows are added without looking up where they belong.
DENSE_SHARE = 0.25


def postings(vectors: np.ndarray) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """For each component, the rows that have it and its values there."""
    found = []
    for column in np.ascontiguousarray(vectors.T):
        rows = np.flatnonzero(column)
        where = slice(None) if len(rows) >= DENSE_SHARE * len(column) else rows
        found.append((where, column[where]))
    return found


def scores(query: np.ndarray, terms: list[tuple[slice | np.ndarray, np.ndarray]], n_rows: int) -> np.ndarray:
    """The inner product of a query with each row."""
    total = np.zeros(n_rows, np.int64)
    for term in np.flatnonzero(query[: len(terms)]):
        where, weights = terms[term]
        total[where] += query[term] * weights
    return total


def _best_of_block(k: int):
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, terms = rows["id"].to_numpy(), postings(matrix(rows["vector"]))
        own_first, own_end = (np.searchsorted(ids, queries["id"].to_numpy(), side) for side in ("left", "right"))
        found = [[np.array([], np.int64)] * 3]
        for query_id, query, first, end in zip(queries["id"].to_numpy(), matrix(queries["vector"]), own_first, own_end):
            total = scores(query, terms, len(ids))
            best = highest(total, k + end - first)
            best = best[(best < first) | (best >= end)][:k]
            found.append([np.full(len(best), query_id), ids[best], total[best]])
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"])

    return compare


def search(table: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best rows for each row that ``is_query`` selects: ``query_id, rank, <id>, score``.

    The score is the inner product of the vectors in whole numbers (see
    ``whole_components``), with missing components as 0; equal scores go to the
    smaller id. Rows with the query's own id are left out, and all others are
    returned if there are fewer than ``k``. Rows without an id or without a
    usable vector take no part. Rows that share an id are answers of their own but
    one query, with the smallest of their vectors.
    """
    space = Workspace(table.sparkSession, "search")
    rows = table.select(F.col(id_col).cast("long").alias("id"), whole_components(F.col(vector_col)).alias("vector"), is_query.alias("is_query"))
    rows = space.keep(rows.where("id IS NOT NULL AND vector IS NOT NULL"), "rows")
    queries = space.keep(rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    found = compare_blocks(queries, rows.select("id", "vector"), _best_of_block(k), "query_id bigint, id bigint, score bigint")
    return ranked(found, ["query_id"], "id", k).select("query_id", "rank", F.col("id").alias(id_col), "score")
