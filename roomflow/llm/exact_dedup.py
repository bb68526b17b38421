"""Exact duplicates up to white space, by content hash and a comparison of bytes."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.llm.text import SPACE
from roomflow.llm.workspace import Workspace

_SPACE_BYTES = SPACE.encode()


@F.arrow_udf(T.StructType().add("hash", "binary").add("sha256", "string"))
def _digests(text: pa.Array) -> pa.Array:
    """The 128-bit hash and the SHA-256 of each text without its white space."""
    bodies = [(t or b"").translate(None, _SPACE_BYTES) for t in text.cast(pa.binary()).to_pylist()]
    hashes = pa.array([hashlib.md5(b, usedforsecurity=False).digest() for b in bodies], pa.binary())
    return pa.StructArray.from_arrays([hashes, pa.array([hashlib.sha256(b).hexdigest() for b in bodies], pa.string())], ["hash", "sha256"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are identical after deleting all ASCII white space.

    Returns per input row: the id, ``keep_id`` (the row that stays: the most
    code points before deleting, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).

    Documents are grouped by a 128-bit hash; the texts of groups with several
    rows are then compared byte by byte with the group's best row, and a text
    that only shares the hash forms a group by its content. A null text counts
    as empty, so all empty texts are one group. Rows sharing an id are counted
    one by one, and all are marked kept if their id is. Null ids sort first.
    """
    space = Workspace(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = rows.withColumn("d", _digests("text"))
    rank = F.struct((-F.length("text")).alias("minus_chars"), "id").alias("rank")
    prints = space.keep(hashed.select("id", "d.hash", "d.sha256", rank), "prints")

    # One row per hash that several rows share, with the best of them.
    shared = prints.groupBy("hash").agg(F.count("*").alias("n"), F.min("rank").alias("best")).where("n > 1").select("hash", "best")
    shared = space.keep(shared, "shared")
    members = hashed.select("id", F.col("d.hash").alias("hash"), F.col("d.sha256").alias("sha256"), rank, F.translate("text", SPACE, "").alias("body"))
    # Merged at every size: the shared hashes grow with the corpus, and a hot one is split.
    members = space.keep(members.join(shared.hint("merge"), "hash"), "members")
    best = members.where(F.col("rank") == F.col("best")).select("hash", F.col("body").alias("best_body")).dropDuplicates(["hash"])
    best = space.keep(best, "best")
    # Null unless the row collides with another text; then its own content.
    other = F.when(F.col("body") != F.col("best_body"), F.col("body")).alias("other")
    checked = space.keep(members.join(best, "hash").select("id", "hash", "sha256", "rank", other), "checked")
    groups = checked.groupBy("hash", "other").agg(F.count("*").alias("group_size"), F.min("rank").alias("top"))
    groups = space.keep(groups.select("hash", F.col("other").alias("_other"), "group_size", F.col("top.id").alias("keep_id")), "groups")

    copies = checked.join(groups, (checked.hash == groups.hash) & F.col("other").eqNullSafe(F.col("_other")))
    copies = copies.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha256")
    single = prints.join(shared, "hash", "left_anti").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha256")
    return single.unionByName(copies).withColumnsRenamed({"id": id_col, "sha256": "text_sha256"})
