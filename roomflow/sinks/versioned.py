"""Outputs written once per micro-batch, keyed by batch id.

``foreachBatch`` may run a batch id twice after a failure. Writing each
batch's rows to a folder of their own with overwrite makes that replay
harmless: the second write replaces the first with the same rows. A reader
unions all batches, takes the newest one where each batch writes a whole
snapshot, or uses a :class:`ChangeTable` for the newest values per key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace the rows of ``batch_id`` under ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{BATCH}={batch_id}")


def _folder(spark: SparkSession, path: str):
    """The path and its file system, as the JVM sees them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _folder(spark, path)
    return fs.exists(hpath)


def _folders_in(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _folder(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()] if fs.exists(hpath) else []


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written under ``path`` with their ``_batch`` id (empty when none).

    ``before`` keeps only batches with a smaller id.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches written under ``path``, ascending (a folder listing)."""
    prefix = f"{BATCH}="
    return sorted(int(n[len(prefix) :]) for n in _folders_in(spark, path) if n.startswith(prefix))


def read_last_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the newest batch (older than ``before``), without reading earlier ones."""
    ids = [i for i in batch_ids(spark, path) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{BATCH}={ids[-1]}")


class ChangeTable:
    """The newest values per key of a stream whose batches write only what they change.

    Every batch adds a run. After each ``runs_per_level`` batches their runs are
    merged into one with a row per key, after as many such merges these, and so
    on. Reading takes a few runs of each level, so it costs in proportion to
    the keys, however many changes there were.

    Merged runs stay until ``runs_per_level`` more batches are written, for
    readers that still use them; then this object removes those it wrote itself.
    """

    _NAME = re.compile(r"batches-(\d+)-(\d+)")

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], runs_per_level: int = 8):
        self.spark, self.path, self.keys, self.runs_per_level = spark, path, keys, runs_per_level
        self.schema = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
        self.values = [f.name for f in schema.fields if f.name not in keys]
        self._made: set[tuple[int, int]] = set()

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Add the rows that a batch changed, each with its key's full new values."""
        self._write(changes.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id, batch_id)
        size = 1
        while (batch_id + 1) % (size * self.runs_per_level) == 0:
            size *= self.runs_per_level
        if size > 1:
            first = batch_id + 1 - size
            self._write(self._newest(self._read(self._runs(first, batch_id))), first, batch_id)
        self._remove_merged(batch_id - self.runs_per_level)

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that one of the newest batches changed."""
        return self._read([(batch_id, batch_id)]).drop(BATCH)

    def latest(self, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """Every key with its newest values, or with those before one of the newest batches.

        ``among`` lists values of some key columns; other keys are left out
        before the newest values are looked for.
        """
        rows = self._read(self._runs(last=None if before is None else before - 1))
        return self._newest(rows if among is None else rows.join(among, among.columns, "left_semi")).drop(BATCH)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.mode("overwrite").parquet(self._path(first, last))
        self._made.add((first, last))

    def _path(self, first: int, last: int) -> str:
        return f"{self.path}/batches-{first}-{last}"

    def _finished(self) -> list[tuple[int, int]]:
        """All runs written to the end, the widest first where several start alike."""
        found = [m for m in map(self._NAME.fullmatch, _folders_in(self.spark, self.path)) if m]
        runs = [(int(m[1]), int(m[2])) for m in found if _exists(self.spark, f"{self.path}/{m[0]}/_SUCCESS")]
        return sorted(runs, key=lambda run: (run[0], -run[1]))

    def _runs(self, first: int = 0, last: int | None = None) -> list[tuple[int, int]]:
        """The fewest runs that hold all batches from ``first`` to ``last``."""
        chosen: list[tuple[int, int]] = []
        for run in self._finished():
            if run[0] >= first and (last is None or run[1] <= last) and (not chosen or run[0] > chosen[-1][1]):
                chosen.append(run)
        return chosen

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._path(*run) for run in runs])

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*self.values, BATCH), F.col(BATCH)).alias("_v")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[f"_v.{v}" for v in (*self.values, BATCH)])

    def _remove_merged(self, before: int) -> None:
        merged = [run for run in self._made if run[0] < run[1] <= before]
        for run in [r for r in self._made if any(m[0] <= r[0] and r[1] <= m[1] and m != r for m in merged)]:
            path, fs = _folder(self.spark, self._path(*run))
            fs.delete(path, True)
            self._made.remove(run)
