"""Intermediate tables of one run, written to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roomflow.session import run_dir

# Spark then removes a query's shuffle files when it ends, not when the session notices.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_open: ContextVar[list[Workspace] | None] = ContextVar("open", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the intermediate tables that operators write inside the block when it ends.

    Results must be written within the block: they are read from these tables.
    """
    before = _open.set([])
    try:
        yield
    finally:
        for space in _open.get():
            space.clear()
        _open.reset(before)


class Workspace:
    """A new folder for one run's intermediate tables.

    Writing a table cuts its lineage, survives lost executors and gives the
    optimizer its true size. Only tables written here are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = run_dir(spark, name)
        self._kept: set[str] = set()
        if _open.get() is not None:
            _open.get().append(self)

    def keep(self, df: DataFrame, name: str, sort_by: str | None = None) -> DataFrame:
        """Write ``df`` under ``name`` and return the written table."""
        path = f"{self.path}/{name}"
        before = self.spark.conf.get(_SHUFFLE_CLEANUP)
        self.spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            (df.sortWithinPartitions(sort_by) if sort_by else df).write.parquet(path)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP, before)
        self._kept.add(name)
        return self.table(name, df)

    def table(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table written by :meth:`keep` that nothing reads any more."""
        self._kept.remove(name)
        self._delete(f"{self.path}/{name}")

    def clear(self) -> None:
        """Remove the folder with all its tables."""
        self._kept.clear()
        self._delete(self.path)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
