"""Console taps: print rows with an optional stage label.

Rows are printed by the tasks that hold them (each executor's standard
output), so a tap never gathers a batch on the driver.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def _printer(label: str | None):
    prefix = f"{label}> " if label else ""

    def emit(rows):
        out = sys.stdout
        for row in rows:
            out.write(prefix + ",".join("null" if v is None else str(v) for v in row) + "\n")
        out.flush()

    return emit


def tap(df: DataFrame, label: str | None = None) -> None:
    """Print every row of ``df`` as comma-joined values, prefixed by ``label>``."""
    df.foreachPartition(_printer(label))
