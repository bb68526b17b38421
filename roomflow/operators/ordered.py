"""Ordered scans that stay parallel: global running sums, and the previous or last marked row per key.

A window function without ``partitionBy`` runs in one task, and one
partitioned by user puts a hot user's rows in one task. The scans here range-
partition on the full sort key instead, so partitions are balanced however the
keys are skewed, and work in two passes:

1. each range partition is sorted and scanned locally in Arrow batches
   (``mapInPandas``), carrying state from batch to batch;
2. a tiny per-partition summary (one row per partition, so its size is bounded
   by the partition count we choose) is scanned in order and broadcast back to
   correct each partition's start.

The locally scanned rows, with the partition each came from, are written once
with a reliable ``checkpoint()`` to the shared checkpoint folder. Both passes
read that copy, so the summary describes exactly the partitions it corrects
(two separate range shuffles need not cut the data at the same keys), and
the lineage is cut, so a lost executor does not rerun the shuffle and scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.session import shared_dir

_PART = "_part"


def _materialize(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    n = partitions or shuffle_partitions(df)
    return df.repartitionByRange(n, *order_cols).withColumn(_PART, F.spark_partition_id())


def running_sum(
    df: DataFrame,
    order_cols: list[str],
    value_cols: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<col>`` running totals over the whole frame in ``order_cols`` order.

    Each value column is replaced by the sum of that column over this row and
    all rows before it. ``order_cols`` must identify rows uniquely for the
    result to be deterministic. Sums are 64-bit.
    """
    ranged = _ranged(df, order_cols, partitions)
    out_fields = [
        T.StructField(f.name, T.LongType() if f.name in value_cols else f.dataType, f.nullable)
        for f in ranged.schema.fields
    ]
    schema = T.StructType(out_fields)

    def local(batches):
        carry = np.zeros(len(value_cols), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[value_cols].fillna(0).to_numpy(dtype=np.int64)
            sums = np.cumsum(vals, axis=0) + carry
            carry = sums[-1]
            pdf = pdf.copy()
            for i, c in enumerate(value_cols):
                pdf[c] = sums[:, i]
            yield pdf

    scanned = _materialize(ranged.sortWithinPartitions(*order_cols).mapInPandas(local, schema))

    # A partition's total is its last local running sum.
    last = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last")
    totals = scanned.groupBy(_PART).agg(last).select(_PART, *[F.col(f"_last.{c}").alias(c) for c in value_cols])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols]
    )
    joined = scanned.join(F.broadcast(offsets), _PART, "left")
    return joined.select(
        *[
            (F.col(c) + F.coalesce(F.col(f"_off_{c}"), F.lit(0))).cast("bigint").alias(c)
            if c in value_cols
            else F.col(c)
            for c in df.columns
        ]
    )


def previous_in_group(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    value_cols: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<col>``: the value on the previous row with the same key.

    Rows are ordered by ``order_cols`` within each key; the first row of a key
    gets NULL. A key with more rows than fit in one task is split across
    several range partitions and stitched at the boundaries. Rows with a NULL
    key get NULL.
    """
    sort = [key, *order_cols]
    ranged = _ranged(df, sort, partitions)
    prev_names = [f"prev_{c}" for c in value_cols]
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(p, ranged.schema[c].dataType, True) for p, c in zip(prev_names, value_cols)]
        + [T.StructField("_first", T.BooleanType(), False)]
    )

    def local(batches):
        last_key = None
        last_vals = None
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key]
            same = keys.eq(keys.shift(1))
            pdf = pdf.copy()
            for p, c in zip(prev_names, value_cols):
                # Nullable integers keep all 64 bits where there is no previous row.
                values = pdf[c].astype("Int64") if pd.api.types.is_integer_dtype(pdf[c]) else pdf[c]
                pdf[p] = values.shift(1).where(same, None)
            if last_key is not None and keys.iloc[0] == last_key:
                for p, v in zip(prev_names, last_vals):
                    pdf.loc[pdf.index[0], p] = v
            pdf["_first"] = False
            if first:
                pdf.loc[pdf.index[0], "_first"] = True
                first = False
            pdf.loc[keys.isna().to_numpy(), prev_names] = None
            last_key = keys.iloc[-1]
            last_vals = [pdf[c].iloc[-1] for c in value_cols]
            yield pdf

    scanned = _materialize(ranged.sortWithinPartitions(*sort).mapInPandas(local, schema))

    # Last row of every partition, then the last row of the nearest earlier
    # non-empty partition: one row per partition, so safe to broadcast.
    last = scanned.groupBy(_PART).agg(
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in value_cols]), F.struct(*sort)).alias(
            "last"
        )
    )
    order = Window.orderBy(_PART)
    boundary = last.select(_PART, F.lag("last").over(order).alias("before"))
    joined = scanned.join(F.broadcast(boundary), _PART, "left")
    fix = F.col("_first") & F.col(key).isNotNull() & (F.col("before.k") == F.col(key))
    return joined.select(
        *df.columns,
        *[
            F.when(fix, F.col(f"before.{c}")).otherwise(F.col(p)).alias(p)
            for p, c in zip(prev_names, value_cols)
        ],
    )



def last_marked(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    mark: str,
    value_cols: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``last_<col>``: the integer values of the last row with the same key for which ``mark`` holds.

    The row itself counts. Rows are ordered by ``order_cols`` within each key;
    before a key's first marked row the values are NULL. A key with more rows
    than fit in one task is split, and its open values are carried over
    partitions that have no marked row. Keys must not be NULL.
    """
    sort = [key, *order_cols]
    ranged = _ranged(df, sort, partitions)
    last_names = [f"last_{c}" for c in value_cols]
    schema = T.StructType(ranged.schema.fields + [T.StructField(n, T.LongType()) for n in last_names] + [T.StructField("_first_key", T.BooleanType())])

    def local(batches):
        last_key, carried, first_key = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys, at = pdf[key].to_numpy(), np.arange(len(pdf))
            first_key = keys[0] if first_key is None else first_key
            starts = np.concatenate(([keys[0] != last_key], keys[1:] != keys[:-1]))
            run = np.maximum.accumulate(np.where(starts, at, -1))
            marked = np.maximum.accumulate(np.where(pdf[mark].to_numpy(dtype=bool), at, -1))
            here, before = (marked >= 0) & (marked >= run), (run < 0) & (marked < 0)
            pdf = pdf.copy()
            for i, (name, column) in enumerate(zip(last_names, value_cols)):
                values = pdf[column].to_numpy(dtype=np.int64)[np.maximum(marked, 0)]
                if carried is not None:
                    values = np.where(before, carried[i], values)
                pdf[name] = pd.arrays.IntegerArray(values, ~(here | before & (carried is not None)))
            pdf["_first_key"] = keys == first_key
            last_key = keys[-1]
            last = [pdf[name].iloc[-1] for name in last_names]
            carried = None if last[0] is pd.NA else last
            yield pdf

    scanned = _materialize(ranged.sortWithinPartitions(*sort).mapInPandas(local, schema))

    # What each partition leaves open, for its last key; then for each partition
    # the nearest such value before it. Keys are in order, so if that belongs to
    # another key, this partition's first key has none.
    left = F.when(F.col(last_names[0]).isNotNull(), F.struct(F.col(key).alias("k"), *last_names))
    open_values = scanned.groupBy(_PART).agg(F.max_by(F.struct(left.alias("left")), F.struct(*sort)).alias("s"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = open_values.select(_PART, F.last("s.left", ignorenulls=True).over(earlier).alias("before"))
    joined = scanned.join(F.broadcast(carried), _PART, "left")
    continued = F.col("_first_key") & (F.col("before.k") == F.col(key))
    return joined.select(*df.columns, *[F.coalesce(F.col(n), F.when(continued, F.col(f"before.{n}"))).alias(n) for n in last_names])
