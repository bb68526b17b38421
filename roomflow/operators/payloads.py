"""What the producers send: every field of the payloads, with its JSON types.

Payloads are not compared one by one. Spark writes the shape of each as text,
equal shapes are counted together, and only distinct shapes are taken apart.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions import STRICT_JSON, is_blank

# Variant type names and the JSON types they stand for; all others are numbers.
_JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
# A shape reads like OBJECT<a: BIGINT, `b c`: ARRAY<STRING>>: a key, a type that may open, or a close.
_PART = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): |(\w+)(?:\([\d,]+\))?(<?)|(>)")


def payload_shapes(raw: DataFrame) -> DataFrame:
    """seq, arrival_ts, shape: the payload's type with all its fields, NULL for text that is not JSON."""
    shape = F.schema_of_variant(F.from_json("value", "VARIANT", STRICT_JSON))
    # Out of an explode, as filters on the shape would else repeat the parsing.
    return raw.where(~is_blank(F.col("value"))).select("seq", "arrival_ts", F.explode(F.array(shape)).alias("shape"))


def shape_fields(shape: str) -> list[tuple[str, str]]:
    """The (path, JSON type) pairs of a shape; arrays are not entered.

    A path has a slash and the key for each level, with ``~`` in keys written
    ``~0`` and ``/`` written ``~1``.
    """
    found, path, opened, arrays = [], "", [], 0
    for quoted, plain, kind, opens, closes in _PART.findall(shape):
        if kind:
            if not arrays:
                found.append((path, _JSON_TYPES.get(kind, "number")))
            if opens:
                opened.append((kind, path))
                arrays += kind == "ARRAY"
        elif closes:
            arrays -= opened.pop()[0] == "ARRAY"
        else:
            key = plain or quoted.replace("``", "`")
            path = f"{opened[-1][1]}/{key.replace('~', '~0').replace('/', '~1')}"
    return found


def payload_profile(shapes: DataFrame) -> DataFrame:
    """path, json_type, records, first_seen, last_seen for every field and type that occur together."""
    seen = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    times = shapes.select("shape", F.col("arrival_ts").alias("first_seen"), F.col("arrival_ts").alias("last_seen"))
    counted = times.where(F.col("shape").isNotNull()).groupBy("shape").agg(F.count("*").alias("n"), *seen)
    fields = F.udf(shape_fields, "array<struct<path: string, json_type: string>>", useArrow=False)
    found = counted.select("n", "first_seen", "last_seen", F.inline(fields("shape")))
    return found.groupBy("path", "json_type").agg(F.sum("n").alias("records"), *seen)
