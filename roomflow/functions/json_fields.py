"""Column expressions that read JSON payloads the way the room's jobs do.

Payloads are parsed once per record with ``from_json`` into a struct of
VARIANT fields. That keeps the strict parser rules the jobs rely on:

* only double-quoted names and strings, no NaN, comments or trailing commas;
* the first complete JSON value counts and any text after it is ignored;
* a repeated key takes its last value (``spark.sql.variant.allowDuplicateKeys``);
* a missing key is SQL NULL while a JSON ``null`` is a variant null, so the
  "key exists" test of the type rule can be made on the variant itself.

A payload that is valid JSON but not an object (``42``, ``[1]``) also lands in
the corrupt-record column; :func:`is_json_value` tells those apart from text
that is not JSON at all, and is evaluated only for the corrupt rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Options that make Spark's JSON reader strict: no single quotes, no NaN/Infinity.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def parse_object(value: Column, fields: list[str]) -> Column:
    """Parse ``value`` into a struct of the named top-level keys as VARIANT.

    The struct also carries the corrupt-record text, which is non-NULL when the
    payload is not a JSON object.
    """
    ddl = ", ".join(f"`{name}` VARIANT" for name in fields)
    return F.from_json(value, f"{ddl}, `{CORRUPT}` STRING", STRICT_JSON)


def is_json_value(value: Column) -> Column:
    """True when ``value`` begins with one complete JSON value of any kind."""
    return F.from_json(value, "VARIANT", STRICT_JSON).isNotNull()


def kind(v: Column) -> Column:
    """The variant's type name, e.g. STRING, BIGINT, OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def is_null(v: Column) -> Column:
    """True for a missing key (SQL NULL) or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_text(v: Column) -> Column:
    """A JSON value as key text.

    Strings are kept exactly; integers give their decimal digits and booleans
    ``true``/``false``; objects and arrays give the empty string; a missing key
    or JSON null gives NULL.
    """
    return (
        F.when(is_null(v), F.lit(None).cast("string"))
        .when(kind(v).rlike("^(OBJECT|ARRAY)"), F.lit(""))
        .otherwise(v.cast("string"))
    )


def as_string(v: Column) -> Column:
    """The value only when it is a JSON string, else NULL."""
    return F.when(kind(v) == "STRING", v.cast("string"))


def as_id_text(v: Column) -> Column:
    """A user id: JSON strings exactly, JSON integers as digits, else NULL."""
    k = kind(v)
    # Integers beyond 64 bits parse as decimals of scale 0 with 19 digits or more.
    whole_decimal = k.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    return F.when(k == "STRING", v.cast("string")).when(
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | whole_decimal, v.cast("string")
    )


def as_long(v: Column) -> Column:
    """The value only when it is a JSON integer that fits in 64 bits."""
    return _whole(v, "bigint")


def as_int32(v: Column) -> Column:
    """The value only when it is a JSON integer within 32 bits."""
    return _whole(v, "int")


def _whole(v: Column, size: str) -> Column:
    return F.when(kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", size))


def field(v: Column, path: str) -> Column:
    """A nested member as VARIANT, NULL when absent or when ``v`` is not an object."""
    return F.try_variant_get(v, path, "variant")


def _truncated(text: Column) -> Column:
    """A numeric text cut toward zero to BIGINT, NULL when not a number."""
    plain = text.rlike(r"^\s*[-+]?[0-9]+(\.[0-9]*)?\s*$")
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(plain, F.regexp_extract(text, r"[-+]?[0-9]+", 0).try_cast("bigint")),
        F.when(text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), text.try_cast("double").try_cast("bigint")),
    )


def as_counter(v: Column) -> Column:
    """A statistics counter read leniently, 0 when missing or unusable.

    Integers are kept; decimals and numeric strings are cut toward zero;
    ``true`` is 1 and ``false`` 0; anything else is 0.
    """
    k = kind(v)
    return F.coalesce(
        F.when(is_null(v), F.lit(0).cast("bigint"))
        .when(k == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1).otherwise(0).cast("bigint"))
        .when(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(0).cast("bigint"))
        .otherwise(_truncated(v.cast("string"))),
        F.lit(0).cast("bigint"),
    )
