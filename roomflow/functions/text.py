"""Column expressions for raw payload and comment text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payload is blank when it is NULL or holds only characters up to U+0020
# (space, tab, CR, LF and the other C0 controls). U+3000, U+00A0 and U+FEFF
# are not blank.
_NOT_BLANK = r"[^\x00-\x20]"

# Characters that a browser's String.prototype.trim removes: JavaScript white
# space and line terminators. U+200B (zero-width space) is not among them.
JS_TRIM_CHARS = (
    r"\t\n\x{0B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)
_JS_TRIM = rf"^[{JS_TRIM_CHARS}]+|[{JS_TRIM_CHARS}]+\z"


def is_blank(value: Column) -> Column:
    """True for NULL, empty and whitespace-only payloads."""
    return F.coalesce(~value.rlike(_NOT_BLANK), F.lit(True))


def js_trim(text: Column) -> Column:
    """Remove leading and trailing JavaScript white space."""
    return F.regexp_replace(text, _JS_TRIM, "")


def hms(seconds: Column) -> Column:
    """Whole seconds as HH:MM:SS; hours do not wrap and may exceed two digits."""
    s = seconds.cast("bigint")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
