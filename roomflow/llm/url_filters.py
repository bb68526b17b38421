"""URL filter lists: host and path rules looked up by short hash prefixes.

Every URL is expanded into host-suffix and path-prefix expressions, but only
of the shapes (labels in the host, characters in the path) that some rule has.
The expressions meet the rules in an equi-join on the first 32 bits of their
SHA-256; the full digest then confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.text import lower_ascii

PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, in lower case."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path. Returns one row per input row: the id, ``host``,
    ``path``, ``rule`` (host and path of the winning rule) and ``verdict``.

    A null URL or one without ``://`` has an empty host and path. Where no
    rule fits, ``rule`` is null and the verdict is ``default``. Of rules of
    equal length the one with the longer host wins; of equal rules, ``block``.
    Rules without a host are ignored. Other input columns are left out, so
    their names cannot clash; repeated rows and null ids are judged like any.
    """
    parts = urls.select(F.col(id_col), F.coalesce(F.col(url_col), F.lit("")).alias("_url"))
    parts = parts.select(id_col, url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))

    listed = (
        rules.where(F.length("host") > 0)
        .groupBy(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )
    # One row per distinct shape, so at most labels x path lengths of a URL.
    labels = F.size(F.split("host", r"\.")).alias("labels")
    shapes = listed.select(labels, F.length("path").alias("chars")).distinct().collect()
    if not shapes:
        return parts.select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    digest = F.sha2(F.concat("host", "path"), 256)
    listed = listed.select(
        F.substring(digest, 1, PREFIX_HEX_DIGITS).alias("prefix"),
        digest.alias("digest"),
        F.struct(F.length(F.concat("host", "path")).alias("n"), F.length("host").alias("host_n"), F.concat("host", "path").alias("rule"), "blocks").alias("match"),
    )

    all_shapes = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars")) for s in shapes])
    fitting = "filter(shapes, s -> s.labels <= size(split(host, '[.]')) AND s.chars <= length(path))"
    expression = "sha2(concat(substring_index(host, '.', -s.labels), substring(path, 1, s.chars)), 256)"
    expressions = (
        parts.distinct()
        .withColumn("shapes", all_shapes)
        .select(id_col, "host", "path", F.explode(F.expr(f"transform({fitting}, s -> {expression})")).alias("found"))
        .withColumn("prefix", F.substring("found", 1, PREFIX_HEX_DIGITS))
    )
    keys = [id_col, "host", "path"]
    best = (
        expressions.join(listed, "prefix")
        .where(F.col("found") == F.col("digest"))
        .groupBy(*[F.col(c).alias(f"_{c}") for c in keys])
        .agg(F.max("match").alias("match"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    verdict = F.when(F.col("match.blocks"), "block").when(~F.col("match.blocks"), "allow").otherwise(default)
    return parts.join(best, same, "left").select(*keys, F.col("match.rule").alias("rule"), verdict.alias("verdict"))
