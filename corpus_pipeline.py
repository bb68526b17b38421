"""From raw documents to training tokens, stage by stage.

Every stage takes (spark, docs, base) and returns the documents it keeps, with
the columns of ``documents``; the last one returns tokens. ``base`` is the
folder with the tables that the stages consult. The result of each stage is
written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from roomflow.llm.queries import TOKENIZER, held_out
from roomflow.llm.workspace import Workspace, temporary_tables
from roomflow.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity.toxic_passages(F.col("text"), toxicity.fit_toxicity(docs, labels))["score"]
    return docs.where(score < 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for the last of these."""
    kept = line_dedup.dedup_lines(docs)
    shorter = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", shorter).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.one_per_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents of which a twentieth or more stands in benchmark items."""
    return decontamination.decontaminate(docs, read_table(spark, base, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the documents: ``ids`` holds little-endian unsigned 32-bit token ids."""
    encoder = bpe.SparkEncoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoded = bpe.encode_texts(docs, encoder)
    return encoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_shared_lines),
    ("near dedup", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table in ``base``.

    Only the table of the last stage stays: a stage's own tables go when it is
    done, and its result goes when the next stage has read it.
    """
    space = Workspace(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_tables():
            docs = space.keep(stage(spark, docs, base), f"stage{number}")
        if number:
            space.drop(f"stage{number - 1}")
    return docs
