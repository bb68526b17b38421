"""Corpus queries: each operator over whole tables of a folder, with its figures per row."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import (
    bpe,
    chat_format,
    decontamination,
    exact_dedup,
    exact_search,
    filter_audit,
    hard_negatives,
    html_text,
    line_dedup,
    near_dedup,
    substring_dedup,
    toxicity,
    url_filters,
)
from roomflow.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"

# The filter list for crawled pages: whole domains, sections and path prefixes.
URL_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the filter list allows or blocks each page's URL, and by which rule."""
    return url_filters.judge_urls(read_table(spark, base, "pages"), spark.sql(URL_RULES))


def shared_lines_dropped(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the lines that five or more documents share."""
    kept = line_dedup.dedup_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(docs, read_table(spark, base, "benchmark"))
    items = F.array_sort("hits.items")
    return found.select(
        "doc_id",
        "hits.n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def exact_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are equal up to white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents"))


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier in the corpus."""
    cut = substring_dedup.remove_repeated_passages(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's tokens and the text they decode to, as counts and digests.

    ``tokenizer`` is the file to use; by default one from ``TOKENIZER_DIR``.
    """
    encoder = bpe.SparkEncoder(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoded = bpe.encode_texts(read_table(spark, base, "documents").select("doc_id", "text"), encoder)
    ids = F.col("ids")
    return encoded.select(
        "doc_id", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), _sha256(encoder.decoded(ids)).alias("decoded_sha256")
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each page."""
    texts = html_text.extract_pages(read_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted without the held-out labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"))


def filter_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each document filter removes per language, for every order of the filters."""
    counts = filter_audit.failure_counts(read_table(spark, base, "documents"), read_table(spark, base, "labels"), F.col("lang"))
    return filter_audit.audit_orders(counts)


def vector_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has its label moved on, as a wrong label would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, label=label)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors that score highest with every fiftieth one."""
    return exact_search.search(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back, as counts and digests per conversation."""
    turns = chat_format.in_order(chat_format.format_turns(conversations))
    digests = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return turns.mapInArrow(_conversation_digests, digests)


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order, however many batches these fill."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, done = None, []

    def finished() -> tuple:
        conv_id, n, turns, loss_n, loss, chars = current
        return conv_id, n, turns.hexdigest(), loss_n, loss.hexdigest(), chars

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    for batch in batches:
        for row in batch.to_pylist():
            if current is None or current[0] != row["conv_id"]:
                if current is not None:
                    done.append(finished())
                current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = row["formatted"]
            for turn in chat_format.parse(text):
                current[1] += 1
                current[2].update(f"{turn.role}\n{turn.text}\n".encode())
            if row["loss_start"] is not None:
                learned = chat_format.unescape(text[row["loss_start"] : row["loss_end"]])
                current[3] += len(learned)
                current[4].update(learned.encode())
            current[5] += len(text)
        if done:
            yield table()
            done = []
    if current is not None:
        done.append(finished())
        yield table()


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
