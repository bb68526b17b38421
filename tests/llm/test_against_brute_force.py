"""Corpus operators against plain versions of their rules, on random made-up rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roomflow.llm import chat_format, decontamination, exact_dedup, line_dedup, near_dedup, queries, substring_dedup, toxicity, url_filters
from roomflow.llm.workspace import Workspace, temporary_tables

SPACE = " \t\n\x0b\f\r"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts, 1)], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_url_verdicts(spark):
    rng = random.Random(1)
    hosts, paths = ["org", "a.org", "b.a.org", "xa.org", "com", "www.com"], ["", "/", "/a", "/a/", "/a/b", "/A/b", "/ab"]
    rules = {(h, p): rng.choice(["allow", "block"]) for h in hosts[:5] for p in paths if rng.random() < 0.5}
    urls = [f"{rng.choice(['http', ''])}{rng.choice(['://', '://', ':/'])}{rng.choice(['', 'y.', 'Y.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?/a', '#x', '/a/b'])}" for _ in range(300)]

    def judged(url):
        rest = url.partition("://")[2] if "://" in url else ""
        host = lower(re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host) :])[0]
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host STRING, path STRING, verdict STRING")
    assert {r[0]: tuple(r)[1:] for r in url_filters.judge_urls(pages, listed).collect()} == {i: judged(u) for i, u in enumerate(urls)}


def test_shared_lines(spark):
    rng = random.Random(2)
    pool = [f"{'x' * rng.randrange(30, 50)} line {i}" for i in range(25)] + ["", "short"]
    texts = ["\n".join(rng.choice([s, s.upper(), f" {s}\t"]) for s in rng.choices(pool, k=rng.randrange(6))) for _ in range(80)]
    key = lambda line: lower(line.strip(SPACE))
    held = defaultdict(set)
    for i, text in enumerate(texts, 1):
        for line in text.split("\n"):
            held[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and i != max(held[key(line)])
    want = {i: "\n".join(line for line in t.split("\n") if not gone(i, line)) for i, t in enumerate(texts, 1)}
    got = line_dedup.dedup_lines(documents(spark, texts))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert want != dict(enumerate(texts, 1))


@pytest.mark.parametrize("max_windows", [10, 10_000])
def test_benchmark_passages(spark, max_windows):
    rng = random.Random(3)
    words = ["a", "b", "c", "é", "9"]
    items = [(f"i{i}", " ".join(rng.choices(words, k=rng.choice([0, 2, 13, 16])))) for i in range(12)]
    texts = [" ".join(rng.choices(words, k=8)) + rng.choice([" ", "-", "; "]) + rng.choice(items)[1].upper() + " z" * rng.randrange(300) for _ in range(60)] + [None, ""]
    split = lambda t: [w for w in re.split("[\x00-/:-`{-\x7f]+", lower(t or "")) if w]
    want = {}
    for i, text in enumerate(texts, 1):
        own, hit, found = split(text), set(), set()
        for item, item_text in items:
            w = split(item_text)
            for window in {tuple(w[j : j + 13]) for j in range(max(1, len(w) - 12))} - {()}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        want[i] = len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own)
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    docs = documents(spark, texts)
    got = decontamination.with_benchmark_hits(docs, benchmark, max_windows=max_windows)
    got = got.select("doc_id", "hits.n_words", decontamination.n_hit(), F.array_sort("hits.items"), decontamination.is_contaminated())
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    kept = decontamination.decontaminate(docs.withColumn("hits", F.lit(7)), benchmark)
    assert {(r["doc_id"], r["hits"]) for r in kept.collect()} == {(i, 7) for i, w in want.items() if not w[3]}
    assert decontamination.with_benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_equal_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", " ", "\n", "é"]) for _ in range(rng.randrange(5))) for _ in range(150)] + [None, " "]
    bodies = {i: "".join(c for c in t or "" if c not in SPACE) for i, t in enumerate(texts, 1)}
    want = set()
    for i, body in bodies.items():
        group = [j for j, b in bodies.items() if b == body]
        keep = min(group, key=lambda j: (-len(texts[j - 1] or ""), j))
        want.add((i, keep, len(group), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    assert {tuple(r) for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()} == want


def test_chat_turns_come_back():
    rng = random.Random(5)
    parts = ["### ", "</turn>", "\\", "\n", ": ", "user", "é", "#", "</turn", " "]
    for _ in range(3000):
        turns = [("".join(rng.choices(parts, k=rng.randrange(3))), "".join(rng.choices(parts, k=rng.randrange(7)))) for _ in range(3)]
        assert [(t.role, t.text) for t in chat_format.parse("".join(chat_format.render(*t) for t in turns))] == turns


def test_fingerprints(spark):
    rng = random.Random(6)
    texts = [rng.choice([" ", "\t "]).join(rng.choices(["a", "B", "çA", "d e", "f"], k=rng.choice([0, 1, 2, 3, 40]))) for _ in range(60)]
    for text in texts:
        words = [w for w in re.split("[ \t-\r]+", lower(text)) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_dedup.simhash(text.encode()) == want


def test_passages_of_any_length_in_long_texts(spark):
    rng = random.Random(7)
    long = "".join(rng.choices("abcdefgh", k=300_000))
    cut = substring_dedup.remove_repeated_passages(documents(spark, [long, long[1000:1500] + "x", long[:399]]), length=400)
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"]).decode()) for r in cut.collect() if r["doc_id"] > 1} == {2: (500, "x"), 3: (0, long[:399])}


def test_toxicity_model_ignores_the_order_of_rows(spark):
    """Invented texts, many of them twice with different labels, laid out in three ways."""
    rng = random.Random(8)
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=6) + ["vile"] * (i % 3 == 0)) for i in range(200)]
    docs = documents(spark, texts + texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 1) if i <= 200 else i % 2) for i in range(1, 401)], "doc_id BIGINT, toxic INT")
    layouts = [docs, docs.repartition(7), docs.orderBy(F.desc("doc_id")).coalesce(1)]
    models = [toxicity.fit_toxicity(d, labels) for d in layouts]
    assert models[0] == models[1] == models[2]
    assert models[0].log_odds


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents with one fault for each stage, between clean ones."""
    rng = random.Random(9)
    words = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("ane", "ole", "ura", "ilo", "emy")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    line, item, source = f"shared line {prose(12)}", prose(40), prose(400)
    clean = [prose(80) for _ in range(150)]
    toxic = [f"{prose(30)} vile scummy rotten {prose(30)}" for _ in range(60)]
    shared = [f"{prose(60)}\n{line}" for _ in range(6)]
    near = [source, f"{source} end", source.replace(" ", "  ", 5)]
    tainted = [f"{prose(50)} {item}"]
    texts = clean + toxic + shared + near + tainted
    base = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{base}/documents.parquet")
    is_toxic = [(i, int(150 < i <= 210)) for i in range(1, len(texts) + 1)]
    spark.createDataFrame(is_toxic, "doc_id BIGINT, toxic INT").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("i", item)], "item_id STRING, text STRING").write.parquet(f"{base}/benchmark.parquet")
    return base, line


def test_each_pipeline_stage(spark, corpus):
    base, line = corpus
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    docs = spark.read.parquet(f"{base}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = ids(docs)
    assert ids(stages["toxicity"](spark, docs, base)) == everything - set(range(151, 211))
    lines = stages["line dedup"](spark, docs, base)
    assert lines.columns == docs.columns
    assert {r["doc_id"] for r in lines.collect() if line in r["text"]} == {216}
    assert ids(stages["near dedup"](spark, docs, base)) == everything - {218, 219}
    assert ids(stages["decontamination"](spark, docs, base)) == everything - {220}
    tokens = stages["tokens"](spark, docs, base)
    assert ids(tokens) == everything and tokens.where("n_tokens = 0").isEmpty()


def test_pipeline_leaves_one_table(spark, corpus):
    """The run keeps its result alone, and nothing that its operators wrote."""
    folder = spark.conf.get("spark.checkpoint.dir")
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}
    before = files()
    result = corpus_pipeline.run(spark, corpus[0])
    assert {r["doc_id"] for r in result.collect()} == set(range(1, 221)) - set(range(151, 211)) - {218, 219, 220}
    assert {f.split("/")[-2] for f in files() - before} == {"stage4"}


def test_tables_of_a_block_go_with_it(spark):
    outside = Workspace(spark, "outside")
    with temporary_tables():
        inside = Workspace(spark, "inside")
        outside.keep(inside.keep(spark.range(3), "a"), "b")
    assert os.path.isdir(outside.path) and not os.path.isdir(inside.path)


def test_no_documents(spark):
    """Every operator returns no rows for no documents."""
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    turns = spark.createDataFrame([], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert queries.formatted_conversations(turns).count() == 0
