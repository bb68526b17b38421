"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomflow.llm import bpe, chat_format, decontamination, exact_dedup, html_text, line_dedup, near_dedup, queries, substring_dedup, toxicity, url_filters
from roomflow.llm.components import connected_components
from roomflow.llm.workspace import Workspace

LINE = "a line of boilerplate that is long enough to count"


def documents(spark, texts, first=1):
    """Invented documents with ids from ``first`` and a column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, first)], "doc_id BIGINT, text STRING, hash STRING")


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_longest_url_rule_wins(spark):
    urls = [None, "no scheme", "https://A.Example.ORG/es/1?q", "http://example.org/en/12", "http://x.com/de/", "http://notexample.org/", "http://org.net/es/", "ftp://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages.union(pages), spark.sql(queries.URL_RULES)).collect()}
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("a.example.org", "/es/1", "example.org/es/", "block"),
        3: ("example.org", "/en/12", "example.org/en/1", "block"),
        4: ("x.com", "/de/", "com/de/", "block"),
        5: ("notexample.org", "/", "org/", "allow"),
        6: ("org.net", "/es/", None, "allow"),
        7: ("b.org", "", None, "allow"),
    }
    assert url_filters.judge_urls(pages.limit(0), spark.sql(queries.URL_RULES)).count() == 0


def test_shared_lines_stay_in_the_last_document(spark):
    texts = [f"{LINE}\nown {i}\n {LINE.upper()}\t" for i in range(5)] + [None, "", "short\n" * 3]
    kept = line_dedup.dedup_lines(documents(spark, texts), batches=5)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in kept.collect()}
    assert got[1] == (3, 2, "own 0") and got[5] == (3, 0, texts[4])
    assert got[6] == (1, 0, None) and got[7] == (1, 0, "") and got[8] == (4, 0, texts[7])
    assert line_dedup.dedup_lines(documents(spark, texts[:4])).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.dedup_lines(documents(spark, texts).limit(0)).count() == 0


def test_batches_and_compaction_give_the_same_lines(spark):
    rng = random.Random(1)
    docs = documents(spark, ["\n".join(f"{LINE} {rng.randrange(9)}" for _ in range(4)) for _ in range(40)])
    runs = line_dedup.LineRuns(spark, runs_per_level=2)
    for low in range(0, 40, 8):
        runs.add(docs.where(F.col("doc_id").between(low + 1, low + 8)), "doc_id", "text")
    once = line_dedup.LineRuns(spark)
    once.add(docs, "doc_id", "text")
    assert len(runs.levels) > 2
    assert rows(runs.lines(), "line", "documents", "last_doc") == rows(once.lines(), "line", "documents", "last_doc")


@pytest.mark.parametrize("max_windows", [1000, 7])
def test_benchmark_hits(spark, max_windows):
    item = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, item), (2, "Only three words"), (3, None), (None, "nameless item"), (4, "...")], "item_id BIGINT, text STRING")
    texts = [f"x, {item.upper()}! y", "only THREE-words", None, "", "w0 w1 w2", "a nameless item", "only three"]
    found = decontamination.with_benchmark_hits(documents(spark, texts), benchmark, max_windows=max_windows)
    got = {r.doc_id: (r.n, r.hit, r.items) for r in found.select("doc_id", F.col("hits.n_words").alias("n"), decontamination.n_hit().alias("hit"), "hits.items").collect()}
    assert got == {1: (17, 15, ["1"]), 2: (3, 3, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (3, 0, []), 6: (3, 2, []), 7: (2, 0, [])}
    cut = dict(rows(decontamination.decontaminate(documents(spark, texts), benchmark, "spans"), "doc_id", "text"))
    assert cut[1] == "x, ! y" and cut[5] == "w0 w1 w2" and cut[3] is None
    assert decontamination.decontaminate(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_exact_groups(spark):
    texts = ["a b", "ab", " a\tb ", "AB", None, "", "\n", "b", "ab"]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    assert got == {1: (3, 4, False), 2: (3, 4, False), 3: (3, 4, True), 9: (3, 4, False), 4: (4, 1, True), 8: (8, 1, True), 5: (7, 3, False), 6: (7, 3, False), 7: (7, 3, True)}
    assert exact_dedup.exact_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_chat_round_trip():
    # Invented turns that imitate the template.
    parts = ["\\", "### ", "</turn>", "\n", "assistant", ": ", "x", "### user: ", "\n</turn>\n"]
    rng = random.Random(2)
    turns = [("".join(rng.choices(parts, k=rng.randrange(3))), "".join(rng.choices(parts, k=rng.randrange(7)))) for _ in range(2000)]
    whole = "".join(chat_format.render(*t) for t in turns)
    assert [(t.role, t.text) for t in chat_format.parse(whole)] == turns
    with pytest.raises(ValueError):
        chat_format.parse("### user: no end")


def test_conversation_figures(spark):
    talk = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, None, None), (2, None, "assistant", "</turn>"), (1, 3, "assistant", "c")]
    got = queries.formatted_conversations(spark.createDataFrame(talk, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(1, 4, digest("user\na\nassistant\nb\n\n\nassistant\nc\n"), 2, digest("bc")), (2, 1, digest("assistant\n</turn>\n"), 7, digest("</turn>"))]
    assert rows(got, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == want


def test_repeated_passages(spark):
    rng = random.Random(3)
    passage = ["".join(rng.choices("abcdé ", k=90)) for _ in range(3)]
    texts = ["".join(rng.choice([*passage, "x" * 70, "yz" * 9, str(rng.random())]) for _ in range(rng.randrange(8))) for _ in range(40)] + [None, passage[0]]
    seen, want = set(), []
    for doc, text in enumerate(texts, 1):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        want.append((doc, len(data), len(gone), sum(i - 1 not in gone for i in gone), kept))
    got = substring_dedup.remove_repeated_passages(documents(spark, texts))
    assert [(a, b, c, d, bytes(e)) for a, b, c, d, e in rows(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept")] == sorted(want, key=str)


def test_repeated_passages_of_rows_that_share_an_id(spark):
    long, other = "".join(map(str, range(60))), "".join(map(chr, range(300, 400)))
    texts = [(None, long), (1, long), (1, long), (2, long + "x"), (2, other), (3, other)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"))
    assert rows(got, "doc_id", "n_bytes", "n_removed") == sorted([(None, 110, 0), (1, 110, 110), (1, 110, 110), (2, 111, 110), (2, 200, 0), (3, 200, 200)], key=str)


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["a", "the ", "'s", "'ll", "!!", "12", "  ", "\n", "\x1c", "\x85", "\xa0", "é", "日本", "🙂", "<|endoftext|>", "=" * 30, "abcdefgh" * 5]
    texts = ["".join(rng.choices(rng.sample(parts, 3), k=rng.randrange(60))) for _ in range(300)] + ["", None, "a" * 5000]
    encoder = bpe.SparkEncoder(spark, path, piece_chars=40)
    got = bpe.encode_texts(documents(spark, texts), encoder).withColumn("back", encoder.decoded(F.col("ids"))).collect()
    assert len(got) == len(texts)
    for row in got:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_page_text(spark):
    # Invented pages; the second one alone would give its long sidebar.
    page = '<head><title>T</title></head><nav>Menu</nav><div class="side-1">{}</div><article><h1>Head&amp;line</h1><p><b>One\n two<br>three<p>Four</article><div class="comments">Me</div><footer>F</footer>'
    pages = [(i, "http://a.org/", page.format("")) for i in range(5)]
    pages += [(5, "http://a.org/x", page.format("long " * 100)), (6, None, None), (7, "x", ""), (8, "http://b.org", "plain <script>no</script>text")]
    got = dict(rows(html_text.extract_pages(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")), "page_id", "text"))
    assert {got[i] for i in range(6)} == {"Head&line\nOne two three\nFour"}
    assert got[6] == got[7] == "" and "plain" in got[8] and "no" not in got[8]


@pytest.mark.parametrize(
    "html, text",
    [
        ('<form id="aspnetForm"><label>Find</label><select><option>All</select><div><p>One<p>Two</div><button>Go</button></form>', "One\nTwo"),
        ('<div class="content no-sidebar"><p>One</div>', "One"),
        ('<div class="search sidebar"><article><h1>One</h1>Two</article><div class="share">Me</div></div>', "One\nTwo"),
        ('<div class="widget"><p>One is long<p>Two is long</div><div class="ad">Buy</div>', "One is long\nTwo is long"),
        ('<article><header class="entry-header"><h1>One</h1></header><h2 id="related-work">Two</h2><section id="search">Three</section></article>', "One\nTwo\nThree"),
        ('<article>One</article><div class="related"><article>Other page</article></div><div id="comments"><p>Much longer<p>than the article</div>', "One"),
    ],
)
def test_wrappers_and_parts_of_an_article_stay(spark, html, text):
    # Invented pages whose class names and ids hold words that also name menus, sidebars and the like.
    pages = spark.createDataFrame([(1, "http://a.org/", f"<body>{html}<footer>F</footer>")], "page_id BIGINT, url STRING, html STRING")
    assert html_text.extract_pages(pages).first().text == text


def test_article_text_beside_the_best_container_stays(spark):
    # Invented pages: most of a host have their text in one place, others in several.
    long = "long " * 40 + "text"
    pages = {
        "http://a.org/1": (f"<main><h1><a href=x>One</a></h1><p>Lead</p><article>{long}</article></main>", f"One\nLead\n{long}"),
        "http://b.org/1": (f"<div class=intro>One</div><div class=story>{long}</div><div class=more><a href=x>Other page</a></div>", f"One\n{long}"),
        **{f"http://c.org/{i}": (f"<article>{long}</article>", long) for i in range(4)},
        "http://c.org/4": (f"<article>One</article><section>{long}<p><a href=x>Source</a></section>", f"One\n{long}\nSource"),
    }
    table = spark.createDataFrame([(1, url, f"<body>{html}") for url, (html, _) in pages.items()], "page_id BIGINT, url STRING, html STRING")
    assert dict(rows(html_text.extract_pages(table), "url", "text")) == {url: text for url, (_, text) in pages.items()}


def test_page_text_on_a_host_with_many_layouts(spark):
    # Invented pages without a URL, three for each of 30 layouts; one of the three has a long side column.
    page = '<body class="{}"><div class="col">{}</div><article>Text {}</article>'
    pages = [(i, None, page.format("abcdefghijklmnopqrstuvwxyzABCD"[i // 3], "long " * 100 if i % 3 == 0 else "", i)) for i in range(90)]
    got = html_text.extract_pages(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING"))
    # Nothing marks the column as one, so where it has text this stays.
    column = " ".join(["long"] * 100) + "\n"
    assert dict(rows(got, "page_id", "text")) == {i: f"{column if i % 3 == 0 else ''}Text {i}" for i in range(90)}


def test_pages_made_from_known_articles(spark):
    """Invented articles set in invented pages, with and without the tags that may be left out; all of the article and nothing else comes back."""
    rng = random.Random(8)
    words = [f"word{i}" for i in range(200)] + ["&amp;", "caf&eacute;", "<b>bold</b>", "<a href=/x>link</a>"]
    around = ['<nav><a href=/>Home</a></nav>', '<div class="ad">Buy</div>', "<aside>More</aside>", '<div id="sidebar"><p>Side</div>', "<form><input><button>Send</button></form>", "<script>x()</script>"]
    pages, want = [], {}
    for i in range(120):
        blocks = [" ".join(rng.choices(words, k=rng.choice([1, 12, 60]))) for _ in range(rng.randrange(1, 6))]
        marks = [rng.choice(["<p>{}</p>", "<p>{}", '<p class="comment">{}</p>', "<h2>{}</h2>", '<div class="toolbar-docs">{}</div>', "<ul><li>{}</ul>"]) for _ in blocks]
        head = rng.choice(["<head><title>T</title></head><body>", "<head><title>T</title><body>", "<title>T</title>", "<head><meta charset=utf-8><title>T</title>", ""])
        body = "".join(m.format(b) for m, b in zip(marks, blocks))
        article = rng.choice(["<article>{}</article>", "<main>{}</main>", "<div class=page><article>{}</article></div>"]).format(body)
        end = '<div class="comments"><p>Reader</div><footer>F</footer>'
        pages.append((i, f"http://{i % 3}.org/{i}", "<html>" + head + "".join(rng.sample(around, 2)) + article + "".join(rng.sample(around, 2)) + end))
        plain = [re.sub("<[^>]*>", "", b).replace("&amp;", "&").replace("&eacute;", "é") for b in blocks]
        want[i] = "\n".join(plain)
    got = html_text.extract_pages(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING"))
    assert dict(rows(got, "page_id", "text")) == want
    assert html_text.extract_pages(spark.createDataFrame(pages[:0], "page_id BIGINT, url STRING, html STRING")).count() == 0


def test_second_part_where_other_pages_have_none(spark):
    # Invented pages of one host: only one of them fills the second part of its article.
    page = "<html><head><title>T</title><body><div class=story>Story {0}</div><div class=more>{1}</div>"
    pages = [(i, "http://a.org/", page.format(i, "Second part" if i == 3 else "")) for i in range(6)]
    got = html_text.extract_pages(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING"))
    assert dict(rows(got, "page_id", "text")) == {i: f"Story {i}" + ("\nSecond part" if i == 3 else "") for i in range(6)}


def test_segments_are_maximal():
    rng = random.Random(5)
    for _ in range(200):
        scores = np.array([rng.choice([0.0, 0.0, 1.0, 3.0]) for _ in range(rng.randrange(25))])
        values = np.where(scores > 0, scores, -1.0)
        found = toxicity.segments(scores, -1.0)
        best = max((values[i:j].sum() for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=0.0)
        assert max((s for _, _, s in found), default=0.0) == pytest.approx(max(best, 0.0))
        assert all(values[a:b].sum() == pytest.approx(s) for a, b, s in found)


def test_toxicity_on_unseen_documents(spark):
    # Invented texts: three words mark the toxic ones.
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(300)]
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [" ".join(rng.choices(plain, k=40) + (rng.choices(["vile", "scummy", "rotten"], k=2) if t else [])) for t in toxic]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:400], 1)], "doc_id BIGINT, toxic INT")
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert sum(got[i] == t for i, t in enumerate(toxic, 1) if i > 400) >= 196
    assert not got[601] and not got[602]
    assert not toxicity.fit_toxicity(docs, labels.limit(0)).log_odds


def test_close_fingerprints_meet_at_every_level():
    rng = random.Random(8)
    for _ in range(300):
        apart = sum(1 << b for b in rng.sample(range(64), 3))
        for masks in (near_dedup._first_masks(3), near_dedup._finer_masks(near_dedup._first_masks(3)[0], 3)):
            fixed = masks[0] & masks[-1] if len(masks) == 4 else 0
            assert any(not apart & ~fixed & m for m in masks)


def test_near_links_connect_all_close_fingerprints(spark):
    rng = random.Random(7)
    prints = {0}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(4):
            prints.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
    prints = sorted(prints)
    root = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 3 and root[p] != root[q]:
                low, high = sorted((root[p], root[q]))
                root = {k: low if r == high else r for k, r in root.items()}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    space = Workspace(spark, "test")
    table = spark.createDataFrame([(signed(p),) for p in prints], "print BIGINT")
    found = dict(rows(connected_components(near_dedup.near_links(table, space), space), "node", "root"))
    groups = lambda pairs: sorted(sorted(k for k, r in pairs if r == x) for x in {r for _, r in pairs})
    assert groups([(signed(p), found.get(signed(p), signed(p))) for p in prints]) == groups([(signed(p), signed(r)) for p, r in root.items()])


def test_near_duplicates_of_odd_texts(spark):
    texts = ["Some words here to compare", "some  words here\nto compare", None, "", " \n", "quite another text altogether", "one"]
    got = dict(rows(near_dedup.near_duplicates(documents(spark, texts)), "doc_id", "component_id"))
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7}
    assert sorted(r.doc_id for r in near_dedup.one_per_group(documents(spark, texts)).collect()) == [1, 3, 6, 7]
    assert near_dedup.near_duplicates(documents(spark, texts).limit(0)).count() == 0
