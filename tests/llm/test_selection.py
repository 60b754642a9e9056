"""Quality, mixing, URL and page operators on small tables made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import byte_network, main_text, mixing, quality_rules, url_lists


def test_rule_measures_equal_plain_counts(spark):
    texts = {1: "a b c a b c d", 2: None, 3: "", 4: "x x x x", 5: "l #1\nl #1\n \n\n|é|", 6: "word " * 60}
    got = {r.doc_id: r for r in quality_rules.judge(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed and not r.kept


def test_shortage_goes_to_siblings_before_ancestors():
    supply = {("a", "en", "1"): 10, ("a", "en", "2"): 100, ("b", "en", "3"): 1000}
    share = mixing.budgets(supply, {}, total=160, max_epochs=1)
    assert share == {("a", "en", "1"): 10, ("a", "en", "2"): 70, ("b", "en", "3"): 80}
    share = mixing.budgets(supply, {}, total=400, max_epochs=1)
    assert share == {("a", "en", "1"): 10, ("a", "en", "2"): 100, ("b", "en", "3"): 290}


def test_mixture_takes_whole_epochs_and_a_front(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"),
                                   F.lit("en").alias("lang"),
                                   F.when(F.col("id") < 100, "small").alias("source"))
    got = mixing.mix(docs, F.lit("d"), {("d", "en", "small"): 0.375, ("d", "en", ""): 0.625}, F.lit(1))
    taken = Counter((r.source, r.epoch) for r in got.collect())
    assert taken == {("small", 0): 100, ("small", 1): 50, (None, 0): 250}
    assert mixing.mix(docs.limit(0), F.lit("d"), {}, F.lit(1)).count() == 0


def test_mixture_takes_its_share_of_rows_without_ids(spark):
    docs = spark.range(200).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                   F.lit("en").alias("lang"), F.lit("s").alias("source"))
    got = [r.text for r in mixing.mix(docs, F.lit("d"), {}, F.lit(1), total_share=0.5).collect()]
    assert len(got) == len(set(got)) == 100


def test_many_sources_are_budgeted_at_once():
    supply = {(f"d{k % 7}", f"l{k % 50}", str(k)): 1 + k % 9 for k in range(50_000)}
    share = mixing.budgets(supply, {}, total=100_000, max_epochs=1)
    assert share.keys() == supply.keys() and abs(sum(share.values()) - 100_000) < 1
    assert all(share[leaf] <= n + 1e-9 for leaf, n in supply.items())


def test_urls_follow_the_longest_rule_then_the_list(spark):
    pages = ["http://A.org/x", "https://b.org", "http://notorg/x", None, "mailto:x", "http://c.a.org/en/12?q",
             "ftp://bad.net/p/", "http://www.bad.net/p#x", "http://bad.net/p/q", "x://://y"]
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/en/1", "block")],
                                  "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://bad.net/p",), (None,)], "url string")
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_lists.judge(table, rules, listed).collect()}
    assert got == {0: ("a.org", "/x", "org/", "allow"), 1: ("b.org", "", None, "allow"),
                   2: ("notorg", "/x", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("c.a.org", "/en/12", "a.org/en/1", "block"),
                   6: ("bad.net", "/p/", None, "block"), 7: ("www.bad.net", "/p", None, "block"),
                   8: ("bad.net", "/p/q", None, "allow"), 9: (":", "//y", None, "allow")}


def test_pages_keep_the_article_only(spark):
    page = ("<nav><li><a>Home</a><li><a>News</a></nav><article{0}><h1{0}>Ti&amp;tle</h1><p{0}>First <b>li"
            "</b>ne<br>of\n text.<p{0}>Second</article><footer>&copy; us</footer>")
    model = main_text.train([page.format(' data-main="1"')] * 3)
    pages = spark.createDataFrame([(1, "u", page.format("")), (2, "u", None), (3, None, "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(pages, model).collect()}
    assert got == {1: ("Ti&tle First line of text. Second", 33), 2: ("", 0), 3: ("", 0)}


def test_network_learns_and_its_gradient_is_right():
    good = [f"quiet words about river number {i} and stones" * (1 + i % 3) for i in range(40)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    labels = np.array([1] * 40 + [0] * 40, np.float32)
    network = byte_network.fit(good[:30] + bad[:30], np.r_[labels[:30], labels[40:70]], epochs=30)
    scores = network.probability(good[30:] + bad[30:])
    assert scores[:10].min() > 0.5 > scores[10:].max()
    assert all(0 <= p <= 1 for p in network.probability(["", None, "é" * 5000]))

    data, owner = byte_network.chunks(good[:4] + bad[:4])
    seen, truth = byte_network.repeats(data), np.r_[labels[:4], labels[40:44]]
    slope = network.gradient(data, seen, owner, truth)["top"]
    def loss():
        p = network.probability(good[:4] + bad[:4])
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))
    before = loss()
    network.weights["top"][0] += 0.01
    assert abs((loss() - before) / 0.01 - slope[0]) < 0.01
