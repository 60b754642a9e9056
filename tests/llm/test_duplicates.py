"""Duplicate removal against plain Python over small, odd tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm import exact_dedup, sentence_spans, simhash, suffixes

SCHEMA = "doc_id long, text string, digest string, kept boolean"


def table(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", True) for i, t in rows], SCHEMA)


def made_up_texts(count, seed=3):
    draw = random.Random(seed)
    words = ["the", "river", "é", "runs", "Down", "to", "a", "quiet", "sea.", "Stones", "stay,"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(count)]
    for _ in range(count // 3):
        i, j = draw.randrange(count), draw.randrange(count)
        texts[j] = texts[j][:20] + texts[i][10:150] + texts[j][20:40]
    return [*texts, None, "", " \n", texts[0], texts[0].replace(" ", "\n"), "é" * 400, "é" * 300]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts(60)))


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_all_close_fingerprints(spark, rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in prints}
    got = simhash.near_duplicates(table(spark, rows)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_links_reach_over_two_bits_but_not_three(spark):
    prints = spark.createDataFrame([(0,), (3,), (7 << 60,), (-1,)], "simhash long")
    assert [tuple(r) for r in simhash.links(prints).collect()] == [(3, 0)]


def test_one_near_copy_stays_when_ids_are_shared_or_missing(spark):
    """Texts that differ in case have the same fingerprint."""
    docs = table(spark, [(1, "a b c d"), (1, "A b c d"), (2, "a B c d"), (None, "a b C d"),
                         (None, "one two three four"), (None, "One two three four"), (1, "x y z")])
    kept = corpus_pipeline.nearly_once(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text.lower(), r.doc_id) for r in kept.collect()) == [
        ("a b c d", 1), ("one two three four", None), ("x y z", 1)]


@pytest.mark.parametrize("digest", [
    lambda t: F.sha2(t, 256), lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_exact_duplicates_compare_whole_texts(spark, rows, digest):
    """The second digest is so short that different texts collide."""
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(plain(t), []).append((-len(t or ""), i))
    expected = {(i, min(groups[plain(t)])[1], len(groups[plain(t)]),
                 hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows}
    got = exact_dedup.mark_duplicates(table(spark, rows), digest).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_duplicates_keeps_columns_and_one_of_repeated_rows(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (None, "ab"), (2, "c")])
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_rows_made_from_one_stored_row_are_told_apart(spark, tmp_path):
    """An explode gives several rows the place of one row of a file."""
    path = str(tmp_path / "nested")
    spark.createDataFrame([(1, ["a b", "ab", "c"]), (2, ["c", "d"])], "doc_id long, texts array<string>"
                          ).write.parquet(path)
    docs = spark.read.parquet(path).select("doc_id", F.explode("texts").alias("text"))
    assert sorted(r.text for r in exact_dedup.drop_duplicates(docs).collect()) == ["a b", "c", "d"]
    marked = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.kept) for r in marked) == [
        (1, True), (2, False), (2, False), (2, True), (2, True)]


@pytest.mark.parametrize("bucket_rows", [1_000_000, 40])
def test_repeated_bytes_go_from_later_documents(spark, rows, bucket_rows):
    """Small buckets cut groups of equal strings apart."""
    seen, expected = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (bytes(b for k, b in enumerate(data) if k not in gone), len(gone),
                       sum(k - 1 not in gone for k in gone))
    got = suffixes.remove_repeated_bytes(table(spark, rows), bucket_rows=bucket_rows).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == expected


def test_repeated_sentences_go_after_their_first_run(spark):
    passage = "One long sentence about rivers. Another one about stones. A third on the sea. "
    docs = table(spark, [(1, "Start here. " + passage), (2, passage + "End there."), (3, None),
                         (4, "Yes. No. Yes. "), (5, "Yes. No. Yes. ")])
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert got == {1: "Start here. " + passage, 2: "End there.", 3: "", 4: "Yes. No. Yes. ",
                   5: "Yes. No. Yes. "}


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_with_one_id_or_none_lose_only_their_own_repeats(spark, doc_id):
    passage = "One long sentence about rivers. Another one about stones. A third on the sea. "
    other = "Nothing here stands anywhere else. Bread is baked early. Night trains run late. The end."
    docs = table(spark, [(1, passage), (doc_id, "Start here. " + passage), (doc_id, other), (doc_id, None)])
    got = sorted(r.text for r in sentence_spans.remove_repeated_passages(docs).collect())
    assert got == sorted(["", other, passage, "Start here. "])


def test_long_passages_of_short_sentences_go_too(spark):
    passage = "".join(f"Item{k}. " for k in range(30))
    docs = table(spark, [(1, passage), (2, "Before this. " + passage + "After it."), (3, "Item1. Item2. Item3. ")])
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert got == {1: passage, 2: "Before this. After it.", 3: "Item1. Item2. Item3. "}


@pytest.mark.parametrize("space", [" ", ""])
def test_passages_without_marks_go_wherever_they_start(spark, space):
    """Fifty words in a row, or characters of a script without spaces; a few may stay at each end."""
    draw = random.Random(5)
    made_up = lambda n: [chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(n)]
    passage = made_up(50)
    rows = [(i, space.join(made_up(i) + passage + made_up(9))) for i in range(16)]
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(table(spark, rows)).collect()}
    assert got[0] == rows[0][1]
    middle = space.join(passage[15:35])
    assert all(middle in text for _, text in rows)
    assert not [i for i in range(1, 16) if any(c in got[i] for c in passage[22:28])]


def test_empty_tables_give_no_rows(spark):
    docs = table(spark, [])
    for operator in (simhash.near_duplicates, exact_dedup.exact_duplicates,
                     sentence_spans.remove_repeated_passages, suffixes.remove_repeated_bytes):
        assert operator(docs).count() == 0
