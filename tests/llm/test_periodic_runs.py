"""Periodic runs against a search of every period; the texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from vigil.llm.periodic_runs import CHUNK, Places, collapse_runs, find_runs


def plain_runs(words, least):
    """Longest stretches for each period that no smaller period explains."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i + q - start
                smaller = any(words[start:start + length - r] == words[start + r:start + length]
                              for r in range(1, q))
                if length >= max(least, 2 * q) and not smaller:
                    found.add((start, length, q))
                start = None
    return sorted(found)


def circling(draw):
    words = [b"%d" % draw.randint(0, draw.choice([1, 3, 50])) for _ in range(draw.randint(0, 80))]
    if words and draw.random() < 0.6:
        start, period = draw.randrange(len(words)), draw.randint(1, 9)
        words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
    return words * draw.choice([1, 1, 2])


@pytest.mark.parametrize("least", [2, 5, 12])
def test_equals_search_of_every_period(least):
    draw = random.Random(least)
    for _ in range(400):
        words = circling(draw)
        assert find_runs(words, least) == plain_runs(words, least), words


def test_long_run():
    assert find_runs([b"a"] * 5 * CHUNK + [b"b"] + [b"a"] * 3 * CHUNK) == [
        (0, 5 * CHUNK, 1), (5 * CHUNK + 1, 3 * CHUNK, 1)]


def test_places_stay_in_order():
    draw = random.Random(1)
    values = draw.sample(range(10 ** 6), 3 * CHUNK)
    places = Places(values[0])
    for value in values[1:]:
        places.add(value)
    assert list(places) == sorted(values) and len(places.pieces) > 1
    assert places.around(-1) == (-1, min(values)) and places.around(10 ** 6) == (max(values), -1)


def test_collapse(spark):
    texts = [None, "", "one two", "x " + "a b c\t" * 4 + "a end", "é é " * 6 + "é é " * 6]
    docs = spark.createDataFrame([(i % 2, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (0, [], ""), (1, [], ""), (0, [], "one two"), (1, [(1, 13, 3)], "x a b c end"),
        (0, [(0, 12, 1)], "é é")], key=str)
