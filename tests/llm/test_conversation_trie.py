"""The tree of shared beginnings against plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(turns, branches):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(ts)] for c, ts in said.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv, base, head in branches:
        rebuilt = said.get(base, [])[:head] + said.get(conv, [])[head:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append(conv)
        ends[tuple(rebuilt)].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        leaves, saved = int(not children[path]), 0
        if path:
            saved = (len(members[path]) - 1) * len(path[-1][1].encode())
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p),
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
            for p, m in members.items()}


def both(spark, turns, branches):
    made = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    split = spark.createDataFrame(branches, "conv_id long, base_id long, head long")
    got = conversation_trie.prefix_trie(made.repartition(3), split)
    return [tuple(r) for r in got.collect()], plain_trie(turns, branches)


def made_up(seed, convs=40, longest=12):
    draw = random.Random(seed)
    turns = [(c, draw.choice([None, *range(9)]), draw.choice(["user", "bot", None]),
              draw.choice(["é", "b", None, "", "longer text"]))
             for c in range(convs) for _ in range(draw.randint(0, longest))]
    branches = [(c, draw.choice([c, c - c % 5, 99]), draw.randint(0, 8)) for c in range(convs)]
    return turns, branches


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    got, want = both(spark, *made_up(block))
    assert len(got) == len(want) and set(got) == want


def test_one_conversation_over_many_partitions(spark):
    turns = [(7, i, "user", str(i % 5)) for i in range(300)] + [(8, i, "user", str(i % 5)) for i in range(200)]
    got, want = both(spark, turns, [(7, 7, 0), (8, 7, 3)])
    assert len(got) == len(want) and set(got) == want


def test_no_conversations(spark):
    assert both(spark, [], [])[0] == []


def test_turns_of_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With a field this small, different turns meet until another base is tried."""
    tried = []
    same = conversation_trie._same_texts

    def watched(*args):
        tried.append(same(*args))
        return tried[-1]

    monkeypatch.setattr(conversation_trie, "PRIME", 1009)
    monkeypatch.setattr(conversation_trie, "_same_texts", watched)
    turns = [(c, 0, "user", f"text {c}") for c in range(30)]
    got, want = both(spark, turns, [(c, c, 0) for c in range(30)])
    assert set(got) == want and tried[-1]
