"""Finds stretches of text that repeat with a period, and cuts them to one period.

A run is a longest stretch of words in which words ``q`` apart are equal, at least
two periods long. Runs come from the order of suffixes: taken by falling length
of their common beginning, neighbouring suffixes join their sets of places. Two
places that become neighbours within a joined set, no further apart than the
words they share, lie in a run of just that period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

RUNS = T.ArrayType(T.StructType().add("start", "long").add("length", "long").add("period", "long"))
CHUNK = 1000
ODD = np.int64(0x9E3779B97F4A7C15 - 2 ** 64)


class Places:
    """An ordered set of places, kept in short pieces so that a long one grows fast."""

    def __init__(self, place: int):
        self.size, self.pieces, self.firsts = 1, [[place]], [place]

    def __iter__(self) -> Iterator[int]:
        return (place for piece in self.pieces for place in piece)

    def around(self, place: int) -> tuple[int, int]:
        """The places before and after; -1 where there is none."""
        i = max(bisect(self.firsts, place) - 1, 0)
        piece = self.pieces[i]
        at = bisect(piece, place)
        before = piece[at - 1] if at else -1
        if at < len(piece):
            return before, piece[at]
        return before, self.firsts[i + 1] if i + 1 < len(self.firsts) else -1

    def add(self, place: int) -> None:
        i = max(bisect(self.firsts, place) - 1, 0)
        piece = self.pieces[i]
        insort(piece, place)
        self.size += 1
        if len(piece) > 2 * CHUNK:
            self.pieces[i:i + 1] = [piece[:CHUNK], piece[CHUNK:]]
            self.firsts.insert(i + 1, piece[CHUNK])
        self.firsts[i] = self.pieces[i][0]


def _repeated(codes: np.ndarray, width: int) -> np.ndarray:
    """Places of words that lie in a repeated string of ``width`` words (or one of equal hash)."""
    grams, size = len(codes) - width + 1, 1
    mixed = np.zeros(grams, np.int64)
    for i in range(width):
        mixed = (mixed + codes[i:i + grams] + 1) * ODD
        mixed ^= mixed >> 29
    order = np.argsort(mixed)
    same = np.diff(mixed[order]) == 0
    if not same.any():
        return np.array([], np.int64)
    edges = np.zeros(len(codes) + 1, np.int64)
    found = np.concatenate((order[1:][same], order[:-1][same]))
    np.add.at(edges, found, 1)
    np.add.at(edges, found + width, -1)
    return np.flatnonzero(np.cumsum(edges[:-1]))


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many codes each shares with the next.

    Places are ranked by their first 1, 2, 4, ... codes until all ranks differ.
    """
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        step, last = 1 << len(ranks) - 1, ranks[-1]
        after = np.zeros(n, np.int64)
        after[:n - step] = last[step:] + 1
        ranks.append(np.unique(last * (n + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((left < n) & (right < n))
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for moved in (left, right, shared):
            moved[same] += 1 << level
    return order, shared


def _neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Pairs that become neighbours in a set of places, with the codes they share.

    Sets join by falling number of shared codes, down to ``least``.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    root = list(range(len(order)))
    sets: dict[int, Places] = {}

    def top(place: int) -> int:
        while root[place] != place:
            root[place] = root[root[place]]
            place = root[place]
        return place

    for a, b, length in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        a, b = top(a), top(b)
        large, small = (sets.pop(p, None) or Places(p) for p in (a, b))
        if large.size < small.size:
            a, b, large, small = b, a, small, large
        members = list(small)
        for i, place in enumerate(members):
            before, after = large.around(place)
            if before > (members[i - 1] if i else -1):
                yield before, place, length
            if after >= 0 and (i + 1 == len(members) or after < members[i + 1]):
                yield place, after, length
        for place in members:
            large.add(place)
        root[b], sets[a] = a, large


def find_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run of ``least`` words or more."""
    width = max((least + 1) // 2, 1)
    if len(words) < max(least, 2):
        return []
    codes = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    places = _repeated(codes, width)
    if not len(places):
        return []
    # Only repeated strings can lie in a run. The words between them become
    # ends, each unlike any other, so that nothing is shared across a gap.
    gaps = np.flatnonzero(np.diff(places, append=len(codes) + 1) > 1) + 1
    kept = np.insert(codes[places], gaps, len(codes) + np.arange(len(gaps)))
    at = np.insert(places, gaps, -1).tolist()
    starts: dict[tuple[int, int], int] = {}
    for left, right, length in _neighbours(*_suffixes(kept), width):
        start, period = at[left], at[right] - at[left]
        if period <= length:
            run = period, at[right] + length
            starts[run] = min(start, starts.get(run, start))
    return sorted((start, end - start, period) for (period, end), start in starts.items()
                  if end - start >= least)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, without those after the first period of a run."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """doc_id, runs (by start, then period) and the collapsed text of every row of ``docs``.

    Words are parted by ASCII white space and counted from 0. Runs of fewer than
    ``least`` words do not count. A null text has no words; rows with the same or
    no doc_id are judged one by one; other columns are not read.
    """
    fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch["text"].cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(words, least)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(collapse(words, runs))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(pa.struct(fields))),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"]]).add("runs", RUNS).add("collapsed", "string")
    return docs.select("doc_id", "text").mapInArrow(search, schema)
