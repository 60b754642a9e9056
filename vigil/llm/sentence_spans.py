"""Removes passages that appeared before, found by runs of whole sentences.

Every run of several consecutive sentences is hashed and met with all others of
the collection. The first occurrence of a repeated run stays; sentences covered
by any later one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from vigil.session import stored

BLANK, LINE_END, MARK, UNSPACED = 1, 2, 4, 8


def _kinds() -> np.ndarray:
    """What every character is, as bits of the above."""
    kinds = np.zeros(0x110000, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = BLANK
    kinds[0x0A] |= LINE_END
    # Scripts written without spaces, where each character counts as a word.
    for first, last in [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF),
                        (0x1A20, 0x1AAF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0xFE30, 0xFE4F),
                        (0xFF00, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF)]:
        kinds[first:last + 1] |= UNSPACED
    # Full stops, commas and the like of many scripts.
    kinds[[ord(c) for c in ".!?,…。．｡！？，、､﹐﹑﹒،؟۔।॥։།༎၊။።፣፧፨។៕᠂᠃"]] |= MARK
    return kinds


KINDS = _kinds()
# No sentence is longer, in words.
LONGEST = 8
DOCS_AT_ONCE = 1000
WORD_START = np.uint32(1 << 31)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _word_starts(kinds: np.ndarray, solid: np.ndarray) -> np.ndarray:
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    alone = kinds >= UNSPACED
    if alone.any():
        # A mark belongs to the word before it.
        starts[1:] |= (alone[1:] | alone[:-1]) & solid[1:] & (kinds[1:] & MARK == 0)
    return np.flatnonzero(starts)


def _least_words(letters: np.ndarray, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The word with the least hash of every ``LONGEST`` words in a row within one sentence."""
    hashes = np.add.reduceat(letters * letters * letters, words, dtype=np.uint32) * np.uint32(2654435761)
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(words), dtype=np.uint64)
    for step in (1, 2, 4):  # Least of two, four and then eight words.
        least = np.minimum(least[:-step], least[step:])
    ended = np.cumsum(ends) - ends
    within = ended[LONGEST - 1:] == ended[:len(least)]
    return (least[within] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first character of every word, and the first word of every sentence with an end after them.

    Sentences end after a word with a closing mark or comma and at a line's end.
    Long ones are also cut after the word with the least hash of every
    ``LONGEST`` in a row. So the words themselves decide, and a passage is cut
    alike wherever it stands, but for less than ``LONGEST`` words at its ends.
    """
    kinds = KINDS[codes]
    solid = kinds & BLANK == 0
    words = _word_starts(kinds, solid)
    if not len(words):
        return words, np.zeros(1, np.int64)
    # Marks count only where a word ends: before a blank or the next word.
    inner = solid[1:].copy()
    inner[words[words > 0] - 1] = False
    kinds[:-1][inner] = 0
    ends = np.bitwise_or.reduceat(kinds, words) & (MARK | LINE_END) > 0
    if len(words) >= LONGEST:
        ends[_least_words(codes * solid, words, ends)] = True
    ends[-1] = True
    return words, np.append(0, np.flatnonzero(ends) + 1)


def _runs(text: str, run_length: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's runs, two each, with their first sentences and the ones after their last."""
    codes = _codes(text)
    words, sentences = cut(codes)
    starts = np.arange(len(sentences) - 1)
    ends = np.maximum(starts + run_length, np.searchsorted(sentences, sentences[:-1] + min_words))
    starts, ends = starts[ends < len(sentences)], ends[ends < len(sentences)]
    # Only where words start is compared, so spacing makes no difference.
    letters = codes.copy()
    letters[words] |= WORD_START
    solid = KINDS[codes] & BLANK == 0
    before = 4 * np.append(0, np.cumsum(solid))[np.append(words, len(codes))[sentences]]
    data, digest = letters[solid].tobytes(), xxhash.xxh3_128_digest
    hashes = [digest(data[a:b]) for a, b in zip(before[starts].tolist(), before[ends].tolist())]
    return np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2), starts, ends


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [(t or b"").decode("utf-8", "replace") for t in batch["text"].to_pylist()]


def with_row_key(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row, with ``id`` and ``twin``, which tell different texts apart.

    ``id`` orders the documents; those without one come last. Where several rows
    share an id or have none, ``twin`` is a hash of the text, else zero.
    """
    rows = docs.select("doc_id", F.col("doc_id").cast("long").alias("id"),
                       F.col("text").cast("binary").alias("text"))
    shared = stored(rows.where("id is not null").groupBy("id").count().where("count > 1")
                    .select("id", F.lit(True).alias("shared")), "shared-ids")
    if shared.isEmpty():
        rows = rows.withColumn("shared", F.lit(False))
    else:
        rows = rows.join(shared, "id", "left")
    unclear = F.isnull("id") | F.coalesce("shared", F.lit(False))
    return rows.select("doc_id", "text", F.coalesce("id", F.lit(2 ** 63 - 1)).alias("id"),
                       F.when(unclear, F.xxhash64("text")).otherwise(0).alias("twin"))


def spans(docs: DataFrame, run_length: int, min_words: int) -> DataFrame:
    """Two hashes of each run, its document (id, twin) and which sentences it covers (at, end).

    ``docs`` comes from :func:`with_row_key`. A run has ``run_length`` sentences, or as many more as it takes to hold ``min_words`` words.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, DOCS_AT_ONCE) for k in range(0, batch.num_rows, DOCS_AT_ONCE)):
                found = [_runs(t, run_length, min_words) for t in _texts(part)]
                hashes, at, end = (np.concatenate(column) for column in zip(*found))
                counts = [len(starts) for _, starts, _ in found]
                ids, twins = (pa.array(np.repeat(part[key].to_numpy(), counts)) for key in ("id", "twin"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), ids, twins,
                     pa.array(at.astype(np.int32)), pa.array(end.astype(np.int32))],
                    names=["high", "low", "id", "twin", "at", "end"])

    return docs.select("id", "twin", "text").mapInArrow(
        rows, "high long, low long, id long, twin long, at int, end int")


def _without(text: str, starts: list[int], ends: list[int]) -> tuple[str, int, int]:
    """What remains of the text, its number of sentences and how many of them are covered."""
    words, sentences = cut(_codes(text))
    count = len(sentences) - 1
    if not starts or not count:
        return text, count, 0
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    bounds = [0, *words[sentences[1:-1]].tolist(), len(text)]
    return "".join([text[bounds[i]:bounds[i + 1]] for i in stay.tolist()]), count, count - len(stay)


def remove_repeated_passages(docs: DataFrame, run_length: int = 3,
                             min_words: int = 10) -> DataFrame:
    """One row per row of ``docs``: doc_id, text, n_sentences, n_removed.

    ``text`` is what remains. A run of ``run_length`` sentences that holds fewer
    than ``min_words`` words is lengthened by the following ones until it holds
    them, so short phrases are no passage but many short sentences in a row are.
    The first run is the one with the smallest doc_id, then the earliest in the
    text. Different texts that share a doc_id or have none are documents of their
    own, in the order of their hashes; rows alike in id and text count as one.
    Null texts come back empty; texts with fewer than ``run_length`` sentences
    or ``min_words`` words are left as they are; an empty table gives no rows;
    other columns are not read.
    """
    # What repeats grows with the collection, so it is always joined by shuffles.
    keyed = with_row_key(docs)
    found = spans(keyed, run_length, min_words)
    place = F.struct("id", "twin", "at")
    first = stored(found.groupBy("high", "low").agg(
        F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
        .select("high", "low", "first"), "first-spans")
    later = found.join(first.hint("merge"), ["high", "low"]).where(place > F.col("first"))
    gone = stored(later.groupBy("id", "twin").agg(F.collect_set(F.struct("at", "end")).alias("runs")),
                  "later-spans")

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [_without(t, starts, ends) for t, starts, ends in zip(
                _texts(batch), batch["starts"].to_pylist(), batch["ends"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([r[0] for r in rest], pa.string()),
                 pa.array([r[1] for r in rest], pa.int32()), pa.array([r[2] for r in rest], pa.int32())],
                names=["doc_id", "text", "n_sentences", "n_removed"])

    schema = T.StructType([docs.schema["doc_id"]]).add("text", "string").add(
        "n_sentences", "integer").add("n_removed", "integer")
    return keyed.join(gone.hint("merge"), ["id", "twin"], "left").select(
        "doc_id", "text", F.col("runs.at").alias("starts"), F.col("runs.end").alias("ends")).mapInArrow(
        remaining, schema)
