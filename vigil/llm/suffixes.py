"""Removes byte strings that an earlier document holds, by sorted suffixes.

A suffix array of every byte would be many times the size of the text. Here
only chosen suffixes are sorted: in each window of ``length`` bytes the one
whose leading bytes hash lowest. Equal windows choose the same suffix, so no
repeat is missed, and neighbouring windows mostly share theirs.

Splitters from a sample of documents cut the suffixes into ranges of their
leading bytes; each bucket sorts its own and compares neighbours. Suffixes at a
bucket's ends, which may go on in the next, are compared across the boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vigil.session import stored

LEAD = 16                       # leading bytes that choose and order suffixes
STRETCH = 1 << 20               # bytes hashed at a time
MIX, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BYTE_VALUES = np.random.default_rng(5).integers(0, 2 ** 64, 256, np.uint64)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# place: where a run begins (31 bits), its windows (8), and bits of the text (24)
# that tell texts with the same doc_id apart.
TEXT_BITS, WINDOW_BITS = 24, 8
START = TEXT_BITS + WINDOW_BITS
# mark: a hash of all bytes under the run (40 bits), then of those just before
# and just after the leading bytes (12 each).
SIDE_BITS = 12
WHOLE = 2 * SIDE_BITS
SUFFIX = "lead long, mark long, id long, place long"
REPEATED, PARTLY, OPEN = 1, 2, 3
# Suffixes are put in order by their leading bytes, but for the last bits: those come
# from the place, so that one very frequent string fills many buckets.
SALT_BITS = 20


@contextmanager
def _shuffles_cleaned(spark: SparkSession):
    """Let Spark delete each step's shuffle files when the step ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def _hashes(data: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all strings of each width, put together from doubled widths."""
    power, size, h = np.array([MIX2]), 1, BYTE_VALUES[data]
    out: dict[int, np.ndarray | None] = {w: None for w in widths}
    while size <= max(widths):
        for width in widths:
            if width & size:
                done = out[width]
                covered = width & (size - 1)
                n = len(data) - (covered + size) + 1
                out[width] = h[:n] if done is None else done[:n] * power + h[covered:covered + n]
        if 2 * size <= max(widths):
            h = h[:-size] * power + h[size:]
            power = power * power
        size *= 2
    return [_mixed(out[w]) for w in widths]


def _own_bits(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=3).digest(), "big")


def _stretches(ids: list[int], texts: list[bytes | None], length: int) -> Iterator[tuple]:
    """Texts joined, or long ones cut, into stretches of about ``STRETCH`` bytes.

    Cuts overlap so that every window lies whole in one stretch. Yields the
    bytes and, for each part, its offset, size, id, place bits and start in its text.
    """
    parts: list[tuple[bytes, int, int, int]] = []
    held = 0
    for doc, text in zip(ids, texts):
        if text is None or len(text) < length:
            continue
        own = _own_bits(text)
        for at in range(0, len(text) - length + 1, STRETCH):
            part = text[at:at + STRETCH + length - 1]
            parts.append((part, doc, own, at))
            held += len(part)
            if held >= STRETCH:
                yield _joined(parts)
                parts, held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int, int]]) -> tuple:
    texts, *numbers = zip(*parts)
    sizes = np.array([len(t) for t in texts], np.int64)
    return (np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes,
            *(np.array(n, np.int64) for n in numbers))


def _runs(data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, length: int) -> tuple:
    """Runs of windows that choose the same suffix: lead, mark, first window, windows, part.

    The leftmost of equally low suffixes is chosen, so equal windows agree on
    it wherever they lie.
    """
    lead, window = _hashes(data, (LEAD, length))
    reach = length - LEAD + 1
    low, size = lead >> np.uint64(32) << np.uint64(32) | np.arange(len(lead), dtype=np.uint64), 1
    while 2 * size <= reach:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(window)], low[reach - size:reach - size + len(window)])
    new = np.concatenate(([True], low[1:] != low[:-1]))
    ends = offsets + sizes - length + 1
    new[offsets] = True
    new[ends[ends < len(new)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(window)))
    part = np.searchsorted(offsets, starts, "right") - 1
    inside = starts < ends[part]
    starts, counts, part = starts[inside], counts[inside], part[inside]
    chosen = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = _mixed(window[starts] * MIX + window[starts + counts - 1] * MIX2 + counts.astype(np.uint64))
    # A window reaches at least this far to one side of its chosen leading bytes.
    near = min(LEAD, reach // 2)
    before = lead[np.maximum(chosen - near, 0)] >> np.uint64(64 - SIDE_BITS)
    after = lead[np.minimum(chosen + near, len(lead) - 1)] >> np.uint64(64 - SIDE_BITS)
    mark = whole >> np.uint64(WHOLE) << np.uint64(WHOLE) | before << np.uint64(SIDE_BITS) | after
    return lead[chosen], mark, starts, counts, part


def _sort_values(lead: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    salt = _mixed((place ^ doc).view(np.uint64)) >> np.uint64(64 - SALT_BITS)
    return (lead.view(np.uint64) >> np.uint64(SALT_BITS) << np.uint64(SALT_BITS) | salt).view(np.int64)


def _at_ends(lead: np.ndarray) -> np.ndarray:
    """Rows of a bucket whose leading bytes may also occur in a neighbouring bucket."""
    top = lead >> SALT_BITS
    return (top == top.min()) | (top == top.max())


def _suffix_rows(docs: DataFrame, length: int, splitters: np.ndarray | None = None) -> DataFrame:
    """One row per run; with ``splitters`` also its bucket, else only its sort value."""
    schema = "sort long" if splitters is None else f"{SUFFIX}, bucket int"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for data, offsets, sizes, ids, own, at in _stretches(
                    batch["id"].to_pylist(), texts, length):
                lead, mark, starts, counts, part = _runs(data, offsets, sizes, length)
                place = ((starts - offsets[part] + at[part]) << START) | (counts << TEXT_BITS) | own[part]
                sort = _sort_values(lead, ids[part], place)
                if splitters is None:
                    yield pa.RecordBatch.from_arrays([pa.array(sort)], names=["sort"])
                    continue
                bucket = np.searchsorted(splitters, sort, "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lead.view(np.int64)), pa.array(mark.view(np.int64)),
                     pa.array(ids[part]), pa.array(place), pa.array(bucket)],
                    names=["lead", "mark", "id", "place", "bucket"])

    return docs.select("id", "text").mapInArrow(rows, schema)


def _splitters(docs: DataFrame, length: int, bucket_rows: int, sampled_docs: int) -> np.ndarray:
    """Bounds of ranges that hold about ``bucket_rows`` suffixes each."""
    share = min(1.0, sampled_docs / max(docs.count(), 1))
    sample = stored(_suffix_rows(docs.sample(share, seed=11), length), "suffix-sample")
    buckets = int(sample.count() / share / bucket_rows) + 1
    if buckets == 1:
        return np.array([], np.int64)
    cuts = [i / buckets for i in range(1, buckets)]
    found = sample.agg(F.percentile_approx("sort", cuts, max(10_000, 20 * buckets))).first()[0]
    return np.unique(np.array(found or [], np.int64))


def _first_of(new: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the value at the start of its group."""
    return values[np.flatnonzero(new)][np.cumsum(new) - 1]


def _side_shared(lead: np.ndarray, side: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows whose leading bytes and neighbours on one side occur in several documents."""
    order = np.lexsort((doc, side, lead))
    lead, side, doc = lead[order], side[order], doc[order]
    new = np.concatenate(([True], (lead[1:] != lead[:-1]) | (side[1:] != side[:-1])))
    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
    out = np.empty(len(order), bool)
    out[order] = _first_of(new, doc) != doc[last][np.cumsum(new) - 1]
    return out


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket's suffixes and compare neighbours.

    REPEATED: an earlier document has the whole run; PARTLY: another shares the
    leading bytes and those on one side; OPEN: the group may go on in another bucket.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    lead, mark, doc, place = (rows[c].to_numpy() for c in ("lead", "mark", "id", "place"))
    del rows, held
    order = np.lexsort((doc, mark >> WHOLE, lead))
    lead, mark, doc, place = lead[order], mark[order], doc[order], place[order]
    whole = mark >> WHOLE
    new_lead = np.concatenate(([True], lead[1:] != lead[:-1]))
    new_whole = new_lead | np.concatenate(([True], whole[1:] != whole[:-1]))
    group = np.cumsum(new_lead) - 1
    state = np.where(doc > _first_of(new_whole, doc), REPEATED, 0)
    mixed = np.flatnonzero(np.bincount(group, new_whole)[group] > 1)
    if len(mixed):
        near = _side_shared(lead[mixed], mark[mixed] >> SIDE_BITS & (1 << SIDE_BITS) - 1, doc[mixed])
        near |= _side_shared(lead[mixed], mark[mixed] & (1 << SIDE_BITS) - 1, doc[mixed])
        near = mixed[near]
        state[near[state[near] == 0]] = PARTLY
    state[_at_ends(lead)] = OPEN
    keep = state > 0
    # What later steps do not read is left out, to keep the stored rows small.
    lead = np.where(state == REPEATED, 0, lead)[keep]
    mark = np.where(state == OPEN, mark, 0)[keep]
    yield pa.RecordBatch.from_arrays(
        [pa.array(lead), pa.array(mark), pa.array(doc[keep]), pa.array(place[keep]),
         pa.array(state[keep].astype(np.int32))], names=["lead", "mark", "id", "place", "state"])


def _compare_boundaries(open_rows: DataFrame) -> DataFrame:
    """The same comparison for groups that may lie in several buckets."""
    open_rows = open_rows.select("lead", F.shiftright("mark", WHOLE).alias("whole"), "id", "place")
    runs = open_rows.groupBy("lead", "whole").agg(F.min("id").alias("first"))
    kinds = runs.groupBy("lead").agg(F.count(F.lit(1)).alias("kinds"))
    known = stored(runs.join(kinds, "lead"), "suffix-boundaries")
    state = F.when(F.col("id") > F.col("first"), REPEATED).when(F.col("kinds") > 1, PARTLY).otherwise(0)
    return open_rows.join(known, ["lead", "whole"]).select(
        "lead", "id", "place", state.alias("state")).where("state > 0")


def _own_places(places: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First windows and numbers of windows of the places that belong to ``text``."""
    places = places[places & (1 << TEXT_BITS) - 1 == _own_bits(text)]
    return places >> START, places >> TEXT_BITS & (1 << WINDOW_BITS) - 1


def _run_bytes(docs: DataFrame, partly: DataFrame, length: int, splitters: np.ndarray) -> DataFrame:
    """The bytes under each of the runs, with the bucket of its suffix."""
    runs = partly.groupBy("id").agg(F.collect_list(F.struct("place", "lead")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()),
                                       batch["runs"]):
                text = text.as_py() or b""
                place, lead = (runs.values.field(f).to_numpy() for f in ("place", "lead"))
                own = place & (1 << TEXT_BITS) - 1 == _own_bits(text)
                place, lead = place[own], lead[own]
                starts, counts = _own_places(place, text)
                ids = np.full(len(place), doc, np.int64)
                bucket = np.searchsorted(splitters, _sort_values(lead, ids, place), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lead), pa.array(ids), pa.array(place),
                     pa.array([text[s:s + n + length - 1] for s, n in zip(starts, counts)], pa.binary()),
                     pa.array(bucket.astype(np.int32))],
                    names=["lead", "id", "place", "bytes", "bucket"])

    return docs.join(runs.hint("merge"), "id").select("id", "text", "runs").mapInArrow(
        cut, "lead long, id long, place long, bytes binary, bucket int")


def _windows(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Every window of the runs: two hashes of its bytes, lead, id and place."""
    place = batch["place"].to_numpy()
    counts = place >> TEXT_BITS & (1 << WINDOW_BITS) - 1
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    texts = batch["bytes"].to_pylist()
    sizes = counts + length - 1
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + step
    lead, window = _hashes(np.frombuffer(b"".join(texts), np.uint8), (LEAD, length))
    ends = lead[at] ^ lead[at + length - LEAD] * MIX
    start, own = place >> START, place & (1 << TEXT_BITS) - 1
    places = np.repeat(start, counts) + step << START | 1 << TEXT_BITS | np.repeat(own, counts)
    return (window[at].view(np.int64), ends.view(np.int64),
            np.repeat(batch["lead"].to_numpy(), counts), np.repeat(batch["id"].to_numpy(), counts), places)


def _repeated_windows(runs: DataFrame, buckets: int, length: int) -> DataFrame:
    """Single windows that an earlier document has, among runs shared in part."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_windows(b, length) for b in batches if b.num_rows]
        if not held:
            return
        window, ends, lead, doc, place = (np.concatenate(c) for c in zip(*held))
        del held
        order = np.lexsort((doc, ends, window))
        window, ends, lead, doc, place = (c[order] for c in (window, ends, lead, doc, place))
        new = np.concatenate(([True], (window[1:] != window[:-1]) | (ends[1:] != ends[:-1])))
        state = np.where(doc > _first_of(new, doc), REPEATED, 0)
        state[_at_ends(lead)] = OPEN
        keep = state > 0
        still_open = state[keep] == OPEN
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(still_open, window[keep], 0)), pa.array(np.where(still_open, ends[keep], 0)),
             pa.array(doc[keep]), pa.array(place[keep]), pa.array(state[keep].astype(np.int32))],
            names=["window", "ends", "id", "place", "state"])

    found = stored(runs.repartitionById(buckets, F.col("bucket")).drop("bucket").mapInArrow(
        compare, "window long, ends long, id long, place long, state int"), "suffix-windows")
    across = found.where(F.col("state") == OPEN)
    first = stored(across.groupBy("window", "ends").agg(
        F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
        .drop("last"), "suffix-first-windows")
    return found.where(F.col("state") == REPEATED).select("id", "place").unionByName(
        across.join(first, ["window", "ends"]).where("id > first").select("id", "place"))


def remove_repeated_bytes(docs: DataFrame, length: int = 50, bucket_rows: int = 1_000_000,
                          sampled_docs: int = 2_000) -> DataFrame:
    """doc_id, kept (bytes), n_bytes, n_removed and n_spans of every row of ``docs``.

    Removes every byte covered by a string of ``length`` bytes that also starts
    in a document with a smaller doc_id, judged on the texts as they came in.
    Strings never reach over the end of a text. What remains may cut through a
    character, so it is returned as bytes. Rows that share a doc_id do not count
    as earlier than one another; rows without one come after all others. Null
    texts are empty; an empty table gives no rows; other columns are not read.
    Strings are compared by at least 104 bits of hashes.

    Every suffix is sorted; ``sampled_docs`` only sets how even the buckets of
    about ``bucket_rows`` suffixes are.
    """
    if not LEAD < length < LEAD + (1 << WINDOW_BITS):
        raise ValueError(f"length must lie between {LEAD + 1} and {LEAD + (1 << WINDOW_BITS) - 1}")
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1))
                       .alias("id"), "text")
    with _shuffles_cleaned(spark):
        splitters = _splitters(docs, length, bucket_rows, sampled_docs)
        buckets = len(splitters) + 1
        suffixes = _suffix_rows(docs, length, splitters).repartitionById(buckets, F.col("bucket"))
        compared = stored(suffixes.drop("bucket").mapInArrow(_compare_bucket, SUFFIX + ", state int"), "suffixes")
        rest = stored(_compare_boundaries(compared.where(F.col("state") == OPEN)), "suffixes-open")
        shared = compared.where(F.col("state") < OPEN).drop("mark").unionByName(rest)
        partly = _run_bytes(docs, shared.where(F.col("state") == PARTLY), length, splitters)
        single = _repeated_windows(partly, buckets, length)
        covers = shared.where(F.col("state") == REPEATED).select("id", "place").unionByName(single)
        gone = stored(covers.groupBy("id").agg(F.collect_list("place").alias("places")),
                      "suffix-covers")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, places in zip(batch["text"].cast(pa.binary()), batch["places"]):
                text = text.as_py() or b""
                data = np.frombuffer(text, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if places.is_valid:
                    starts, counts = _own_places(places.values.to_numpy(), text)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts + length - 1, -1)
                removed = np.cumsum(edges[:-1]) > 0
                kept.append(data[~removed].tobytes())
                sizes.append(len(data))
                spans.append(int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
                 pa.array(spans, pa.int64())],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([docs.schema["doc_id"]]).add("kept", "binary").add("n_bytes", "long").add(
        "n_removed", "long").add("n_spans", "long")
    return docs.join(gone.hint("merge"), "id", "left").select(
        "doc_id", "text", "places").mapInArrow(cut, schema)
