"""The tree of shared beginnings of conversations, some of which branch off others.

A branched conversation goes on from the first turns of another one. Its text is
never put together: every turn has a fingerprint of all turns up to it, and the
fingerprints of a branch follow from those of its two parts. Fingerprints are
polynomials over a prime field, so ``first + second`` is
``first * BASE ** len(second) + second``. Conversations with equal fingerprints
share a node; the turns behind every shared node are compared as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from vigil.operators.skew import join_spread
from vigil.session import stored

PRIME = 2 ** 127 - 1
BLOCK = 4096                  # turns of one conversation that a task sorts at once
CHUNK = 512                   # ids joined to one text before they are hashed
NO_IDS = hashlib.sha256(b"").hexdigest()
TURNS = ("part int, ref long, conv_id long, place long, print binary, n_bytes long, "
         "role string, text string")
PREFIX = "conv_id long, place long, print binary, ref long, n_bytes long"


def _base(seed: int) -> int:
    return int.from_bytes(hashlib.blake2b(b"base%d" % seed).digest(), "big") % PRIME


def _packed(values: list[int]) -> pa.Array:
    return pa.array([v.to_bytes(16, "big") for v in values], pa.binary())


def _number(value: bytes | None) -> int:
    return int.from_bytes(value or b"", "big")


def _ordered_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Turns in order, each with its place and fingerprint among its partition's turns."""
    base, key = _base(seed), b"%d" % seed

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        now, place, product = None, 0, 0
        for batch in batches:
            places, prints, sizes = [], [], []
            for conv, role, text in zip(batch["conv_id"].to_pylist(), batch["role"].to_pylist(),
                                        batch["text"].cast(pa.binary()).to_pylist()):
                if conv != now:
                    now, place, product = conv, 0, 0
                role = role.encode()
                turn = hashlib.blake2b(b"%d:" % len(role) + role + text, digest_size=16, key=key)
                place += 1
                product = (product * base + _number(turn.digest())) % PRIME
                places.append(place)
                prints.append(product)
                sizes.append(len(text))
            n = len(places)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()),
                 pa.array(range(part << 40 | row, (part << 40 | row) + n), pa.int64()),
                 batch["conv_id"], pa.array(places, pa.int64()), _packed(prints),
                 pa.array(sizes, pa.int64()), batch["role"], batch["text"]],
                names=["part", "ref", "conv_id", "place", "print", "n_bytes", "role", "text"])
            row += n

    first = F.col("turn").asc_nulls_first()
    return (turns.repartitionByRange("conv_id", first, "role", F.left("text", F.lit(32)))
            .sortWithinPartitions("conv_id", first, "role", "text").mapInArrow(walk, TURNS))


def _prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """Place and fingerprint of each turn within its whole conversation.

    A conversation may reach over several partitions. What came before a
    partition is put together from one row for each, all that is gathered here.
    """
    base, before = _base(seed), {}
    conv = place = product = None
    for r in turns.groupBy("part").agg(
            F.max(F.struct("conv_id", "place", "print")).alias("last")).orderBy("part").collect():
        before[r.part] = (conv, place, product)
        if r.last.conv_id == conv:
            product = (product * pow(base, r.last.place, PRIME) + _number(r.last.print)) % PRIME
            place += r.last.place
        else:
            conv, place, product = r.last.conv_id, r.last.place, _number(r.last.print)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, prints = batch["place"].to_pylist(), batch["print"].to_pylist()
            for i, (part, conv) in enumerate(zip(batch["part"].to_pylist(), batch["conv_id"].to_pylist())):
                earlier, length, product = before[part]
                if conv == earlier:
                    whole = (product * pow(base, places[i], PRIME) + _number(prints[i])) % PRIME
                    places[i], prints[i] = places[i] + length, whole.to_bytes(16, "big")
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(places, pa.int64()), pa.array(prints, pa.binary()),
                 batch["ref"], batch["n_bytes"]],
                names=["conv_id", "place", "print", "ref", "n_bytes"])

    return turns.select("part", "conv_id", "place", "print", "ref", "n_bytes").mapInArrow(go_on, PREFIX)


def _joints(prefixes: DataFrame, branches: DataFrame) -> DataFrame:
    """Per conversation: the turns it takes over, its length, and the fingerprints to swap.

    ``taken`` ends where the own turns go on; ``left_out`` is the fingerprint of
    the own turns that the taken ones replace.
    """
    longest = branches.agg(F.max("head")).first()[0] or 0
    begun = F.when(F.col("place") <= longest, F.struct("place", "print", "ref", "n_bytes"))
    known = stored(prefixes.groupBy("conv_id").agg(
        F.max("place").alias("n"), F.array_sort(F.collect_list(begun)).alias("begin")), "beginnings")
    own = branches.join(known, "conv_id", "left").select(
        "conv_id", "base_id", "head", F.coalesce("n", F.lit(0)).alias("n"),
        F.get("begin", F.col("head").cast("int") - 1)["print"].alias("left_out"))
    bases = known.select(F.col("conv_id").alias("base_id"), F.col("begin").alias("taken"))
    none = F.array().cast(bases.schema["taken"].dataType)
    joined = join_spread(own, bases, ["base_id"], ["conv_id"], "left").withColumn(
        "taken", F.slice(F.coalesce("taken", none), 1, F.col("head").cast("int")))
    return joined.select("conv_id", "head", "left_out", "taken", (
        F.size("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("length"))


def _paths(prefixes: DataFrame, joints: DataFrame, seed: int) -> DataFrame:
    """Every turn of every conversation as rebuilt: its depth and the fingerprint up to it."""
    base = _base(seed)
    columns = ["conv_id", "length", "depth", "print", "ref", "n_bytes"]
    roots = joints.select("conv_id", "length", F.lit(0).cast("long").alias("depth"),
                          F.lit(b"").alias("print"), F.lit(None).cast("long").alias("ref"),
                          F.lit(0).cast("long").alias("n_bytes"))
    heads = joints.select("conv_id", "length", F.explode("taken").alias("t")).select(
        "conv_id", "length", F.col("t.place").alias("depth"), "t.print", "t.ref", "t.n_bytes")
    swaps = joints.select("conv_id", "length", "head", "left_out", F.size("taken").alias("taken"),
                          F.try_element_at("taken", F.lit(-1))["print"].alias("before"))
    own = join_spread(prefixes, swaps, ["conv_id"], ["place"]).where("place > head")

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("place", "head", "print", "before", "left_out")))
            prints = [(_number(now) + (_number(before) - _number(left_out)) * pow(base, place - head, PRIME))
                      % PRIME for place, head, now, before, left_out in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["length"], batch["depth"], _packed(prints), batch["ref"],
                 batch["n_bytes"]], names=columns)

    own = own.withColumn("depth", F.col("place") - F.col("head") + F.col("taken")).mapInArrow(
        swap, "conv_id long, length long, depth long, print binary, ref long, n_bytes long")
    return roots.unionByName(heads).unionByName(own)


def _same_texts(nodes: DataFrame, turns: DataFrame) -> bool:
    """Whether the last turns behind each shared node are equal as text."""
    refs = nodes.where("copies").select("ref", "node", "depth").distinct()
    turn = F.struct("role", "text")
    return refs.join(turns.select("ref", "role", "text"), "ref").groupBy("node", "depth").agg(
        F.min(turn).alias("low"), F.max(turn).alias("high")).where("low != high").isEmpty()


def _with_sums(paths: DataFrame) -> DataFrame:
    """Rows with the node above, whether they begin the node below, and sums over later turns.

    A node belongs to its smallest conversation, so each counts once. Long
    conversations are cut into blocks, which also see one turn beyond each end.
    """
    depth, block = F.col("depth"), F.floor(F.col("depth") / BLOCK)
    own = F.col("conv_id") == F.col("node")
    copies = F.array(F.struct(block.alias("b"), F.lit(True).alias("core")),
                     F.when(depth % BLOCK == BLOCK - 1, F.struct((block + 1).alias("b"), F.lit(False).alias("core"))),
                     F.when((depth % BLOCK == 0) & (depth > 0),
                            F.struct((block - 1).alias("b"), F.lit(False).alias("core"))))
    saved = F.when(own, (F.col("n_convs") - 1) * F.col("n_bytes")).otherwise(0)
    rows = paths.select("conv_id", "depth", "node", "n_convs", "length", own.alias("own"), saved.alias("saved"),
                        (own & F.col("leaf")).cast("long").alias("leaves"),
                        F.explode(F.array_compact(copies)).alias("c")).select("*", "c.b", "c.core").drop("c")
    along = Window.partitionBy("conv_id", "b").orderBy("depth")
    rest = along.rowsBetween(0, Window.unboundedFollowing)
    sums = {c: F.sum(F.when(F.col("core"), F.col(c))).over(rest) for c in ("saved", "leaves")}
    rows = rows.select("conv_id", "b", "core", "depth", "node", "n_convs", "length", "own",
                       F.lag("node").over(along).alias("above"),
                       F.coalesce(F.lead("own").over(along), F.lit(False)).alias("begins"),
                       *[s.alias(c) for c, s in sums.items()]).where("core")
    # Only conversations longer than a block have later blocks to add.
    back = Window.partitionBy("conv_id").orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    later = rows.where((F.col("length") >= BLOCK) & (depth % BLOCK == 0)).select(
        "conv_id", "b", F.sum("saved").over(back).alias("saved_later"),
        F.sum("leaves").over(back).alias("leaves_later"))
    return rows.join(later, ["conv_id", "b"], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"{c}_later", F.lit(0)) for c in ("saved", "leaves")})


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end in each node, ascending and joined by commas.

    Ids are first joined to short texts in many tasks; only these reach the task
    that hashes a node, which reads them one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("node", "depth", "conv_id")))
            out = []
            for key, ids in groupby(rows, lambda r: r[:2]):
                ids = [r[2] for r in ids]
                out += [(*key, ids[i], ",".join(map(str, ids[i:i + CHUNK]))) for i in range(0, len(ids), CHUNK)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else
                                             [batch["node"], batch["depth"], batch["conv_id"], pa.array([], pa.string())],
                                             names=["node", "depth", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n, d, ids) for batch in batches for n, d, ids in zip(
            batch["node"].to_pylist(), batch["depth"].to_pylist(), batch["ids"].to_pylist()))
        done = []
        for (node, depth), parts in groupby(rows, lambda r: r[:2]):
            sha = hashlib.sha256(next(parts)[2].encode())
            for _, _, ids in parts:
                sha.update(b"," + ids.encode())
            done.append((node, depth, sha.hexdigest()))
            if len(done) == 10_000:
                yield _digests(done)
                done = []
        if done:
            yield _digests(done)

    key = ["node", "depth"]
    texts = (ends.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
             .mapInArrow(join, "node long, depth long, first long, ids string"))
    return texts.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(
        digest, "node long, depth long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                      names=["node", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, branches: DataFrame, seed: int = 0) -> DataFrame:
    """One row per distinct beginning of the conversations that ``branches`` lists.

    ``turns`` has conv_id, turn, role and text; turns go by number, those without one
    first, and equal numbers by role, then text. ``branches`` has one row per
    conversation: its conv_id, and base_id and head. It consists of the first
    ``head`` turns of ``base_id`` (all if there are fewer, none if there is no such
    conversation) and its own turns after its first ``head``.

    Nodes start with the root, which has no turns; an empty ``branches`` gives no
    rows. Returns conv_id (the smallest that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (bytes of text spared below and in the node when
    shared turns are kept once) and ends_sha256 (of the ids that end here).
    Null roles and texts are empty; turns without conv_id belong to none; other
    columns are not read.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    while True:
        texts = stored(_ordered_turns(turns, seed), "turns")
        prefixes = stored(_prefixes(texts, seed), "turn-prefixes")
        joints = stored(_joints(prefixes, branches), "branch-joints")
        paths = stored(_paths(prefixes, joints, seed), "conversation-paths")
        groups = paths.groupBy("depth", "print").agg(
            F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"),
            (F.max("length") == F.col("depth")).alias("leaf"),
            F.coalesce(F.min("ref") != F.max("ref"), F.lit(False)).alias("copies"))
        nodes = stored(join_spread(paths, groups, ["depth", "print"], ["conv_id"]), "trie-paths")
        if _same_texts(nodes, texts):
            break
        seed += 1            # two texts met in one fingerprint: take another base

    key = ["node", "depth"]
    own: Column = F.col("own")
    summed = _with_sums(nodes).groupBy(*key).agg(
        F.max(F.when(own, F.col("above"))).alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.sum(F.col("begins").cast("long")).alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    ends = _end_digests(nodes.where("depth = length").select(*key, "conv_id"))
    return summed.join(ends, key, "left").select(
        F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
