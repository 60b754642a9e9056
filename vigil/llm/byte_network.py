"""Text quality from a small convolutional network over raw bytes.

A document is cut into overlapping chunks that cover all of it. Learned
filters slide over each chunk's bytes; the strongest answer of each filter in
a chunk, and the largest and mean answers over all chunks, give one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

CHUNK, OVERLAP = 1024, 64
STEP = 4                    # bytes a filter moves at a time; it covers two steps
CHANNELS, FILTERS = 8, 16
BLOCK = 64                  # bytes over which repeats are averaged
REPEAT_BITS = 14
CHUNKS_AT_ONCE = 256


def held_out() -> Column:
    """True for the ids that take no part in training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts, zero-padded, and the text each belongs to."""
    rows, owner = [], []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(len(data) - OVERLAP, 1), CHUNK - OVERLAP):
            rows.append(data[at:at + CHUNK].ljust(CHUNK, b"\0"))
            owner.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, CHUNK), np.array(owner)


def repeats(data: np.ndarray) -> np.ndarray:
    """Share of positions in each block whose next eight bytes came earlier in the chunk."""
    n = len(data)
    padded = np.ascontiguousarray(np.pad(data, ((0, 0), (0, 8))))
    words = np.stack([padded[:, k:k + CHUNK].copy().view("<u8") for k in range(8)], axis=2)
    words = words.reshape(n, CHUNK)
    slots = (words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - REPEAT_BITS)
    slots = slots.astype(np.int64) + (np.arange(n) << REPEAT_BITS)[:, None]
    order = np.broadcast_to(np.arange(CHUNK, dtype=np.int16), slots.shape)
    first = np.zeros(n << REPEAT_BITS, np.int16)
    first[slots[:, ::-1].ravel()] = order[:, ::-1].ravel()
    again = (first[slots] < order) & (data != 0)
    return again.reshape(n, CHUNK // BLOCK, BLOCK).mean(axis=2, dtype=np.float32)


@dataclass
class ByteNetwork:
    """Weights of the network; ``probability`` applies it to whole texts."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def random(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        width = 2 * STEP * CHANNELS
        shapes = {"bytes": (256, CHANNELS), "filters": (width, FILTERS), "repeat": (FILTERS,),
                  "offset": (FILTERS,), "top": (2 * FILTERS,), "bias": (1,)}
        scale = {"bytes": 0.5, "filters": width ** -0.5, "repeat": 1.0, "top": 0.1}
        return cls({k: (draw.normal(size=s) * scale.get(k, 0)).astype(np.float32)
                    for k, s in shapes.items()})

    def answers(self, data: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of each filter in each chunk and where it was given."""
        w, half = self.weights, STEP * CHANNELS
        steps = w["bytes"][data].reshape(-1, half)
        both = steps @ np.hstack((w["filters"][:half], w["filters"][half:]))
        both = both.reshape(len(data), CHUNK // STEP, 2 * FILTERS)
        out = both[:, :-1, :FILTERS] + both[:, 1:, FILTERS:]
        seen = np.repeat(repeated, BLOCK // STEP, axis=1)[:, :-1, None]
        out += seen * w["repeat"]
        at = out.argmax(axis=1)
        return np.take_along_axis(out, at[:, None], 1)[:, 0] + w["offset"], at

    @staticmethod
    def combine(strongest: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest and mean chunk answers of each text, and chunks per text."""
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        counts = np.diff(np.append(begins, len(owner)))
        means = np.add.reduceat(strongest, begins) / counts[:, None]
        return np.hstack((np.maximum.reduceat(strongest, begins), means)), counts

    def probability(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality of each whole text."""
        if not texts:
            return np.zeros(0)
        data, owner = chunks(texts)
        strongest = np.concatenate([
            np.maximum(self.answers(part, repeats(part))[0], 0)
            for part in (data[k:k + CHUNKS_AT_ONCE] for k in range(0, len(data), CHUNKS_AT_ONCE))])
        pooled, _ = self.combine(strongest, owner)
        logit = pooled @ self.weights["top"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def gradient(self, data: np.ndarray, repeated: np.ndarray, owner: np.ndarray,
                 labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss; only the strongest positions carry any."""
        w, half = self.weights, STEP * CHANNELS
        raw, at = self.answers(data, repeated)
        strongest = np.maximum(raw, 0)
        pooled, counts = self.combine(strongest, owner)
        logit = np.clip(pooled @ w["top"] + w["bias"], -30, 30)
        error = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        text = np.repeat(np.arange(len(counts)), counts)
        is_top = strongest == pooled[text, :FILTERS]
        down = error[text, None] * (is_top * w["top"][:FILTERS]
                                    + w["top"][FILTERS:] / counts[text, None]) * (raw > 0)
        window = at[:, :, None] * STEP + np.arange(2 * STEP)
        under = data[np.arange(len(data))[:, None, None], window]
        inputs = w["bytes"][under].reshape(len(data), FILTERS, 2 * half)
        to_bytes = down[:, :, None] * w["filters"].T[None]
        of_bytes = np.zeros_like(w["bytes"])
        np.add.at(of_bytes, under.ravel(), to_bytes.reshape(-1, CHANNELS))
        seen = np.take_along_axis(np.repeat(repeated, BLOCK // STEP, axis=1), at, 1)
        return {"bytes": of_bytes, "filters": np.einsum("cf,cfi->if", down, inputs),
                "repeat": (down * seen).sum(0), "offset": down.sum(0),
                "top": error @ pooled, "bias": error.sum(keepdims=True)}


def fit(texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 32,
        rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train on labelled texts with Adam; the same input gives the same network."""
    network, draw = ByteNetwork.random(seed), np.random.default_rng(seed)
    cut = [chunks([t])[0] for t in texts]
    repeated = [repeats(c) for c in cut]
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            owner = np.repeat(np.arange(len(rows)), [len(cut[i]) for i in rows])
            slope = network.gradient(np.concatenate([cut[i] for i in rows]),
                                     np.concatenate([repeated[i] for i in rows]),
                                     owner, labels[rows])
            step += 1
            now = rate * (1 - step / (total + 1))
            for name, g in slope.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                network.weights[name] -= now * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
    return network


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 600,
          max_bytes: int = 50_000) -> ByteNetwork:
    """Fit the network on a bounded sample of the labelled documents.

    Takes up to ``rows_per_label`` ids of each quality label by the order of
    their hash, and of these the texts of up to ``max_bytes`` bytes, so the
    driver holds a bounded amount. Scoring has no such bound.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null")
    chosen = [known.where(F.col("quality") == q).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label) for q in (0, 1)]
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(
        F.octet_length("text") <= max_bytes)
    rows = short.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(
        ["doc_id"]).orderBy("doc_id").toPandas()
    network = fit(rows["text"].tolist(), rows["quality"].to_numpy(np.float32))
    # Both labels weigh the same in training; put their true shares back.
    good, bad = (known.where(F.col("quality") == q).count() + 1 for q in (1, 0))
    trained = rows["quality"].sum() + 1, (rows["quality"] == 0).sum() + 1
    network.weights["bias"] += np.float32(np.log(good / bad) - np.log(trained[0] / trained[1]))
    return network


def score(docs: DataFrame, model: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    Null and empty texts are scored like a text without content. All columns
    are kept; ones already named score or predicted are replaced.
    """

    @F.pandas_udf(T.DoubleType())
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.probability(texts.iloc[k:k + 64].tolist())
                     for k in range(0, len(texts), 64)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", probability("text")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
