"""SentencePiece encoding that keeps every piece's place in the original text.

A text is first normalised with the model's compiled character map, always
taking the longest prefix the map knows and noting which original bytes each
normalised byte came from. Pieces of the normalised text are then projected
back to byte spans of the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# A word with the spaces before it, or the spaces at the end.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORDS_REMEMBERED = 200_000
TEXTS_AT_ONCE = 64


def character_map(compiled: bytes) -> dict[str, str]:
    """Every prefix of a compiled character map with its replacement.

    The map is a double-array trie over UTF-8 bytes, preceded by its size and
    followed by the replacements, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
    texts = compiled[4 + size:]
    offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    found, todo = {}, [(offset(units[0]), b"")]
    while todo:
        base, key = todo.pop()
        for byte in range(256):
            at = base ^ byte
            if at >= len(units) or units[at] & 0x800000FF != byte or (byte == 0):
                continue
            child, prefix = at ^ offset(units[at]), key + bytes([byte])
            if units[at] & 0x100:
                begin = units[child] & 0x7FFFFFFF
                found[prefix.decode()] = texts[begin:texts.index(b"\0", begin)].decode()
            todo.append((child, prefix))
    return found


@dataclass
class Normalised:
    """Normalised text; ``origin[i]`` is the original byte where its byte i began.

    ``origin`` has one more entry, the original's length. None stands for a text
    whose bytes moved only by the leading space mark and spaces becoming marks.
    """

    text: str
    origin: np.ndarray


class PieceEncoder:
    """Encodes and decodes exactly as the sentencepiece library does."""

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec = model.normalizer_spec
        self.prefix = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces
        self.map = character_map(spec.precompiled_charsmap)
        longest_first = sorted(self.map, key=len, reverse=True)
        self.prefixes = re.compile("|".join(map(re.escape, longest_first))) if self.map else None
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        # The same pieces without a normaliser, for text that is normalised already.
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        pieces = [self.plain.id_to_piece(i) for i in range(self.plain.get_piece_size())]
        # Words are encoded on their own where no piece reaches over a word's end.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces) and (
            model.trainer_spec.model_type == model.trainer_spec.BPE)
        self.lengths = np.array([1 if self.plain.is_byte(i) else len(p.encode())
                                 for i, p in enumerate(pieces)], np.int64)
        self.unknown = self.plain.unk_id()
        self.word = lru_cache(WORDS_REMEMBERED)(self._word)

    def _word(self, unit: str) -> list[int]:
        return self.plain.encode(unit)

    def normalise(self, text: str) -> Normalised:
        """Normalise by longest prefix and record where each byte came from."""
        parts, origin, at, byte = [], [], 0, 0
        matches = self.prefixes.finditer(text) if self.prefixes else ()
        for match in matches:
            same = text[at:match.start()]
            size = len(same.encode())
            parts.append(same)
            origin.append(np.arange(byte, byte + size))
            byte += size
            new = self.map[match[0]]
            parts.append(new)
            origin.append(np.full(len(new.encode()), byte))
            byte += len(match[0].encode())
            at = match.end()
        rest = text[at:]
        parts.append(rest)
        size = len(rest.encode())
        origin.append(np.arange(byte, byte + size + 1))
        return self._spaces("".join(parts), np.concatenate(origin))

    def _spaces(self, text: str, origin: np.ndarray) -> Normalised:
        """Turn spaces into marks and, where the model asks for it, drop extra ones."""
        raw = np.frombuffer(text.encode(), np.uint8)
        blank = raw == 0x20
        if self.trim and len(raw):
            keep = ~(blank & np.concatenate(([True], blank[:-1])))
            last = np.flatnonzero(~blank)
            keep[last[-1] + 1 if len(last) else 0:] = False
            end = origin[-1:]
            raw, blank, origin = raw[keep], blank[keep], np.concatenate((origin[:-1][keep], end))
            text = raw.tobytes().decode()
        if not text:
            return Normalised("", origin[-1:])
        origin = np.repeat(origin, np.append(np.where(blank, 3, 1), 1))
        text = text.replace(" ", SPACE)
        if self.prefix:
            text, origin = SPACE + text, np.concatenate((np.repeat(origin[:1], 3), origin))
        return Normalised(text, origin)

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids of a text and the n + 1 original byte offsets between its pieces.

        Piece i covers the bytes from offset i to offset i + 1, so the spans
        join up to the whole text. The added leading mark covers no bytes.
        """
        normal = self.normalise(text)
        if self.by_word:
            ids: list[int] = []
            for unit in UNIT.findall(normal.text):
                ids += self.word(unit)
        else:
            ids = self.plain.encode(normal.text)
        lengths = self.lengths[ids] if ids else np.zeros(0, np.int64)
        if self.unknown in ids:
            proto = self.plain.encode(normal.text, out_type=str)
            lengths = np.array([self.lengths[i] if i != self.unknown else len(p.encode())
                                for i, p in zip(ids, proto)], np.int64)
        ends = np.concatenate(([0], np.cumsum(lengths)))
        offsets = normal.origin[np.minimum(ends, len(normal.origin) - 1)]
        if len(offsets) > 1:
            offsets[0] = 0
        return ids, offsets

    def decode(self, ids: list[int]) -> str:
        """The library's own decoding."""
        return self.library.decode(ids)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(model: bytes | str) -> PieceEncoder:
    """One encoder per model file and process."""
    if model not in _ENCODERS:
        _ENCODERS[model] = PieceEncoder(model)
    return _ENCODERS[model]


ENCODED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("offsets", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, offsets and decoded text of every row of ``docs``.

    ``offsets`` has the byte positions between pieces in the original UTF-8
    text: piece i covers offsets[i] to offsets[i + 1]. No begin or end ids are
    added. Null and empty texts have no ids and decode to the empty text; an
    empty table gives no rows; columns besides doc_id and text are not read.
    The model file must lie at ``model_path`` on every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                encoded = [own.encode(t or "") for t in part.column("text").to_pylist()]
                ids = [i for i, _ in encoded]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists([np.array(i, np.int32) for i in ids]),
                     _lists([o.astype(np.int32) for _, o in encoded]),
                     pa.array([own.decode(i) if i else "" for i in ids], pa.string())],
                    names=ENCODED.names)

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays as one Arrow list column."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
