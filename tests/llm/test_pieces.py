"""Encoding with byte offsets against the sentencepiece library itself."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st

from vigil.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no model")

# Made up for the test: spaces of all kinds, marks, control ids as text, rare letters.
ODD = ["", " ", "  ", " a", "a ", "a  b ", "▁x ▁", "\n\t a　b", "<s> </s><0x41>",
       "é́\U0001F600 ༀ", "x" * 500, "\x00 a\x00", "�"]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.sampled_from(ODD), st.text(),
                 st.text(alphabet=" ▁abéthe.,\n", max_size=60)))
def test_encodes_and_decodes_as_the_library(text):
    own = pieces.encoder(MODEL)
    ids, offsets = own.encode(text)
    assert ids == own.library.encode(text)
    data = text.encode()
    assert len(offsets) == len(ids) + 1 and all(a <= b for a, b in zip(offsets, offsets[1:]))
    assert b"".join(data[a:b] for a, b in zip(offsets, offsets[1:])) == data
    assert own.decode(ids) == own.library.decode(own.library.encode(text))


def test_character_map_normalises_by_longest_prefix():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(
        library.serialized_model_proto())
    own = pieces.PieceEncoder.__new__(pieces.PieceEncoder)
    own.map = pieces.character_map(model.normalizer_spec.precompiled_charsmap)
    own.prefixes = pieces.re.compile("|".join(
        map(pieces.re.escape, sorted(own.map, key=len, reverse=True))))
    own.trim = model.normalizer_spec.remove_extra_whitespaces
    own.prefix = model.normalizer_spec.add_dummy_prefix
    for text in ("ﬁne ①　x", "é ＡＢ", "ガバ", "plain"):
        normal = own.normalise(text)
        assert normal.text == library.normalize(text)
        assert len(normal.origin) == len(normal.text.encode()) + 1
        assert normal.origin[-1] == len(text.encode())
