"""Main text of web pages from a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks of text. Each block is
described by the tags around it and by its text; a model trained on labelled
pages decides with Viterbi's algorithm which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

# Elements that run within a line of text; any other begins a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = "script|style|template|noscript|svg|title|textarea|iframe"
# Elements that end an open one of the same kind.
SELF_CLOSING = frozenset("p li td th tr option dt dd".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + HIDDEN + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
SPACE = re.compile(r"[\x20\x09-\x0D]+")
LABEL = "data-main"


@dataclass
class Block:
    """Text of a leaf block, what is known of it and, in labelled pages, its label."""

    text: str
    features: list[str]
    main: bool


def blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order; character references are decoded."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    text: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        if text:
            plain = SPACE.sub(" ", unescape("".join(text))).strip(" ")
            if plain:
                out.append(Block(plain, _features(plain, linked, stack), any(x[2] for x in stack)))
            text.clear()
        linked = 0

    for match in TOKEN.finditer(html or ""):
        _, closing, tag, attributes, words = match.groups()
        if words is not None:
            text.append(words)
            if stack and any(x[0] == "a" for x in stack[-3:]):
                linked += len(words)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close_block()
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in SELF_CLOSING:
                _end_open(stack, tag)
            names = tuple(sorted({p for m in NAMES.finditer(attributes)
                                  for p in NAME_PART.findall(next(filter(None, m.groups()), "").lower())}))
            stack.append((tag, names, LABEL in attributes))
    close_block()
    return out


def _end_open(stack: list, tag: str) -> None:
    """Close an open ``tag`` with the inline elements left open in it."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i][0] == tag:
            del stack[i:]
            return
        if stack[i][0] not in INLINE:
            return


def _features(text: str, linked: int, stack: list) -> list[str]:
    around = {f"in {tag}" for tag, _, _ in stack if tag not in INLINE}
    around.update(f"named {name}" for _, names, _ in stack for name in names)
    own = next((tag for tag, _, _ in reversed(stack) if tag not in INLINE), "")
    out = sorted(around)
    out += [f"own {own}", f"length {min(len(text), 1000).bit_length()}",
            f"links {min(4 * linked // len(text), 4)}"]
    if text[-1] in ".!?":
        out.append("ends a sentence")
    if "©" in text[:3]:
        out.append("copyright")
    return out


@dataclass
class ChainModel:
    """Weights of features and of label changes; label 1 is main text."""

    index: dict[str, int]
    weights: np.ndarray
    change: np.ndarray

    def scores(self, page: list[Block]) -> np.ndarray:
        get = self.index.get
        return np.array([self.weights[[i for f in b.features if (i := get(f)) is not None]].sum(axis=0)
                         for b in page])

    def decode(self, page: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together (Viterbi)."""
        if not page:
            return []
        (stay0, to1), (to0, stay1) = self.change.tolist()
        rows = self.scores(page).tolist()
        a, b = rows[0]
        back = []
        for x, y in rows[1:]:
            from1_a, from1_b = b + to0 > a + stay0, b + stay1 > a + to1
            back.append((from1_a, from1_b))
            a, b = (x + (b + to0 if from1_a else a + stay0), y + (b + stay1 if from1_b else a + to1))
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def text(self, html: str | None) -> str:
        """The main text of a page; blocks are joined by one space."""
        page = blocks(html)
        return " ".join(b.text for b, main in zip(page, self.decode(page)) if main)


def train(pages: list[str], rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> ChainModel:
    """Fit the model to pages whose main elements carry the attribute ``data-main``.

    Maximises the conditional likelihood of all labels with Adam. The pages are
    a bounded sample that the caller chooses; no pages give a model without
    knowledge, which finds no main text.
    """
    read = [b for b in map(blocks, pages) if b]
    index = {f: i for i, f in enumerate(sorted({f for p in read for b in p for f in b.features}))}
    model = ChainModel(index, np.zeros((len(index), 2)), np.zeros((2, 2)))
    if not read:
        return model
    longest = max(map(len, read))
    active = np.zeros((len(read), longest), bool)
    truth = np.zeros((len(read), longest), int)
    matrix = np.zeros((len(read), longest, len(index)), np.float32)
    for i, page in enumerate(read):
        active[i, :len(page)] = True
        truth[i, :len(page)] = [b.main for b in page]
        for k, block in enumerate(page):
            matrix[i, k, [index[f] for f in block.features]] = 1
    flat = matrix[active]
    right = np.eye(2)[truth]
    both = active[:, 1:]
    seen = np.einsum("pti,ptj,pt->ij", right[:, :-1], right[:, 1:], both)
    moments = [np.zeros_like(w) for w in (model.weights, model.change) for _ in range(2)]
    for step in range(1, rounds + 1):
        score = np.zeros((*active.shape, 2))
        score[active] = flat @ model.weights
        single, pairs = _expected(score, model.change, active)
        slopes = (flat.T @ (right - single)[active] / len(read) - decay * model.weights,
                  (seen - pairs) / len(read))
        for k, (weights, slope) in enumerate(zip((model.weights, model.change), slopes)):
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * slope
            moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * slope ** 2
            weights += rate * (moments[2 * k] / (1 - 0.9 ** step)) / (
                np.sqrt(moments[2 * k + 1] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _expected(score: np.ndarray, change: np.ndarray, active: np.ndarray):
    """Label probabilities of each block and expected label changes (forward-backward)."""
    ahead, behind = score.copy(), np.zeros_like(score)
    for t in range(1, score.shape[1]):
        step = np.logaddexp(*(ahead[:, t - 1, i, None] + change[i] for i in (0, 1)))
        ahead[:, t] = np.where(active[:, t, None], step + score[:, t], ahead[:, t - 1])
    for t in range(score.shape[1] - 2, -1, -1):
        after = behind[:, t + 1] + score[:, t + 1]
        step = np.logaddexp(*(after[:, j, None] + change[:, j] for j in (0, 1)))
        behind[:, t] = np.where(active[:, t + 1, None], step, 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    single = np.exp(ahead + behind - total[:, None, None]) * active[:, :, None]
    pairs = np.exp(ahead[:, :-1, :, None] + change + (score + behind)[:, 1:, None, :]
                   - total[:, None, None, None]) * active[:, 1:, None, None]
    return single, pairs.sum(axis=(0, 1))


def extract(pages: DataFrame, model: ChainModel) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    A null or empty page, or one without an article, has an empty text. Other
    columns are not read; an empty table gives no rows.
    """

    @F.pandas_udf(T.StringType())
    def main(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(model.text, na_action=None)

    return pages.select("page_id", "url", main(F.coalesce("html", F.lit(""))).alias("text")).select(
        "page_id", "url", "text", F.char_length("text").alias("n_chars"))
