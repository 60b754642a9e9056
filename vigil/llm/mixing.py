"""Mixes sources to target weights by budgeting down a tree.

The total budget of tokens flows from the root through domains and languages to
sources. What a branch cannot supply goes to its siblings first and only then
up to the siblings of its ancestors. Each source then gives the documents at
the front of a seeded order, going through its documents again where its share
asks for more than it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from vigil.session import stored

LEVELS = ("domain", "lang", "source")
DIGIT_BITS, DIGITS = 12, 3


def share_out(amount: float, weights: list[float], limits: list[float]) -> list[float]:
    """Split ``amount`` by weight, passing on what exceeds a limit to the others."""
    given, open_ = [0.0] * len(weights), [i for i, w in enumerate(weights) if w > 0]
    while open_ and amount > 0:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if amount * weights[i] / total >= limits[i]]
        if not full:
            for i in open_:
                given[i] = amount * weights[i] / total
            break
        for i in full:
            given[i] = limits[i]
            amount -= limits[i]
        open_ = [i for i in open_ if i not in full]
    return given


def budgets(supply: Mapping[tuple, int], weights: Mapping[tuple, float], total: float,
            max_epochs: float) -> dict[tuple, float]:
    """Tokens to take from each leaf of the tree.

    ``supply`` has the tokens of each leaf, a tuple of one name per level.
    ``weights`` may name any node by the start of such a tuple; a node without
    a weight counts 1 among its siblings. No leaf gives more than
    ``max_epochs`` times what it has.
    """
    # One walk from the leaves up gives every node's tokens and children.
    tokens: dict[tuple, int] = defaultdict(int)
    below: dict[tuple, set[tuple]] = defaultdict(set)
    for leaf, n in supply.items():
        tokens[leaf] += n
        for level in range(len(leaf)):
            tokens[leaf[:level]] += n
            below[leaf[:level]].add(leaf[:level + 1])

    out: dict[tuple, float] = {}
    depth = len(next(iter(supply), ()))
    todo = [((), min(total, max_epochs * tokens[()]))]
    while todo:
        node, amount = todo.pop()
        if len(node) == depth:
            out[node] = amount
            continue
        children = sorted(below[node])
        parts = share_out(amount, [weights.get(c, 1.0) for c in children],
                          [max_epochs * tokens[c] for c in children])
        todo += zip(children, parts)
    return {k: v for k, v in out.items() if k}


def _cut(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per leaf, where the seeded order reaches the wanted tokens.

    The order key is read digit by digit, like a radix search: each pass sums
    tokens by the next digit among the rows at the cut so far. However large a
    leaf is, a pass leaves at most 4096 sums of it. A leaf always has more than
    it is asked for here, since whole epochs are taken off before.
    """
    cut = wanted.select("leaf", "left", F.lit(0).cast("long").alias("prefix"))
    for level in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - level)
        digit = F.shiftright("place", shift)
        here = rows.join(F.broadcast(cut), "leaf").where(
            F.shiftright("place", shift + DIGIT_BITS) == F.col("prefix"))
        sums = here.groupBy("leaf", "left", digit.alias("next")).agg(F.sum("tokens").alias("tokens"))
        before = Window.partitionBy("leaf").orderBy("next")
        sums = sums.withColumn("sum", F.sum("tokens").over(before))
        passed = F.when(F.col("sum") > F.col("left"), F.struct(
            "next", (F.col("sum") - F.col("tokens")).alias("before")))
        cut = stored(sums.groupBy("leaf", "left").agg(F.min(passed).alias("cut")).select(
            "leaf", (F.col("left") - F.col("cut.before")).alias("left"),
            F.col("cut.next").alias("prefix")), "mixing-cut")
    return cut


def mix(docs: DataFrame, domain: Column, weights: Mapping[tuple, float], tokens: Column,
        total_share: float = 1.0, max_epochs: int = 2, seed: int = 1,
        max_leaves: int = 100_000) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, with an ``epoch`` column from 0 on.

    ``total_share`` is the budget as a share of all tokens there are. A source
    asked for 1.6 times its tokens gives each document once and the front of a
    second, newly ordered epoch. A document is taken when it fits whole into
    what is left of the budget at its place. Documents are ordered by hashes of
    id and text, so shared and missing ids do no harm; rows alike in both are
    taken or left together. The tree is worked out on the
    driver; more than ``max_leaves`` sources raise an error. Null names form
    their own branch, null texts have no tokens, a source without tokens gives nothing, an empty table gives no rows,
    and other columns come back as they were (one named epoch is replaced).
    """
    row_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    names = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in
                      (domain, F.col("lang"), F.col("source"))])
    counted = docs.select(names.alias("leaf"), tokens.cast("long").alias("tokens"),
                          row_hash.alias("id_hash"))
    sizes = stored(counted, "mixing-sizes")
    found = sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).limit(max_leaves + 1).collect()
    if len(found) > max_leaves:
        raise ValueError(f"more than {max_leaves} sources")
    supply = {tuple(r["leaf"]): r["tokens"] for r in found}
    share = budgets(supply, weights, total_share * sum(supply.values()), max_epochs)
    plan = [(list(leaf), int(amount // max(supply[leaf], 1)),
             int(amount - amount // max(supply[leaf], 1) * supply[leaf]))
            for leaf, amount in share.items()]
    spark = docs.sparkSession
    wanted = spark.createDataFrame(plan, "leaf array<string>, whole int, left long")
    place = lambda: F.shiftrightunsigned(F.xxhash64("id_hash", "whole"), 64 - DIGIT_BITS * DIGITS)
    ordered = sizes.join(F.broadcast(wanted.select("leaf", "whole")), "leaf").select(
        "leaf", "tokens", place().alias("place"))
    cut = _cut(ordered, wanted).select("leaf", "prefix")
    plan_rows = wanted.join(cut, "leaf", "left")

    inner = {"leaf": names, "id_hash": row_hash}
    row = docs.drop("epoch").columns
    held = docs.select(F.struct(*[docs[c] for c in row]).alias("row"),
                       *[c.alias(k) for k, c in inner.items()])
    chosen = held.join(F.broadcast(plan_rows), "leaf")
    last = F.when(place() < F.col("prefix"), F.array("whole")).otherwise(F.array().cast("array<int>"))
    whole = F.when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1)).otherwise(
        F.array().cast("array<int>"))
    return chosen.select("row", F.explode(F.concat(whole, last)).alias("epoch")).select(
        "row.*", "epoch")
