"""Terminals where card data may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.operators.temporal import falling_amount_streak


def terminal_compromise_rates(fact: DataFrame, minutes: int = 20) -> DataFrame:
    """Per terminal, the share of its cards that were attacked on a later day.

    A card is attacked on the day of its first success right after a larger
    failed attempt within ``minutes``. Only a first use of the terminal on an
    earlier day counts, so a terminal is not blamed for the attack itself.
    Operations without a card, terminal or time are left out.

    The fact is first cut down to one row per terminal and card, in part before
    the shuffle, so neither a busy terminal nor a busy card fills one task.
    """
    day = F.to_date("transaction_date")
    used = (fact.where(F.col("card_num").isNotNull() & F.col("terminal").isNotNull()
                       & F.col("transaction_date").isNotNull())
            .groupBy("terminal", "card_num").agg(F.min(day).alias("_first_use")))
    attacked = (falling_amount_streak(fact, 1, minutes)
                .groupBy("card_num").agg(F.min(day).alias("_attacked")))
    later = F.count(F.when(F.col("_first_use") < F.col("_attacked"), F.lit(1)))
    return (used.join(attacked, "card_num", "left").groupBy("terminal")
            .agg(F.count(F.lit(1)).alias("cards"), later.alias("attacked_later"))
            .withColumn("share", F.col("attacked_later") / F.col("cards")))
