"""How unusual each operation is for its card, judged by the card's other operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.functions import parse_amount


LEAST_SPREAD = 0.05


def amount_anomaly_scores(located_fact: DataFrame) -> DataFrame:
    """Score every dated operation by its amount, hour and city against its card's history.

    The profile of a card is learned from all its other operations (leave
    one out): the mean and spread of the log amount, how often it operates
    in that hour of the day and how often in that city. Three parts:

    * ``amount_z``: distance of the log amount from the card's mean in
      standard deviations (NULL without an amount or two other amounts);
    * ``hour_rarity``: share of the card's other operations *not* in this hour;
    * ``place_rarity``: share of the card's other operations *not* in this city
      (a terminal without a known city counts as unseen).

    ``anomaly_score`` adds them, the amount part capped at 1 (three standard
    deviations), so it ranges from 0 to 3. A card with a single operation has
    no other history and scores NULL parts. Profiles are grouped aggregations
    joined back by card, so a card with a huge history is pre-aggregated in
    every task instead of being windowed in one.
    """
    rows = (located_fact.where(F.col("card_num").isNotNull()
                               & F.col("transaction_date").isNotNull())
            .select("transaction_id", "transaction_date", "card_num",
                    F.col("terminal_city").alias("city"),
                    parse_amount("amount").alias("amount_value"))
            .withColumn("_x", F.when(F.col("amount_value").isNotNull(), F.log1p(
                F.greatest(F.col("amount_value").cast("double"), F.lit(0.0)))))
            .withColumn("_hour", F.hour("transaction_date")))
    scored = rows.join(_profiles(rows), "card_num")
    has_x = F.col("_x").isNotNull().cast("double")
    n_other = F.col("_n") - 1
    nx = F.col("_nx") - has_x
    sx = F.col("_sx") - F.coalesce(F.col("_x"), F.lit(0.0))
    sxx = F.col("_sxx") - F.coalesce(F.col("_x") * F.col("_x"), F.lit(0.0))
    mean = F.try_divide(sx, nx)
    var = F.try_divide(sxx - nx * mean * mean, nx - 1)
    # A card that always pays the same has no spread; a twentieth (about 5 per
    # cent of the amount) then counts as one deviation, so an outlier still shows.
    std = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(LEAST_SPREAD))
    amount_z = F.when((nx >= 2) & F.col("_x").isNotNull(),
                      F.try_divide(F.abs(F.col("_x") - mean), std))
    hour_rarity = F.when(n_other > 0, 1 - F.try_divide(
        F.try_element_at("_hours", "_hour") - 1, n_other))
    same_city = F.coalesce(F.try_element_at("_cities", "city"), F.lit(1)) - 1
    place_rarity = F.when(n_other > 0, 1 - F.try_divide(same_city, n_other))
    out = scored.select(
        "transaction_id", "transaction_date", "card_num", "amount_value", "city",
        n_other.alias("history_ops"), amount_z.alias("amount_z"),
        hour_rarity.alias("hour_rarity"), place_rarity.alias("place_rarity"))
    return out.withColumn(
        "anomaly_score",
        F.least(F.coalesce(F.col("amount_z"), F.lit(0.0)) / 3, F.lit(1.0))
        + F.coalesce(F.col("hour_rarity"), F.lit(0.0)) + F.coalesce(F.col("place_rarity"), F.lit(0.0)))


def _profiles(rows: DataFrame) -> DataFrame:
    """One row per card: its counts and amount sums, and its operations per hour and per city.

    The hours and cities lie in maps (24 hours and the cities of a country at
    most), so that the operations meet all of a profile in a single join.
    """
    hours = (rows.groupBy("card_num", "_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_x").alias("_nx"),
        F.sum("_x").alias("_sx"), F.sum(F.col("_x") * F.col("_x")).alias("_sxx"))
        .groupBy("card_num").agg(
            F.map_from_entries(F.collect_list(F.struct("_hour", "_n"))).alias("_hours"),
            *[F.sum(c).alias(c) for c in ("_n", "_nx", "_sx", "_sxx")]))
    cities = (rows.where(F.col("city").isNotNull()).groupBy("card_num", "city")
              .agg(F.count(F.lit(1)).alias("_n")).groupBy("card_num")
              .agg(F.map_from_entries(F.collect_list(F.struct("city", "_n"))).alias("_cities")))
    return hours.join(cities, "card_num", "left")
