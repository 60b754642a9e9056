"""Clients linked through shared phone numbers or passports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.operators.components import connected_components


def _shared_attribute_edges(clients: DataFrame) -> DataFrame:
    """(client_id, attribute) for every phone or passport held by two or more clients."""
    phone = clients.where(F.col("phone").isNotNull()).select(
        "client_id", F.concat(F.lit("phone:"), F.col("phone")).alias("attr"))
    passport = clients.where(F.col("passport_num").isNotNull()).select(
        "client_id", F.concat(F.lit("passport:"), F.col("passport_num")).alias("attr"))
    edges = phone.unionByName(passport).where(F.col("client_id").isNotNull()).distinct()
    shared = edges.groupBy("attr").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return edges.join(shared.select("attr"), "attr", "left_semi")


def shared_identity_groups(clients: DataFrame) -> DataFrame:
    """Clients in groups of two or more linked by a shared phone or passport.

    ``group_id`` is the smallest client id of the group (by code point) and
    ``group_size`` its number of clients. Unlinked clients are absent.
    """
    held = _shared_attribute_edges(clients)
    first = held.groupBy("attr").agg(F.min("client_id").alias("first"))
    labels = (connected_components(held.join(first, "attr").select("client_id", "first"))
              .withColumnsRenamed({"node": "client_id", "component": "label"}))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("client_id", F.col("label").alias("group_id"), "group_size"))
