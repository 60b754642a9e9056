"""Joins that spread their frequent keys give the rows of a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import as_bag
from vigil import jobs
from vigil.operators.skew import join_spread, most_frequent


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_plain_join(spark, how):
    keys = F.when(F.col("n") % 3 > 0, "hot").when(F.col("n") % 7 > 0, F.col("n").cast("string"))
    rows = spark.range(300).toDF("n").withColumn("k", keys)
    values = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("absent", 4), (None, 5)], "k string, v int")
    got = join_spread(rows, values, ["k"], ["n"], how, most_frequent(rows, ["k"], 2))
    want = rows.join(values, ["k"], how)
    assert got.columns == want.columns
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_hot_key_reaches_many_tasks(spark):
    rows = spark.range(4000).select(F.col("id").alias("n"), F.lit("card").alias("k"))
    values = spark.createDataFrame([("card", 1)], "k string, v int")
    before = {s: spark.conf.get(s) for s in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_spread(rows, values, ["k"], ["n"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(sizes) > 4 and max(sizes) < 2000


def test_rules_spread_busy_cards_and_terminals(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.fraud_blacklisted_passport, jobs.fraud_invalid_contract,
                    jobs.fraud_expired_passport, jobs.fraud_city_hop, jobs.city_daily_volume):
            plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
            joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "_salt" in line]
            assert len(joins) == 1, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
