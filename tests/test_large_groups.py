"""Percentiles and savings of very frequent keys on hand-made rows (values invented for the tests)."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from maintspend.operators import pricing
from maintspend.operators.percentiles import exact_percentiles, value_range_of
from tests.helpers import rows_equal
from tests.test_rules import items_df


def test_exact_percentiles(spark):
    rng = random.Random(3)
    groups = {("a", 1): [round(rng.lognormvariate(4, 2), 2) for _ in range(3000)], ("a", None): [5.0] * 40, (None, None): [-3.5, 0.0, 1e12, -1e9],
              ("b", 2): [7.25], ("c", 2): [1.0, 2.0]}
    rows = [(*k, v) for k, values in groups.items() for v in values] + [("d", 1, None), ("a", 1, None)]
    table = spark.createDataFrame(rows, "g string, n2 int, v double").repartition(4)
    got = {(r.g, r.n2): (r.p0, r.p30, r.p50, r.p99, r.n) for r in exact_percentiles(
        table, ["g", "n2"], "v", {"p0": 0.0, "p30": 0.3, "p50": 0.5, "p99": 0.99}).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        assert np.allclose(got[k], [*np.percentile(values, [0, 30, 50, 99]), len(values)], rtol=1e-12)
    whole = exact_percentiles(table, [], "v", {"p": 0.5}).collect()
    assert [tuple(r) for r in whole] == [(np.median([v for values in groups.values() for v in values]), 3047)]
    assert exact_percentiles(table.limit(0), ["g"], "v", {"p": 0.5}).collect() == []


def test_ranges_never_fall(spark):
    rows = spark.range(-40_000, 40_000).select((F.col("id") / 100).alias("v")).select("v", value_range_of(F.col("v")).alias("r"))
    ranges = [r.r for r in rows.orderBy("v").collect()]
    assert ranges == sorted(ranges) and len(set(ranges)) > 2000


def test_benchmarks_of_large_groups_are_the_same(spark):
    rng = random.Random(4)
    items = items_df(spark, [{"order_id": str(i), "labor_type": rng.choice(["L", "M", None]), "asset_family": rng.choice(["X", None]),
                              "labor_value": rng.choice([0.0, 10.1, 20.25, 33.0]), "part_value": float(i % 7), "approved": i / 10} for i in range(300)])
    for bench in (pricing.ref_labor, pricing.ref_part, pricing.ref_total):
        plain, large = bench(items), bench(items, pricing.BenchmarkParams(large_groups=True))
        assert plain.columns == large.columns and plain.count() > 0
        assert rows_equal([tuple(r) for r in plain.collect()], [tuple(r) for r in large.collect()])


def test_only_large_groups_take_distributed_counts(spark, monkeypatch):
    monkeypatch.setattr(pricing, "LARGE_GROUP", 40)
    items = items_df(spark, [{"order_id": str(i), "part_desc": "P" if i % 3 else f"P{i % 4}", "part_value": float(i % 7)} for i in range(300)])
    plain, large = pricing.ref_part(items), pricing.ref_part(items, pricing.BenchmarkParams(large_groups=True))
    assert plain.count() == 5 and rows_equal([tuple(r) for r in plain.collect()], [tuple(r) for r in large.collect()])
    monkeypatch.setattr(pricing, "exact_percentiles", lambda rows, keys, *_: rows.groupBy(*keys).agg(
        F.lit(0.0).alias("median_part"), F.lit(0.0).alias("p70_part"), F.count("*").alias("n")))
    counted = pricing.ref_part(items, pricing.BenchmarkParams(large_groups=True))
    assert [r.part_desc for r in counted.filter("median_part = 0").collect()] == ["P"]


def test_a_frequent_key_is_split_where_benchmarks_are_not_broadcast(spark):
    items = spark.range(200_000).select(
        F.when(F.col("id") % 50 > 0, "Oil Filter").otherwise(F.concat(F.lit("P"), F.col("id") % 997)).alias("part_desc"), F.lit("V").alias("part_variant"),
        F.lit("SP").alias("region_code"), F.lit("LIGHT").alias("asset_family"), F.lit("L").alias("labor_type"), F.lit("APPROVED").alias("status"),
        F.lit(1.0).alias("labor_value"), (F.col("id") % 11).cast("double").alias("part_value"), F.lit(3.0).alias("quoted"), F.lit(2.0).alias("approved"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        saved = pricing.with_savings(items, pricing.ref_labor(items), pricing.ref_part(items)).select("part_desc", "sav_total")
        saved.write.format("noop").mode("overwrite").save()
        rows = saved.collect()
        plan = saved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 200_000 and "skew=true" in plan
