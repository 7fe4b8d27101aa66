"""Approximate queries within their stated error, and the advice text on hand-made keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from maintspend.plans import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_evolution_month_approx_within_five_percent(spark, folder):
    exact = {r["bucket"]: r for r in queries.evolution_month(spark, folder).collect()}
    approx = {r["bucket"]: r for r in queries.evolution_month_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for bucket, a in approx.items():
        e = exact[bucket]
        for col in ("orders_corr", "orders_prev", "orders_all", "silent_corr", "silent_prev"):
            assert abs(a[col] - e[col]) <= 0.05 * e[col] + 1e-9, (bucket, col)
        assert a["approved_corr"] == pytest.approx(e["approved_corr"])
        assert a["approved_prev"] == pytest.approx(e["approved_prev"])


def test_ref_labor_approx_rank_error(spark, folder):
    keys = ["labor_type", "region_code", "asset_family"]
    approx = {tuple(r[k] for k in keys): r for r in queries.ref_labor_approx(spark, folder).collect()}
    exact = {tuple(r[k] for k in keys): r for r in queries.ref_labor(spark, folder).collect()}
    assert set(approx) == set(exact)
    items = queries.flatten_items(spark, folder).filter(
        (F.col("labor_value") > 0) & F.col("labor_type").isNotNull() & (F.col("labor_type") != "N/A")
        & F.col("region_code").isNotNull())
    values = {}
    for r in items.select(*keys, "labor_value").collect():
        values.setdefault(tuple(r[k] for k in keys), []).append(r["labor_value"])
    for key, a in approx.items():
        group = sorted(values[key])
        n = len(group)
        assert a["n"] == exact[key]["n"] == n
        assert a["mean_labor"] == pytest.approx(exact[key]["mean_labor"])
        for col, p in (("median_labor", 0.5), ("p70_labor", 0.7)):
            assert a[col] in group
            ranks = [i + 1 for i, v in enumerate(group) if v == a[col]]
            assert min(abs(rank - p * n) for rank in ranks) <= max(1.0, 0.01 * n)
