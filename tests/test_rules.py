"""Business rules on hand-made rows: scores, colours, filters, approval channel,
pricing lookups and leakage (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from maintspend.operators import leak, pricing
from maintspend.operators.evolution import bucket_of, evolution, kpi_trend
from maintspend.operators.filters import ItemFilter, parse_day
from maintspend.plans.store import ITEM_SCHEMA
from tests.helpers import ts

ITEM_FIELDS = [f.name for f in ITEM_SCHEMA.fields]


def items_df(spark, rows):
    base = {"kind": "CORRECTIVE", "status": "APPROVED", "region_code": "SP", "asset_family": "LIGHT",
            "part": "P", "part_desc": "P", "part_variant": "V", "labor_type": "L", "silent": False,
            "approver": "ana", "log_message": "Manual review"}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in ITEM_FIELDS) for r in full], ITEM_SCHEMA)


def test_filters(spark):
    df = items_df(spark, [
        {"order_id": "A", "item_id": "1", "tx_ts": ts("2025-03-10"), "customer_name": "X", "asset_family": None},
        {"order_id": "B", "item_id": "1", "tx_ts": ts("2025-04-30 23:59"), "customer_name": "Y",
         "asset_family": "GENSET"},
        {"order_id": "C", "item_id": "1", "tx_ts": None, "customer_name": "X"},
    ])

    def ids(flt):
        return sorted(r["order_id"] for r in flt.apply(df).collect())

    assert ids(ItemFilter(periods=("2025-03", "bad", "2025-13"))) == ["A"]
    assert ids(ItemFilter(periods=())) == ["A", "B", "C"]
    assert ids(ItemFilter(customers=(" ", ""))) == []          # empty after cleaning: nothing
    assert ids(ItemFilter(customers=None)) == ["A", "B", "C"]  # absent: everything
    assert ids(ItemFilter(asset_type="VEHICLES")) == ["A", "C"]
    assert ids(ItemFilter(asset_type="EQUIPMENT")) == ["B"]
    assert ids(ItemFilter(date_from="2025-04-30", date_to="2025-04-30")) == ["B"]
    with pytest.raises(ValueError):
        parse_day("2025-4-30")


def test_benchmark_lookup_never_doubles(spark):
    # null and '' variants form separate benchmark groups but must match one item once
    rows = []
    for variant, values in ((None, [10.0, 20.0, 30.0]), ("", [100.0, 200.0, 300.0, 400.0])):
        for i, v in enumerate(values):
            rows.append({"order_id": f"O{variant}{i}", "item_id": "1", "part_variant": variant,
                         "part_value": v, "labor_value": 5.0, "approved": v + 5.0, "quoted": v + 5.0,
                         "tx_ts": ts("2025-01-01")})
    rows.append({"order_id": "Z", "item_id": "1", "part_variant": "", "part_value": 1.0,
                 "labor_value": 0.0, "approved": 1.0, "quoted": 1.0, "tx_ts": ts("2025-01-01")})
    df = items_df(spark, rows)
    bench = pricing.ref_part(df)
    assert bench.count() == 2
    sav = pricing.savings_per_item(df)
    assert sav.count() == len(rows)
    z = sav.filter(F.col("order_id") == "Z").first()
    assert z["median_part"] == 200.0 and z["sav_part"] == 199.0   # larger group wins


def test_min_samples_and_interpolation(spark):
    rows = [{"order_id": f"A{i}", "item_id": "1", "labor_type": "L1", "labor_value": v}
            for i, v in enumerate([10.0, 20.0, 40.0])]
    rows += [{"order_id": f"B{i}", "item_id": "1", "labor_type": "L2", "labor_value": v}
             for i, v in enumerate([10.0, 20.0])]
    out = pricing.ref_labor(items_df(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["median_labor"] == 20.0 and out[0]["p70_labor"] == pytest.approx(28.0)


def test_evolution_zero_denominators_and_kinds(spark):
    rows = [
        # a bucket with preventive rows only and nothing approved
        {"order_id": "P", "item_id": "1", "kind": "PREVENTIVE", "status": "PENDING",
         "tx_ts": ts("2025-01-05"), "approved": None, "quoted": None},
        # an order with both kinds and a null order id in the next month
        {"order_id": "M", "item_id": "1", "tx_ts": ts("2025-02-03"), "approved": 10.0, "quoted": 10.0},
        {"order_id": "M", "item_id": "2", "kind": "PREVENTIVE", "tx_ts": ts("2025-02-04"),
         "approved": 10.0, "quoted": 10.0, "silent": True},
        {"order_id": None, "item_id": "3", "tx_ts": ts("2025-02-05"), "approved": 5.0, "quoted": 5.0},
        {"order_id": "X", "item_id": "1", "tx_ts": ts("2025-02-06"), "status": "CANCELLED"},
    ]
    evo = {r["bucket"]: r for r in evolution(items_df(spark, rows), "month").collect()}
    jan, feb = evo[dt.datetime(2025, 1, 1)], evo[dt.datetime(2025, 2, 1)]
    assert jan["orders_prev"] == 1 and jan["orders_corr"] == 0 and jan["rate_all"] == 0.0
    assert jan["silent_rate_corr"] == 0.0 and jan["min_ts_corr"] is None
    assert feb["orders_corr"] == 1 and feb["orders_prev"] == 1 and feb["orders_all"] == 1
    assert feb["approved_corr"] == 15.0 and feb["silent_prev"] == 1
    assert feb["silent_rate_all"] == 0.5
    trend = kpi_trend(evolution(items_df(spark, rows[:1]), "month")).first()
    assert trend["trend_rate_all"] is None


def test_fortnight_buckets(spark):
    df = spark.createDataFrame([(ts("2024-01-14 23:59"),), (ts("2024-01-15"),), (ts("2023-12-31"),)],
                               "t timestamp")
    got = [r[0] for r in df.select(bucket_of("fortnight", F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15), dt.datetime(2023, 12, 18)]


def test_leak_null_order_and_months(spark):
    lp = spark.createDataFrame([("Oil Filter",), ("Air Filter",)], "part_name string")
    rows = [
        # leak: two listed parts, corrective only, in two months
        {"order_id": "L", "item_id": "1", "part_desc": "Oil Filter", "tx_ts": ts("2025-01-31")},
        {"order_id": "L", "item_id": "2", "part_desc": "Air Filter", "tx_ts": ts("2025-02-01")},
        # profile but has a preventive row: not a leak
        {"order_id": "P", "item_id": "1", "part_desc": "Oil Filter", "tx_ts": ts("2025-01-10")},
        {"order_id": "P", "item_id": "2", "part_desc": "Air Filter", "kind": "PREVENTIVE",
         "tx_ts": ts("2025-01-10")},
        # a preventive row without order id must not empty the result
        {"order_id": None, "item_id": "9", "part_desc": "Oil Filter", "kind": "PREVENTIVE",
         "tx_ts": ts("2025-01-10")},
        # case matters: ' oil filter' is not listed
        {"order_id": "C", "item_id": "1", "part_desc": "oil filter", "tx_ts": ts("2025-01-10")},
        {"order_id": "C", "item_id": "2", "part_desc": "Air Filter", "tx_ts": ts("2025-01-10")},
    ]
    df = items_df(spark, rows)
    scope = leak.scope_rows(df, lp)
    flags = leak.order_flags(scope)
    assert sorted(r["order_id"] for r in leak.leak_orders(flags).collect()) == ["L"]
    stats = leak.leak_stats(flags).first()
    assert (stats["profile_orders"], stats["leak_orders"], stats["leak_pct"]) == (2, 1, 50.0)
    monthly = {r["month"]: r for r in leak.leak_monthly(scope, dt.datetime(2026, 1, 1)).collect()}
    assert monthly["2025-02"]["leak_orders"] == 1 and monthly["2025-01"]["profile_orders"] == 2
