"""Comparison and repair of the stored items, and extracts delivered as text (values invented for the tests)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from maintspend.plans import queries, reconcile, sync
from maintspend.plans.instances import DEFAULT
from maintspend.session import checkpoint_dir
from maintspend.sources import read_extracts
from maintspend.sources.text_extract import lenient_timestamp
from tests.helpers import ts
from tests.test_rules import items_df


def test_differences(spark):
    same = {"order_id": "A", "item_id": "1", "approved": 5.0, "tx_ts": ts("2025-01-01")}
    lone = {"order_id": None, "item_id": "9", "approved": 2.0}
    stored = items_df(spark, [same, lone, {**same, "item_id": "2"}, {**same, "item_id": "3"}, {**same, "item_id": "3"},
                              {**same, "item_id": "4"}, {**same, "item_id": "4", "approved": 1.0, "part": None}])
    source = items_df(spark, [same, {**lone, "approved": None, "merchant": "M"}, {**same, "item_id": "3"}, {**same, "item_id": "4"},
                              {**same, "item_id": "5", "approved": 0.125}])
    got = {r.item_id: (r.state, r.changed, r.approved_diff) for r in reconcile.compare_items(stored, source).collect()}
    assert got == {"9": ("CHANGED", ["merchant", "approved"], -2.0), "2": ("EXTRA", [], -5.0), "3": ("CHANGED", [], -5.0),
                   "4": ("CHANGED", ["part", "approved"], -1.0), "5": ("MISSING", [], 0.13)}
    assert reconcile.compare_items(source, source).count() == 0


def test_repair_leaves_no_difference(spark, data_root):
    ex, store = read_extracts(spark, f"{data_root}/sf0.001"), queries.fresh_store(spark)
    store.replace_items(sync.fetch(ex, DEFAULT.as_of, [sync.LoadPart(1, "FULL", DEFAULT.previous_as_of.date())])
                        .withColumn("approved", F.when(F.col("tx_ts") < "2025-11-01", F.col("approved"))))
    found = reconcile.reconcile(ex, store, DEFAULT.as_of, 200)
    assert {r.state for r in found.select("state").distinct().collect()} == {"CHANGED", "MISSING"}
    assert reconcile.reconcile(ex, store, DEFAULT.as_of, 200).count() == 0
    assert store.read_table("savings_per_item").exceptAll(sync.savings_per_item(store.items())).count() == 0


def test_only_repeated_keys_are_shuffled_for_their_last_delivery(spark, make_extracts, monkeypatch):
    day = ts("2025-05-01")
    ex = make_extracts(
        customer_allowlist=[{"customer_code": 7, "active": True}], fleet_customers=[{"customer_sk": 1, "customer_code": 7}],
        maint_services=[{"service_sk": i, "order_code": code, "customer_sk": 1, "updated_at": day} for i, code in enumerate(["A", "A", "B", None])],
        maint_items=[{"item_sk": i, "service_sk": i % 4, "item_code": str(i // 4), "price_approved": float(i), "transaction_ts": day,
                      "extracted_at": day} for i in range(12)])
    parts = [sync.LoadPart(1, "FULL", day.date())]
    wanted = sorted(map(str, sync.fetch(ex, DEFAULT.as_of, parts).collect()))
    assert len(wanted) == 9
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for most in (sync.BROADCAST_KEYS, 0):
            monkeypatch.setattr(sync, "BROADCAST_KEYS", most)
            got = sync.stage_fetched(queries.fresh_store(spark), "items", ex, DEFAULT.as_of, parts)
            assert sorted(map(str, got.collect())) == wanted
            assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_lenient_timestamps(spark):
    read = {"2025-01-31": ts("2025-01-31"), " 2025-01-31T10:20:30 ": ts("2025-01-31 10:20:30"), "2025-01-31 10:20": ts("2025-01-31 10:20"),
            "2025-01-31 10:20:30.5": ts("2025-01-31 10:20:30.500000")}
    bad = ["2025-02-30", "2025-02-30 10:00:00", "2025-13-01", "2025-01-31 25:00:00", "2025", "2025-01", "31/01/2025", "N/D", "", " ", None,
           "2025-01-31 ", "2025-01-31x", "2025-01-31  10:00:00"]
    read["2025-01-31 "] = ts("2025-01-31")
    rows = spark.createDataFrame([(t,) for t in [*read, *bad]], "t string")
    got = {r.t: r.v for r in rows.select("t", lenient_timestamp(F.col("t")).alias("v")).collect()}
    assert got == {**dict.fromkeys(bad), **read}


def test_text_items_keep_unreadable_fields_as_text(spark):
    path = f"{checkpoint_dir(spark)}/text-{uuid.uuid4().hex}"
    rows = [("1", "2025-01-01", "7.5", "true"), ("2", " N/D", "7,5", ""), ("x", None, None, "maybe")]
    spark.createDataFrame(rows, "item_sk string, transaction_ts string, quoted_price string, is_preventive string") \
        .write.options(header=True, ignoreLeadingWhiteSpace=False).csv(path)
    store = queries.fresh_store(spark)
    got = sync.load_text_items(spark, path, store)
    assert {(r.item_sk, r.transaction_ts, r.quoted_price, r.is_preventive, *r.unreadable) for r in got.collect()} == {
        (1, ts("2025-01-01"), 7.5, True), (2, None, None, None, "quoted_price", "transaction_ts"),
        (None, None, None, None, "item_sk", "is_preventive")}
    rejects = store.read_table("unreadable_items").collect()
    assert {(r.item_sk, r.transaction_ts) for r in rejects} == {("2", " N/D"), ("x", None)}
