"""Sync building blocks on hand-made rows (values invented for the tests): merge at
order grain, keep-last dedup, retention, load plan and windows, sync log and global numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from maintspend.operators.ranking import number_rows, page_rows
from maintspend.plans import sync
from tests.helpers import ts
from tests.test_rules import items_df


def _ids(df):
    return [(r["order_id"], r["item_id"], r["status"]) for r in df.collect()]


def test_merge_replaces_whole_orders_and_is_idempotent(spark):
    stored = items_df(spark, [
        {"order_id": "A", "item_id": "1", "status": "PENDING", "tx_ts": ts("2025-01-01")},
        {"order_id": "A", "item_id": "2", "status": "PENDING", "tx_ts": ts("2025-01-01")},
        {"order_id": "B", "item_id": "1", "status": "APPROVED", "tx_ts": ts("2025-01-01")},
        {"order_id": None, "item_id": "8", "status": "APPROVED", "tx_ts": ts("2025-01-01")},  # the same item without order
        {"order_id": None, "item_id": "9", "status": "APPROVED", "tx_ts": ts("2025-01-01")},
    ])
    staging = items_df(spark, [
        {"order_id": "A", "item_id": "1", "status": "APPROVED", "tx_ts": ts("2025-02-01")},  # item 2 vanished
        {"order_id": "C", "item_id": "1", "status": "PENDING", "tx_ts": ts("2025-02-01")},
        {"order_id": None, "item_id": "8", "status": "PENDING", "tx_ts": ts("2025-02-01")},
    ])
    once = sync.merge_orders(stored, staging)
    expected = [("A", "1", "APPROVED"), ("B", "1", "APPROVED"), ("C", "1", "PENDING"),
                (None, "8", "PENDING"), (None, "9", "APPROVED")]

    def key(t):
        return tuple((x is None, x or "") for x in t)

    assert sorted(_ids(once), key=key) == sorted(expected, key=key)
    twice = sync.merge_orders(once, staging)
    assert sorted(_ids(twice), key=key) == sorted(expected, key=key)


def test_merge_matches_columns_by_name(spark):
    stored = items_df(spark, [{"order_id": "A", "item_id": "1", "tx_ts": ts("2025-01-01")}]).drop("silent")
    staging = items_df(spark, [{"order_id": "B", "item_id": "1", "tx_ts": ts("2025-01-01"),
                                "silent": True}])
    staging = staging.select(*reversed(staging.columns)).withColumn("odometer", F.lit(12.5))
    out = sync.merge_orders(stored, staging)
    assert out.columns[-2:] == ["silent", "odometer"]
    rows = {r["order_id"]: r for r in out.collect()}
    assert rows["A"]["silent"] is None and rows["B"]["odometer"] == 12.5
    assert rows["B"]["kind"] == "CORRECTIVE"


def test_dedup_keep_last(spark):
    base = {"order_id": "A", "item_id": "1", "tx_ts": ts("2025-01-01")}
    df = items_df(spark, [dict(base, approved=1.0), dict(base, approved=2.0), dict(base, approved=3.0),
                          dict(base, approved=3.0), {"order_id": None, "item_id": "1", "approved": 4.0},
                          {"order_id": None, "item_id": "1", "approved": 5.0}])
    df = df.withColumn("extracted_at", F.when(F.col("approved") == 1.0, F.lit(ts("2025-02-01")))
                       .otherwise(F.lit(ts("2025-01-15")))) \
        .withColumn("item_sk", F.col("approved").cast("long"))
    out = {(r["order_id"], r["item_id"]): r["approved"] for r in sync.dedup_keep_last(df).collect()}
    assert out == {("A", "1"): 1.0, (None, "1"): 5.0}
    assert "item_sk" not in sync.dedup_keep_last(df).columns
    again = sync.dedup_keep_last(sync.dedup_keep_last(df).withColumn("item_sk", F.lit(1)))
    assert again.count() == 2


def test_dedup_drops_items_whose_last_delivery_is_cancelled(spark):
    rows = [("A", "1", ts("2025-01-01"), 1, False), ("A", "1", ts("2025-01-02"), 1, True),
            ("A", "2", ts("2025-01-01"), 2, True), ("A", "2", ts("2025-01-02"), 2, False),
            (None, "3", ts("2025-01-01"), 3, False), (None, "3", ts("2025-01-01"), 4, True)]
    df = spark.createDataFrame(rows, "order_id string, item_id string, extracted_at timestamp, item_sk long, item_cancelled boolean")
    assert [r.item_id for r in sync.dedup_keep_last(df).collect()] == ["2"]


def test_incremental_fetch_equals_a_filter_over_everything(spark, make_extracts):
    day = {n: ts(f"2025-05-{n:02}") for n in range(1, 29)}
    items = [  # item 1 moved out of the window, 2 into it, 3 to another order, 4 stayed out, 5 was cancelled
        (1, 10, day[20], day[20]), (1, 10, day[2], day[21]), (2, 10, day[2], day[5]), (2, 10, day[20], day[22]),
        (3, 10, day[20], day[20]), (3, 11, day[20], day[23]), (4, 11, day[2], day[9]), (5, 11, day[20], day[20]), (5, 11, day[20], day[24])]
    ex = make_extracts(
        maint_items=[{"item_sk": i, "item_code": str(i), "service_sk": o, "transaction_ts": t, "extracted_at": e,
                      "cancellation_ts": e if (i, e) == (5, day[24]) else None} for i, o, t, e in items],
        maint_services=[{"service_sk": o, "order_code": f"o{o}", "customer_sk": 1, "merchant_sk": 1, "updated_at": u, "approval_ts": a}
                        for o, u, a in ((10, day[1], None), (10, day[25], day[25]), (11, day[1], None))],
        fleet_customers=[{"customer_sk": 1, "customer_code": 5}], customer_allowlist=[{"customer_code": 5, "active": True}])
    parts = [sync.LoadPart(1, "GAP", dt.date(2025, 4, 1), dt.date(2025, 4, 3)), sync.LoadPart(2, "INCREMENTAL", dt.date(2025, 5, 10))]
    got = sync.fetch(ex, dt.datetime(2025, 6, 1), parts)
    assert {(r.order_id, r.item_id, r.status) for r in got.collect()} == {("o10", "2", "APPROVED"), ("o11", "3", "PENDING")}


def test_retention_keeps_undated_and_is_idempotent(spark):
    df = items_df(spark, [{"order_id": "A", "item_id": "1", "tx_ts": ts("2024-10-07 23:59")},
                          {"order_id": "B", "item_id": "1", "tx_ts": ts("2024-10-08")},
                          {"order_id": "C", "item_id": "1", "tx_ts": None}])
    once = sync.retention(df, dt.datetime(2026, 1, 1), 450)
    assert sorted(r["order_id"] for r in once.collect()) == ["B", "C"]
    assert once.count() == sync.retention(once, dt.datetime(2026, 1, 1), 450).count()


def test_plan_parts():
    as_of = dt.datetime(2026, 1, 1)
    assert sync.plan_parts(None, None, 0, as_of, 450) == [sync.LoadPart(1, "FULL", dt.date(2024, 10, 8))]
    gap = sync.plan_parts(dt.date(2025, 1, 1), dt.date(2025, 9, 30), 10, as_of, 450)
    assert [p.mode for p in gap] == ["GAP", "INCREMENTAL"]
    assert gap[0].date_to == dt.date(2025, 1, 1) and gap[1].date_from == dt.date(2025, 9, 30)
    inc = sync.plan_parts(dt.date(2024, 1, 1), dt.date(2025, 9, 30), 10, as_of, 450)
    assert [(p.part_no, p.mode) for p in inc] == [(1, "INCREMENTAL")]


def test_load_windows(spark):
    df = items_df(spark, [{"order_id": c, "item_id": "1", "tx_ts": t} for c, t in (
        ("A", ts("2025-09-30 23:59")), ("B", ts("2025-10-01")), ("C", None))])

    def got(df_):
        return sorted(r["order_id"] for r in df_.collect())

    assert got(sync.load_window(df, "incremental", watermark="2025-09-30")) == ["B"]
    assert got(sync.load_window(df, "gap", date_from="2025-09-30", date_to="2025-10-01")) == ["A"]
    with pytest.raises(ValueError):
        sync.load_window(df, "gap", date_from="2025-09-30", date_to="01/10/2025")


def test_sync_metadata_row(spark):
    df = items_df(spark, [{"order_id": "A", "item_id": "1", "tx_ts": ts("2025-12-30 08:15:00")}])
    row = sync.sync_metadata(df, dt.datetime(2026, 1, 1), "FULL").first()
    assert (row["status"], row["sync_type"], row["records"], row["watermark"]) == \
        ("SUCCESS", "FULL", 1, "2025-12-30 08:15:00")
    empty = sync.sync_metadata(df.limit(0), dt.datetime(2026, 1, 1), "INCREMENTAL").first()
    assert empty["records"] == 0 and empty["watermark"] == "2026-01-01"


def test_number_rows_matches_a_single_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    order = [F.col("a").desc(), F.col("b").asc()]
    got = [(r["row_no"], r["a"], r["b"]) for r in number_rows(df, order).collect()]
    expected = sorted(((r["a"], r["b"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, a, b) for i, (a, b) in enumerate(expected)]
    page = page_rows(df, order, 3, 10).collect()
    assert [r["position"] for r in page] == list(range(21, 31))
