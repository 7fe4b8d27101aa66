"""The stored tables: new columns, empty versions, retention, quarantine, exports and the sync's command line."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from maintspend import sync_job
from maintspend.operators import catalog, export, leak, review
from maintspend.plans import sync
from maintspend.plans.store import ItemStore
from maintspend.session import checkpoint_dir
from maintspend.sources import read_extracts
from tests.helpers import ts
from tests.test_rules import items_df


@pytest.fixture
def store(spark):
    name = f"store_{uuid.uuid4().hex}"
    return ItemStore(spark, name, f"{checkpoint_dir(spark)}/{name}")


def item(order, number, day="2025-03-05", **more):
    return {"order_id": order, "item_id": f"{order}-{number}", "tx_ts": ts(day), "approved": float(number), **more}


def test_merge_keeps_a_new_column(spark, store):
    store.replace_items(items_df(spark, [item("a", 1), item("b", 1, "2025-04-01")]))
    staged = items_df(spark, [item("b", 2, "2025-04-02")]).withColumn("odometer", F.lit(7.0))
    merged = sync.merge_into_store(store, staged)
    assert {(r.item_id, r.odometer) for r in merged.collect()} == {("a-1", None), ("b-2", 7.0)}
    later = sync.merge_into_store(store, items_df(spark, [item("c", 1)]))
    assert {(r.item_id, r.odometer) for r in later.collect()} == {("a-1", None), ("b-2", 7.0), ("c-1", None)}


def test_derived_tables_are_replaced(spark, store):
    first = spark.createDataFrame([(1,), (2,)], "n int")
    assert store.write_table("t", first).count() == 2
    assert store.write_table("t", first.limit(0)).collect() == [] and store.read_table("t").columns == ["n"]
    wider = store.write_table("t", first.withColumn("m", F.lit("x")))
    assert sorted(map(tuple, wider.collect())) == [(1, "x"), (2, "x")]
    with pytest.raises(ValueError):
        store.read_table("unknown")


def test_merge_rewrites_only_touched_months(spark, store):
    assert not store.has_items() and store.items().count() == 0
    store.replace_items(items_df(spark, [
        item("A", 1, "2025-01-05"), item("A", 2, "2025-02-05"),  # an order over two months
        item("B", 1, "2025-03-05"), item("C", 1, "2024-01-05"),  # C expires below
        {"order_id": "D", "item_id": "1"}]))
    assert store.months() == {"2024-01", "2025-01", "2025-02", "2025-03", "undated"}

    def files(*months):
        return set(store.items(months=months).inputFiles())
    untouched = files("2025-03", "undated")
    staging = items_df(spark, [item("A", 1, "2025-04-01", status="PENDING")])
    for _ in range(2):  # merging again changes nothing
        merged = sync.merge_into_store(store, staging, as_of=dt.datetime(2025, 12, 31), days=450)
        assert store.months() == {"2025-03", "2025-04", "undated"} and files("2025-03", "undated") == untouched
        assert {(r.order_id, r.item_id, r.status) for r in merged.collect()} == \
            {("A", "A-1", "PENDING"), ("B", "B-1", "APPROVED"), ("D", "1", "APPROVED")} and merged.count() == 3


def test_merge_after_a_failed_write_gives_the_same_table(spark, store, monkeypatch):
    store.replace_items(items_df(spark, [item("A", 1), item("A", 2, "2025-04-05"), item("B", 1, "2025-04-06")]))
    staging = items_df(spark, [item("A", 3)])
    # The new rows are written, but the run ends before the emptied month is dropped.
    plain = store.spark.sql
    def stopped(text, *args, **kwargs):
        if " DROP " in text:
            raise RuntimeError("stopped")
        return plain(text, *args, **kwargs)
    moved = items_df(spark, [item("B", 1, "2025-05-01")])
    monkeypatch.setattr(type(spark), "sql", lambda self, *args, **kwargs: stopped(*args, **kwargs))
    sync.merge_into_store(store, staging)
    with pytest.raises(RuntimeError):
        sync.merge_into_store(store, moved)
    monkeypatch.undo()
    merged = sync.merge_into_store(store, moved)
    assert {(r.item_id, str(r.tx_ts)[:7]) for r in merged.collect()} == {("A-3", "2025-03"), ("B-1", "2025-05")}
    assert merged.count() == 2 and store.months() == {"2025-03", "2025-05"}


def test_reads_a_time_range_from_its_months(spark, store):
    store.replace_items(items_df(spark, [item("A", 1, "2025-11-30"), item("B", 1, "2025-12-02"), {"order_id": "C"}]))
    recent = store.items(start=dt.datetime(2025, 12, 1))
    assert [r.order_id for r in recent.collect()] == ["B"]
    assert "tx_month" in recent._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]
    assert store.items(end=dt.datetime(2025, 12, 1)).count() == 1 and store.items().count() == 3


def test_retention_in_the_store(spark, store):
    days = ["2024-12-31", "2025-03-01", "2025-03-10", "2025-04-01"]
    store.replace_items(items_df(spark, [item(d, 1, d) for d in days] + [{"order_id": "undated"}]))
    kept = sync.expire_stored(store, dt.datetime(2025, 4, 4), 30)
    assert {r.order_id for r in kept.collect()} == {"2025-03-10", "2025-04-01", "undated"}


def test_large_order_is_listed_in_full(spark):
    items = items_df(spark, [item("big", i) for i in range(10_050)])
    order = spark.createDataFrame([("big",)], "order_id string")
    listed = leak.order_items(items, order)
    assert listed.agg(F.count("*"), F.max("row_no")).first()[:] == (10_050, 10_050)
    parts = spark.createDataFrame([("P",)], "part_name string")
    assert leak.order_preventive_items(items, order, parts).count() == 10_050


def test_export_writes_file_and_preview(spark):
    wide = export.export_wide(items_df(spark, [item("o", i) for i in range(40)]))
    folder = f"{checkpoint_dir(spark)}/export-{uuid.uuid4().hex}"
    rows = export.finish_export(export.export_selected(wide, ["approved", "order_id"]), folder)
    read = spark.read.option("header", True).csv(f"{folder}/file")
    assert rows.count() == read.count() == 40 and len(read.columns) == 3 and read.columns != rows.columns
    assert spark.read.option("header", True).csv(f"{folder}/preview").count() == export.PREVIEW_ROWS


def test_command_line_sync(spark, store, data_root):
    options = sync_job.parse_arguments(["in", "out"])
    assert (options.days, options.as_of) == (150, None)
    folder = os.path.join(data_root, "sf0.001")
    arguments = [folder, store.name, "--days", "60", "--as-of", "2026-01-01"]
    stored = sync_job.run(spark, sync_job.parse_arguments(arguments))
    assert stored.count() > 0 and stored.filter(F.col("tx_ts") < "2025-11-02").count() == 0
    rejects = sync.flatten_rejects(read_extracts(spark, folder))
    assert store.read_table("quarantine").count() == rejects.count() > 0


def test_months_of_a_range(spark):
    items = items_df(spark, [item("a", 1, "2025-01-31"), item("a", 2, "2025-03-01"), item("a", 3, "2025-03-31"), {}])
    def months(*dates):
        return sorted(map(tuple, catalog.range_months(items, *dates).collect()))
    assert months("2025-01-30T10:00", "2025-03-02") == [("2025-01", 1), ("2025-02", 0), ("2025-03", 2)]
    assert months("2025-03-09", "2025-03-02") == [("2025-03", 2)]
    assert months("2025-04-01", "2025-03-02") == months(None, "2025-03-02") == months("2025-13-01", "2025-03-02") == []


def test_review_turnaround(spark):
    rows = [item("a", i, approved_ts=ts(f"2025-03-05 0{h}:30:00")) for i, h in enumerate((1, 2, 4))]
    rows += [item("b", 1, approved_ts=ts("2025-03-06"), approver="SISTEMA (Automático)"), item("c", 1)]
    row = review.review_turnaround(items_df(spark, rows)).collect()
    assert [tuple(r) for r in row] == [(dt.date(2025, 3, 1), "ana", 3, 2.5, pytest.approx(4.1))]
