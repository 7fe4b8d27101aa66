"""Chart labels and series, period bounds, the data check and the kind split
(rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from maintspend.operators import catalog, presentation
from maintspend.operators.evolution import evolution
from maintspend.operators.filters import period_bounds
from tests.helpers import ts
from tests.test_rules import items_df


def _evo(spark, grain):
    rows = [{"order_id": "A", "item_id": "1", "tx_ts": ts("2025-09-03"), "quoted": 100.0, "approved": 90.0},
            {"order_id": "B", "item_id": "1", "kind": "PREVENTIVE", "tx_ts": ts("2025-10-15"),
             "quoted": 50.0, "approved": 50.0}]
    return evolution(items_df(spark, rows), grain)


def test_month_labels_and_series(spark):
    out = {r["bucket"]: r for r in presentation.chart_series(_evo(spark, "month"), "month").collect()}
    sep = out[dt.datetime(2025, 9, 1)]
    assert sep["x_label"] == "set 2025" and sep["period_text"] == "Setembro 2025"
    assert sep["volume"] == 100.0 and sep["orders"] == 1
    labels = presentation.with_bucket_labels(_evo(spark, "month")).collect()
    assert {r["quarter_label"] for r in labels} == {"Qtr 3", "Qtr 4"}


def test_week_and_biweekly_texts(spark):
    wk = {r["bucket"]: r for r in presentation.with_bucket_labels(_evo(spark, "week"), "week").collect()}
    first = wk[dt.datetime(2025, 9, 1)]
    assert first["x_label"] == "01/09" and first["period_text"] == "Sem. 01/09 a 07/09"
    bw = presentation.with_bucket_labels(_evo(spark, "biweekly"), "biweekly") \
        .filter(F.col("bucket") == F.lit(dt.datetime(2025, 9, 1))).first()
    assert bw["x_label"] == "01/09/25" and bw["period_text"] == "Qz. 01/09 a 15/09"


def test_last_buckets_oldest_first(spark):
    evo = _evo(spark, "week")
    assert [r["bucket"] for r in presentation.last_buckets(evo, 1).collect()] == [dt.datetime(2025, 10, 13)]


def test_period_bounds_data_check_and_split(spark):
    assert period_bounds(["2025-03", "bad", "2024-02"]) == (dt.date(2024, 2, 1), dt.date(2025, 3, 31))
    assert period_bounds(["x"]) is None
    df = items_df(spark, [{"order_id": "A", "item_id": "1"}, {"order_id": "B", "item_id": "1",
                                                              "kind": "PREVENTIVE"}])
    assert catalog.has_data(df) and not catalog.has_data(df.limit(0))
    corr, prev = catalog.split_kind(df)
    assert [r["order_id"] for r in corr.collect()] == ["A"]
    assert [r["order_id"] for r in prev.collect()] == ["B"]
