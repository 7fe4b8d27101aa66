"""Item versions, repeated repairs and overdue services on hand-made rows (values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from maintspend.operators import vehicles, versions
from tests.helpers import ts

ROW = "vehicle_sk long, service_sk long, merchant_sk long, kind string, status string, part_desc string, tx_ts timestamp, approved double"


def test_values_that_come_back_make_a_new_version(spark):
    price = {1: 5.0, 2: 5.0, 3: None, 4: 5.0, 5: 7.0}
    rows = [(1, ts(f"2025-01-0{d}"), 10, p, p, None) for d, p in price.items()] + [(1, ts("2025-01-02"), 10, 5.0, 5.0, None)]
    rows += [(2, ts("2025-01-01"), 10, 5.0, 5.0, None), (2, ts("2025-01-03"), 10, 5.0, 5.0, ts("2025-01-03"))]
    deliveries = spark.createDataFrame(rows[::-1], "item_sk long, extracted_at timestamp, service_sk long, quoted_price double, "
                                                   "price_approved double, cancellation_ts timestamp").repartition(3)
    got = versions.item_history(deliveries).collect()
    day = {d: ts(f"2025-01-0{d}") for d in range(1, 6)}
    assert {(r.item_sk, r.version, r.valid_from, r.valid_to, r.approved_change) for r in got} == {
        (1, 1, day[1], day[3], None), (1, 2, day[3], day[4], None), (1, 3, day[4], day[5], None), (1, 4, day[5], None, 2.0),
        (2, 1, day[1], day[3], None), (2, 2, day[3], None, 0.0)}


def items(spark, rows):
    return spark.createDataFrame([(v, o, m, k, s, p, ts(t) if t else None, a) for v, o, m, k, s, p, t, a in rows], ROW)


def test_repeat_repairs(spark):
    c, ok = "CORRECTIVE", "APPROVED"
    rows = [(1, 10, 5, c, ok, "Pump", "2025-01-01 23:00", 10.0), (1, 10, 5, c, ok, " pump ", "2025-01-02", 5.0),  # one repair
            (1, 11, 5, c, ok, "PUMP", "2025-04-01 01:00", None),  # 90 days after it
            (1, 12, 6, c, ok, "Pump", "2025-07-01", 1.0),  # 91 days
            (1, 13, 6, c, ok, "Pump", "2025-07-01", 1.0),  # same time: the order number decides
            (1, 14, 6, "PREVENTIVE", ok, "Pump", "2025-07-02", 1.0), (1, 15, 6, c, "PENDING", "Pump", "2025-07-02", 1.0),
            (None, 16, 6, c, ok, "Pump", "2025-07-02", 1.0), (1, 17, 6, c, ok, " ", "2025-07-02", 1.0), (1, 18, 6, c, ok, None, "2025-07-03", 1.0),
            (2, 19, 6, c, ok, "Pump", "2025-07-02", 1.0), (1, 20, 6, c, ok, "Belt", None, 1.0)]
    assert {tuple(r) for r in vehicles.repeat_repairs(items(spark, rows)).collect()} == {
        (1, "PUMP", 11, 10, 90, 0.0, True), (1, "PUMP", 13, 12, 0, 1.0, True)}
    assert vehicles.repeat_repairs(items(spark, rows), within_days=91).filter("service_sk = 12 AND NOT same_workshop").count() == 1


def test_scheduled_service_gaps(spark):
    c, p, ok = "CORRECTIVE", "PREVENTIVE", "APPROVED"
    rows = [(1, 10, 5, p, ok, "x", "2025-01-01", 1.0), (1, 11, 5, p, ok, "x", "2025-03-01 08:00", 1.0),
            (1, 11, 5, c, ok, "x", "2025-03-01 09:00", 50.0),  # the same day doesn't count
            (1, 12, 5, c, ok, "x", "2025-03-02", 20.0), (1, 12, 5, c, ok, "y", "2025-03-05", None), (1, 13, 5, c, ok, "x", "2025-02-01", 9.0),
            (2, 14, 5, c, ok, "x", "2025-02-01", 7.0), (3, 15, 5, p, ok, "x", "2025-12-31", 7.0), (4, 16, 5, c, "PENDING", "x", "2025-02-01", 7.0)]
    known = spark.createDataFrame([(1, "ABC"), (9, "ZZZ")], "vehicle_sk long, plate string")
    got = vehicles.scheduled_service_gaps(items(spark, rows), known, dt.datetime(2026, 1, 1))
    assert {tuple(r) for r in got.collect()} == {
        (1, "ABC", dt.date(2025, 3, 1), 306, 1, 20.0), (2, None, None, None, 1, 7.0), (3, None, dt.date(2025, 12, 31), 1, 0, 0.0)}
