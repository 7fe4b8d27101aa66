"""Flatten and reject report on small hand-made extracts (all values invented)."""

from __future__ import annotations

from maintspend.operators.flatten import flatten_items, flatten_rejects
from tests.helpers import ts


def _base_tables():
    return dict(
        fleet_customers=[
            {"customer_sk": 1, "customer_code": 101, "short_name": None, "group_code": "G1", "segment": "S"},
            {"customer_sk": 2, "customer_code": 102, "short_name": "Beta", "group_code": "G2", "segment": "S"},
            {"customer_sk": 3, "customer_code": 103, "short_name": "Gamma", "group_code": "G3", "segment": "S"},
        ],
        # 101 allowed twice (repeat), 102 only inactive, 103 unlisted
        customer_allowlist=[
            {"customer_code": 101, "active": True}, {"customer_code": 101, "active": True},
            {"customer_code": 102, "active": False},
        ],
        workshops=[{"merchant_sk": 7, "short_name": None, "corporate_name": "Oficina SA",
                    "state_code": "MG", "city_name": "BH"}],
        maint_vehicles=[{"vehicle_sk": 9, "family_name": None, "state_code": None, "city_name": "X",
                         "model": "M"}],
        part_catalog=[{"part_sk": 1, "part_name": "Oil Filter", "part_group": "F"}],
        labor_catalog=[{"labor_sk": 1, "labor_name": "OIL CHANGE"}],
        web_users=[{"user_sk": 1, "user_name": "Scheduled Service Authorization"},
                   {"user_sk": 2, "user_name": "ana.silva"}],
        approval_history=[
            {"history_sk": 50, "step": 1, "is_last": False, "history_name": "first", "recorded_at": ts("2025-01-01")},
            {"history_sk": 50, "step": 2, "is_last": True, "history_name": "second", "recorded_at": ts("2025-01-02")},
            {"history_sk": 50, "step": 3, "is_last": True, "history_name": "third", "recorded_at": ts("2025-01-03")},
        ],
    )


def _order(sk, code, customer, updated, **kw):
    row = {"service_sk": sk, "order_code": code, "customer_sk": customer, "merchant_sk": 7,
           "vehicle_sk": 9, "maintenance_type_code": "M", "updated_at": ts(updated)}
    row.update(kw)
    return row


def _item(sk, service, code, extracted, **kw):
    row = {"item_sk": sk, "service_sk": service, "item_code": code, "part_sk": 1, "labor_sk": 1,
           "quoted_price": 100.0, "price_approved": 90.0, "part_price_approved": 60.0,
           "is_preventive": False, "transaction_ts": ts("2025-03-01 10:00"), "extracted_at": ts(extracted)}
    row.update(kw)
    return row


def test_current_versions_allow_list_and_columns(make_extracts):
    tables = _base_tables()
    tables["maint_services"] = [
        _order(10, "OS10", 1, "2025-03-01", approver_sk=None, first_approver_sk=1),
        # newer delivery of the same order: now approved by a person, with history
        _order(10, "OS10", 1, "2025-03-05", approver_sk=2, approval_ts=ts("2025-03-04"),
               approval_history_sk=50, first_approver_sk=1),
        _order(20, "OS20", 2, "2025-03-01"),   # customer only inactive on the list
        _order(30, "OS30", 3, "2025-03-01"),   # customer not on the list
    ]
    tables["maint_items"] = [
        _item(1, 10, "I1", "2025-03-02", price_approved=50.0),
        _item(1, 10, "I1", "2025-03-06"),                         # newer version wins
        _item(2, 10, "I2", "2025-03-02", part_sk=None, labor_sk=None, labor_price_approved=None,
              part_price_approved=None, is_preventive=True),
        _item(3, 10, "I3", "2025-03-02", cancellation_ts=ts("2025-03-03")),
        _item(4, 20, "I4", "2025-03-02"),
        _item(5, 30, "I5", "2025-03-02"),
        _item(6, 99, "I6", "2025-03-02"),                         # no order
    ]
    ex = make_extracts(**tables)
    rows = {r["item_id"]: r for r in flatten_items(ex).collect()}
    assert set(rows) == {"I1", "I2"}
    i1, i2 = rows["I1"], rows["I2"]
    assert i1["approved"] == 90.0 and i1["status"] == "APPROVED"
    assert i1["customer_name"] == "Cliente 101" and i1["customer_id"] == "101"
    assert i1["merchant"] == "Oficina SA" and i1["region_code"] == "MG" and i1["asset_family"] == "N/A"
    assert i1["log_message"] == "third"             # highest is_last step
    assert i1["labor_value"] == 30.0                # approved − part when labour is missing
    assert i1["approver"] == "ana.silva"
    assert i1["silent"] is True                     # first approver is the scheduled account
    assert i2["part"] == "SEM PEÇA" and i2["labor_type"] == "SEM MO" and i2["part_desc"] is None
    assert i2["labor_value"] == 0.0 and i2["kind"] == "PREVENTIVE"
    rejects = {r["item_sk"]: r["reason"] for r in flatten_rejects(ex).collect()}
    assert rejects == {3: "item_cancelled", 4: "not_allowed", 5: "not_allowed", 6: "no_order"}


def test_silent_when_no_approver_on_preventive(make_extracts):
    tables = _base_tables()
    tables["maint_services"] = [_order(10, "OS10", 1, "2025-03-01")]
    tables["maint_items"] = [_item(1, 10, "I1", "2025-03-02", is_preventive=True),
                             _item(2, 10, "I2", "2025-03-02", is_preventive=None)]
    rows = {r["item_id"]: r for r in flatten_items(make_extracts(**tables)).collect()}
    assert rows["I1"]["silent"] is True and rows["I1"]["approver"] == "SISTEMA (Automático)"
    assert rows["I2"]["kind"] == "CORRECTIVE" and rows["I2"]["silent"] is False
    assert rows["I1"]["log_message"] == "Aprovação Automática"
    assert rows["I1"]["status"] == "PENDING"
