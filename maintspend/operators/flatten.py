"""Flatten the item and order delivery logs into one row per service-order item.

Plan shape: the current order rows are enriched at order grain (customer,
allow-list, workshop, vehicle, approvers, last approval step), which keeps the
dimension joins on the smaller side; the current item rows get their part and
labour names and then meet the orders in one equi-join on ``service_sk``.
Small fixed dimensions are broadcast by Spark's size check
(``spark.sql.autoBroadcastJoinThreshold`` and AQE's runtime statistics); growing
ones (vehicles, approval steps) fall back to shuffle joins when they get large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import (
    AUTO_MESSAGE,
    DEFAULT_VARIANT,
    NO_LABOR,
    NO_MERCHANT,
    NO_PART,
    NO_REGION,
    PREVENTIVE,
    CORRECTIVE,
    SCHEDULED_ACCOUNT,
    SYSTEM_APPROVER,
)
from maintspend.operators.current import latest_per_key
from maintspend.sources.extracts import Extracts

# Columns of the flat item table, in order.
ITEM_COLUMNS = [
    "order_id", "item_id", "customer_id", "customer_name", "customer_group", "merchant",
    "region_code", "asset_family", "part_desc", "part_variant", "part", "labor_type",
    "kind", "status", "quoted", "approved", "part_value", "labor_value", "tx_ts",
    "approved_ts", "approver", "log_message", "silent",
]

# Extra columns that say which delivery a flat row came from.
LINEAGE_COLUMNS = ["item_sk", "service_sk", "extracted_at"]

# What the flatten reads of orders and items.
ORDER_FIELDS = [
    "service_sk", "order_code", "customer_sk", "vehicle_sk", "merchant_sk", "approver_sk",
    "first_approver_sk", "approval_history_sk", "manager_report", "approval_ts",
    "disapproval_ts", "cancellation_ts", "updated_at",
]

ITEM_FIELDS = [
    "item_sk", "service_sk", "item_code", "part_sk", "part_complement", "labor_sk",
    "quoted_price", "price_approved", "part_price_approved", "labor_price_approved",
    "is_preventive", "transaction_ts", "cancellation_ts", "extracted_at",
]


def current_orders(services: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Newest delivery of every order (by ``updated_at``), flatten columns and ``more`` only."""
    fields = list(dict.fromkeys([*ORDER_FIELDS, *more]))
    return latest_per_key(services.select(*fields), ["service_sk"], ["updated_at"])


def current_items(items: DataFrame) -> DataFrame:
    """Newest delivery of every item (by ``extracted_at``), flatten columns only."""
    return latest_per_key(items.select(*ITEM_FIELDS), ["item_sk"], ["extracted_at"])


def active_customer_codes(allowlist: DataFrame) -> DataFrame:
    """Distinct customer codes with at least one active allow-list row."""
    return allowlist.filter(F.col("active")).select("customer_code").distinct()


def last_approval_step(history: DataFrame) -> DataFrame:
    """Per approval history: the message of its final step (highest if several)."""
    last = history.filter(F.col("is_last")).select("history_sk", "step", "history_name")
    return latest_per_key(last, ["history_sk"], ["step"]).select(
        F.col("history_sk").alias("approval_history_sk"), "history_name"
    )


def order_status() -> Column:
    """Status of an order from its decision times."""
    return F.when(F.col("cancellation_ts").isNotNull(), "CANCELLED") \
        .when(F.col("disapproval_ts").isNotNull(), "REJECTED") \
        .when(F.col("approval_ts").isNotNull(), "APPROVED") \
        .otherwise("PENDING")


def order_context(orders: DataFrame, ex: Extracts, more: Sequence[str] = ()) -> DataFrame:
    """Current orders of allow-listed customers with every order-level attribute, and ``more`` columns of the orders."""
    # A semi join needs no distinct list: repeated allow-list rows match once.
    active = ex.allowlist.filter(F.col("active")).select("customer_code")
    customers = ex.customers.join(active, "customer_code", "left_semi").select(
        "customer_sk", "customer_code", F.col("short_name").alias("customer_short"), "group_code")
    workshops = ex.workshops.select(
        "merchant_sk", F.col("short_name").alias("ws_short"), "corporate_name",
        F.col("state_code").alias("ws_state"),
    )
    vehicles = ex.vehicles.select("vehicle_sk", "family_name", F.col("state_code").alias("v_state"))
    approvers = ex.users.select(F.col("user_sk").alias("approver_sk"),
                                F.col("user_name").alias("approver_name"))
    firsts = ex.users.select(F.col("user_sk").alias("first_approver_sk"),
                             F.col("user_name").alias("first_name"))
    # Many orders have no approval history; their order id takes the place of the missing
    # key, so that a shuffle spreads them instead of sending all to one task.
    history = last_approval_step(ex.history).withColumnRenamed("approval_history_sk", "_history_sk")
    own_history = F.col("approval_history_sk").isNotNull() \
        & (F.coalesce("approval_history_sk", "service_sk") == F.col("_history_sk"))
    o = (
        orders.join(customers, "customer_sk")
        .join(workshops, "merchant_sk", "left")
        .join(vehicles, "vehicle_sk", "left")
        .join(approvers, "approver_sk", "left")
        .join(firsts, "first_approver_sk", "left")
        .join(history, own_history, "left")
    )
    code = F.col("customer_code").cast("string")
    return o.select(
        "service_sk",
        F.col("order_code").alias("order_id"),
        code.alias("customer_id"),
        F.coalesce("customer_short", F.concat(F.lit("Cliente "), code)).alias("customer_name"),
        F.col("group_code").alias("customer_group"),
        F.coalesce("ws_short", "corporate_name", F.lit(NO_MERCHANT)).alias("merchant"),
        F.coalesce("v_state", "ws_state", F.lit(NO_REGION)).alias("region_code"),
        F.coalesce("family_name", F.lit(NO_REGION)).alias("asset_family"),
        order_status().alias("status"),
        F.col("approval_ts").alias("approved_ts"),
        F.coalesce("approver_name", F.lit(SYSTEM_APPROVER)).alias("approver"),
        F.coalesce("history_name", "manager_report", F.lit(AUTO_MESSAGE)).alias("log_message"),
        F.coalesce(F.col("first_name") == SCHEDULED_ACCOUNT, F.lit(False)).alias("_scheduled"),
        F.col("approver_name").isNull().alias("_no_approver"),
        *more,
    )


def flatten_items(ex: Extracts, lineage: bool = False, every_delivery: bool = False,
                  keep_cancelled: bool = False, order_columns: Sequence[str] = (),
                  orders: DataFrame | None = None) -> DataFrame:
    """One flat row per current item of an allow-listed customer's current order.

    Items cancelled at item level are dropped, or with ``keep_cancelled`` kept
    and marked in ``item_cancelled``. With ``every_delivery`` each item delivery
    is flattened (against the current orders) instead of the newest one only.
    With ``lineage`` the columns ``item_sk``, ``service_sk`` and ``extracted_at``
    are kept, with ``order_columns`` those columns of the current order.
    ``orders`` are the current orders with their context where a caller has prepared them.
    """
    items = ex.items.select(*ITEM_FIELDS) if every_delivery else current_items(ex.items)
    if not keep_cancelled:
        items = items.filter(F.col("cancellation_ts").isNull())
    parts = ex.parts.select("part_sk", "part_name")
    labors = ex.labors.select("labor_sk", "labor_name")
    it = items.join(parts, "part_sk", "left").join(labors, "labor_sk", "left")
    if orders is None:
        orders = order_context(current_orders(ex.services, order_columns), ex, order_columns)
    flat = it.join(orders, "service_sk")
    kind = F.when(F.col("is_preventive"), F.lit(PREVENTIVE)).otherwise(F.lit(CORRECTIVE))
    approved, part = F.col("price_approved"), F.col("part_price_approved")
    cols = [
        "order_id",
        F.col("item_code").alias("item_id"),
        "customer_id", "customer_name", "customer_group", "merchant", "region_code",
        "asset_family",
        F.col("part_name").alias("part_desc"),
        F.coalesce("part_complement", F.lit(DEFAULT_VARIANT)).alias("part_variant"),
        F.coalesce("part_name", F.lit(NO_PART)).alias("part"),
        F.coalesce("labor_name", F.lit(NO_LABOR)).alias("labor_type"),
        kind.alias("kind"),
        "status",
        F.col("quoted_price").alias("quoted"),
        approved.alias("approved"),
        part.alias("part_value"),
        F.coalesce("labor_price_approved", approved - part, F.lit(0.0)).alias("labor_value"),
        F.col("transaction_ts").alias("tx_ts"),
        "approved_ts", "approver", "log_message",
        (F.col("_scheduled") | (F.col("_no_approver") & (kind == PREVENTIVE))).alias("silent"),
    ]
    if lineage:
        cols += LINEAGE_COLUMNS
    cols += order_columns
    if keep_cancelled:
        cols.append(F.col("cancellation_ts").isNotNull().alias("item_cancelled"))
    return flat.select(*cols)


def flatten_rejects(ex: Extracts) -> DataFrame:
    """Current items that the flatten drops, with the first reason that applies.

    Reasons in order: 'no_order', 'no_customer', 'not_allowed', 'item_cancelled'.
    Together with ``flatten_items`` every current item is accounted for once.
    """
    items = current_items(ex.items).select("item_sk", "service_sk", "cancellation_ts")
    orders = current_orders(ex.services).select("service_sk", "customer_sk",
                                                F.lit(True).alias("_has_order"))
    customers = ex.customers.select("customer_sk", "customer_code",
                                    F.lit(True).alias("_has_customer"))
    allowed = active_customer_codes(ex.allowlist).withColumn("_allowed", F.lit(True))
    checked = (
        items.join(orders, "service_sk", "left")
        .join(customers, "customer_sk", "left")
        .join(allowed, "customer_code", "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("_has_customer").isNull(), "no_customer")
        .when(F.col("_allowed").isNull(), "not_allowed")
        .when(F.col("cancellation_ts").isNotNull(), "item_cancelled")
    )
    return checked.select("item_sk", "service_sk", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


_CURRENT_ITEMS_SQL = """(SELECT * FROM maint_items
      QUALIFY row_number() OVER (PARTITION BY item_sk ORDER BY extracted_at DESC) = 1)"""


_CURRENT_ORDERS_SQL = """(SELECT * FROM maint_services
      QUALIFY row_number() OVER (PARTITION BY service_sk ORDER BY updated_at DESC) = 1)"""


def current_items_sql(where: str) -> str:
    return f"""(SELECT * FROM maint_items WHERE {where}
      QUALIFY row_number() OVER (PARTITION BY item_sk ORDER BY extracted_at DESC) = 1)"""


def current_orders_sql(where: str) -> str:
    return f"""(SELECT * FROM maint_services WHERE {where}
      QUALIFY row_number() OVER (PARTITION BY service_sk ORDER BY updated_at DESC) = 1)"""


def _flatten_sql(item_source: str = _CURRENT_ITEMS_SQL, extra: str = "",
                 order_source: str = _CURRENT_ORDERS_SQL) -> str:
    """The flatten in DuckDB SQL over the raw extracts, items taken from
    ``item_source`` and orders from ``order_source``."""
    return f"""
SELECT
  o.order_code AS order_id,
  i.item_code AS item_id,
  CAST(c.customer_code AS VARCHAR) AS customer_id,
  COALESCE(c.short_name, 'Cliente ' || CAST(c.customer_code AS VARCHAR)) AS customer_name,
  c.group_code AS customer_group,
  COALESCE(w.short_name, w.corporate_name, 'Não Informado') AS merchant,
  COALESCE(v.state_code, w.state_code, 'N/A') AS region_code,
  COALESCE(v.family_name, 'N/A') AS asset_family,
  p.part_name AS part_desc,
  COALESCE(i.part_complement, 'GENERICA') AS part_variant,
  COALESCE(p.part_name, 'SEM PEÇA') AS part,
  COALESCE(l.labor_name, 'SEM MO') AS labor_type,
  CASE WHEN i.is_preventive THEN 'PREVENTIVE' ELSE 'CORRECTIVE' END AS kind,
  CASE WHEN o.cancellation_ts IS NOT NULL THEN 'CANCELLED'
       WHEN o.disapproval_ts IS NOT NULL THEN 'REJECTED'
       WHEN o.approval_ts IS NOT NULL THEN 'APPROVED' ELSE 'PENDING' END AS status,
  i.quoted_price AS quoted,
  i.price_approved AS approved,
  i.part_price_approved AS part_value,
  COALESCE(i.labor_price_approved, i.price_approved - i.part_price_approved, 0.0) AS labor_value,
  i.transaction_ts AS tx_ts,
  o.approval_ts AS approved_ts,
  COALESCE(ua.user_name, 'SISTEMA (Automático)') AS approver,
  COALESCE(h.history_name, o.manager_report, 'Aprovação Automática') AS log_message,
  (COALESCE(uf.user_name = 'Scheduled Service Authorization', FALSE)
   OR (ua.user_name IS NULL AND i.is_preventive IS TRUE)) AS silent{extra}
FROM {item_source} i
JOIN {order_source} o
  ON i.service_sk = o.service_sk
JOIN fleet_customers c ON o.customer_sk = c.customer_sk
LEFT JOIN workshops w ON o.merchant_sk = w.merchant_sk
LEFT JOIN maint_vehicles v ON o.vehicle_sk = v.vehicle_sk
LEFT JOIN part_catalog p ON i.part_sk = p.part_sk
LEFT JOIN labor_catalog l ON i.labor_sk = l.labor_sk
LEFT JOIN web_users ua ON o.approver_sk = ua.user_sk
LEFT JOIN web_users uf ON o.first_approver_sk = uf.user_sk
LEFT JOIN (SELECT history_sk, history_name FROM approval_history WHERE is_last
           QUALIFY row_number() OVER (PARTITION BY history_sk
                                      ORDER BY step DESC, history_name DESC) = 1) h
  ON o.approval_history_sk = h.history_sk
WHERE i.cancellation_ts IS NULL
  AND c.customer_code IN (SELECT customer_code FROM customer_allowlist WHERE active)
"""


# The flatten in DuckDB SQL, used to test the Spark job. Other test statements
# start with ``WITH items AS (<this>)``.
FLATTEN_ITEMS_SQL = _flatten_sql()

# Keep-last dedup over every delivery, in DuckDB SQL (for tests).
DEDUP_KEEP_LAST_SQL = f"""
WITH d AS ({_flatten_sql("(SELECT * REPLACE (CAST(NULL AS TIMESTAMP) AS cancellation_ts), cancellation_ts AS gone FROM maint_items)",
                         ", i.extracted_at, i.item_sk, i.gone")})
, last AS (SELECT * FROM d
           QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY extracted_at DESC, item_sk DESC) = 1)
SELECT * EXCLUDE (item_sk, gone) FROM last WHERE gone IS NULL
"""


def with_items(body: str) -> str:
    """Prefix a DuckDB query with the flat item table as the CTE ``items``."""
    return f"WITH items AS ({FLATTEN_ITEMS_SQL})\n{body}"


# DuckDB statement of the reject report, used in tests.
FLATTEN_REJECTS_SQL = """
WITH i AS (SELECT * FROM maint_items
           QUALIFY row_number() OVER (PARTITION BY item_sk ORDER BY extracted_at DESC) = 1)
, o AS (SELECT * FROM maint_services
        QUALIFY row_number() OVER (PARTITION BY service_sk ORDER BY updated_at DESC) = 1)
, r AS (
SELECT i.item_sk, i.service_sk,
       CASE WHEN o.service_sk IS NULL THEN 'no_order'
            WHEN c.customer_sk IS NULL THEN 'no_customer'
            WHEN c.customer_code NOT IN (SELECT customer_code FROM customer_allowlist WHERE active)
              THEN 'not_allowed'
            WHEN i.cancellation_ts IS NOT NULL THEN 'item_cancelled' END AS reason
FROM i LEFT JOIN o ON i.service_sk = o.service_sk
       LEFT JOIN fleet_customers c ON o.customer_sk = c.customer_sk)
SELECT * FROM r WHERE reason IS NOT NULL
"""
