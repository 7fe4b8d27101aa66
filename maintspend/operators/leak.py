"""Leakage: scheduled (preventive) work booked as corrective orders.

An order has a preventive profile when at least ``min_listed`` of its scope
rows carry a part from the preventive part list; it leaks when none of its
scope rows is PREVENTIVE. Both facts come from one ``groupBy(order_id)`` over
the scope rows (a single shuffle, combined map-side), instead of a profile
subquery anti-joined with a preventive subquery. A null order id never counts,
and it never empties the result the way ``NOT IN`` over a null would.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.functions.columns import (
    CORRECTIVE,
    PREVENTIVE,
    entity_or_unknown,
    not_cancelled,
    round_half_up,
    safe_ratio,
)
from maintspend.operators.filters import NO_FILTER, ItemFilter
from maintspend.operators.flatten import with_items
from maintspend.operators.ranking import newest_first, number_rows, top_rows
from maintspend.operators.refsets import bounded_broadcast



def scope_rows(items: DataFrame, leak_parts: DataFrame, flt: ItemFilter = NO_FILTER) -> DataFrame:
    """Dated, not-cancelled rows of both kinds under ``flt``, with a listed-part flag."""
    listed = bounded_broadcast(
        leak_parts.select(F.col("part_name").alias("part_desc")).distinct()
        .withColumn("_listed", F.lit(True)),
        "leak part list",
    )
    rows = flt.apply(items.filter(F.col("tx_ts").isNotNull() & not_cancelled(F.col("status"))))
    return rows.join(listed, "part_desc", "left").withColumn(
        "_listed", F.coalesce(F.col("_listed"), F.lit(False)))


def order_flags(scope: DataFrame, min_listed: int = 2) -> DataFrame:
    """Per non-null order of the scope: listed items, preventive flag, items, value,
    and whether it is a profile order and a leak."""
    per = scope.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if("_listed").alias("listed_items"),
        F.max(F.col("kind") == PREVENTIVE).alias("has_preventive"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(F.col("approved"), F.lit(0.0))).alias("value"),
    )
    return per.withColumn("is_profile", F.col("listed_items") >= min_listed) \
        .withColumn("is_leak", F.col("is_profile") & ~F.col("has_preventive"))


def leak_profile(flags: DataFrame) -> DataFrame:
    return flags.filter("is_profile").select("order_id", "listed_items", "has_preventive")


def leak_orders(flags: DataFrame) -> DataFrame:
    return flags.filter("is_leak").select("order_id", "listed_items", "items", "value")


def leak_stats(flags: DataFrame) -> DataFrame:
    """Profile orders, leak orders and leak percentage (2 decimals)."""
    agg = flags.agg(F.count_if("is_profile").alias("profile_orders"),
                    F.count_if("is_leak").alias("leak_orders"))
    return agg.select("profile_orders", "leak_orders", round_half_up(
        F.lit(100.0) * safe_ratio(F.col("leak_orders"), F.col("profile_orders")), 2).alias("leak_pct"))


def profile_rows(scope: DataFrame, min_listed: int = 2) -> DataFrame:
    """Scope rows of profile orders with their order's leak flag. The order flags
    are window aggregates over ``order_id`` (one shuffle of the scope rows, no
    join back to an order table)."""
    w = Window.partitionBy("order_id")
    rows = scope.filter(F.col("order_id").isNotNull()) \
        .withColumn("_n_listed", F.sum(F.col("_listed").cast("int")).over(w)) \
        .withColumn("_has_prev", F.max(F.col("kind") == PREVENTIVE).over(w))
    return rows.filter(F.col("_n_listed") >= min_listed).withColumn("is_leak", ~F.col("_has_prev"))


def leak_monthly(scope: DataFrame, as_of: dt.datetime, min_listed: int = 2) -> DataFrame:
    """Per 'yyyy-MM' month of the profile orders' rows: profile and leak orders
    (an order counts in every month it has rows), days with data, percentage."""
    rows = profile_rows(scope, min_listed).select(
        F.date_format("tx_ts", "yyyy-MM").alias("month"), "order_id", "is_leak",
        F.to_date("tx_ts").alias("day"))
    per_order = rows.groupBy("month", "order_id").agg(F.max("is_leak").alias("is_leak"))
    orders = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("profile_orders"), F.count_if("is_leak").alias("leak_orders"))
    days = rows.select("month", "day").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("days"))
    this_month = as_of.strftime("%Y-%m")
    return orders.join(days, "month").select(
        "month", "profile_orders", "leak_orders", "days",
        round_half_up(F.lit(100.0) * safe_ratio(F.col("leak_orders"), F.col("profile_orders")), 2)
        .alias("leak_pct"),
        (F.col("month") == this_month).alias("partial"),
    )


def leak_top_entities(scope: DataFrame, entity: Column, top: int = 5, min_listed: int = 2) -> DataFrame:
    """Entities (workshop, approver, ...) with the most leak orders among their
    profile orders' rows; percentage with one decimal."""
    rows = profile_rows(scope, min_listed).select(entity.alias("entity"), "order_id", "is_leak")
    per = rows.groupBy("entity", "order_id").agg(F.max("is_leak").alias("is_leak"))
    agg = per.groupBy("entity").agg(
        F.count(F.lit(1)).alias("profile_orders"), F.count_if("is_leak").alias("leak_orders")
    ).filter(F.col("leak_orders") > 0)
    out = agg.select("entity", "profile_orders", "leak_orders", round_half_up(
        F.lit(100.0) * safe_ratio(F.col("leak_orders"), F.col("profile_orders")), 1).alias("leak_pct"))
    return out.orderBy(F.col("leak_orders").desc(), F.col("entity").asc()).limit(top)


def merchant_entity() -> Column:
    return entity_or_unknown(F.col("merchant"))


def approver_entity() -> Column:
    return entity_or_unknown(F.col("approver"))


def with_leak_flag(items: DataFrame, leak_parts: DataFrame, flt: ItemFilter = NO_FILTER,
                   min_listed: int = 2) -> DataFrame:
    """All item rows with ``is_leak``: whether the row's order is a leak, judged on
    its scope rows (dated, not cancelled, under ``flt``). Window aggregates over
    ``order_id``: one shuffle of the items, no separate order table joined back."""
    listed = bounded_broadcast(
        leak_parts.select(F.col("part_name").alias("part_desc")).distinct()
        .withColumn("_listed", F.lit(True)),
        "leak part list",
    )
    scope_preds = [F.col("tx_ts").isNotNull(), not_cancelled(F.col("status")), *flt.predicates()]
    in_scope = reduce(lambda a, b: a & b, scope_preds)
    w = Window.partitionBy("order_id")
    rows = items.filter(F.col("order_id").isNotNull()).join(listed, "part_desc", "left") \
        .withColumn("_in_scope", in_scope)
    n_listed = F.sum((F.col("_in_scope") & F.coalesce(F.col("_listed"), F.lit(False))).cast("int")).over(w)
    has_prev = F.max(F.col("_in_scope") & (F.col("kind") == PREVENTIVE)).over(w)
    return rows.withColumn("is_leak", (n_listed >= min_listed) & ~has_prev) \
        .drop("_listed", "_in_scope")


def leak_corrective_rows(flagged: DataFrame) -> DataFrame:
    """CORRECTIVE items (any status) of the leak orders, from ``with_leak_flag`` rows."""
    return flagged.filter(F.col("is_leak") & (F.col("kind") == CORRECTIVE)).drop("is_leak")


_ITEM_VIEW = ["order_id", "item_id", "customer_name", "merchant", "part", "labor_type",
              "approved", "tx_ts"]


def leak_items(flagged: DataFrame, limit: int = 100) -> DataFrame:
    """Newest corrective items of leak orders."""
    rows = leak_corrective_rows(flagged).select(*_ITEM_VIEW)
    return top_rows(rows, newest_first(), limit, "row_no")


def leak_grouped(flagged: DataFrame, top: int = 200) -> DataFrame:
    """Leak exposure per customer group."""
    rows = leak_corrective_rows(flagged)
    value = F.coalesce(F.col("approved"), F.lit(0.0))
    agg = rows.groupBy("customer_group").agg(
        F.min("customer_name").alias("main_customer"),
        F.countDistinct("customer_id").alias("customers"),
        F.count_if((value > 0) & F.col("order_id").isNotNull()).alias("valued_items"),
        F.sum(value).alias("value"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.orderBy(F.col("valued_items").desc(), F.col("customer_group").asc_nulls_last()).limit(top)


def leak_master_detail(flagged: DataFrame, flt: ItemFilter = NO_FILTER, top_groups: int = 20,
                       per_group: int = 10) -> DataFrame:
    """Top customer groups by leak value, each with its costliest leak orders nested.

    ``flagged`` rows carry leak flags judged under ``flt``; the listed rows are
    the leak orders' corrective items under the same filters. Orders per group
    are cut with ``row_number() <= per_group``, which Spark plans as a group
    limit before the shuffle.
    """
    rows = flt.apply(leak_corrective_rows(flagged)).filter(
        F.coalesce(F.col("approved"), F.lit(0.0)) > 0)
    groups = rows.groupBy("customer_group").agg(
        F.min("customer_name").alias("main_customer"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("approved").alias("_value"),
    ).select("customer_group", "main_customer", "customers", "orders",
             round_half_up(F.col("_value"), 2).alias("value"))
    best = groups.orderBy(F.col("value").desc(), F.col("customer_group").asc_nulls_last()).limit(top_groups)
    per_order = rows.join(best.select("customer_group"), "customer_group", "left_semi") \
        .groupBy("customer_group", "order_id").agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("approved").alias("value"),
            F.sum(F.coalesce(F.col("labor_value"), F.lit(0.0))).alias("labor"),
            F.sum(F.coalesce(F.col("part_value"), F.lit(0.0))).alias("part"),
            F.max("tx_ts").alias("last_ts"),
        )
    w = Window.partitionBy("customer_group").orderBy(F.col("value").desc(), F.col("order_id").asc())
    top_orders = per_order.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_group)
    nested = top_orders.groupBy("customer_group").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "order_id", "items", "value", "labor", "part",
                                             "last_ts"))).alias("_d"))
    detail = F.transform("_d", lambda s: F.struct(
        s["order_id"].alias("order_id"), s["items"].alias("items"), s["value"].alias("value"),
        s["labor"].alias("labor"), s["part"].alias("part"), s["last_ts"].alias("last_ts")))
    return best.join(nested, "customer_group", "left").select(
        "customer_group", "main_customer", "customers", "orders", "value", detail.alias("detail"))


def top_leak_group(flagged: DataFrame) -> DataFrame:
    """The customer group with the most leak orders (ties: least group), one row."""
    per = leak_corrective_rows(flagged) \
        .select("customer_group", "order_id").distinct()
    return per.groupBy("customer_group").agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), F.col("customer_group").asc_nulls_last()).limit(1) \
        .select("customer_group")


def leak_detail_group(flagged: DataFrame, group: DataFrame, limit: int = 500) -> DataFrame:
    """Newest valued corrective items of leak orders of one customer group."""
    rows = leak_corrective_rows(flagged).join(group, "customer_group", "left_semi") \
        .filter(F.coalesce(F.col("approved"), F.lit(0.0)) > 0).select(*_ITEM_VIEW)
    return top_rows(rows, newest_first(), limit, "row_no")


def top_leak_order(flags: DataFrame) -> DataFrame:
    """The leak order with most items (ties: least order id), one row."""
    return flags.filter("is_leak").orderBy(F.col("items").desc(), F.col("order_id").asc()) \
        .limit(1).select("order_id")


def _part_shown() -> Column:
    part = F.col("part_value")
    return F.when(F.coalesce(part, F.lit(0.0)) == 0,
                  F.coalesce(F.col("approved"), F.lit(0.0)) - F.coalesce(F.col("labor_value"), F.lit(0.0))
                  ).otherwise(part)


def order_detail(items: DataFrame, order: DataFrame) -> DataFrame:
    """Totals of one order: quoted, approved, labour, part, labour share."""
    rows = items.join(order, "order_id", "left_semi")
    z = F.lit(0.0)
    agg = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(F.col("quoted"), z)).alias("quoted"),
        F.sum(F.coalesce(F.col("approved"), z)).alias("approved"),
        F.sum(F.coalesce(F.col("labor_value"), z)).alias("labor"),
        F.sum(_part_shown()).alias("part"),
    )
    return agg.withColumn("labor_pct", round_half_up(
        F.lit(100.0) * safe_ratio(F.col("labor"), F.col("approved")), 1))


def order_items(items: DataFrame, order: DataFrame) -> DataFrame:
    """All items of one order by approved value."""
    rows = items.join(order, "order_id", "left_semi").select(
        "item_id", "kind", "part", "labor_type", "approved", "labor_value",
        _part_shown().alias("part_shown"))
    order_by = [F.coalesce(F.col("approved"), F.lit(0.0)).desc(), F.col("item_id").asc_nulls_last()]
    return number_rows(rows, order_by, "row_no").withColumn("row_no", F.col("row_no").cast("int"))


def order_preventive_items(items: DataFrame, order: DataFrame, leak_parts: DataFrame) -> DataFrame:
    """All items of one order whose part is on the preventive part list."""
    listed = bounded_broadcast(leak_parts.select(F.col("part_name").alias("part_desc")).distinct(),
                               "leak part list")
    rows = items.join(order, "order_id", "left_semi").join(listed, "part_desc", "left_semi") \
        .select("item_id", "kind", "part_desc", "approved")
    order_by = [F.coalesce(F.col("approved"), F.lit(0.0)).desc(), F.col("item_id").asc_nulls_last()]
    return number_rows(rows, order_by, "row_no").withColumn("row_no", F.col("row_no").cast("int"))


_SCOPE_SQL = """
, lp AS (SELECT DISTINCT part_name FROM leak_part_list)
, scope AS (SELECT i.*, i.part_desc IN (SELECT part_name FROM lp) AS listed FROM items i
            WHERE tx_ts IS NOT NULL AND status <> 'CANCELLED' {where})
, flags AS (SELECT order_id, count(*) FILTER (WHERE listed) AS listed_items,
                   bool_or(kind = 'PREVENTIVE') AS has_preventive, count(*) AS items,
                   sum(coalesce(approved, 0)) AS value
            FROM scope WHERE order_id IS NOT NULL GROUP BY order_id)
"""

_VEHICLES = "AND coalesce(asset_family, '') NOT IN ('MACHINE', 'GENSET', 'FORKLIFT')"

# DuckDB statements of the leak instances (as_of 2026-01-01), used in tests.
LEAK_PROFILE_SQL = with_items(_SCOPE_SQL.format(where="") + """
SELECT order_id, listed_items, has_preventive FROM flags WHERE listed_items >= 2""")
LEAK_ORDERS_SQL = with_items(_SCOPE_SQL.format(where="") + """
SELECT order_id, listed_items, items, value FROM flags
WHERE listed_items >= 2 AND NOT has_preventive""")
LEAK_STATS_SQL = with_items(_SCOPE_SQL.format(
    where="AND tx_ts >= TIMESTAMP '2025-12-02' " + _VEHICLES) + """
SELECT count(*) FILTER (WHERE listed_items >= 2) AS profile_orders,
       count(*) FILTER (WHERE listed_items >= 2 AND NOT has_preventive) AS leak_orders,
       CASE WHEN count(*) FILTER (WHERE listed_items >= 2) = 0 THEN 0.0
            ELSE round(100.0 * count(*) FILTER (WHERE listed_items >= 2 AND NOT has_preventive)
                       / count(*) FILTER (WHERE listed_items >= 2), 2) END AS leak_pct
FROM flags""")
LEAK_MONTHLY_SQL = with_items(_SCOPE_SQL.format(where=_VEHICLES) + """
, pr AS (SELECT s.*, NOT f.has_preventive AS is_leak FROM scope s JOIN flags f USING (order_id)
         WHERE f.listed_items >= 2)
SELECT strftime(tx_ts, '%Y-%m') AS month, count(DISTINCT order_id) AS profile_orders,
       count(DISTINCT CASE WHEN is_leak THEN order_id END) AS leak_orders,
       count(DISTINCT CAST(tx_ts AS DATE)) AS days,
       round(100.0 * count(DISTINCT CASE WHEN is_leak THEN order_id END)
             / count(DISTINCT order_id), 2) AS leak_pct,
       strftime(tx_ts, '%Y-%m') = '2026-01' AS partial
FROM pr GROUP BY 1""")
LEAK_TOP_MERCHANT_SQL = with_items(_SCOPE_SQL.format(
    where="AND tx_ts >= TIMESTAMP '2025-12-02' AND tx_ts < TIMESTAMP '2026-01-02' " + _VEHICLES) + """
, pr AS (SELECT s.*, NOT f.has_preventive AS is_leak FROM scope s JOIN flags f USING (order_id)
         WHERE f.listed_items >= 2)
SELECT CASE WHEN merchant IS NULL OR merchant = '' THEN 'Não Informado' ELSE merchant END AS entity,
       count(DISTINCT order_id) AS profile_orders,
       count(DISTINCT CASE WHEN is_leak THEN order_id END) AS leak_orders,
       round(100.0 * count(DISTINCT CASE WHEN is_leak THEN order_id END)
             / count(DISTINCT order_id), 1) AS leak_pct
FROM pr GROUP BY 1 HAVING count(DISTINCT CASE WHEN is_leak THEN order_id END) > 0
ORDER BY leak_orders DESC, entity LIMIT 5""")


def leak_by_region(scope: DataFrame, min_listed: int = 2) -> DataFrame:
    """Per region and asset family of the profile orders' rows: profile orders, leak
    orders and leak percentage (2 decimals)."""
    rows = profile_rows(scope, min_listed).select("region_code", "asset_family", "order_id", "is_leak")
    per = rows.groupBy("region_code", "asset_family", "order_id").agg(F.max("is_leak").alias("is_leak"))
    agg = per.groupBy("region_code", "asset_family").agg(
        F.count(F.lit(1)).alias("profile_orders"), F.count_if("is_leak").alias("leak_orders"))
    return agg.withColumn("leak_pct", round_half_up(
        F.lit(100.0) * safe_ratio(F.col("leak_orders"), F.col("profile_orders")), 2))


# DuckDB statement of the leakage per region and asset family, used in tests.
LEAK_BY_REGION_SQL = with_items(_SCOPE_SQL.format(where="") + """
, pr AS (SELECT s.*, NOT f.has_preventive AS is_leak FROM scope s JOIN flags f USING (order_id)
         WHERE f.listed_items >= 2)
SELECT region_code, asset_family, count(DISTINCT order_id) AS profile_orders,
       count(DISTINCT CASE WHEN is_leak THEN order_id END) AS leak_orders,
       round(100.0 * count(DISTINCT CASE WHEN is_leak THEN order_id END)
             / count(DISTINCT order_id), 2) AS leak_pct
FROM pr GROUP BY 1, 2""")

_LEAKS_SQL = """
, leaks AS (SELECT order_id, items FROM flags WHERE listed_items >= 2 AND NOT has_preventive)
, lc AS (SELECT * FROM items WHERE kind = 'CORRECTIVE' AND order_id IN (SELECT order_id FROM leaks))
"""

_ITEM_VIEW_SQL = ("order_id, item_id, customer_name, merchant, part, labor_type, approved, tx_ts")

LEAK_TOP_APPROVER_SQL = with_items(_SCOPE_SQL.format(
    where="AND tx_ts >= TIMESTAMP '2025-12-02' AND tx_ts < TIMESTAMP '2026-01-02' " + _VEHICLES) + """
, pr AS (SELECT s.*, NOT f.has_preventive AS is_leak FROM scope s JOIN flags f USING (order_id)
         WHERE f.listed_items >= 2)
SELECT CASE WHEN approver IS NULL OR approver = '' THEN 'Não Informado' ELSE approver END AS entity,
       count(DISTINCT order_id) AS profile_orders,
       count(DISTINCT CASE WHEN is_leak THEN order_id END) AS leak_orders,
       round(100.0 * count(DISTINCT CASE WHEN is_leak THEN order_id END)
             / count(DISTINCT order_id), 1) AS leak_pct
FROM pr GROUP BY 1 HAVING count(DISTINCT CASE WHEN is_leak THEN order_id END) > 0
ORDER BY leak_orders DESC, entity LIMIT 5""")
LEAK_ITEMS_SQL = with_items(_SCOPE_SQL.format(where="") + _LEAKS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS INTEGER) AS row_no,
       {_ITEM_VIEW_SQL}
FROM lc ORDER BY row_no LIMIT 100""")
LEAK_GROUPED_SQL = with_items(_SCOPE_SQL.format(where="") + _LEAKS_SQL + """
SELECT customer_group, min(customer_name) AS main_customer, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE coalesce(approved, 0) > 0 AND order_id IS NOT NULL) AS valued_items,
       sum(coalesce(approved, 0)) AS value, count(DISTINCT order_id) AS orders
FROM lc GROUP BY customer_group ORDER BY valued_items DESC, customer_group LIMIT 200""")
LEAK_DETAIL_GROUP_SQL = with_items(_SCOPE_SQL.format(where="") + _LEAKS_SQL + f"""
, g AS (SELECT customer_group FROM lc GROUP BY customer_group
        ORDER BY count(DISTINCT order_id) DESC, customer_group LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS INTEGER) AS row_no,
       {_ITEM_VIEW_SQL}
FROM lc WHERE customer_group IN (SELECT customer_group FROM g) AND coalesce(approved, 0) > 0
ORDER BY row_no LIMIT 500""")

_ONE_ORDER_SQL = _SCOPE_SQL.format(where="") + """
, one AS (SELECT order_id FROM flags WHERE listed_items >= 2 AND NOT has_preventive
          ORDER BY items DESC, order_id LIMIT 1)
, oi AS (SELECT *, CASE WHEN coalesce(part_value, 0) = 0
                        THEN coalesce(approved, 0) - coalesce(labor_value, 0)
                        ELSE part_value END AS part_shown
         FROM items WHERE order_id IN (SELECT order_id FROM one))
"""
ORDER_DETAIL_SQL = with_items(_ONE_ORDER_SQL + """
SELECT order_id, count(*) AS items, sum(coalesce(quoted, 0)) AS quoted,
       sum(coalesce(approved, 0)) AS approved, sum(coalesce(labor_value, 0)) AS labor,
       sum(part_shown) AS part,
       CASE WHEN sum(coalesce(approved, 0)) <> 0
            THEN round(100.0 * sum(coalesce(labor_value, 0)) / sum(coalesce(approved, 0)), 1)
            ELSE 0.0 END AS labor_pct
FROM oi GROUP BY order_id""")
ORDER_ITEMS_SQL = with_items(_ONE_ORDER_SQL + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(approved, 0) DESC, item_id) AS INTEGER) AS row_no,
       item_id, kind, part, labor_type, approved, labor_value, part_shown
FROM oi""")
ORDER_PREVENTIVE_ITEMS_SQL = with_items(_ONE_ORDER_SQL + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(approved, 0) DESC, item_id) AS INTEGER) AS row_no,
       item_id, kind, part_desc, approved
FROM oi WHERE part_desc IN (SELECT part_name FROM leak_part_list)""")
LEAK_MASTER_DETAIL_SQL = with_items(_SCOPE_SQL.format(
    where="AND tx_ts >= TIMESTAMP '2025-12-02' AND tx_ts < TIMESTAMP '2026-01-02' " + _VEHICLES) + f"""
, leaks AS (SELECT order_id FROM flags WHERE listed_items >= 2 AND NOT has_preventive)
, lrows AS (SELECT * FROM items
            WHERE kind = 'CORRECTIVE' AND order_id IN (SELECT order_id FROM leaks)
              AND tx_ts >= TIMESTAMP '2025-12-02' AND tx_ts < TIMESTAMP '2026-01-02' {_VEHICLES}
              AND coalesce(approved, 0) > 0)
, groups AS (SELECT customer_group, min(customer_name) AS main_customer,
                    count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
                    round(sum(approved), 2) AS value
             FROM lrows GROUP BY customer_group ORDER BY value DESC, customer_group LIMIT 20)
, po AS (SELECT customer_group, order_id, count(*) AS items, sum(approved) AS value,
                sum(coalesce(labor_value, 0)) AS labor, sum(coalesce(part_value, 0)) AS part,
                max(tx_ts) AS last_ts,
                row_number() OVER (PARTITION BY customer_group ORDER BY sum(approved) DESC, order_id) AS rn
         FROM lrows GROUP BY customer_group, order_id)
SELECT g.*, (SELECT list(struct_pack(order_id := order_id, items := items, value := value,
                                     labor := labor, part := part, last_ts := last_ts) ORDER BY rn)
             FROM po WHERE po.customer_group = g.customer_group AND rn <= 10) AS detail
FROM groups g""")
