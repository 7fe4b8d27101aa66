"""Workshop rankings: lowest savings rate among the largest, most silent orders.

Each ranking reduces per (workshop, order) first, then per workshop; a
workshop that takes a large share of the orders is combined map-side, and the
final top-k runs over the small workshop table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import (
    CORRECTIVE,
    auto_substring,
    not_cancelled,
    round_half_up,
    safe_ratio,
    short_label,
)
from maintspend.operators.flatten import with_items
from maintspend.operators.pricing import _SAVINGS_BODY, with_savings
from maintspend.operators.ranking import top_rows


def _recent_corrective(items: DataFrame, since: dt.datetime) -> DataFrame:
    return items.filter(
        (F.col("kind") == CORRECTIVE) & (F.col("tx_ts") >= F.lit(since).cast("timestamp"))
        & not_cancelled(F.col("status")) & F.col("merchant").isNotNull()
        & (F.trim(F.col("merchant")) != ""))


def top_offenders_savings(items: DataFrame, labor_bench: DataFrame, part_bench: DataFrame,
                          since: dt.datetime, min_quoted: float = 5000.0, largest: int = 20,
                          top: int = 3) -> DataFrame:
    """Among the ``largest`` workshops by quoted volume (above ``min_quoted``), the
    ``top`` with the lowest savings rate. Volumes count rows with a quoted value;
    an order's savings count all its savings rows in the window (computed on the
    same rows against the benchmarks, so no join to a savings table)."""
    rows = with_savings(_recent_corrective(items, since), labor_bench, part_bench)
    z = F.lit(0.0)
    priced = F.coalesce(F.col("quoted"), z) > 0
    per_order = rows.groupBy("merchant", "order_id").agg(
        F.count_if(priced).alias("_priced"),
        F.sum(F.when(priced, F.coalesce(F.col("quoted"), z)).otherwise(z)).alias("quoted"),
        F.sum(F.when(priced, F.coalesce(F.col("approved"), z)).otherwise(z)).alias("approved"),
        F.sum(F.coalesce(F.col("sav_total"), z)).alias("sav"),
    ).filter(F.col("_priced") > 0)
    # A missing order id matches no order's savings.
    sav = F.when(F.col("order_id").isNotNull(), F.col("sav")).otherwise(z)
    per_merchant = per_order.groupBy("merchant").agg(
        F.sum("quoted").alias("quoted_vol"), F.sum("approved").alias("approved_vol"),
        F.sum(sav).alias("savings"), F.count("order_id").alias("orders"))
    big = per_merchant.filter(F.col("quoted_vol") > min_quoted) \
        .orderBy(F.col("quoted_vol").desc(), F.col("merchant").asc()).limit(largest)
    rated = big.withColumn("rate", safe_ratio(F.col("savings"), F.col("approved_vol") + F.col("savings")))
    ranked = top_rows(rated, [F.col("rate").asc(), F.col("quoted_vol").desc(), F.col("merchant").asc()],
                      top, "rank")
    return ranked.select("rank", short_label(F.col("merchant")).alias("name"),
                         (F.lit(100.0) * F.col("rate")).alias("rate_pct"), "quoted_vol",
                         "approved_vol", "savings", "orders")


def _rank_silent(per_merchant: DataFrame, min_orders: int, top: int) -> DataFrame:
    kept = per_merchant.filter(F.col("orders") >= min_orders)
    order = [F.col("silent_orders").desc(), (F.col("silent_orders") / F.col("orders")).desc(),
             F.col("merchant").asc()]
    ranked = top_rows(kept, order, top, "rank")
    return ranked.select("rank", short_label(F.col("merchant")).alias("name"), "orders",
                         "silent_orders", round_half_up(
                             F.lit(100.0) * F.col("silent_orders") / F.col("orders"), 1).alias("silent_pct"))


def top_silent_merchants(items: DataFrame, since: dt.datetime, min_orders: int = 5,
                         top: int = 3) -> DataFrame:
    """Workshops with the most silent (automatically approved) orders."""
    per_order = _recent_corrective(items, since).filter(F.col("order_id").isNotNull()) \
        .groupBy("merchant", "order_id").agg(F.max("silent").alias("silent"))
    per_merchant = per_order.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("silent").alias("silent_orders"))
    return _rank_silent(per_merchant, min_orders, top)


def top_silent_merchants_text(items: DataFrame, since: dt.datetime, min_orders: int = 5,
                              top: int = 3) -> DataFrame:
    """Fallback: orders count as silent when every item's message is an automatic approval."""
    per_order = _recent_corrective(items, since).groupBy("merchant", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(auto_substring(F.col("log_message"))).alias("auto_items"))
    per_merchant = per_order.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("auto_items") == F.col("items")).alias("silent_orders"))
    return _rank_silent(per_merchant, min_orders, top)


def savings_by_merchant(items: DataFrame, labor_bench: DataFrame, part_bench: DataFrame) -> DataFrame:
    """Per workshop over the given items (dated, not cancelled): quoted and approved
    volume, savings (computed on the same rows against the benchmarks), savings
    rate and distinct orders. One pass; per (workshop, order) first."""
    rows = with_savings(items.filter(F.col("tx_ts").isNotNull() & not_cancelled(F.col("status"))),
                        labor_bench, part_bench)
    z = F.lit(0.0)
    per_order = rows.groupBy("merchant", "order_id").agg(
        F.sum(F.coalesce(F.col("quoted"), z)).alias("quoted"),
        F.sum(F.coalesce(F.col("approved"), z)).alias("approved"),
        F.sum(F.coalesce(F.col("sav_total"), z)).alias("sav"))
    agg = per_order.groupBy("merchant").agg(
        F.sum("quoted").alias("quoted_vol"), F.sum("approved").alias("approved_vol"),
        F.sum("sav").alias("savings"), F.count("order_id").alias("orders"))
    return agg.withColumn("rate", safe_ratio(F.col("savings"), F.col("approved_vol") + F.col("savings")))


def _savings_by_merchant_sql() -> str:
    return with_items(_SAVINGS_BODY + """
, r AS (SELECT i.*, s.sav_total FROM items i
        LEFT JOIN savings s ON i.order_id IS NOT DISTINCT FROM s.order_id
                           AND i.item_id IS NOT DISTINCT FROM s.item_id
        WHERE i.tx_ts IS NOT NULL AND i.status <> 'CANCELLED')
SELECT merchant, sum(coalesce(quoted, 0)) AS quoted_vol, sum(coalesce(approved, 0)) AS approved_vol,
       sum(coalesce(sav_total, 0)) AS savings, count(DISTINCT order_id) AS orders,
       CASE WHEN sum(coalesce(approved, 0)) + sum(coalesce(sav_total, 0)) <> 0
            THEN sum(coalesce(sav_total, 0))
                 / (sum(coalesce(approved, 0)) + sum(coalesce(sav_total, 0))) ELSE 0 END AS rate
FROM r GROUP BY merchant""")


# DuckDB statement of the savings per workshop, used in tests.
SAVINGS_BY_MERCHANT_SQL = _savings_by_merchant_sql()


_RECENT_CORRECTIVE_SQL = """
, rc AS (SELECT * FROM items WHERE kind = 'CORRECTIVE' AND tx_ts >= TIMESTAMP '{since}'
         AND status <> 'CANCELLED' AND merchant IS NOT NULL AND trim(merchant) <> '')
"""


def _short_name_sql(col: str) -> str:
    return (f"CASE WHEN length(trim({col})) > 25 THEN substr(trim({col}), 1, 25) || '...' "
            f"ELSE trim({col}) END")


# DuckDB statements of the workshop rankings (as_of 2026-01-01), used in tests.
TOP_OFFENDERS_SAVINGS_SQL = with_items(
    _SAVINGS_BODY + _RECENT_CORRECTIVE_SQL.format(since="2025-12-02") + f"""
, po AS (SELECT merchant, order_id, sum(coalesce(quoted, 0)) AS quoted, sum(coalesce(approved, 0)) AS approved
         FROM rc WHERE coalesce(quoted, 0) > 0 GROUP BY merchant, order_id)
, os AS (SELECT order_id, sum(sav_total) AS sav FROM savings
         WHERE kind = 'CORRECTIVE' AND tx_ts >= TIMESTAMP '2025-12-02' GROUP BY order_id)
, pm AS (SELECT merchant, sum(quoted) AS quoted_vol, sum(approved) AS approved_vol,
                sum(coalesce(sav, 0)) AS savings, count(po.order_id) AS orders
         FROM po LEFT JOIN os ON po.order_id = os.order_id GROUP BY merchant)
, big AS (SELECT *, CASE WHEN approved_vol + savings <> 0 THEN savings / (approved_vol + savings)
                         ELSE 0 END AS rate
          FROM pm WHERE quoted_vol > 5000 ORDER BY quoted_vol DESC, merchant LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY rate, quoted_vol DESC, merchant) AS INTEGER) AS rank,
       {_short_name_sql('merchant')} AS name, 100 * rate AS rate_pct, quoted_vol, approved_vol,
       savings, orders
FROM big ORDER BY rank LIMIT 3""")

TOP_SILENT_MERCHANTS_SQL = with_items(_RECENT_CORRECTIVE_SQL.format(since="2025-08-04") + f"""
, pm AS (SELECT merchant, count(DISTINCT order_id) AS orders,
                count(DISTINCT CASE WHEN silent THEN order_id END) AS silent_orders
         FROM rc GROUP BY merchant HAVING count(DISTINCT order_id) >= 5)
SELECT CAST(row_number() OVER (ORDER BY silent_orders DESC, silent_orders / orders DESC, merchant)
            AS INTEGER) AS rank,
       {_short_name_sql('merchant')} AS name, orders, silent_orders,
       round(100.0 * silent_orders / orders, 1) AS silent_pct
FROM pm ORDER BY rank LIMIT 3""")

TOP_SILENT_MERCHANTS_TEXT_SQL = with_items(_RECENT_CORRECTIVE_SQL.format(since="2025-08-04") + f"""
, po AS (SELECT merchant, order_id, count(*) AS items,
                count(*) FILTER (WHERE contains(lower(coalesce(log_message, '')), 'aprovação automática')
                                    OR contains(lower(coalesce(log_message, '')), 'aprovacao automatica'))
                  AS auto_items
         FROM rc GROUP BY merchant, order_id)
, pm AS (SELECT merchant, count(*) AS orders, count(*) FILTER (WHERE auto_items = items) AS silent_orders
         FROM po GROUP BY merchant HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY silent_orders DESC, silent_orders / orders DESC, merchant)
            AS INTEGER) AS rank,
       {_short_name_sql('merchant')} AS name, orders, silent_orders,
       round(100.0 * silent_orders / orders, 1) AS silent_pct
FROM pm ORDER BY rank LIMIT 3""")
