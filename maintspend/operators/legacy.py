"""Older views kept for their users: automatic-approval rate by auto-approved
labour types on a month calendar, value outside those labour types, and the
labour-type drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import CORRECTIVE, not_cancelled, safe_ratio
from maintspend.operators.flatten import with_items
from maintspend.operators.ranking import newest_first, top_rows
from maintspend.operators.refsets import with_auto_labor_flag


def month_calendar(dated: DataFrame, ts: str = "tx_ts") -> DataFrame:
    """Every month start from the month of the least to that of the greatest ``ts``
    (no rows if there is none), generated with ``sequence`` + ``explode``."""
    bounds = dated.agg(F.date_trunc("month", F.min(ts)).alias("lo"),
                       F.date_trunc("month", F.max(ts)).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def legacy_auto_rate(items: DataFrame, header: DataFrame, auto_labor: DataFrame) -> DataFrame:
    """Monthly automatic-approval rate: corrective items whose labour type is on the
    auto-approved list; preventive orders automatic only when both numeric limits
    are present and respected (the header carries none, so 0)."""
    corr = items.filter((F.col("kind") == CORRECTIVE) & F.col("tx_ts").isNotNull())
    cal = month_calendar(corr)
    c = with_auto_labor_flag(corr, auto_labor).groupBy(
        F.date_trunc("month", "tx_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("qty_corr"), F.count_if("_auto_labor").alias("auto_corr"))
    mult = F.expr("try_cast(limit_mult AS DOUBLE)")
    conc = F.expr("try_cast(limit_conc AS DOUBLE)")
    p = header.filter(F.col("registered_ts").isNotNull()).groupBy(
        F.date_trunc("month", "registered_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("qty_prev"),
        F.count_if(mult.isNotNull() & conc.isNotNull() & (conc <= mult)).alias("auto_prev"))
    z = F.lit(0).cast("bigint")
    joined = cal.join(p, "month", "left").join(c, "month", "left").select(
        "month", *[F.coalesce(F.col(x), z).alias(x) for x in ("qty_prev", "auto_prev", "qty_corr",
                                                               "auto_corr")])
    col = F.col
    rate_p = safe_ratio(col("auto_prev"), col("qty_prev"))
    rate_c = safe_ratio(col("auto_corr"), col("qty_corr"))
    return joined.select(
        "month", F.year("month").alias("year"), F.quarter("month").alias("quarter"),
        "qty_prev", "auto_prev", rate_p.alias("rate_prev"), "qty_corr", "auto_corr",
        rate_c.alias("rate_corr"),
        safe_ratio(rate_p * col("qty_prev") + rate_c * col("qty_corr"),
                   col("qty_prev") + col("qty_corr")).alias("rate_all"),
    )


def outside_auto_monthly(items: DataFrame, auto_labor: DataFrame) -> DataFrame:
    """Per (year, month) of coalesce(tx_ts, approved_ts): corrective orders and value,
    and the part of them outside the auto-approved labour types."""
    day = F.coalesce(F.col("tx_ts"), F.col("approved_ts"))
    rows = items.filter((F.col("kind") == CORRECTIVE) & not_cancelled(F.col("status"))
                        & day.isNotNull())
    flagged = with_auto_labor_flag(rows, auto_labor).select(
        F.year(day).alias("year"), F.month(day).alias("month"), "order_id",
        F.coalesce(F.col("approved"), F.lit(0.0)).alias("value"), (~F.col("_auto_labor")).alias("out"))
    per_order = flagged.groupBy("year", "month", "order_id").agg(
        F.sum("value").alias("value_total"),
        F.sum(F.when(F.col("out"), F.col("value")).otherwise(F.lit(0.0))).alias("value_outside"),
        F.max("out").alias("any_out"))
    has_id = F.col("order_id").isNotNull()
    agg = per_order.groupBy("year", "month").agg(
        F.count_if(has_id).alias("orders"), F.sum("value_total").alias("value_total"),
        F.sum("value_outside").alias("value_outside"),
        F.count_if(has_id & F.col("any_out")).alias("orders_outside"))
    return agg.withColumn("pct_outside", F.lit(100.0) * safe_ratio(F.col("value_outside"),
                                                                    F.col("value_total")))


def drilldown_auto_manual(items: DataFrame, auto_labor: DataFrame, part: str, labor_type: str,
                          limit: int = 50) -> DataFrame:
    """Newest corrective items of one key, 'Automática' when the labour type is on the
    auto-approved list, else 'Manual'."""
    rows = items.filter((F.col("kind") == CORRECTIVE) & (F.col("part") == part)
                        & (F.col("labor_type") == labor_type))
    shaped = with_auto_labor_flag(rows, auto_labor).select(
        "order_id", "item_id", "customer_name", "approved", "tx_ts", "log_message",
        F.when(F.col("_auto_labor"), F.lit("Automática")).otherwise(F.lit("Manual")).alias("approval"))
    return top_rows(shaped, newest_first(), limit, "row_no").drop("item_id")


# DuckDB statement of the value outside the auto-approved labour types, used in tests.
OUTSIDE_AUTO_MONTHLY_SQL = with_items("""
, al AS (SELECT DISTINCT upper(trim(labor_name)) AS k FROM auto_labor_list WHERE labor_name IS NOT NULL)
, r AS (SELECT *, coalesce(tx_ts, approved_ts) AS d,
               upper(trim(labor_type)) NOT IN (SELECT k FROM al) AS out FROM items
        WHERE kind = 'CORRECTIVE' AND status <> 'CANCELLED' AND coalesce(tx_ts, approved_ts) IS NOT NULL)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(DISTINCT order_id) AS orders, sum(coalesce(approved, 0)) AS value_total,
       sum(CASE WHEN out THEN coalesce(approved, 0) ELSE 0 END) AS value_outside,
       count(DISTINCT CASE WHEN out THEN order_id END) AS orders_outside,
       CASE WHEN sum(coalesce(approved, 0)) <> 0
            THEN 100.0 * sum(CASE WHEN out THEN coalesce(approved, 0) ELSE 0 END)
                 / sum(coalesce(approved, 0)) ELSE 0 END AS pct_outside
FROM r GROUP BY 1, 2""")
LEGACY_AUTO_RATE_SQL = with_items("""
, al AS (SELECT DISTINCT upper(trim(labor_name)) AS k FROM auto_labor_list WHERE labor_name IS NOT NULL)
, corr AS (SELECT * FROM items WHERE kind = 'CORRECTIVE' AND tx_ts IS NOT NULL)
, cal AS (SELECT unnest(generate_series(date_trunc('month', min(tx_ts)), date_trunc('month', max(tx_ts)),
                                        INTERVAL 1 MONTH)) AS month FROM corr HAVING count(*) > 0)
, c AS (SELECT date_trunc('month', tx_ts) AS month, count(*) AS qty_corr,
               count(*) FILTER (WHERE upper(trim(labor_type)) IN (SELECT k FROM al)) AS auto_corr
        FROM corr GROUP BY 1)
, p AS (SELECT date_trunc('month', tx_ts) AS month, count(*) AS qty_prev, CAST(0 AS BIGINT) AS auto_prev
        FROM items WHERE kind = 'PREVENTIVE' AND tx_ts IS NOT NULL GROUP BY 1)
, j AS (SELECT cal.month, coalesce(qty_prev, 0) AS qty_prev, coalesce(auto_prev, 0) AS auto_prev,
               coalesce(qty_corr, 0) AS qty_corr, coalesce(auto_corr, 0) AS auto_corr
        FROM cal LEFT JOIN p ON cal.month = p.month LEFT JOIN c ON cal.month = c.month)
SELECT month, CAST(year(month) AS INTEGER) AS year, CAST(quarter(month) AS INTEGER) AS quarter,
       qty_prev, auto_prev, CASE WHEN qty_prev <> 0 THEN auto_prev / qty_prev ELSE 0.0 END AS rate_prev,
       qty_corr, auto_corr, CASE WHEN qty_corr <> 0 THEN auto_corr / qty_corr ELSE 0.0 END AS rate_corr,
       CASE WHEN qty_prev + qty_corr <> 0
            THEN ((CASE WHEN qty_prev <> 0 THEN auto_prev / qty_prev ELSE 0.0 END) * qty_prev
                  + (CASE WHEN qty_corr <> 0 THEN auto_corr / qty_corr ELSE 0.0 END) * qty_corr)
                 / (qty_prev + qty_corr) ELSE 0.0 END AS rate_all
FROM j""")
DRILLDOWN_AUTO_MANUAL_SQL = with_items("""
, al AS (SELECT DISTINCT upper(trim(labor_name)) AS k FROM auto_labor_list WHERE labor_name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS INTEGER) AS row_no,
       order_id, customer_name, approved, tx_ts, log_message,
       CASE WHEN upper(trim(labor_type)) IN (SELECT k FROM al) THEN 'Automática' ELSE 'Manual' END AS approval
FROM items WHERE kind = 'CORRECTIVE' AND part = 'Oil Filter' AND labor_type = 'OIL CHANGE'
ORDER BY row_no LIMIT 50""")
