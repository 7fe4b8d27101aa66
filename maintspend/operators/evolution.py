"""KPI evolution per time bucket: orders, values, savings and silent-order rates.

One pass: savings are computed on the same rows (benchmarks joined in), rows
are reduced per (bucket, order) with per-kind sums and flags, then per bucket;
distinct order counts become sums of flags, so no Expand of several distinct
aggregates is needed and every step combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.functions.columns import (
    CORRECTIVE,
    PREVENTIVE,
    auto_text,
    not_cancelled,
    safe_ratio,
)
from maintspend.operators.filters import NO_FILTER, ItemFilter
from maintspend.operators.flatten import with_items
from maintspend.operators.pricing import ref_labor, ref_part, with_savings

EVOLUTION_COLUMNS = [
    "bucket", "orders_corr", "orders_prev", "orders_all", "quoted_corr", "quoted_prev",
    "approved_corr", "approved_prev", "min_ts_corr", "max_ts_corr", "min_ts_prev",
    "max_ts_prev", "sav_corr", "sav_prev", "silent_corr", "silent_prev", "rate_corr",
    "rate_prev", "rate_all", "silent_rate_corr", "silent_rate_prev", "silent_rate_all",
    "year", "quarter", "partial",
]

# Origin of the fourteen-day buckets (a Monday).
FORTNIGHT_ORIGIN = dt.datetime(2024, 1, 1)
_US_PER_DAY = 86_400_000_000


def bucket_of(grain: str, ts: Column) -> Column:
    """Start of the bucket holding ``ts``: month, week (Monday), 'biweekly' (= week)
    or fortnight (true 14-day spans from FORTNIGHT_ORIGIN)."""
    if grain == "month":
        return F.date_trunc("month", ts)
    if grain in ("week", "biweekly"):
        return F.date_trunc("week", ts)
    if grain == "fortnight":
        origin = F.unix_micros(F.lit(FORTNIGHT_ORIGIN).cast("timestamp"))
        span = F.lit(14 * _US_PER_DAY)
        k = F.floor((F.unix_micros(ts) - origin) / span)
        return F.timestamp_micros(origin + k * span)
    raise ValueError(f"unknown grain {grain!r}")


def evolution_rows(items: DataFrame, flt: ItemFilter = NO_FILTER) -> DataFrame:
    """Rows that the evolution counts: dated, not cancelled, filtered."""
    return flt.apply(items.filter(F.col("tx_ts").isNotNull() & not_cancelled(F.col("status"))))


def evolution(
    items: DataFrame,
    grain: str = "month",
    as_of: dt.datetime = dt.datetime(2026, 1, 1),
    flt: ItemFilter = NO_FILTER,
    labor_bench: DataFrame | None = None,
    part_bench: DataFrame | None = None,
) -> DataFrame:
    """Evolution per bucket; benchmarks default to those of the whole ``items``."""
    labor_bench = ref_labor(items) if labor_bench is None else labor_bench
    part_bench = ref_part(items) if part_bench is None else part_bench
    rows = with_savings(evolution_rows(items, flt), labor_bench, part_bench)
    rows = rows.withColumn("bucket", bucket_of(grain, F.col("tx_ts")))
    is_c, is_p = F.col("kind") == CORRECTIVE, F.col("kind") == PREVENTIVE
    zero = F.lit(0.0)

    def kind_sum(cond: Column, value: str) -> Column:
        return F.sum(F.when(cond, F.coalesce(F.col(value), zero)).otherwise(zero))

    per_order = rows.groupBy("bucket", "order_id").agg(
        F.max(is_c).alias("has_c"), F.max(is_p).alias("has_p"),
        F.max(is_c & F.col("silent")).alias("sil_c"), F.max(is_p & F.col("silent")).alias("sil_p"),
        kind_sum(is_c, "quoted").alias("quoted_corr"), kind_sum(is_p, "quoted").alias("quoted_prev"),
        kind_sum(is_c, "approved").alias("approved_corr"),
        kind_sum(is_p, "approved").alias("approved_prev"),
        kind_sum(is_c, "sav_total").alias("sav_corr"), kind_sum(is_p, "sav_total").alias("sav_prev"),
        F.min(F.when(is_c, F.col("tx_ts"))).alias("min_ts_corr"),
        F.max(F.when(is_c, F.col("tx_ts"))).alias("max_ts_corr"),
        F.min(F.when(is_p, F.col("tx_ts"))).alias("min_ts_prev"),
        F.max(F.when(is_p, F.col("tx_ts"))).alias("max_ts_prev"),
    )
    has_id = F.col("order_id").isNotNull()

    def count_flag(flag: str) -> Column:
        return F.count_if(has_id & F.coalesce(F.col(flag), F.lit(False)))

    b = per_order.groupBy("bucket").agg(
        count_flag("has_c").alias("orders_corr"), count_flag("has_p").alias("orders_prev"),
        F.count_if(has_id).alias("orders_all"),
        F.sum("quoted_corr").alias("quoted_corr"), F.sum("quoted_prev").alias("quoted_prev"),
        F.sum("approved_corr").alias("approved_corr"), F.sum("approved_prev").alias("approved_prev"),
        F.min("min_ts_corr").alias("min_ts_corr"), F.max("max_ts_corr").alias("max_ts_corr"),
        F.min("min_ts_prev").alias("min_ts_prev"), F.max("max_ts_prev").alias("max_ts_prev"),
        F.sum("sav_corr").alias("sav_corr"), F.sum("sav_prev").alias("sav_prev"),
        count_flag("sil_c").alias("silent_corr"), count_flag("sil_p").alias("silent_prev"),
    )
    c = F.col
    sav_all = c("sav_corr") + c("sav_prev")
    base_all = c("approved_corr") + c("approved_prev") + sav_all
    this_month = F.date_trunc("month", F.lit(as_of).cast("timestamp"))
    return b.select(
        "bucket", "orders_corr", "orders_prev", "orders_all", "quoted_corr", "quoted_prev",
        "approved_corr", "approved_prev", "min_ts_corr", "max_ts_corr", "min_ts_prev",
        "max_ts_prev", "sav_corr", "sav_prev", "silent_corr", "silent_prev",
        safe_ratio(c("sav_corr"), c("approved_corr") + c("sav_corr")).alias("rate_corr"),
        safe_ratio(c("sav_prev"), c("approved_prev") + c("sav_prev")).alias("rate_prev"),
        F.greatest(F.lit(0.0), safe_ratio(sav_all, base_all)).alias("rate_all"),
        safe_ratio(c("silent_corr"), c("orders_corr")).alias("silent_rate_corr"),
        safe_ratio(c("silent_prev"), c("orders_prev")).alias("silent_rate_prev"),
        safe_ratio(c("silent_corr") + c("silent_prev"),
                   c("orders_corr") + c("orders_prev")).alias("silent_rate_all"),
        F.year("bucket").alias("year"), F.quarter("bucket").alias("quarter"),
        (c("bucket") == this_month).alias("partial"),
    )


def evolution_kind_zeroed(evo: DataFrame, kind: str | None) -> DataFrame:
    """The evolution under a kind filter: rows stay, the other kind shows zeros."""
    zero_c = kind == PREVENTIVE
    zero_p = kind == CORRECTIVE

    def pick(col: str, zeroed: bool, dtype: str) -> Column:
        return F.lit(0).cast(dtype) if zeroed else F.col(col).cast(dtype)

    return evo.select(
        "bucket",
        pick("orders_corr", zero_c, "bigint").alias("qty_corr"),
        pick("orders_prev", zero_p, "bigint").alias("qty_prev"),
        pick("rate_corr", zero_c, "double").alias("rate_corr"),
        pick("rate_prev", zero_p, "double").alias("rate_prev"),
        "rate_all", "silent_rate_all",
    )


def silent_all_items(items: DataFrame, flt: ItemFilter = NO_FILTER) -> DataFrame:
    """Per (month, kind): orders whose every row carries an automatic-approval message."""
    rows = evolution_rows(items, flt).filter(F.col("order_id").isNotNull())
    per_order = rows.groupBy(
        bucket_of("month", F.col("tx_ts")).alias("bucket"), "kind", "order_id"
    ).agg(F.min(F.coalesce(auto_text(F.col("log_message")), F.lit(False))).alias("all_auto"))
    return per_order.groupBy("bucket", "kind").agg(
        F.count_if("all_auto").alias("silent_orders"), F.count(F.lit(1)).alias("orders")
    )


def evolution_approx(items: DataFrame, grain: str = "month", flt: ItemFilter = NO_FILTER,
                     rsd: float = 0.02) -> DataFrame:
    """Order counts per bucket and kind by HyperLogLog++ (relative standard error ``rsd``);
    one aggregation, no per-order shuffle. Approved sums are exact."""
    rows = evolution_rows(items, flt).withColumn("bucket", bucket_of(grain, F.col("tx_ts")))
    is_c, is_p = F.col("kind") == CORRECTIVE, F.col("kind") == PREVENTIVE
    oid = F.col("order_id")
    zero = F.lit(0.0)
    return rows.groupBy("bucket").agg(
        F.approx_count_distinct(F.when(is_c, oid), rsd).alias("orders_corr"),
        F.approx_count_distinct(F.when(is_p, oid), rsd).alias("orders_prev"),
        F.approx_count_distinct(oid, rsd).alias("orders_all"),
        F.approx_count_distinct(F.when(is_c & F.col("silent"), oid), rsd).alias("silent_corr"),
        F.approx_count_distinct(F.when(is_p & F.col("silent"), oid), rsd).alias("silent_prev"),
        F.sum(F.when(is_c, F.coalesce(F.col("approved"), zero)).otherwise(zero)).alias("approved_corr"),
        F.sum(F.when(is_p, F.coalesce(F.col("approved"), zero)).otherwise(zero)).alias("approved_prev"),
    )


def kpi_headline(evo: DataFrame) -> DataFrame:
    """One row of headline KPIs over all buckets of an evolution."""
    s = {c: F.sum(c) for c in ("orders_all", "orders_corr", "orders_prev", "silent_corr",
                               "silent_prev")}
    agg = evo.agg(
        *[F.coalesce(v, F.lit(0)).alias(k) for k, v in s.items()],
        F.avg("rate_all").alias("ra"), F.avg("rate_prev").alias("rp"), F.avg("rate_corr").alias("rc"),
    )
    c = F.col
    both = c("orders_corr") + c("orders_prev")
    hundred = F.lit(100.0)
    return agg.select(
        F.when(c("orders_all") != 0, c("orders_all")).otherwise(both).cast("bigint").alias("total_orders"),
        (hundred * safe_ratio(c("orders_prev"), both)).alias("prev_share"),
        (hundred * F.coalesce(c("ra"), F.lit(0.0))).alias("rate_all_avg"),
        (hundred * F.coalesce(c("rp"), F.lit(0.0))).alias("rate_prev_avg"),
        (hundred * F.coalesce(c("rc"), F.lit(0.0))).alias("rate_corr_avg"),
        (hundred * safe_ratio(c("silent_corr") + c("silent_prev"), both)).alias("silent_all"),
        (hundred * safe_ratio(c("silent_prev"), c("orders_prev"))).alias("silent_prev"),
        (hundred * safe_ratio(c("silent_corr"), c("orders_corr"))).alias("silent_corr"),
    )


def kpi_trend(evo: DataFrame) -> DataFrame:
    """Change of the savings rates between the two latest buckets (null if < 2 buckets
    or the previous rate is not positive)."""
    last_two = evo.select("bucket", "rate_all", "rate_prev", "rate_corr").orderBy(
        F.col("bucket").desc()).limit(2)
    w = Window.orderBy(F.col("bucket").desc())
    ranked = last_two.withColumn("_rn", F.row_number().over(w))

    def trend(col: str) -> Column:
        last = F.max(F.when(F.col("_rn") == 1, F.col(col)))
        prev = F.max(F.when(F.col("_rn") == 2, F.col(col)))
        return F.when(prev > 0, F.lit(100.0) * (last - prev) / prev)

    return ranked.agg(
        trend("rate_all").alias("trend_rate_all"),
        trend("rate_prev").alias("trend_rate_prev"),
        trend("rate_corr").alias("trend_rate_corr"),
    )


def report_months(as_of: dt.datetime, months_back: int) -> list[dt.datetime]:
    """The ``months_back`` whole months before the month of ``as_of``."""
    if months_back not in (1, 3, 12):
        raise ValueError("a report covers 1, 3 or 12 months")
    y, m = as_of.year, as_of.month
    out = []
    for _ in range(months_back):
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
        out.append(dt.datetime(y, m, 1))
    return sorted(out)


def kpi_report(evo: DataFrame, months: list[dt.datetime]) -> DataFrame:
    """Report KPIs over the buckets of ``months``; overall silent rate over distinct orders."""
    rows = evo.filter(F.col("bucket").isin(*[F.lit(m).cast("timestamp") for m in months]))
    agg = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "orders_corr", "orders_prev", "orders_all", "silent_corr", "silent_prev")])
    c = F.col
    total = c("orders_corr") + c("orders_prev")
    auto = c("silent_corr") + c("silent_prev")
    hundred = F.lit(100.0)
    return agg.select(
        total.cast("bigint").alias("total_orders"),
        auto.cast("bigint").alias("auto_orders"),
        (hundred * safe_ratio(c("orders_prev"), total)).alias("prev_share"),
        (hundred * safe_ratio(auto, c("orders_all"))).alias("silent_all"),
        (hundred * safe_ratio(c("silent_prev"), c("orders_prev"))).alias("silent_prev"),
        (hundred * safe_ratio(c("silent_corr"), c("orders_corr"))).alias("silent_corr"),
    )


def _evolution_ctes(bucket: str, where: str = "") -> str:
    """CTEs ending in ``evo``: the evolution per bucket (needs ``savings``)."""
    return f"""
, r AS (SELECT *, {bucket} AS bucket FROM items
        WHERE tx_ts IS NOT NULL AND status <> 'CANCELLED' {where})
, s AS (SELECT {bucket} AS bucket,
               sum(CASE WHEN kind = 'CORRECTIVE' THEN sav_total ELSE 0 END) AS sav_corr,
               sum(CASE WHEN kind = 'PREVENTIVE' THEN sav_total ELSE 0 END) AS sav_prev
        FROM savings WHERE tx_ts IS NOT NULL {where} GROUP BY 1)
, b AS (
SELECT bucket,
  count(DISTINCT CASE WHEN kind = 'CORRECTIVE' THEN order_id END) AS orders_corr,
  count(DISTINCT CASE WHEN kind = 'PREVENTIVE' THEN order_id END) AS orders_prev,
  count(DISTINCT order_id) AS orders_all,
  sum(CASE WHEN kind = 'CORRECTIVE' THEN coalesce(quoted, 0) ELSE 0 END) AS quoted_corr,
  sum(CASE WHEN kind = 'PREVENTIVE' THEN coalesce(quoted, 0) ELSE 0 END) AS quoted_prev,
  sum(CASE WHEN kind = 'CORRECTIVE' THEN coalesce(approved, 0) ELSE 0 END) AS approved_corr,
  sum(CASE WHEN kind = 'PREVENTIVE' THEN coalesce(approved, 0) ELSE 0 END) AS approved_prev,
  min(CASE WHEN kind = 'CORRECTIVE' THEN tx_ts END) AS min_ts_corr,
  max(CASE WHEN kind = 'CORRECTIVE' THEN tx_ts END) AS max_ts_corr,
  min(CASE WHEN kind = 'PREVENTIVE' THEN tx_ts END) AS min_ts_prev,
  max(CASE WHEN kind = 'PREVENTIVE' THEN tx_ts END) AS max_ts_prev,
  count(DISTINCT CASE WHEN kind = 'CORRECTIVE' AND silent THEN order_id END) AS silent_corr,
  count(DISTINCT CASE WHEN kind = 'PREVENTIVE' AND silent THEN order_id END) AS silent_prev
FROM r GROUP BY bucket)
, evo AS (
SELECT b.bucket, orders_corr, orders_prev, orders_all, quoted_corr, quoted_prev, approved_corr,
  approved_prev, min_ts_corr, max_ts_corr, min_ts_prev, max_ts_prev,
  coalesce(sav_corr, 0) AS sav_corr, coalesce(sav_prev, 0) AS sav_prev, silent_corr, silent_prev,
  CASE WHEN approved_corr + coalesce(sav_corr, 0) <> 0
       THEN coalesce(sav_corr, 0) / (approved_corr + coalesce(sav_corr, 0)) ELSE 0 END AS rate_corr,
  CASE WHEN approved_prev + coalesce(sav_prev, 0) <> 0
       THEN coalesce(sav_prev, 0) / (approved_prev + coalesce(sav_prev, 0)) ELSE 0 END AS rate_prev,
  greatest(0.0, CASE WHEN approved_corr + approved_prev + coalesce(sav_corr, 0) + coalesce(sav_prev, 0) <> 0
       THEN (coalesce(sav_corr, 0) + coalesce(sav_prev, 0))
            / (approved_corr + approved_prev + coalesce(sav_corr, 0) + coalesce(sav_prev, 0))
       ELSE 0 END) AS rate_all,
  CASE WHEN orders_corr > 0 THEN silent_corr / orders_corr ELSE 0 END AS silent_rate_corr,
  CASE WHEN orders_prev > 0 THEN silent_prev / orders_prev ELSE 0 END AS silent_rate_prev,
  CASE WHEN orders_corr + orders_prev > 0
       THEN (silent_corr + silent_prev) / (orders_corr + orders_prev) ELSE 0 END AS silent_rate_all,
  CAST(year(b.bucket) AS INTEGER) AS year, CAST(quarter(b.bucket) AS INTEGER) AS quarter,
  b.bucket = TIMESTAMP '2026-01-01 00:00:00' AS partial
FROM b LEFT JOIN s ON b.bucket = s.bucket)
"""


def _evolution_sql(bucket: str, where: str = "", body: str = "SELECT * FROM evo") -> str:
    from maintspend.operators.pricing import _SAVINGS_BODY

    return with_items(_SAVINGS_BODY + _evolution_ctes(bucket, where) + body)


# DuckDB statements of the evolution instances (as_of 2026-01-01), used in tests.
EVOLUTION_MONTH_SQL = _evolution_sql("date_trunc('month', tx_ts)")
EVOLUTION_WEEK_SQL = _evolution_sql("date_trunc('week', tx_ts)")
EVOLUTION_FORTNIGHT_SQL = _evolution_sql(
    "TIMESTAMP '2024-01-01' + to_days(CAST(14 * floor(date_diff('microsecond', "
    "TIMESTAMP '2024-01-01', tx_ts) / (14 * 86400000000.0)) AS INTEGER))")
EVOLUTION_30D_WEEK_SQL = _evolution_sql(
    "date_trunc('week', tx_ts)", "AND tx_ts >= TIMESTAMP '2025-12-02 00:00:00'")


_MONTH = "date_trunc('month', tx_ts)"

EVOLUTION_KIND_ZEROED_SQL = _evolution_sql(_MONTH, body="""
SELECT bucket, orders_corr AS qty_corr, CAST(0 AS BIGINT) AS qty_prev, rate_corr, 0.0 AS rate_prev,
       rate_all, silent_rate_all FROM evo""")
KPI_HEADLINE_SQL = _evolution_sql(_MONTH, body="""
, t AS (SELECT coalesce(sum(orders_all), 0) AS oa, coalesce(sum(orders_corr), 0) AS oc,
               coalesce(sum(orders_prev), 0) AS op, coalesce(sum(silent_corr), 0) AS sc,
               coalesce(sum(silent_prev), 0) AS sp, avg(rate_all) AS ra, avg(rate_prev) AS rp,
               avg(rate_corr) AS rc FROM evo)
SELECT CAST(CASE WHEN oa <> 0 THEN oa ELSE oc + op END AS BIGINT) AS total_orders,
       CASE WHEN oc + op <> 0 THEN 100.0 * op / (oc + op) ELSE 0.0 END AS prev_share,
       100.0 * coalesce(ra, 0) AS rate_all_avg, 100.0 * coalesce(rp, 0) AS rate_prev_avg,
       100.0 * coalesce(rc, 0) AS rate_corr_avg,
       CASE WHEN oc + op <> 0 THEN 100.0 * (sc + sp) / (oc + op) ELSE 0.0 END AS silent_all,
       CASE WHEN op <> 0 THEN 100.0 * sp / op ELSE 0.0 END AS silent_prev,
       CASE WHEN oc <> 0 THEN 100.0 * sc / oc ELSE 0.0 END AS silent_corr
FROM t""")
KPI_TREND_SQL = _evolution_sql(_MONTH, body="""
, l AS (SELECT *, row_number() OVER (ORDER BY bucket DESC) AS rn FROM evo)
SELECT CASE WHEN max(rate_all) FILTER (WHERE rn = 2) > 0
            THEN 100.0 * (max(rate_all) FILTER (WHERE rn = 1) - max(rate_all) FILTER (WHERE rn = 2))
                 / max(rate_all) FILTER (WHERE rn = 2) END AS trend_rate_all,
       CASE WHEN max(rate_prev) FILTER (WHERE rn = 2) > 0
            THEN 100.0 * (max(rate_prev) FILTER (WHERE rn = 1) - max(rate_prev) FILTER (WHERE rn = 2))
                 / max(rate_prev) FILTER (WHERE rn = 2) END AS trend_rate_prev,
       CASE WHEN max(rate_corr) FILTER (WHERE rn = 2) > 0
            THEN 100.0 * (max(rate_corr) FILTER (WHERE rn = 1) - max(rate_corr) FILTER (WHERE rn = 2))
                 / max(rate_corr) FILTER (WHERE rn = 2) END AS trend_rate_corr
FROM l""")
KPI_REPORT_SQL = _evolution_sql(_MONTH, body="""
, t AS (SELECT coalesce(sum(orders_corr), 0) AS oc, coalesce(sum(orders_prev), 0) AS op,
               coalesce(sum(orders_all), 0) AS oa, coalesce(sum(silent_corr), 0) AS sc,
               coalesce(sum(silent_prev), 0) AS sp
        FROM evo WHERE bucket >= TIMESTAMP '2025-01-01' AND bucket < TIMESTAMP '2026-01-01')
SELECT CAST(oc + op AS BIGINT) AS total_orders, CAST(sc + sp AS BIGINT) AS auto_orders,
       CASE WHEN oc + op <> 0 THEN 100.0 * op / (oc + op) ELSE 0.0 END AS prev_share,
       CASE WHEN oa <> 0 THEN 100.0 * (sc + sp) / oa ELSE 0.0 END AS silent_all,
       CASE WHEN op <> 0 THEN 100.0 * sp / op ELSE 0.0 END AS silent_prev,
       CASE WHEN oc <> 0 THEN 100.0 * sc / oc ELSE 0.0 END AS silent_corr
FROM t""")
SILENT_ALL_ITEMS_SQL = with_items("""
, po AS (SELECT date_trunc('month', tx_ts) AS bucket, kind, order_id,
                bool_and(coalesce(lower(log_message) LIKE '%aprova__o autom_tica%'
                                  OR lower(log_message) LIKE '%aprovacao automatica%', FALSE)) AS all_auto
         FROM items WHERE tx_ts IS NOT NULL AND status <> 'CANCELLED' AND order_id IS NOT NULL
         GROUP BY 1, 2, 3)
SELECT bucket, kind, count(*) FILTER (WHERE all_auto) AS silent_orders, count(*) AS orders
FROM po GROUP BY bucket, kind""")
