"""Human-review log of corrective items and the legacy message log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.functions.columns import CORRECTIVE, MANUAL_REASON, SYSTEM_APPROVER, human_approver
from maintspend.operators.flatten import with_items
from maintspend.operators.ranking import newest_first, page_rows, top_rows


LOG_COLUMNS = ["order_id", "item_id", "customer_name", "part", "labor_type", "approver", "quoted",
               "approved", "tx_ts", "reason"]


def review_rows(items: DataFrame, parts: Sequence[str] | None = None,
                labor_types: Sequence[str] | None = None,
                customers: Sequence[str] | None = None) -> DataFrame:
    """Corrective items approved by a named person, under exact-match filters
    (``None`` = no filter)."""
    rows = items.filter((F.col("kind") == CORRECTIVE) & human_approver(F.col("approver")))
    for col, values in (("part", parts), ("labor_type", labor_types), ("customer_name", customers)):
        if values is not None:
            rows = rows.filter(F.col(col).isin(*values) if values else F.lit(False))
    return rows


def review_options(rows: DataFrame) -> DataFrame:
    """Distinct non-null customers, parts and labour types of the review rows, in
    one pass: the three columns are stacked into (list, value) pairs first."""
    pairs = rows.selectExpr(
        "stack(3, 'customer', customer_name, 'part', part, 'labor', labor_type) AS (list, value)")
    return pairs.filter(F.col("value").isNotNull()).distinct()


def review_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n"))


def with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", F.coalesce(F.col("log_message"), F.lit(MANUAL_REASON)))


def review_log_page(rows: DataFrame, page: int = 1, size: int = 15,
                    reason: str | None = None) -> DataFrame:
    """A page of the log, newest first; with ``reason`` only that exact reason
    (filtered before paging)."""
    logged = with_reason(rows)
    if reason is not None:
        logged = logged.filter(F.col("reason") == reason)
    return page_rows(logged.select(*LOG_COLUMNS), newest_first(), page, size)


def review_reasons(rows: DataFrame, window: int = 500, keep: int = 20, width: int = 50) -> DataFrame:
    """Distinct non-blank reasons of the newest ``window`` log rows, in order of
    first appearance; labels cut to ``width`` characters."""
    newest = top_rows(with_reason(rows).select(*LOG_COLUMNS), newest_first(), window)
    first = newest.filter(F.trim(F.col("reason")) != "").groupBy("reason") \
        .agg(F.min("position").alias("_first"))
    kept = first.orderBy("_first").limit(keep)
    label = F.when(F.length("reason") > width,
                   F.concat(F.substring("reason", 1, width), F.lit("..."))).otherwise(F.col("reason"))
    return kept.select(F.row_number().over(Window.orderBy("_first")).alias("position"), "reason",
                       label.alias("label"))


def message_log(items: DataFrame, limit: int = 100) -> DataFrame:
    """Newest corrective items with a non-blank approval message."""
    rows = items.filter((F.col("kind") == CORRECTIVE) & F.col("log_message").isNotNull()
                        & (F.trim(F.col("log_message")) != "")).select(
        "order_id", "item_id", "customer_name", "part", "labor_type", "approved", "tx_ts",
        "log_message")
    return top_rows(rows, newest_first(), limit, "row_no")


def review_turnaround(items: DataFrame) -> DataFrame:
    """Hours from transaction to approval by a person: median and 90th percentile per month and approver.

    Approved items of both kinds count one by one; the placeholder name of
    automatic approvals is nobody. Approvals dated before the transaction count
    with their negative time.
    """
    hours = (F.col("approved_ts").cast("double") - F.col("tx_ts").cast("double")) / 3600
    approved = items.filter((F.col("status") == "APPROVED") & hours.isNotNull() & human_approver(F.col("approver"))
                            & (F.col("approver") != SYSTEM_APPROVER))
    return approved.groupBy(F.trunc("tx_ts", "month").alias("month"), "approver").agg(
        F.count("*").alias("items"), F.percentile(hours, 0.5).alias("median_hours"),
        F.percentile(hours, 0.9).alias("p90_hours"))



_REVIEW_ROWS_SQL = """
, rv AS (SELECT *, coalesce(log_message, 'Aprovação Manual') AS reason FROM items
         WHERE kind = 'CORRECTIVE' AND approver IS NOT NULL AND trim(approver) <> ''
           AND upper(trim(approver)) NOT IN ('NAO INFORMADO', 'SISTEMA'))
"""

# DuckDB statements of the review instances, used to test the Spark jobs.
REVIEW_OPTIONS_SQL = with_items(_REVIEW_ROWS_SQL + """
SELECT DISTINCT 'customer' AS list, customer_name AS value FROM rv WHERE customer_name IS NOT NULL
UNION SELECT DISTINCT 'part', part FROM rv WHERE part IS NOT NULL
UNION SELECT DISTINCT 'labor', labor_type FROM rv WHERE labor_type IS NOT NULL""")
REVIEW_COUNT_SQL = with_items(_REVIEW_ROWS_SQL + "SELECT count(*) AS n FROM rv WHERE part = 'Oil Filter'")
REVIEW_LOG_PAGE_SQL = with_items(_REVIEW_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS INTEGER) AS position,
       order_id, item_id, customer_name, part, labor_type, approver, quoted, approved, tx_ts, reason
FROM rv ORDER BY position LIMIT 15""")
REVIEW_LOG_BY_REASON_SQL = with_items(_REVIEW_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS INTEGER) AS position,
       order_id, item_id, customer_name, part, labor_type, approver, quoted, approved, tx_ts, reason
FROM rv WHERE reason = 'Manual review' ORDER BY position LIMIT 15""")
MESSAGE_LOG_SQL = with_items("""
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS INTEGER) AS row_no,
       order_id, item_id, customer_name, part, labor_type, approved, tx_ts, log_message
FROM items WHERE kind = 'CORRECTIVE' AND log_message IS NOT NULL AND trim(log_message) <> ''
ORDER BY row_no LIMIT 100""")
REVIEW_REASONS_SQL = with_items(_REVIEW_ROWS_SQL + """
, newest AS (SELECT reason, row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS pos
             FROM rv ORDER BY pos LIMIT 500)
, firsts AS (SELECT reason, min(pos) AS first FROM newest WHERE trim(reason) <> '' GROUP BY reason
             ORDER BY first LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS position, reason,
       CASE WHEN length(reason) > 50 THEN substr(reason, 1, 50) || '...' ELSE reason END AS label
FROM firsts""")
