"""Sync jobs: full load, incremental load with its plan, merge at order grain,
retention, the derived header, the sync log, freshness and source checks.

A sync is one batch job: plan → read extracts as of ``as_of`` → flatten →
keep the last delivery per (order_id, item_id) → merge → retention → overwrite the
months touched → rebuild header, log and pricing tables. Only the
one-row extent of the stored table reaches Spark's driver (to build the plan).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maintspend.operators.current import latest_per_key
from maintspend.operators.filters import parse_day
from maintspend.operators.flatten import (
    ITEM_COLUMNS,
    _flatten_sql,
    active_customer_codes,
    current_items,
    current_items_sql,
    current_orders,
    current_orders_sql,
    flatten_items,
    flatten_rejects,
    with_items,
)
from maintspend.operators.pricing import BenchmarkParams, ref_labor, ref_part, ref_total, savings_per_item
from maintspend.plans.instances import days_before
from maintspend.plans.store import UNDATED, ItemStore, month_key
from maintspend.sources.extracts import Extracts, as_of_extracts
from maintspend.sources.text_extract import read_text_records, typed_records, unreadable_records

BROADCAST_KEYS = 1_000_000  # keys of items that may be sent to every task


@dataclass(frozen=True)
class LoadPart:
    """One part of a sync: FULL (date ≥ date_from), GAP (date_from ≤ date < date_to)
    or INCREMENTAL (date > date_from)."""

    part_no: int
    mode: str
    date_from: dt.date
    date_to: dt.date | None = None


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def _ts(day: dt.date) -> Column:
    return F.lit(_midnight(day)).cast("timestamp")


def window_predicate(part: LoadPart, ts_col: str = "tx_ts") -> Column:
    """The part's date window as a half-open timestamp range on ``ts_col`` (prunes partitions)."""
    tx = F.col(ts_col)
    if part.mode == "FULL":
        return tx >= _ts(part.date_from)
    if part.mode == "GAP":
        return (tx >= _ts(part.date_from)) & (tx < _ts(part.date_to))
    if part.mode == "INCREMENTAL":
        return tx >= _ts(part.date_from + dt.timedelta(days=1))
    raise ValueError(f"unknown load mode {part.mode!r}")


def load_window(items: DataFrame, mode: str, as_of: dt.datetime | None = None, days: int | None = None,
                date_from: str | None = None, date_to: str | None = None,
                watermark: str | None = None) -> DataFrame:
    """Rows a sync part loads: 'full' (last ``days`` days before ``as_of``), 'gap'
    ('YYYY-MM-DD' from inclusive, to exclusive) or 'incremental' (after ``watermark``)."""
    mode = mode.lower()
    if mode == "full":
        if as_of is None or days is None:
            raise ValueError("a full window needs as_of and days")
        part = LoadPart(1, "FULL", days_before(as_of, days).date())
    elif mode == "gap":
        part = LoadPart(1, "GAP", parse_day(date_from), parse_day(date_to))
    elif mode == "incremental":
        part = LoadPart(1, "INCREMENTAL", parse_day(watermark))
    else:
        raise ValueError(f"mode must be full, gap or incremental, got {mode!r}")
    return items.filter(window_predicate(part))


def table_extent(items: DataFrame) -> DataFrame:
    """Earliest and latest tx date, dated rows and all rows (dates null, counts 0 if empty)."""
    return items.agg(
        F.min(F.to_date("tx_ts")).alias("min_date"), F.max(F.to_date("tx_ts")).alias("max_date"),
        F.count("tx_ts").alias("n_dated"), F.count(F.lit(1)).alias("n_rows"))


def plan_parts(min_date: dt.date | None, max_date: dt.date | None, n_dated: int,
               as_of: dt.datetime, days: int) -> list[LoadPart]:
    """FULL when nothing is stored; else a GAP part when the stored history starts
    after the window start, then an INCREMENTAL part after the stored maximum."""
    start = days_before(as_of, days).date()
    if not n_dated:
        return [LoadPart(1, "FULL", start)]
    parts = []
    if min_date > start:
        parts.append(LoadPart(len(parts) + 1, "GAP", start, min_date))
    parts.append(LoadPart(len(parts) + 1, "INCREMENTAL", max_date))
    return parts


def plan_for(stored: DataFrame, as_of: dt.datetime, days: int) -> list[LoadPart]:
    extent = table_extent(stored).first()
    return plan_parts(extent["min_date"], extent["max_date"], extent["n_dated"], as_of, days)


def plan_frame(spark: SparkSession, parts: list[LoadPart]) -> DataFrame:
    return spark.createDataFrame(
        [(p.part_no, p.mode, p.date_from, p.date_to) for p in parts],
        "part_no int, mode string, date_from date, date_to date")


def dedup_keep_last(rows: DataFrame) -> DataFrame:
    """One row per (order_id, item_id) — nulls are values — keeping the greatest
    extracted_at, then the greatest item_sk; exact copies count once. Idempotent.

    With a column ``item_cancelled``, keys whose kept row is cancelled are dropped:
    an older delivery never comes back in place of a cancelled one.
    """
    drop = [c for c in ("item_sk", "service_sk") if c in rows.columns]
    order = ["extracted_at"] + (["item_sk"] if "item_sk" in rows.columns else [])
    last = latest_per_key(rows, ["order_id", "item_id"], order, drop=drop)
    return last.filter(~F.col("item_cancelled")).drop("item_cancelled") if "item_cancelled" in rows.columns else last


def window_extracts(ex: Extracts, parts: list[LoadPart]) -> Extracts:
    """The deliveries of all items that had a transaction time in any part's window, and of their orders.

    Whether an item is in a window depends on its newest delivery, but that one is
    among these. Finding the items takes a filtered scan of two columns, so the logs
    are reduced for what the sync loads and not for all they hold.
    """
    wanted = reduce(lambda a, b: a | b, [window_predicate(p, "transaction_ts") for p in parts])
    touched = ex.items.filter(wanted).select("item_sk").distinct()
    items = ex.items.join(touched, "item_sk", "left_semi")
    return ex.replace(items=items, services=ex.services.join(items.select("service_sk").distinct(), "service_sk", "left_semi"))


def _in_windows(ex: Extracts, as_of: dt.datetime, parts: list[LoadPart]) -> DataFrame:
    """Flattened items of the source as of ``as_of`` that fall in any part's window, with their lineage."""
    source = as_of_extracts(ex, as_of)
    if all(p.mode != "FULL" for p in parts):
        source = window_extracts(source, parts)
    return flatten_items(source, lineage=True).filter(reduce(lambda a, b: a | b, [window_predicate(p) for p in parts]))


def fetch(ex: Extracts, as_of: dt.datetime, parts: list[LoadPart]) -> DataFrame:
    """Flattened items of the source as of ``as_of`` that fall in any part's window,
    repeated keys reduced to their last delivery."""
    return dedup_keep_last(_in_windows(ex, as_of, parts)).select(*ITEM_COLUMNS)


def stage_fetched(store: ItemStore, name: str, ex: Extracts, as_of: dt.datetime, parts: list[LoadPart]) -> DataFrame:
    """What ``fetch`` returns, stored for later steps.

    Few keys repeat, so those are found first and only their rows are shuffled.
    """
    rows = store.stage(name, _in_windows(ex, as_of, parts)).withColumn("_key", F.xxhash64("order_id", "item_id"))
    repeated = store.stage(f"{name}-repeated", rows.groupBy("_key").count().filter("count > 1").select("_key"))
    if repeated.count() > BROADCAST_KEYS:
        return store.stage(f"{name}-last", dedup_keep_last(rows.drop("_key")).select(*ITEM_COLUMNS))
    once = rows.join(F.broadcast(repeated), "_key", "left_anti")
    last = dedup_keep_last(rows.join(F.broadcast(repeated), "_key", "left_semi").drop("_key"))
    return once.select(*ITEM_COLUMNS).union(last.select(*ITEM_COLUMNS))


def items_delivered_since(ex: Extracts, since: dt.datetime) -> DataFrame:
    """Current flat items (with ``service_sk``) of every order of which an item or the order itself was delivered since then."""
    bound = F.lit(since).cast("timestamp")
    delivered = ex.items.filter(F.col("extracted_at") >= bound).select("service_sk") \
        .union(ex.services.filter(F.col("updated_at") >= bound).select("service_sk")).distinct()
    return flatten_items(ex, lineage=True).join(delivered, "service_sk", "left_semi")


def merge_orders(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Replace every stored order that ``staging`` contains by its staged rows.

    Items missing from a staged order disappear. A null order id names no order: such
    a stored row is replaced only by a staged row without order id that has the same
    item_id (nulls equal). Columns are matched by name: the result has the stored
    columns, then staging's new ones, with nulls where a side lacks a column.
    Applying the same staging twice gives the same table.
    """
    return stored.join(_replaced_keys(staging), _replaces(), "left_anti").unionByName(staging, allowMissingColumns=True)


def _replaced_keys(staging: DataFrame) -> DataFrame:
    """What the staged rows replace: whole orders, or single items where the order is unknown."""
    return staging.select(F.col("order_id").alias("_order"), F.when(F.col("order_id").isNull(), F.col("item_id")).alias("_item")).distinct()


def _replaces() -> Column:
    """Whether a row and a row of ``_replaced_keys`` belong together."""
    lone_item = F.when(F.col("order_id").isNull(), F.col("item_id"))
    return F.col("order_id").eqNullSafe(F.col("_order")) & lone_item.eqNullSafe(F.col("_item"))


def retention(items: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Drop rows with tx_ts before midnight ``days`` days before ``as_of``; undated rows stay."""
    cutoff = F.lit(days_before(as_of, days)).cast("timestamp")
    return items.filter(F.col("tx_ts").isNull() | (F.col("tx_ts") >= cutoff))


def _expired(months: set[str], first_kept: str) -> set[str]:
    return {m for m in months if m != UNDATED and m < first_kept}


def expire_stored(store: ItemStore, as_of: dt.datetime, days: int) -> DataFrame:
    """Apply ``retention`` to the stored item table: expired months are dropped, and only
    the month that holds the limit is written anew. Returns the table."""
    first_kept = days_before(as_of, days).strftime("%Y-%m")
    boundary = {first_kept} & store.months()
    return store.replace_months(retention(store.items(months=boundary), as_of, days),
                                boundary | _expired(store.months(), first_kept))


def quarantine_rejects(ex: Extracts, store: ItemStore) -> DataFrame:
    """Write the deliveries that the flatten drops, with their reasons, to the quarantine table."""
    return store.write_table("quarantine", flatten_rejects(ex))


def load_text_items(spark: SparkSession, path: str, store: ItemStore) -> DataFrame:
    """Item deliveries from the CSV files in ``path``, typed, with the names of ``unreadable`` fields.

    Records with such fields are also written to the table ``unreadable_items`` with their original text.
    """
    records = read_text_records(spark, path, "maint_items")
    store.write_table("unreadable_items", unreadable_records(records, "maint_items"))
    return typed_records(records, "maint_items")


def preventive_header(items: DataFrame) -> DataFrame:
    """One header row per preventive item row (limits unknown at the source)."""
    return items.filter(F.col("kind") == "PREVENTIVE").select(
        "order_id", F.col("tx_ts").alias("registered_ts"),
        F.lit(None).cast("string").alias("limit_mult"), F.lit(None).cast("string").alias("limit_conc"),
        F.col("kind").alias("plan"))


def sync_metadata(fetched: DataFrame, as_of: dt.datetime, sync_type: str) -> DataFrame:
    """The one-row sync log of a run that fetched ``fetched``."""
    agg = fetched.agg(F.count(F.lit(1)).alias("n"), F.max("tx_ts").alias("mx"))
    return agg.select(
        F.lit(as_of).cast("timestamp").alias("last_sync"), F.lit("SUCCESS").alias("status"),
        F.lit(sync_type).alias("sync_type"), F.col("n").cast("int").alias("records"),
        F.coalesce(F.date_format("mx", "yyyy-MM-dd HH:mm:ss"),
                   F.lit(as_of.strftime("%Y-%m-%d"))).alias("watermark"))


def pricing_rebuild(store: ItemStore) -> DataFrame:
    """Rewrite the three benchmarks, then the savings table from the new benchmarks."""
    items, params = store.items(), BenchmarkParams(large_groups=True)
    labor = store.write_table("ref_labor", ref_labor(items, params))
    part = store.write_table("ref_part", ref_part(items, params))
    store.write_table("ref_total", ref_total(items, params))
    return store.write_table("savings_per_item", savings_per_item(items, labor, part))


def _finish(store: ItemStore, fetched: DataFrame, as_of: dt.datetime, sync_type: str) -> DataFrame:
    items = store.items()
    store.write_table("preventive_header", preventive_header(items))
    store.write_table("sync_metadata", sync_metadata(fetched, as_of, sync_type).coalesce(1))
    pricing_rebuild(store)
    return items


def sync_full_load(ex: Extracts, store: ItemStore, as_of: dt.datetime, days: int) -> DataFrame:
    """Replace the stored items by the last ``days`` days of the source as of ``as_of``."""
    parts = [LoadPart(1, "FULL", days_before(as_of, days).date())]
    fetched = stage_fetched(store, "fetched", ex, as_of, parts)
    store.replace_items(fetched)
    return _finish(store, fetched, as_of, "FULL")


def merge_into_store(store: ItemStore, staging: DataFrame, as_of: dt.datetime | None = None,
                     days: int | None = None) -> DataFrame:
    """Merge ``staging`` into the stored items at order grain, writing only the
    months touched by the old or the new version of a staged order; with ``as_of``
    and ``days`` also apply retention (expired months leave the table, the
    boundary month is rewritten). Returns the new stored table."""
    month = month_key()
    old_months = store.items().join(_replaced_keys(staging), _replaces(), "left_semi").select(month.alias("m"))
    new_months = staging.select(month.alias("m"))
    # Months are bounded by the table's time span.
    touched = {r["m"] for r in old_months.union(new_months).distinct().collect()}
    expired: set[str] = set()
    if as_of is not None and days is not None:
        first_kept = days_before(as_of, days).strftime("%Y-%m")
        expired = _expired(store.months() | touched, first_kept)
        touched = (touched - expired) | ({first_kept} & store.months())
    merged = merge_orders(store.items(months=touched), staging)
    if as_of is not None and days is not None:
        merged = retention(merged, as_of, days)
    return store.replace_months(merged, touched | expired)


def sync_incremental(ex: Extracts, store: ItemStore, as_of: dt.datetime, days: int) -> DataFrame:
    """Plan gap and new-data parts from the stored extent, fetch them, merge at
    order grain into the months they touch, apply retention and publish the new
    table version. With nothing stored it is a full load."""
    if not store.has_items():
        return sync_full_load(ex, store, as_of, days)
    parts = plan_for(store.items(), as_of, days)
    if parts[0].mode == "FULL":
        return sync_full_load(ex, store, as_of, days)
    fetched = stage_fetched(store, "fetched", ex, as_of, parts)
    merge_into_store(store, fetched, as_of, days)
    return _finish(store, fetched, as_of, "INCREMENTAL")


def freshness_check(ex: Extracts, local: DataFrame, as_of: dt.datetime, days: int = 150) -> DataFrame:
    """Source's newest transaction date against the stored one, new-row count and
    staleness flags. The stored maximum (one value) is read first and the source
    is scanned once with it."""
    local_max = local.agg(F.max(F.to_date("tx_ts")).alias("m")).first()["m"]
    items = current_items(ex.items).select("service_sk", "transaction_ts")
    orders = current_orders(ex.services).select("service_sk", "customer_sk")
    allowed = ex.customers.join(active_customer_codes(ex.allowlist), "customer_code", "left_semi") \
        .select("customer_sk")
    since = F.lit(days_before(as_of, days)).cast("timestamp")
    src = items.filter(F.col("transaction_ts") >= since).join(orders, "service_sk") \
        .join(allowed, "customer_sk", "left_semi")
    day = F.to_date("transaction_ts")
    lm = F.lit(local_max).cast("date")
    agg = src.agg(F.max(day).alias("remote_max"),
                  F.count_if(day > lm).alias("new_rows") if local_max else F.lit(0).alias("new_rows"))
    today = F.lit(as_of.date())
    behind = F.coalesce(F.datediff(today, lm), F.lit(0))
    has_new = F.coalesce(F.col("remote_max") > lm, F.lit(False)) | \
        (F.col("remote_max").isNotNull() & lm.isNull())
    return agg.select(
        "remote_max", lm.alias("local_max"), F.col("new_rows").cast("bigint").alias("new_rows"),
        has_new.alias("has_new"), behind.cast("int").alias("days_behind"),
        (behind > 1).alias("is_stale"),
        ((behind > 1) & ~has_new & F.col("remote_max").isNotNull() & lm.isNotNull()
         & (F.col("remote_max") <= lm)).alias("pipeline_lag"),
    )


def allowlist_filter(ex: Extracts) -> DataFrame:
    """Every current order of a known customer with its code and whether it is allowed."""
    orders = current_orders(ex.services).select("service_sk", "customer_sk")
    flags = active_customer_codes(ex.allowlist).withColumn("_allowed", F.lit(True))
    return orders.join(ex.customers.select("customer_sk", "customer_code"), "customer_sk") \
        .join(flags, "customer_code", "left") \
        .select("service_sk", "customer_code", F.coalesce("_allowed", F.lit(False)).alias("allowed"))


def odometer_parse(ex: Extracts) -> DataFrame:
    """Current orders with the odometer text read leniently as a number (null if not)."""
    orders = latest_per_key(ex.services.select("service_sk", "mileage", "updated_at"),
                            ["service_sk"], ["updated_at"])
    return orders.select("service_sk", "mileage",
                         F.expr("try_cast(trim(mileage) AS DOUBLE)").alias("odometer"))


# DuckDB statements of the simple item-table jobs (as_of 2026-01-01, 450 days), used in tests.
TABLE_EXTENT_SQL = with_items("""
SELECT min(CAST(tx_ts AS DATE)) AS min_date, max(CAST(tx_ts AS DATE)) AS max_date,
       count(tx_ts) AS n_dated, count(*) AS n_rows FROM items""")
LOAD_WINDOW_SQL = with_items("SELECT * FROM items WHERE CAST(tx_ts AS DATE) >= DATE '2024-10-08'")
RETENTION_SQL = with_items(
    "SELECT * FROM items WHERE tx_ts IS NULL OR tx_ts >= TIMESTAMP '2024-10-08 00:00:00'")
PREVENTIVE_HEADER_SQL = with_items("""
SELECT order_id, tx_ts AS registered_ts, CAST(NULL AS VARCHAR) AS limit_mult,
       CAST(NULL AS VARCHAR) AS limit_conc, kind AS plan FROM items WHERE kind = 'PREVENTIVE'""")
ALLOWLIST_FILTER_SQL = """
SELECT o.service_sk, c.customer_code,
       c.customer_code IN (SELECT customer_code FROM customer_allowlist WHERE active) AS allowed
FROM (SELECT * FROM maint_services
      QUALIFY row_number() OVER (PARTITION BY service_sk ORDER BY updated_at DESC) = 1) o
JOIN fleet_customers c ON o.customer_sk = c.customer_sk"""
ODOMETER_PARSE_SQL = """
SELECT service_sk, mileage, TRY_CAST(trim(mileage) AS DOUBLE) AS odometer
FROM (SELECT * FROM maint_services
      QUALIFY row_number() OVER (PARTITION BY service_sk ORDER BY updated_at DESC) = 1)"""


def _asof_flat_sql(as_of: str) -> str:
    """Flat items with lineage as the source held them at ``as_of`` (DuckDB)."""
    return _flatten_sql(current_items_sql(f"extracted_at <= TIMESTAMP '{as_of}'"),
                        ", i.extracted_at, i.item_sk",
                        current_orders_sql(f"updated_at <= TIMESTAMP '{as_of}'"))


def _full_load_sql(as_of: str, start: str) -> str:
    return f"""(SELECT * EXCLUDE (extracted_at, item_sk) FROM ({_asof_flat_sql(as_of)})
      WHERE tx_ts >= TIMESTAMP '{start}'
      QUALIFY row_number() OVER (PARTITION BY order_id, item_id
                                 ORDER BY extracted_at DESC, item_sk DESC) = 1)"""


def _incremental_sql(prev_as_of: str, prev_start: str, as_of: str, start: str) -> str:
    return f"""
WITH stored AS {_full_load_sql(prev_as_of, prev_start)}
, ext AS (SELECT min(CAST(tx_ts AS DATE)) AS mn, max(CAST(tx_ts AS DATE)) AS mx FROM stored)
, fetched AS (
  SELECT * EXCLUDE (extracted_at, item_sk) FROM ({_asof_flat_sql(as_of)}), ext
  WHERE tx_ts IS NOT NULL
    AND ((ext.mn > DATE '{start}' AND CAST(tx_ts AS DATE) >= DATE '{start}'
          AND CAST(tx_ts AS DATE) < ext.mn)
         OR CAST(tx_ts AS DATE) > ext.mx)
  QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY extracted_at DESC, item_sk DESC) = 1)
, fetched_items AS (SELECT * EXCLUDE (mn, mx) FROM fetched)
, merged AS (
  SELECT * FROM stored
  WHERE NOT EXISTS (SELECT 1 FROM fetched_items s WHERE s.order_id = stored.order_id
                    OR (s.order_id IS NULL AND stored.order_id IS NULL AND s.item_id = stored.item_id))
  UNION ALL SELECT * FROM fetched_items)
SELECT * FROM merged WHERE tx_ts IS NULL OR tx_ts >= TIMESTAMP '{start}'
"""


SYNC_FULL_LOAD_SQL = "SELECT * FROM " + _full_load_sql("2026-01-01", "2024-10-08")
SYNC_METADATA_SQL = f"""
SELECT TIMESTAMP '2026-01-01' AS last_sync, 'SUCCESS' AS status, 'FULL' AS sync_type,
       CAST(count(*) AS INTEGER) AS records,
       coalesce(strftime(max(tx_ts), '%Y-%m-%d %H:%M:%S'), '2026-01-01') AS watermark
FROM {_full_load_sql("2026-01-01", "2024-10-08")}"""
SYNC_PLAN_SQL = f"""
WITH stored AS {_full_load_sql("2025-10-01", "2024-07-08")}
, ext AS (SELECT min(CAST(tx_ts AS DATE)) AS mn, max(CAST(tx_ts AS DATE)) AS mx, count(tx_ts) AS n
          FROM stored)
, parts AS (
  SELECT 0 AS o, 'FULL' AS mode, DATE '2024-10-08' AS date_from, CAST(NULL AS DATE) AS date_to
  FROM ext WHERE n = 0
  UNION ALL SELECT 1, 'GAP', DATE '2024-10-08', mn FROM ext WHERE n > 0 AND mn > DATE '2024-10-08'
  UNION ALL SELECT 2, 'INCREMENTAL', mx, CAST(NULL AS DATE) FROM ext WHERE n > 0)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS part_no, mode, date_from, date_to FROM parts"""
SYNC_INCREMENTAL_SQL = _incremental_sql("2025-10-01", "2024-07-08", "2026-01-01", "2024-10-08")
SYNC_COMMAND_LINE_SQL = _incremental_sql("2025-10-01", "2025-05-04", "2026-01-01", "2025-08-04")
FRESHNESS_CHECK_SQL = f"""
WITH local AS (SELECT * FROM {_full_load_sql("2025-10-01", "2024-07-08")} WHERE kind = 'CORRECTIVE')
, lm AS (SELECT max(CAST(tx_ts AS DATE)) AS local_max FROM local)
, src AS (SELECT CAST(i.transaction_ts AS DATE) AS d
          FROM {current_items_sql("TRUE")} i
          JOIN {current_orders_sql("TRUE")} o ON i.service_sk = o.service_sk
          JOIN fleet_customers c ON o.customer_sk = c.customer_sk
          WHERE c.customer_code IN (SELECT customer_code FROM customer_allowlist WHERE active)
            AND i.transaction_ts >= TIMESTAMP '2025-08-04')
, r AS (SELECT max(d) AS remote_max, count(*) FILTER (WHERE d > (SELECT local_max FROM lm)) AS new_rows
        FROM src)
SELECT remote_max, local_max, new_rows,
       coalesce(remote_max > local_max, FALSE) OR (remote_max IS NOT NULL AND local_max IS NULL) AS has_new,
       CAST(coalesce(DATE '2026-01-01' - local_max, 0) AS INTEGER) AS days_behind,
       coalesce(DATE '2026-01-01' - local_max, 0) > 1 AS is_stale,
       coalesce(DATE '2026-01-01' - local_max, 0) > 1
         AND NOT (coalesce(remote_max > local_max, FALSE) OR (remote_max IS NOT NULL AND local_max IS NULL))
         AND remote_max IS NOT NULL AND local_max IS NOT NULL AND remote_max <= local_max AS pipeline_lag
FROM r, lm"""
# The staged batch holds every order with an item or order delivery on or after 2025-10-01.
_NEW_ORDERS_SQL = """(SELECT service_sk FROM maint_items WHERE extracted_at >= TIMESTAMP '2025-10-01'
                      UNION SELECT service_sk FROM maint_services WHERE updated_at >= TIMESTAMP '2025-10-01')"""
MERGE_UPSERT_SQL = f"""
WITH base AS ({_flatten_sql(current_items_sql("extracted_at < TIMESTAMP '2025-10-01'"), "",
                            current_orders_sql("updated_at < TIMESTAMP '2025-10-01'"))})
, staging AS (SELECT * EXCLUDE (_sk) FROM ({_flatten_sql(extra=", i.service_sk AS _sk")})
              WHERE _sk IN {_NEW_ORDERS_SQL})
SELECT * FROM base
WHERE NOT EXISTS (SELECT 1 FROM staging s WHERE s.order_id = base.order_id
                  OR (s.order_id IS NULL AND base.order_id IS NULL AND s.item_id = base.item_id))
UNION ALL SELECT * FROM staging"""
