"""Named dashboard and report queries over an extract folder.

Each function takes ``(spark, folder)``: it reads the raw extracts in
``folder``, flattens them to the item table and runs one question with the
standard parameters of ``instances.DEFAULT``. They are the entry points that
the dashboard, the reports and the tests call.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintspend.operators import (
    catalog,
    leak,
    legacy,
    offenders,
    presentation,
    pricing,
    refsets,
    review,
    vehicles,
    versions,
)
from maintspend.operators import evolution as evo
from maintspend.operators.filters import ItemFilter
from maintspend.operators.flatten import ITEM_COLUMNS
from maintspend.operators.flatten import flatten_items as _flatten
from maintspend.operators import export
from maintspend import sync_job
from maintspend.plans import reconcile, reports, sync
from maintspend.plans.instances import DEFAULT, days_before
from maintspend.plans.store import ItemStore
from maintspend.session import checkpoint_dir
from maintspend.sources.extracts import SCHEMAS, Extracts, as_of_extracts, read_extracts
from maintspend.streaming import usage


def load(spark: SparkSession, folder: str) -> tuple[Extracts, DataFrame]:
    ex = read_extracts(spark, folder)
    return ex, _flatten(ex)


# --- flatten -----------------------------------------------------------------

def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder)[1]


def flatten_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return sync.quarantine_rejects(read_extracts(spark, folder), fresh_store(spark))


def filter_items(spark: SparkSession, folder: str) -> DataFrame:
    flt = ItemFilter(periods=("2025-03", "2025-11", "bad"), regions=("SP", "MG"), asset_type="VEHICLES")
    return flt.apply(load(spark, folder)[1])


# --- pricing -----------------------------------------------------------------

def ref_labor(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.ref_labor(load(spark, folder)[1])


def ref_labor_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.ref_labor(load(spark, folder)[1], approx=True)


def ref_part(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.ref_part(load(spark, folder)[1])


def ref_total(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.ref_total(load(spark, folder)[1])


def savings_per_item(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.savings_per_item(load(spark, folder)[1])


def savings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.savings_totals(savings_per_item(spark, folder))


def savings_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.savings_by_period(savings_per_item(spark, folder), "month")


def ref_labor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    items = load(spark, folder)[1]
    requests = items.select(*pricing.LABOR_KEYS).distinct()
    return pricing.ref_labor_lookup(pricing.ref_labor(items), requests)


def ref_part_lookup(spark: SparkSession, folder: str) -> DataFrame:
    items = load(spark, folder)[1]
    requests = items.filter(F.col("part_desc").isNotNull()).select(*pricing.PART_KEYS).distinct()
    return pricing.ref_part_lookup(pricing.ref_part(items), requests)


def part_median(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.part_median(load(spark, folder)[1])


# --- evolution ---------------------------------------------------------------

def evolution_month(spark: SparkSession, folder: str) -> DataFrame:
    return evo.evolution(load(spark, folder)[1], "month", DEFAULT.as_of)


def evolution_week(spark: SparkSession, folder: str) -> DataFrame:
    return evo.evolution(load(spark, folder)[1], "week", DEFAULT.as_of)


def evolution_fortnight(spark: SparkSession, folder: str) -> DataFrame:
    return evo.evolution(load(spark, folder)[1], "fortnight", DEFAULT.as_of)


def evolution_30d_week(spark: SparkSession, folder: str) -> DataFrame:
    since = days_before(DEFAULT.as_of, DEFAULT.recent_days)
    return evo.evolution(load(spark, folder)[1], "week", DEFAULT.as_of, ItemFilter(since=since))


def evolution_kind_zeroed(spark: SparkSession, folder: str) -> DataFrame:
    return evo.evolution_kind_zeroed(evolution_month(spark, folder), "CORRECTIVE")


def evolution_month_approx(spark: SparkSession, folder: str) -> DataFrame:
    return evo.evolution_approx(load(spark, folder)[1], "month")


def silent_all_items(spark: SparkSession, folder: str) -> DataFrame:
    return evo.silent_all_items(load(spark, folder)[1])


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.chart_series(evolution_month(spark, folder), "month")


def kpi_headline(spark: SparkSession, folder: str) -> DataFrame:
    return evo.kpi_headline(evolution_month(spark, folder))


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return evo.kpi_trend(evolution_month(spark, folder))


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return evo.kpi_report(evolution_month(spark, folder), evo.report_months(DEFAULT.as_of, 12))


# --- traffic light -------------------------------------------------------------


# --- leakage -----------------------------------------------------------------

def _leak_flags(ex: Extracts, items: DataFrame, flt: ItemFilter = ItemFilter()) -> tuple[DataFrame, DataFrame]:
    scope = leak.scope_rows(items, ex.leak_parts, flt)
    return scope, leak.order_flags(scope, DEFAULT.leak_min_listed)


def _recent_vehicles() -> ItemFilter:
    """Last 30 days by day of tx_ts, both ends inclusive, vehicles only."""
    start = days_before(DEFAULT.as_of, DEFAULT.recent_days)
    return ItemFilter(date_from=start.strftime("%Y-%m-%d"), date_to=DEFAULT.as_of.strftime("%Y-%m-%d"),
                      asset_type="VEHICLES")


def leak_profile(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.leak_profile(_leak_flags(ex, items)[1])


def leak_orders(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.leak_orders(_leak_flags(ex, items)[1])


def leak_stats(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    flt = ItemFilter(since=days_before(DEFAULT.as_of, DEFAULT.recent_days), asset_type="VEHICLES")
    return leak.leak_stats(_leak_flags(ex, items, flt)[1])


def leak_monthly(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    scope = leak.scope_rows(items, ex.leak_parts, ItemFilter(asset_type="VEHICLES"))
    return leak.leak_monthly(scope, DEFAULT.as_of, DEFAULT.leak_min_listed)


def leak_top_merchant(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    scope = leak.scope_rows(items, ex.leak_parts, _recent_vehicles())
    return leak.leak_top_entities(scope, leak.merchant_entity(), min_listed=DEFAULT.leak_min_listed)


def leak_top_approver(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    scope = leak.scope_rows(items, ex.leak_parts, _recent_vehicles())
    return leak.leak_top_entities(scope, leak.approver_entity(), min_listed=DEFAULT.leak_min_listed)


def _flagged(ex: Extracts, items: DataFrame, flt: ItemFilter = ItemFilter()) -> DataFrame:
    return leak.with_leak_flag(items, ex.leak_parts, flt, DEFAULT.leak_min_listed)


def leak_items(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.leak_items(_flagged(ex, items))


def leak_grouped(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.leak_grouped(_flagged(ex, items))


def leak_master_detail(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    # Flags and listed rows obey the same filter, so it goes first, before rows meet by order.
    return leak.leak_master_detail(_flagged(ex, _recent_vehicles().apply(items)))


def leak_detail_group(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    flagged = _flagged(ex, items)
    return leak.leak_detail_group(flagged, leak.top_leak_group(flagged))


def order_detail(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.order_detail(items, leak.top_leak_order(_leak_flags(ex, items)[1]))


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.order_items(items, leak.top_leak_order(_leak_flags(ex, items)[1]))


def order_preventive_items(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.order_preventive_items(items, leak.top_leak_order(_leak_flags(ex, items)[1]),
                                       ex.leak_parts)


# --- review, option lists, legacy views, rankings ------------------------------

def _review(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return review.review_rows(load(spark, folder)[1], **filters)


def review_options(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_options(_review(spark, folder))


def review_count(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_count(_review(spark, folder, parts=["Oil Filter"]))


def review_log_page(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_log_page(_review(spark, folder), 1, DEFAULT.review_page_size)


def review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_turnaround(load(spark, folder)[1])


def review_log_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_log_page(_review(spark, folder), 1, DEFAULT.review_page_size,
                                  reason="Manual review")


def review_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_reasons(_review(spark, folder))


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    return review.message_log(load(spark, folder)[1])


def opt_customers(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.opt_customers(load(spark, folder)[1])


def opt_months(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.opt_months(load(spark, folder)[1])


def range_months(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.range_months(load(spark, folder)[1], "2025-10-17", "2026-02-03")


def opt_parts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.opt_parts(load(spark, folder)[1])


def opt_labor(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.opt_labor(load(spark, folder)[1])


def opt_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.opt_keys(load(spark, folder)[1])


def opt_plans(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.opt_plans(sync.preventive_header(load(spark, folder)[1]))


def value_range(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.value_range(load(spark, folder)[1])


def tooltip_top(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.tooltip_top(load(spark, folder)[1])


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.date_bounds(catalog.opt_months(load(spark, folder)[1]))


def legacy_auto_rate(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return legacy.legacy_auto_rate(items, sync.preventive_header(items), ex.auto_labor)


def outside_auto_monthly(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return legacy.outside_auto_monthly(items, ex.auto_labor)


def drilldown_auto_manual(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return legacy.drilldown_auto_manual(items, ex.auto_labor, "Oil Filter", "OIL CHANGE")


def ref_auto_labor(spark: SparkSession, folder: str) -> DataFrame:
    return refsets.ref_auto_labor(read_extracts(spark, folder).auto_labor)


def top_offenders_savings(spark: SparkSession, folder: str) -> DataFrame:
    items = load(spark, folder)[1]
    since = days_before(DEFAULT.as_of, DEFAULT.recent_days)
    return offenders.top_offenders_savings(items, pricing.ref_labor(items), pricing.ref_part(items),
                                           since)


def top_silent_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return offenders.top_silent_merchants(load(spark, folder)[1],
                                          days_before(DEFAULT.as_of, DEFAULT.silent_days))


def top_silent_merchants_text(spark: SparkSession, folder: str) -> DataFrame:
    return offenders.top_silent_merchants_text(load(spark, folder)[1],
                                               days_before(DEFAULT.as_of, DEFAULT.silent_days))


# --- sync ----------------------------------------------------------------------

def fresh_store(spark: SparkSession) -> ItemStore:
    """A new, empty store, located under the session's shared checkpoint folder."""
    name = f"maintspend_{uuid.uuid4().hex}"
    return ItemStore(spark, name, f"{checkpoint_dir(spark).rstrip('/')}/{name}")


def table_extent(spark: SparkSession, folder: str) -> DataFrame:
    return sync.table_extent(load(spark, folder)[1])


def load_window(spark: SparkSession, folder: str) -> DataFrame:
    return sync.load_window(load(spark, folder)[1], "full", as_of=DEFAULT.as_of, days=DEFAULT.sync_days)


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = _flatten(read_extracts(spark, folder), lineage=True, every_delivery=True, keep_cancelled=True)
    return sync.dedup_keep_last(deliveries)


def retention(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark)
    store.replace_items(load(spark, folder)[1])
    return sync.expire_stored(store, DEFAULT.as_of, DEFAULT.sync_days)


def preventive_header(spark: SparkSession, folder: str) -> DataFrame:
    return sync.preventive_header(load(spark, folder)[1])


def allowlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    return sync.allowlist_filter(read_extracts(spark, folder))


def odometer_parse(spark: SparkSession, folder: str) -> DataFrame:
    return sync.odometer_parse(read_extracts(spark, folder))


def sync_full_load(spark: SparkSession, folder: str) -> DataFrame:
    return sync.sync_full_load(read_extracts(spark, folder), fresh_store(spark), DEFAULT.as_of,
                               DEFAULT.sync_days)


def sync_metadata(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark)
    sync.sync_full_load(read_extracts(spark, folder), store, DEFAULT.as_of, DEFAULT.sync_days)
    return store.read_table("sync_metadata")


def _stored_then(spark: SparkSession, folder: str, days: int) -> tuple[Extracts, ItemStore]:
    ex, store = read_extracts(spark, folder), fresh_store(spark)
    sync.sync_full_load(ex, store, DEFAULT.previous_as_of, days)
    return ex, store


def sync_incremental(spark: SparkSession, folder: str) -> DataFrame:
    ex, store = _stored_then(spark, folder, DEFAULT.sync_days)
    return sync.sync_incremental(ex, store, DEFAULT.as_of, DEFAULT.sync_days)


def sync_command_line(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _stored_then(spark, folder, sync_job.DEFAULT_DAYS)
    return sync_job.run(spark, sync_job.parse_arguments([folder, store.name, "--as-of", DEFAULT.as_of.isoformat()]))


def sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _stored_then(spark, folder, DEFAULT.sync_days)
    return sync.plan_frame(spark, sync.plan_for(store.items(), DEFAULT.as_of, DEFAULT.sync_days))


def freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    ex, store = _stored_then(spark, folder, DEFAULT.sync_days)
    local = store.items().filter(F.col("kind") == "CORRECTIVE")
    return sync.freshness_check(ex, local, DEFAULT.as_of, DEFAULT.freshness_days)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored = items as delivered before the previous sync date; the batch = every
    order delivered since then, with its items, as it is now."""
    ex = read_extracts(spark, folder)
    cutoff = DEFAULT.previous_as_of
    store = fresh_store(spark)
    store.replace_items(_flatten(as_of_extracts(ex, cutoff, strict=True)))
    staging = sync.items_delivered_since(ex, cutoff).select(*ITEM_COLUMNS)
    return sync.merge_into_store(store, store.stage("staging", staging))


def pricing_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark)
    store.replace_items(load(spark, folder)[1])
    return sync.pricing_rebuild(store)


# --- exports, snapshots, scheduled jobs ------------------------------------------

def _export_folder(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/maintspend-export-{uuid.uuid4().hex}"


def export_wide(spark: SparkSession, folder: str) -> DataFrame:
    return export.finish_export(export.export_wide(load(spark, folder)[1]), _export_folder(spark))


def export_selected(spark: SparkSession, folder: str) -> DataFrame:
    requested, n = ["approved", "order_id", "tx_text", "bogus", "customer_name"], 500_000
    wide = export.export_wide(load(spark, folder)[1], limit=min(n, export.MAX_EXPORT_ROWS))
    return export.finish_export(export.export_selected(wide, requested, n), _export_folder(spark))


def kpi_snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_snapshot_append(load(spark, folder)[1], fresh_store(spark), "dashboard",
                                       DEFAULT.as_of)


def snapshot_trend(spark: SparkSession, folder: str) -> DataFrame:
    months = [dt.datetime(2025, m, 1) for m in range(1, 13)]
    return reports.light_snapshot_trend(load(spark, folder)[1], months)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    ex, store = _stored_then(spark, folder, DEFAULT.sync_days)
    return reports.nightly_refresh(ex, store, DEFAULT)


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return reports.monthly_report(ex, items, DEFAULT)


# --- further views ---------------------------------------------------------------

def savings_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    items = load(spark, folder)[1]
    return offenders.savings_by_merchant(items, pricing.ref_labor(items), pricing.ref_part(items))


def leak_by_region(spark: SparkSession, folder: str) -> DataFrame:
    ex, items = load(spark, folder)
    return leak.leak_by_region(leak.scope_rows(items, ex.leak_parts), DEFAULT.leak_min_listed)


# --- vehicles, versions, reconciliation --------------------------------------------

def _vehicle_orders(ex: Extracts) -> DataFrame:
    return _flatten(ex, lineage=True, order_columns=("vehicle_sk", "merchant_sk", "mileage"))


def item_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.item_history(read_extracts(spark, folder).items)


def repeat_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles.repeat_repairs(_vehicle_orders(read_extracts(spark, folder)))


def scheduled_service_gaps(spark: SparkSession, folder: str) -> DataFrame:
    ex = read_extracts(spark, folder)
    return vehicles.scheduled_service_gaps(_vehicle_orders(ex), ex.vehicles, DEFAULT.as_of)


def export_vehicle_items(spark: SparkSession, folder: str) -> DataFrame:
    ex = read_extracts(spark, folder)
    rows = vehicles.vehicle_items(_vehicle_orders(ex), ex.vehicles, ex.workshops)
    return export.export_newest_first(rows, _export_folder(spark))


def negotiation_worklist(spark: SparkSession, folder: str) -> DataFrame:
    items = load(spark, folder)[1]
    return pricing.negotiation_worklist(items, pricing.ref_total(items))


def store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    ex, store = _stored_then(spark, folder, DEFAULT.sync_days)
    sync.sync_incremental(ex, store, DEFAULT.as_of, DEFAULT.sync_days)
    return reconcile.reconcile(ex, store, DEFAULT.as_of, DEFAULT.sync_days)


def stream_usage_hours(spark: SparkSession, folder: str) -> DataFrame:
    events = spark.readStream.schema(usage.EVENT_SCHEMA).parquet(f"{folder}/events*.parquet")
    state = f"{checkpoint_dir(spark).rstrip('/')}/usage-{uuid.uuid4().hex}"
    usage.start_usage_stream(events, state, only_available=True).awaitTermination()
    return usage.usage_hours(spark, state)
