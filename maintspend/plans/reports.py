"""End-to-end jobs: the nightly refresh of the dashboard tables, the monthly
management report, and KPI snapshot histories."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.operators import evolution as evo
from maintspend.operators import leak, light, pricing, snapshots
from maintspend.operators.filters import ItemFilter
from maintspend.plans import sync
from maintspend.plans.instances import DEFAULT, RunParams, days_before
from maintspend.plans.store import ItemStore
from maintspend.sources.extracts import Extracts

DASHBOARD_TABLES = ("light_scored", "light_summary", "evolution_month", "leak_stats", "leak_monthly")


def _recent_vehicles(p: RunParams) -> ItemFilter:
    start = days_before(p.as_of, p.recent_days)
    return ItemFilter(date_from=start.strftime("%Y-%m-%d"), date_to=p.as_of.strftime("%Y-%m-%d"),
                      asset_type="VEHICLES")


def nightly_refresh(ex: Extracts, store: ItemStore, p: RunParams = DEFAULT) -> DataFrame:
    """Incremental sync (with pricing rebuild), then the dashboard tables: scored
    light and its summary, monthly evolution, leakage KPIs. Returns one row per
    written table with its row count, read back from storage."""
    items = sync.sync_incremental(ex, store, p.as_of, p.sync_days)
    labor, part = store.read_table("ref_labor"), store.read_table("ref_part")
    total = store.read_table("ref_total")
    scored = store.write_table("light_scored", light.light_scored(light.light_keys(items, total)))
    store.write_table("light_summary", light.light_summary(scored))
    store.write_table("evolution_month", evo.evolution(items, "month", p.as_of, labor_bench=labor,
                                                       part_bench=part))
    since = days_before(p.as_of, p.recent_days)
    recent_items = store.items(start=since)          # only the newest month partitions
    scope = leak.scope_rows(recent_items, ex.leak_parts, ItemFilter(asset_type="VEHICLES"))
    store.write_table("leak_stats", leak.leak_stats(leak.order_flags(scope, p.leak_min_listed)))
    vehicles = leak.scope_rows(items, ex.leak_parts, ItemFilter(asset_type="VEHICLES"))
    store.write_table("leak_monthly", leak.leak_monthly(vehicles, p.as_of, p.leak_min_listed))
    tables = [("items", store.items())] + [(t, store.read_table(t)) for t in DASHBOARD_TABLES]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in tables]
    return reduce(DataFrame.unionByName, counts)



def _section(df: DataFrame, section: str, position, label, value, detail=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), position.cast("int").alias("position"),
        label.cast("string").alias("label"), value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def monthly_report(ex: Extracts, items: DataFrame, p: RunParams = DEFAULT, months_back: int = 1) -> DataFrame:
    """Report content as one long table (section, position, label, value, detail):
    report KPIs of the last ``months_back`` months, light shares and samples,
    leakage offenders by workshop and approver."""
    labor, part, total = pricing.ref_labor(items), pricing.ref_part(items), pricing.ref_total(items)
    evolution = evo.evolution(items, "month", p.as_of, labor_bench=labor, part_bench=part)
    kpis = evo.kpi_report(evolution, evo.report_months(p.as_of, months_back))
    kpi_rows = snapshots.as_snapshot(kpis, "report", p.as_of)
    scored = light.light_scored(light.light_keys(items, total))
    share = light.light_share(light.light_summary(scored))
    samples = light.light_samples(scored)
    scope = leak.scope_rows(items, ex.leak_parts, _recent_vehicles(p))
    by_merchant = leak.leak_top_entities(scope, leak.merchant_entity(), min_listed=p.leak_min_listed)
    by_approver = leak.leak_top_entities(scope, leak.approver_entity(), min_listed=p.leak_min_listed)
    parts = [
        _section(kpi_rows, "kpi", F.lit(None), F.col("metric"), F.col("value")),
        _section(share, "light_share", F.col("rank"), F.col("color"), F.col("pct"),
                 F.col("value").cast("string")),
        _section(samples, "light_samples", F.col("position"), F.col("key"), F.col("score"),
                 F.col("sample_group")),
        _section(by_merchant, "leak_merchant", F.lit(None), F.col("entity"), F.col("leak_orders"),
                 F.col("leak_pct").cast("string")),
        _section(by_approver, "leak_approver", F.lit(None), F.col("entity"), F.col("leak_orders"),
                 F.col("leak_pct").cast("string")),
    ]
    return reduce(DataFrame.unionByName, parts)


def kpi_snapshot_append(items: DataFrame, store: ItemStore, context: str, taken_at: dt.datetime,
                        p: RunParams = DEFAULT) -> DataFrame:
    """Append the headline KPIs to the stored history (newest 50 kept) and return
    the last snapshot of every context."""
    headline = evo.kpi_headline(evo.evolution(items, "month", p.as_of))
    history = store.read_table("kpi_history") if store.has_table("kpi_history") \
        else snapshots.empty_history(items.sparkSession)
    updated = snapshots.append_snapshot(history, snapshots.as_snapshot(headline, context, taken_at))
    staged = store.stage("kpi_history", updated)
    store.write_table("kpi_history", staged)
    return snapshots.last_per_context(store.read_table("kpi_history"))


def light_snapshot_trend(items: DataFrame, months: list[dt.datetime]) -> DataFrame:
    """Colour counts of the monthly light for each month as a snapshot series, and
    the change of each count against the previous snapshot."""
    spark = items.sparkSession
    wanted = spark.createDataFrame([(m,) for m in months], "month timestamp")
    counts = light.monthly_color_counts(items, pricing.ref_total(items), wanted)
    long = counts.selectExpr(
        "month", "stack(4, 'GREEN', green, 'AMBER', amber, 'RED', red, 'TOTAL', total) "
        "AS (metric, value)")
    history = snapshots.keep_newest(long.select(
        F.lit("light").alias("context"), F.col("month").alias("taken_at"), "metric",
        F.col("value").cast("double").alias("value")))
    return snapshots.snapshot_trend(history).select(
        F.date_format("taken_at", "yyyy-MM").alias("month"), F.col("metric").alias("color"),
        F.col("value").cast("bigint").alias("value"), "trend")
