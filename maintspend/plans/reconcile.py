"""Comparison of the stored item table with its source, and its repair.

Incremental syncs load what is new by transaction date, so changed deliveries of
old dates are missed and the stored table drifts. Both tables are first reduced to
a digest per key; only keys whose digests differ are then compared column by column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import round_half_up
from maintspend.operators.flatten import ITEM_COLUMNS
from maintspend.plans import sync
from maintspend.plans.instances import days_before
from maintspend.plans.store import ItemStore, month_key
from maintspend.sources.extracts import Extracts

KEY = ["order_id", "item_id"]
_COMPARED = [c for c in ITEM_COLUMNS if c not in KEY]


def _same_key(a: str, b: str) -> Column:
    return F.col(f"{a}.order_id").eqNullSafe(F.col(f"{b}.order_id")) & F.col(f"{a}.item_id").eqNullSafe(F.col(f"{b}.item_id"))


def drifted_keys(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Keys (nulls equal) that are on one side only, stored more than once, or have different digests."""
    digest = F.xxhash64(*_COMPARED)
    both = stored.select(*KEY, digest.alias("digest"), F.lit(1).alias("stored")) \
        .union(source.select(*KEY, digest.alias("digest"), F.lit(0).alias("stored")))
    return both.groupBy(*KEY).agg(
        F.sum("stored").alias("n_stored"), F.count("*").alias("n"), F.min("digest").alias("least"), F.max("digest").alias("greatest")) \
        .filter((F.col("n_stored") != 1) | (F.col("n") != 2) | (F.col("least") != F.col("greatest"))).select(*KEY)


def compare_items(stored: DataFrame, source: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per key that differs; ``source`` has each key once. ``keys`` are the ``drifted_keys`` if they are known.

    ``state`` is MISSING (only in the source), EXTRA (only stored) or CHANGED;
    ``changed`` lists the columns that differ in any stored row, ``approved_diff`` is
    the source's approved amount minus the stored one.
    """
    keys = drifted_keys(stored, source) if keys is None else keys
    a, b = (table.select(*ITEM_COLUMNS).alias("t").join(keys.alias("k"), _same_key("t", "k"), "left_semi") for table in (stored, source))
    a, b = a.withColumn("here", F.lit(True)).alias("a"), b.withColumn("here", F.lit(True)).alias("b")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in _COMPARED]))
    both = F.col("a.here") & F.col("b.here")
    rows = a.join(b, _same_key("a", "b"), "full_outer").select(
        *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in KEY], F.col("a.here").alias("stored"), F.col("b.here").alias("source"),
        F.when(both, differs).otherwise(F.array().cast("array<string>")).alias("changed"),
        F.col("a.approved").alias("stored_approved"), F.col("b.approved").alias("source_approved"))
    difference = F.coalesce(F.max("source_approved"), F.lit(0.0)) - F.coalesce(F.sum("stored_approved"), F.lit(0.0))
    found = rows.groupBy(*KEY).agg(
        F.when(F.max("stored").isNull(), "MISSING").when(F.max("source").isNull(), "EXTRA").otherwise("CHANGED").alias("state"),
        F.flatten(F.collect_list("changed")).alias("changed"), round_half_up(difference, 2).alias("approved_diff"))
    in_order = F.filter(F.array(*map(F.lit, _COMPARED)), lambda c: F.array_contains("changed", c))
    return found.withColumn("changed", in_order)


def reconcile(ex: Extracts, store: ItemStore, as_of: dt.datetime, days: int) -> DataFrame:
    """Compare the stored items with a full load as of ``as_of``, write what differs to the table
    ``drift``, then replace the months that differ by the source's and rebuild all derived tables.

    Returns the differences found; a second run finds none.
    """
    source = sync.stage_fetched(store, "source", ex, as_of, [sync.LoadPart(1, "FULL", days_before(as_of, days).date())])
    keys = store.stage("drifted-keys", drifted_keys(store.items(), source))
    if keys.count() <= sync.BROADCAST_KEYS:  # then neither table has to be shuffled to find their rows
        keys = F.broadcast(keys)
    drift = store.write_table("drift", compare_items(store.items(), source, keys))
    month = month_key()
    drifted = [table.alias("t").join(keys.alias("k"), _same_key("t", "k"), "left_semi").select(month.alias("m")) for table in (store.items(), source)]
    touched = {r["m"] for r in drifted[0].union(drifted[1]).distinct().collect()}  # bounded by the kept time span
    if touched:
        store.replace_months(source.filter(month.isin(*touched)), touched)
        store.write_table("preventive_header", sync.preventive_header(store.items()))
        sync.pricing_rebuild(store)
    return drift


# The differences after an incremental sync, in DuckDB SQL, for tests.
STORE_RECONCILE_SQL = f"""
WITH a AS (SELECT *, count(*) OVER (PARTITION BY order_id, item_id) AS copies FROM ({sync.SYNC_INCREMENTAL_SQL}))
, b AS (SELECT *, TRUE AS here FROM ({sync.SYNC_FULL_LOAD_SQL}))
, pairs AS (
  SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.item_id, b.item_id) AS item_id,
         CASE WHEN a.copies IS NULL THEN 'MISSING' WHEN b.here IS NULL THEN 'EXTRA' ELSE 'CHANGED' END AS state, a.copies,
         {", ".join(f"a.{c} IS DISTINCT FROM b.{c} AS d_{c}" for c in _COMPARED)}, a.approved AS had, b.approved AS has
  FROM a FULL JOIN b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.item_id IS NOT DISTINCT FROM b.item_id)
, found AS (
  SELECT order_id, item_id, state,
         CASE WHEN state = 'CHANGED' THEN list_filter([{", ".join(f"CASE WHEN bool_or(d_{c}) THEN '{c}' END" for c in _COMPARED)}],
                                                      lambda x: x IS NOT NULL) ELSE [] END AS changed,
         round(coalesce(max(has), 0) - coalesce(sum(had), 0), 2) AS approved_diff, max(copies) AS copies
  FROM pairs GROUP BY order_id, item_id, state)
SELECT * EXCLUDE (copies) FROM found WHERE state <> 'CHANGED' OR len(changed) > 0 OR copies > 1"""
