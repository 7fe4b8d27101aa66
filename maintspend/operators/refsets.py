"""Lookup lists (auto-approved labour types, allow-list, preventive parts)
and the size-checked broadcast used to join them into the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import norm_text

# Largest lookup list that is shipped to every task; longer lists are joined
# by a shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, what: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` as is.

    The check runs a bounded count (``limit(max_rows + 1)``) so its cost does
    not grow past the bound; beyond it the join stays a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ref_auto_labor(auto_labor: DataFrame) -> DataFrame:
    """Distinct non-null auto-approved labour names, exact text."""
    return auto_labor.filter(F.col("labor_name").isNotNull()).select("labor_name").distinct()


def auto_labor_keys(auto_labor: DataFrame) -> DataFrame:
    """Normalised (upper, trimmed) auto-approved labour names, one row each, with a flag
    column ``_auto_labor`` for left joins."""
    keys = auto_labor.filter(F.col("labor_name").isNotNull()) \
        .select(norm_text(F.col("labor_name")).alias("_labor_key")).distinct() \
        .withColumn("_auto_labor", F.lit(True))
    return bounded_broadcast(keys, "auto-approved labour list")


def with_auto_labor_flag(items: DataFrame, auto_labor: DataFrame) -> DataFrame:
    """Items plus ``_auto_labor``: true when the labour type (normalised) is on the list."""
    keyed = items.withColumn("_labor_key", norm_text(F.col("labor_type")))
    return keyed.join(auto_labor_keys(auto_labor), "_labor_key", "left") \
        .withColumn("_auto_labor", F.coalesce(F.col("_auto_labor"), F.lit(False))) \
        .drop("_labor_key")


# DuckDB statement of the clean auto-approved labour list, used in tests.
REF_AUTO_LABOR_SQL = "SELECT DISTINCT labor_name FROM auto_labor_list WHERE labor_name IS NOT NULL"
