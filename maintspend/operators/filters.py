"""The dashboard filter set, turned into Column predicates over flat items.

Date tests are written as half-open timestamp ranges on ``tx_ts`` (never as
``year(tx_ts) = ..`` or a cast), so they reach the Parquet scan as pushed
filters and prune month partitions of a stored table.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import EQUIPMENT_FAMILIES, part_labor_key
from maintspend.operators.flatten import with_items

_PERIOD = re.compile(r"^(\d{4})-(\d{2})$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(text: str) -> dt.date:
    """Parse 'YYYY-MM-DD'; anything else is an error, never an empty result."""
    if not isinstance(text, str) or not _DATE.match(text):
        raise ValueError(f"date must be 'YYYY-MM-DD', got {text!r}")
    return dt.date.fromisoformat(text)


def month_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def next_month(day: dt.datetime) -> dt.datetime:
    return dt.datetime(day.year + (day.month == 12), day.month % 12 + 1, 1)


def period_months(periods: Sequence[str]) -> list[dt.datetime]:
    """First instants of the well-formed 'YYYY-MM' entries; malformed ones are skipped."""
    out = []
    for p in periods:
        m = _PERIOD.match(p.strip()) if isinstance(p, str) else None
        if m and 1 <= int(m.group(2)) <= 12:
            out.append(month_start(int(m.group(1)), int(m.group(2))))
    return sorted(set(out))


def period_bounds(periods: Sequence[str]) -> tuple[dt.date, dt.date] | None:
    """First day of the earliest and last day of the latest well-formed period."""
    months = period_months(periods)
    if not months:
        return None
    return months[0].date(), (next_month(months[-1]) - dt.timedelta(days=1)).date()


def ts_range(col: Column, start, end) -> Column:
    """start <= col < end on timestamps (either bound may be None)."""
    conds = []
    if start is not None:
        conds.append(col >= F.lit(start).cast("timestamp"))
    if end is not None:
        conds.append(col < F.lit(end).cast("timestamp"))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def in_month(col: Column, month: dt.datetime) -> Column:
    return ts_range(col, month, next_month(month))


def asset_type_predicate(asset_type: str | None) -> Column | None:
    """EQUIPMENT = listed equipment families; VEHICLES = the rest, null included."""
    if asset_type is None or asset_type.upper() == "ALL":
        return None
    equipment = F.coalesce(F.col("asset_family"), F.lit("")).isin(*EQUIPMENT_FAMILIES)
    if asset_type.upper() == "EQUIPMENT":
        return equipment
    if asset_type.upper() == "VEHICLES":
        return ~equipment
    raise ValueError(f"asset type must be EQUIPMENT, VEHICLES or ALL, got {asset_type!r}")


@dataclass(frozen=True)
class ItemFilter:
    """Filters of the dashboard. ``None`` means "not given" (no filter).

    periods: 'YYYY-MM' months of tx_ts (malformed skipped; empty = no filter).
    customers: exact customer names; blanks dropped; a list empty after that
    matches nothing. regions: region codes. keys: 'part + labour' keys.
    asset_type: EQUIPMENT, VEHICLES or ALL. kind: CORRECTIVE or PREVENTIVE.
    date_from / date_to: 'YYYY-MM-DD', both inclusive, on the day of tx_ts.
    since: tx_ts at or after this instant (trailing windows).
    """

    periods: tuple[str, ...] | None = None
    customers: tuple[str, ...] | None = None
    regions: tuple[str, ...] | None = None
    keys: tuple[str, ...] | None = None
    asset_type: str | None = None
    kind: str | None = None
    date_from: str | None = None
    date_to: str | None = None
    since: dt.datetime | None = None

    def predicates(self) -> list[Column]:
        preds: list[Column] = []
        tx = F.col("tx_ts")
        if self.periods:
            months = period_months(self.periods)
            preds.append(
                reduce(lambda a, b: a | b, [in_month(tx, m) for m in months], F.lit(False))
            )
        if self.customers is not None:
            names = [c for c in self.customers if c is not None and c.strip() != ""]
            preds.append(F.col("customer_name").isin(*names) if names else F.lit(False))
        if self.regions is not None:
            preds.append(F.col("region_code").isin(*self.regions) if self.regions else F.lit(False))
        if self.keys is not None:
            key = part_labor_key(F.col("part"), F.col("labor_type"))
            preds.append(key.isin(*self.keys) if self.keys else F.lit(False))
        asset = asset_type_predicate(self.asset_type)
        if asset is not None:
            preds.append(asset)
        if self.kind is not None:
            preds.append(F.col("kind") == self.kind)
        if self.date_from is not None or self.date_to is not None:
            start = parse_day(self.date_from) if self.date_from else None
            end = parse_day(self.date_to) + dt.timedelta(days=1) if self.date_to else None
            preds.append(tx.isNotNull() & ts_range(tx, start, end))
        if self.since is not None:
            preds.append(tx >= F.lit(self.since).cast("timestamp"))
        return preds

    def apply(self, items: DataFrame) -> DataFrame:
        """Rows of ``items`` that pass every given filter, unchanged."""
        preds = self.predicates()
        if not preds:
            return items
        return items.filter(reduce(lambda a, b: a & b, preds))


NO_FILTER = ItemFilter()


# DuckDB statement of the dashboard filter instance (periods 2025-03 and 2025-11 with
# one malformed entry, regions SP and MG, vehicles only), used in tests.
FILTER_ITEMS_SQL = with_items("""
SELECT * FROM items
WHERE ((tx_ts >= TIMESTAMP '2025-03-01' AND tx_ts < TIMESTAMP '2025-04-01')
       OR (tx_ts >= TIMESTAMP '2025-11-01' AND tx_ts < TIMESTAMP '2025-12-01'))
  AND region_code IN ('SP', 'MG')
  AND coalesce(asset_family, '') NOT IN ('MACHINE', 'GENSET', 'FORKLIFT')""")
