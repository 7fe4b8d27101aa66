"""Parameters of the standard dashboard and report runs.

Every job takes ``as_of`` explicitly; the current date never enters a query,
so reruns are repeatable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParams:
    as_of: dt.datetime = dt.datetime(2026, 1, 1)
    # as_of of the previous (stored) sync in incremental runs
    previous_as_of: dt.datetime = dt.datetime(2025, 10, 1)
    sync_days: int = 450
    command_line_days: int = 150
    freshness_days: int = 150
    recent_days: int = 30
    silent_days: int = 150
    leak_min_listed: int = 2
    page_size: int = 10
    review_page_size: int = 15


DEFAULT = RunParams()


def days_before(as_of: dt.datetime, days: int) -> dt.datetime:
    """Midnight ``days`` days before the day of ``as_of``."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    return day - dt.timedelta(days=days)
