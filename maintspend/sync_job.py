"""Command line of the sync: ``python -m maintspend.sync_job EXTRACTS STORE [--days 150]``.

Loads what the database STORE lacks from the extract tables in EXTRACTS, keeps
the last ``--days`` days, and writes rejected deliveries to the quarantine table.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from maintspend.plans import sync
from maintspend.plans.store import ItemStore
from maintspend.session import build_session
from maintspend.sources import read_extracts

DEFAULT_DAYS = 150


def parse_arguments(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m maintspend.sync_job", description=__doc__.split("\n\n")[1])
    parser.add_argument("extracts", help="folder or URL with one Parquet dataset per extract table")
    parser.add_argument("store", help="database of the stored tables; created if it is missing")
    parser.add_argument("--days", type=int, default=DEFAULT_DAYS, help="days to keep (default: %(default)s)")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None,
                        help="sync as of this UTC time (default: now)")
    return parser.parse_args(arguments)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the sync and return the stored items."""
    as_of = options.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    extracts, store = read_extracts(spark, options.extracts), ItemStore(spark, options.store)
    items = sync.sync_incremental(extracts, store, as_of, options.days)
    sync.quarantine_rejects(extracts, store)
    return items


if __name__ == "__main__":
    session = build_session("maintspend-sync")
    print(f"{run(session, parse_arguments()).count()} items stored")
    session.stop()
