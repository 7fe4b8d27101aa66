"""Wide export of items with business column names.

Positions are global: for a capped export the sorted top rows are taken with a
per-partition top-k; an uncapped export is numbered after a distributed sort
(``ranking.number_rows``), never in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import CORRECTIVE, not_cancelled
from maintspend.operators.filters import NO_FILTER, ItemFilter
from maintspend.operators.flatten import ITEM_COLUMNS, with_items
from maintspend.operators.ranking import newest_first, number_rows, top_rows

EXPORT_COLUMNS = ["row_no", *ITEM_COLUMNS, "origin", "tx_text"]

MAX_EXPORT_ROWS = 300_000
DEFAULT_EXPORT_ROWS = 10_000
PREVIEW_ROWS = 30

# Column headers of the export file.
BUSINESS_NAMES = {
    "row_no": "No.",
    "order_id": "Service order",
    "item_id": "Order item",
    "customer_id": "Customer no.",
    "customer_name": "Customer name",
    "customer_group": "Customer group",
    "merchant": "Workshop",
    "region_code": "State",
    "asset_family": "Vehicle class",
    "part_desc": "Part (catalogue)",
    "part_variant": "Part variant",
    "part": "Part",
    "labor_type": "Labour type",
    "kind": "Kind of work",
    "status": "Order status",
    "quoted": "Quoted amount",
    "approved": "Approved amount",
    "part_value": "Part amount",
    "labor_value": "Labour amount",
    "tx_ts": "Transaction time",
    "approved_ts": "Approval time",
    "approver": "Approved by",
    "log_message": "Approval note",
    "silent": "Approved automatically",
    "origin": "Repair or scheduled",
    "tx_text": "Transaction date",
    "plate": "Plate",
    "manufacturer": "Maker",
    "model": "Model",
    "city": "City",
    "model_year": "Model year",
    "odometer": "Odometer",
}


def _origin() -> Column:
    return F.when(F.col("kind") == CORRECTIVE, F.lit("CORRETIVA")).otherwise(F.lit("PREVENTIVA"))


def export_wide(items: DataFrame, flt: ItemFilter = NO_FILTER, limit: int | None = None) -> DataFrame:
    """Non-cancelled items of both kinds, newest first, with origin tag, formatted
    date and global row number; ``limit`` caps the rows after sorting."""
    rows = flt.apply(items.filter(not_cancelled(F.col("status")))).select(
        *ITEM_COLUMNS, _origin().alias("origin"),
        F.date_format("tx_ts", "dd/MM/yyyy HH:mm").alias("tx_text"))
    if limit is not None:
        numbered = top_rows(rows, newest_first(), limit, "row_no")
        return numbered.select(F.col("row_no").cast("bigint").alias("row_no"), *EXPORT_COLUMNS[1:])
    return number_rows(rows, newest_first(), "row_no").select(*EXPORT_COLUMNS)


def export_selected(wide: DataFrame, columns: Sequence[str], n: int = DEFAULT_EXPORT_ROWS) -> DataFrame:
    """``row_no`` and the requested export columns (unknown names ignored, export
    order kept), first min(n, MAX_EXPORT_ROWS) rows."""
    wanted = set(columns)
    keep = [c for c in EXPORT_COLUMNS[1:] if c in wanted]
    cap = min(n, MAX_EXPORT_ROWS)
    return wide.filter(F.col("row_no") <= cap).select("row_no", *keep)


def preview(selected: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` rows of an export, for display before download."""
    return selected.filter(F.col("row_no") <= rows)


def write_export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write an export with business column headers, ordered by row number."""
    renamed = df.orderBy("row_no").select(
        *[F.col(c).alias(BUSINESS_NAMES.get(c, c)) for c in df.columns])
    writer = renamed.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"export format must be csv or parquet, got {fmt!r}")


def finish_export(selected: DataFrame, folder: str) -> DataFrame:
    """Write an export below ``folder``: its ``rows``, the ``file`` for users and a ``preview``
    of the first rows. Returns the rows as written."""
    selected.write.mode("errorifexists").parquet(f"{folder}/rows")
    rows = selected.sparkSession.read.schema(selected.schema).parquet(f"{folder}/rows")
    write_export(rows, f"{folder}/file")
    write_export(preview(rows), f"{folder}/preview")
    return rows


def export_newest_first(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` below ``folder`` for users, newest first, in CSV files with a header line; returns the rows as written."""
    rows.write.mode("errorifexists").parquet(f"{folder}/rows")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    stored.orderBy(*newest_first()).select(*[F.col(c).alias(BUSINESS_NAMES.get(c, c)) for c in rows.columns]) \
        .write.mode("errorifexists").option("header", True).csv(f"{folder}/file")
    return stored


_EXPORT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tx_ts DESC NULLS LAST, order_id, item_id) AS BIGINT) AS row_no,
       *, CASE WHEN kind = 'CORRECTIVE' THEN 'CORRETIVA' ELSE 'PREVENTIVA' END AS origin,
       strftime(tx_ts, '%d/%m/%Y %H:%M') AS tx_text
FROM items WHERE status <> 'CANCELLED'"""

# DuckDB statements of the export instances, used in tests.
EXPORT_WIDE_SQL = with_items(_EXPORT_ROWS_SQL)
EXPORT_SELECTED_SQL = with_items(f"""
SELECT row_no, order_id, customer_name, approved, tx_text FROM ({_EXPORT_ROWS_SQL})
WHERE row_no <= 300000""")
