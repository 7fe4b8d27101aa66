"""Raw extracts of the maintenance service, read with declared schemas.

The extracts are delivery logs: an item or order appears once per delivery and
the newest delivery is its current state. Dimensions and lookup lists are
small tables joined into the facts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D, _B, _TS, _I = (
    T.LongType(),
    T.StringType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.IntegerType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "maint_items": _schema(
        ("item_sk", _L), ("service_sk", _L), ("item_code", _S), ("part_sk", _L),
        ("part_complement", _S), ("labor_sk", _L), ("quoted_price", _D),
        ("price_approved", _D), ("part_price_approved", _D), ("labor_price_approved", _D),
        ("is_preventive", _B), ("was_part_approved", _B), ("transaction_ts", _TS),
        ("review_ts", _TS), ("cancellation_ts", _TS), ("extracted_at", _TS),
    ),
    "maint_services": _schema(
        ("service_sk", _L), ("order_code", _S), ("customer_sk", _L), ("vehicle_sk", _L),
        ("merchant_sk", _L), ("approver_sk", _L), ("first_approver_sk", _L),
        ("approval_history_sk", _L), ("mileage", _S), ("maintenance_type_code", _S),
        ("manager_report", _S), ("is_automatic_approval", _B), ("approval_ts", _TS),
        ("disapproval_ts", _TS), ("cancellation_ts", _TS), ("updated_at", _TS),
    ),
    "approval_history": _schema(
        ("history_sk", _L), ("step", _I), ("is_last", _B), ("history_name", _S),
        ("detail_name", _S), ("recorded_at", _TS),
    ),
    "maint_vehicles": _schema(
        ("vehicle_sk", _L), ("plate", _S), ("manufacturer", _S), ("model", _S),
        ("family_name", _S), ("state_code", _S), ("city_name", _S), ("model_year", _I),
    ),
    "fleet_customers": _schema(
        ("customer_sk", _L), ("customer_code", _L), ("short_name", _S),
        ("group_code", _S), ("segment", _S),
    ),
    "workshops": _schema(
        ("merchant_sk", _L), ("short_name", _S), ("corporate_name", _S),
        ("state_code", _S), ("city_name", _S),
    ),
    "part_catalog": _schema(("part_sk", _L), ("part_name", _S), ("part_group", _S)),
    "labor_catalog": _schema(("labor_sk", _L), ("labor_name", _S)),
    "web_users": _schema(
        ("user_sk", _L), ("user_name", _S), ("full_name", _S), ("is_internal", _B),
    ),
    "auto_labor_list": _schema(("labor_name", _S)),
    "customer_allowlist": _schema(("customer_code", _L), ("active", _B)),
    "leak_part_list": _schema(("part_name", _S)),
}


@dataclass(frozen=True)
class Extracts:
    """The extract tables of one source folder, as lazy DataFrames."""

    items: DataFrame
    services: DataFrame
    history: DataFrame
    vehicles: DataFrame
    customers: DataFrame
    workshops: DataFrame
    parts: DataFrame
    labors: DataFrame
    users: DataFrame
    auto_labor: DataFrame
    allowlist: DataFrame
    leak_parts: DataFrame

    def replace(self, **changes: DataFrame) -> "Extracts":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Extracts(**values)


_TABLE_OF_FIELD = {
    "items": "maint_items",
    "services": "maint_services",
    "history": "approval_history",
    "vehicles": "maint_vehicles",
    "customers": "fleet_customers",
    "workshops": "workshops",
    "parts": "part_catalog",
    "labors": "labor_catalog",
    "users": "web_users",
    "auto_labor": "auto_labor_list",
    "allowlist": "customer_allowlist",
    "leak_parts": "leak_part_list",
}


def table_path(folder: str, table: str) -> str:
    """Location of one extract: ``<folder>/<table>.parquet`` (a file or a folder of parts)."""
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read every extract of ``folder`` with its declared schema (no inference)."""
    return Extracts(
        **{name: read_table(spark, folder, table) for name, table in _TABLE_OF_FIELD.items()}
    )


def as_of_extracts(ex: Extracts, as_of, strict: bool = False) -> Extracts:
    """The extracts as the source held them at ``as_of``.

    Item deliveries count up to ``extracted_at`` and order deliveries up to
    ``updated_at``; with ``strict`` the bound is exclusive.
    """
    bound = F.lit(as_of).cast("timestamp")
    if strict:
        return ex.replace(
            items=ex.items.filter(F.col("extracted_at") < bound),
            services=ex.services.filter(F.col("updated_at") < bound),
        )
    return ex.replace(
        items=ex.items.filter(F.col("extracted_at") <= bound),
        services=ex.services.filter(F.col("updated_at") <= bound),
    )
