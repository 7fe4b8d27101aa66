"""Questions about vehicles: repeated repairs, overdue scheduled services, items with their vehicle.

Items come from ``flatten_items`` with ``lineage`` and the order columns
``vehicle_sk``, ``merchant_sk`` and ``mileage`` where a function needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.functions.columns import APPROVED, CORRECTIVE, NO_REGION, PREVENTIVE, norm_text, not_cancelled
from maintspend.operators.flatten import _flatten_sql, current_orders_sql


def _approved() -> Column:
    return F.coalesce("approved", F.lit(0.0))


def repeat_repairs(items: DataFrame, within_days: int = 90) -> DataFrame:
    """Repairs of a part on a vehicle at most ``within_days`` days after the one before.

    All rows of a part in one order are one repair. ``value`` is its approved amount,
    ``same_workshop`` tells whether the same workshop did both. Case and outer
    spaces of part names don't matter.
    """
    repairs = items.filter(
        (F.col("kind") == CORRECTIVE) & (F.col("status") == APPROVED) & F.col("tx_ts").isNotNull()
        & F.col("vehicle_sk").isNotNull() & (F.trim("part_desc") != "")) \
        .groupBy("vehicle_sk", norm_text(F.col("part_desc")).alias("part_key"), "service_sk") \
        .agg(F.min("tx_ts").alias("at"), F.sum(_approved()).alias("value"), F.first("merchant_sk").alias("merchant_sk"))
    # A vehicle has few repairs of one part, so these windows stay small.
    in_time = Window.partitionBy("vehicle_sk", "part_key").orderBy("at", "service_sk")
    before = F.lag(F.struct("service_sk", "at", "merchant_sk")).over(in_time)
    days = F.datediff("at", "before.at")
    return repairs.withColumn("before", before).filter(days <= within_days).select(
        "vehicle_sk", "part_key", "service_sk", F.col("before.service_sk").alias("previous_sk"), days.alias("days"), "value",
        (F.col("merchant_sk") == F.col("before.merchant_sk")).alias("same_workshop"))


def scheduled_service_gaps(items: DataFrame, vehicles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per vehicle with approved work: days since its last scheduled service, and the repairs after that day.

    Vehicles without a scheduled service are listed with all their repairs.
    """
    day = F.to_date("tx_ts")
    work = items.filter((F.col("status") == APPROVED) & F.col("tx_ts").isNotNull() & F.col("vehicle_sk").isNotNull()) \
        .groupBy("vehicle_sk", "service_sk", day.alias("day")).agg(
            F.max(F.col("kind") == PREVENTIVE).alias("scheduled"), F.max(F.col("kind") == CORRECTIVE).alias("repair"),
            F.sum(F.when(F.col("kind") == CORRECTIVE, _approved())).alias("value"))
    last = F.max(F.when(F.col("scheduled"), F.col("day"))).over(Window.partitionBy("vehicle_sk"))
    since = F.col("repair") & (F.col("last_service").isNull() | (F.col("day") > F.col("last_service")))
    gaps = work.withColumn("last_service", last).groupBy("vehicle_sk").agg(
        F.first("last_service").alias("last_service"), F.countDistinct(F.when(since, F.col("service_sk"))).alias("repairs"),
        F.coalesce(F.sum(F.when(since, F.col("value"))), F.lit(0.0)).alias("repair_value"))
    return gaps.join(vehicles.select("vehicle_sk", "plate"), "vehicle_sk", "left").select(
        "vehicle_sk", "plate", "last_service", F.datediff(F.lit(as_of.date()), "last_service").alias("days_since"),
        "repairs", "repair_value")


def vehicle_items(items: DataFrame, vehicles: DataFrame, workshops: DataFrame) -> DataFrame:
    """All items that aren't cancelled, with plate, maker, model, city, model year and odometer of their vehicle.

    Unknown texts are 'N/A'; the workshop's city stands in for a vehicle's. Items without a vehicle are kept.
    """
    known = vehicles.select("vehicle_sk", "plate", "manufacturer", "model", F.col("city_name").alias("vehicle_city"), "model_year")
    at = workshops.select("merchant_sk", F.col("city_name").alias("workshop_city"))
    # Orders without a vehicle take their own id as the key, so that a shuffle spreads them.
    key = F.coalesce("vehicle_sk", -F.col("service_sk") - 1)
    joined = items.filter(not_cancelled(F.col("status"))).withColumn("vehicle_sk", key) \
        .join(known, "vehicle_sk", "left").join(at, "merchant_sk", "left")

    def text(*columns: str) -> Column:
        return F.coalesce(*columns, F.lit(NO_REGION))
    return joined.select(
        "order_id", "item_id", "customer_name", "merchant", "asset_family", "region_code", "kind", "part", "labor_type",
        "quoted", "approved", "tx_ts", text("plate").alias("plate"), text("manufacturer").alias("manufacturer"),
        text("model").alias("model"), text("vehicle_city", "workshop_city").alias("city"),
        F.coalesce(F.col("model_year").cast("string"), F.lit(NO_REGION)).alias("model_year"),
        F.trim("mileage").try_cast("double").alias("odometer"))


_VEHICLE_ITEMS_SQL = _flatten_sql(extra=", i.service_sk, o.vehicle_sk, o.merchant_sk, o.mileage")

# DuckDB statements of the same questions (90 days; as of 2026-01-01), for tests.
REPEAT_REPAIRS_SQL = f"""
WITH repairs AS (
  SELECT vehicle_sk, upper(trim(part_desc)) AS part_key, service_sk, min(tx_ts) AS done, sum(coalesce(approved, 0)) AS value,
         any_value(merchant_sk) AS merchant_sk
  FROM ({_VEHICLE_ITEMS_SQL}) WHERE kind = 'CORRECTIVE' AND status = 'APPROVED' AND tx_ts IS NOT NULL
    AND vehicle_sk IS NOT NULL AND trim(part_desc) <> '' GROUP BY ALL)
, pairs AS (SELECT *, lag(service_sk) OVER w AS previous_sk, lag(done) OVER w AS previous_at, lag(merchant_sk) OVER w AS previous_merchant
            FROM repairs WINDOW w AS (PARTITION BY vehicle_sk, part_key ORDER BY done, service_sk))
SELECT vehicle_sk, part_key, service_sk, previous_sk, date_diff('day', CAST(previous_at AS DATE), CAST(done AS DATE)) AS days, value,
       merchant_sk = previous_merchant AS same_workshop
FROM pairs WHERE date_diff('day', CAST(previous_at AS DATE), CAST(done AS DATE)) <= 90"""
SCHEDULED_SERVICE_GAPS_SQL = f"""
WITH r AS (SELECT *, CAST(tx_ts AS DATE) AS day FROM ({_VEHICLE_ITEMS_SQL})
           WHERE status = 'APPROVED' AND tx_ts IS NOT NULL AND vehicle_sk IS NOT NULL)
, last AS (SELECT vehicle_sk, max(day) FILTER (WHERE kind = 'PREVENTIVE') AS last_service FROM r GROUP BY 1)
, repairs AS (SELECT vehicle_sk, count(DISTINCT service_sk) AS n, sum(coalesce(approved, 0)) AS value FROM r JOIN last USING (vehicle_sk)
              WHERE kind = 'CORRECTIVE' AND (last_service IS NULL OR day > last_service) GROUP BY 1)
SELECT vehicle_sk, v.plate, last_service, DATE '2026-01-01' - last_service AS days_since, coalesce(n, 0) AS repairs,
       coalesce(value, 0) AS repair_value
FROM last LEFT JOIN repairs USING (vehicle_sk) LEFT JOIN maint_vehicles v USING (vehicle_sk)"""
EXPORT_VEHICLE_ITEMS_SQL = f"""
SELECT order_id, item_id, customer_name, merchant, asset_family, region_code, kind, part, labor_type, quoted, approved, tx_ts,
       coalesce(v.plate, 'N/A') AS plate, coalesce(v.manufacturer, 'N/A') AS manufacturer, coalesce(v.model, 'N/A') AS model,
       coalesce(v.city_name, w.city_name, 'N/A') AS city, coalesce(CAST(v.model_year AS VARCHAR), 'N/A') AS model_year,
       TRY_CAST(trim(mileage) AS DOUBLE) AS odometer
FROM ({_VEHICLE_ITEMS_SQL}) LEFT JOIN maint_vehicles v USING (vehicle_sk) LEFT JOIN workshops w USING (merchant_sk)
WHERE status <> 'CANCELLED'"""
