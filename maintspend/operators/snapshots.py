"""KPI snapshot history: append, keep the newest N, read the last per context,
and the change of each metric against the previous snapshot.

A snapshot is a set of (metric, value) rows under a context and a time. The
history is small by construction (at most ``keep`` snapshots), so the windows
below run over a bounded table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("context", T.StringType(), False),
    T.StructField("taken_at", T.TimestampType(), False),
    T.StructField("metric", T.StringType(), False),
    T.StructField("value", T.DoubleType(), True),
])

KEEP_SNAPSHOTS = 50


def as_snapshot(wide: DataFrame, context: str, taken_at: dt.datetime) -> DataFrame:
    """Turn a one-row (or keyed) table of numeric metrics into snapshot rows."""
    metrics = [c for c, t in wide.dtypes if t in ("double", "bigint", "int", "float", "decimal")]
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return wide.selectExpr(f"stack({len(metrics)}, {pairs}) AS (metric, value)").select(
        F.lit(context).alias("context"), F.lit(taken_at).cast("timestamp").alias("taken_at"),
        "metric", "value")


def keep_newest(history: DataFrame, keep: int = KEEP_SNAPSHOTS) -> DataFrame:
    """Rows of the ``keep`` newest snapshots over all contexts."""
    snaps = history.select("context", "taken_at").distinct()
    ranked = snaps.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("taken_at").desc(), F.col("context").asc())))
    return history.join(ranked.filter(F.col("_rank") <= keep).drop("_rank"),
                        ["context", "taken_at"], "left_semi")


def append_snapshot(history: DataFrame, snapshot: DataFrame, keep: int = KEEP_SNAPSHOTS) -> DataFrame:
    """History plus the new snapshot (replacing one with the same context and time),
    cut to the newest ``keep`` snapshots."""
    old = history.join(snapshot.select("context", "taken_at").distinct(),
                       ["context", "taken_at"], "left_anti")
    return keep_newest(old.unionByName(snapshot), keep)


def last_per_context(history: DataFrame) -> DataFrame:
    """The newest snapshot of each context, one row per metric."""
    latest = history.groupBy("context").agg(F.max("taken_at").alias("taken_at"))
    return history.join(latest, ["context", "taken_at"], "left_semi")


def snapshot_trend(history: DataFrame) -> DataFrame:
    """Per snapshot and metric: value and percent change against the previous
    snapshot of the same context (previous 0: 0 if still 0, else 100; first: 0)."""
    w = Window.partitionBy("context", "metric").orderBy("taken_at")
    prev = F.lag("value").over(w)
    trend = (F.when(prev.isNull(), F.lit(0.0))
             .when(prev > 0, F.lit(100.0) * (F.col("value") - prev) / prev)
             .when(F.col("value") == 0, F.lit(0.0))
             .otherwise(F.lit(100.0)))
    return history.select("context", "taken_at", "metric", "value", trend.alias("trend"))


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)
