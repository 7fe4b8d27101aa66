"""Hourly use of the application, kept current while its events arrive.

Spark's own state holds what may still change: which events were seen, so that one
delivered again counts once, and the totals per hour, event type and user. A
watermark drops both once an hour is closed. Every batch appends the totals that it
changed to a table; a reader takes the newest of each, so a batch that is run again
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"
_TOTALS = "batch long, hour_start timestamp, event_type string, user_id long, events long, value_sum double"


def user_hours(events: DataFrame, max_delay_days: int = 40) -> DataFrame:
    """Events and summed value per hour, event type and user, of a stream or a plain table.

    Equal rows are one event; events without a time are left out. In a stream, an
    event up to ``max_delay_days`` older than the newest one before it always counts.
    """
    # Spark treats an event exactly as old as the watermark as late, hence the extra second.
    dated = events.filter("ts IS NOT NULL").withWatermark("ts", f"{max_delay_days * 86400 + 1} seconds").dropDuplicates()
    return dated.groupBy(F.window("ts", "1 hour").alias("hour"), "event_type", "user_id") \
        .agg(F.count("*").alias("events"), F.sum(F.coalesce("value", F.lit(0.0))).alias("value_sum")) \
        .select(F.col("hour.start").alias("hour_start"), "event_type", "user_id", "events", "value_sum")


def start_usage_stream(events: DataFrame, folder: str, max_delay_days: int = 40, only_available: bool = False) -> StreamingQuery:
    """Keep the totals below ``folder`` current from the stream ``events``; starting again goes on where it stopped.

    With ``only_available`` the query ends when it has read what is there.
    """
    def append(changed: DataFrame, batch: int) -> None:
        changed.select(F.lit(batch).cast("long").alias("batch"), "*").write.mode("append").parquet(f"{folder}/totals")

    writer = user_hours(events, max_delay_days).writeStream.outputMode("update").foreachBatch(append) \
        .option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if only_available else writer).start()


def usage_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Events, active users and summed value per hour and event type, hours that may still change included."""
    totals = spark.read.schema(_TOTALS).parquet(f"{folder}/totals")
    newest = totals.groupBy("hour_start", "event_type", "user_id").agg(F.max(F.struct("batch", "events", "value_sum")).alias("t"))
    return newest.groupBy("hour_start", "event_type").agg(
        F.sum("t.events").alias("events"), F.count("user_id").alias("users"), F.sum("t.value_sum").alias("value_sum"))


# The answer over all events at once, in DuckDB SQL, for tests.
USAGE_HOURS_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(coalesce(value, 0)) AS value_sum
FROM (SELECT DISTINCT * FROM events) WHERE ts IS NOT NULL GROUP BY ALL"""
