"""The usage stream against the same question over all events at once (events invented for the tests)."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import duckdb

from maintspend.session import checkpoint_dir
from maintspend.streaming import usage


def test_stream_equals_batch_over_restarts_and_late_events(spark):
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(rng.randrange(300), start + dt.timedelta(minutes=20 * i), rng.choice([None, 1, 2, 3]), rng.choice(["view", "View", None]),
             rng.choice([None, 0.5, 2.0]), None) for i in range(1500)]  # 20 days
    rows += [(1, start + dt.timedelta(hours=5), 1, "view", 1.0, "{}"), (2, None, 1, "view", 1.0, "{}")]
    parts = [rows[i::4] for i in range(4)]  # every part spans all days
    folder = f"{checkpoint_dir(spark)}/usage-{uuid.uuid4().hex}"
    for part in [*parts, parts[0]]:  # the first part comes once more
        spark.createDataFrame(part, usage.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        events = spark.readStream.schema(usage.EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landing")
        query = usage.start_usage_stream(events, folder, max_delay_days=25, only_available=True)
        query.awaitTermination()
    events = spark.createDataFrame(rows, usage.EVENT_SCHEMA).toPandas()
    wanted = {tuple(r) for r in duckdb.sql(usage.USAGE_HOURS_SQL).fetchall()}
    assert len(events) == len(rows) and {tuple(r) for r in usage.usage_hours(spark, folder).collect()} == wanted


def test_closed_hours_leave_the_state(spark):
    folder = f"{checkpoint_dir(spark)}/usage-{uuid.uuid4().hex}"
    for day in (1, 20, 21):
        rows = [(i, dt.datetime(2025, 1, day, i), i, "view", 1.0, None) for i in range(10)]
        spark.createDataFrame(rows, usage.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        events = spark.readStream.schema(usage.EVENT_SCHEMA).parquet(f"{folder}/landing")
        query = usage.start_usage_stream(events, folder, max_delay_days=5, only_available=True)
        query.awaitTermination()
    held = [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]]
    assert held == [20, 20] and usage.usage_hours(spark, folder).count() == 30
