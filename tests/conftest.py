"""Shared fixtures: one local Spark session, the test-data folders and small
hand-made extract tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from maintspend.session import build_session
from maintspend.sources.extracts import SCHEMAS, Extracts

_FIELD_OF_TABLE = {
    "maint_items": "items", "maint_services": "services", "approval_history": "history",
    "maint_vehicles": "vehicles", "fleet_customers": "customers", "workshops": "workshops",
    "part_catalog": "parts", "labor_catalog": "labors", "web_users": "users",
    "auto_labor_list": "auto_labor", "customer_allowlist": "allowlist", "leak_part_list": "leak_parts",
}


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="maintspend-tests-")
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def make_extracts(spark):
    """Build an Extracts from dicts of rows per table name; absent tables are empty,
    absent fields are null."""

    def build(**tables) -> Extracts:
        frames = {}
        for table, field in _FIELD_OF_TABLE.items():
            schema = SCHEMAS[table]
            rows = tables.get(table, [])
            data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            frames[field] = spark.createDataFrame(data, schema)
        return Extracts(**frames)

    return build
