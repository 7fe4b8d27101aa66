"""The stored tables of one deployment: a database of Spark tables.

The item table is partitioned by transaction month. A sync overwrites only the
months that it touches and drops months that hold nothing any more, so its cost
follows the size of the change. Spark replaces a partition when all of its new
rows are written; a sync that fails can be run again and gives the same table.
Derived tables (benchmarks, savings, header, sync log) are replaced as a whole.

Between applications the tables live in the metastore that the session is set up
with; without one they last as long as the application.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maintspend.session import checkpoint_dir

ITEM_SCHEMA = T.StructType([
    T.StructField(name, dtype, True) for name, dtype in [
        ("order_id", T.StringType()), ("item_id", T.StringType()), ("customer_id", T.StringType()),
        ("customer_name", T.StringType()), ("customer_group", T.StringType()),
        ("merchant", T.StringType()), ("region_code", T.StringType()),
        ("asset_family", T.StringType()), ("part_desc", T.StringType()),
        ("part_variant", T.StringType()), ("part", T.StringType()), ("labor_type", T.StringType()),
        ("kind", T.StringType()), ("status", T.StringType()), ("quoted", T.DoubleType()),
        ("approved", T.DoubleType()), ("part_value", T.DoubleType()),
        ("labor_value", T.DoubleType()), ("tx_ts", T.TimestampType()),
        ("approved_ts", T.TimestampType()), ("approver", T.StringType()),
        ("log_message", T.StringType()), ("silent", T.BooleanType()),
    ]
])

MONTH = "tx_month"
UNDATED = "undated"


def month_key(ts_col: str = "tx_ts") -> Column:
    """Partition of a row: 'yyyy-MM' of its transaction time, or 'undated'."""
    return F.coalesce(F.date_format(ts_col, "yyyy-MM"), F.lit(UNDATED))


class ItemStore:
    """Tables of one deployment in the database ``name``, created if it is missing.

    ``location`` puts a new database on storage of its own instead of the warehouse.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        at = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{at}")

    def table(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"

    # -- item table ---------------------------------------------------------
    def has_items(self) -> bool:
        return self.has_table("items")

    def _create_items(self) -> None:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ITEM_SCHEMA)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table('items')} ({columns}, {MONTH} string) "
                       f"USING parquet PARTITIONED BY ({MONTH})")

    def months(self) -> set[str]:
        """Months that the item table has rows of; their number is bounded by the kept time span."""
        if not self.has_items():
            return set()
        return {r["partition"].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.table('items')}").collect()}

    def items(self, start: dt.datetime | None = None, end: dt.datetime | None = None,
              months: Iterable[str] | None = None) -> DataFrame:
        """The current item table, or its rows with start <= tx_ts < end, or those of
        ``months``. Only partitions that can hold such rows are read."""
        self._create_items()
        rows = self.spark.table(self.table("items"))
        if months is not None:
            rows = rows.filter(F.col(MONTH).isin(*months))
        if start is not None:
            rows = rows.filter((F.col(MONTH) >= start.strftime("%Y-%m")) & (F.col("tx_ts") >= F.lit(start).cast("timestamp")))
        if end is not None:
            rows = rows.filter((F.col(MONTH) <= end.strftime("%Y-%m")) & (F.col("tx_ts") < F.lit(end).cast("timestamp")))
        return rows.drop(MONTH)

    def replace_items(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole item table (a full load)."""
        return self.replace_months(rows, self.months())

    def replace_months(self, rows: DataFrame, touched: Iterable[str]) -> DataFrame:
        """Replace the rows of the ``touched`` months, and of every month that ``rows`` have, by ``rows``.

        Columns are matched by name: new ones are added to the table, and missing
        ones are null. ``rows`` may come from the table itself.
        """
        self._create_items()
        before = self.spark.table(self.table("items"))
        added = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in before.columns]
        if added:
            self.spark.sql(f"ALTER TABLE {self.table('items')} ADD COLUMNS ({', '.join(added)})")
            before = self.spark.table(self.table("items"))
        known = set(rows.columns)
        columns = [F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in before.schema if f.name != MONTH]
        written = Observation()
        with self._only_written_partitions():
            # Gathering the rows of a month saves small files; Spark splits months that are large.
            rows.select(*columns, month_key().alias(MONTH)).hint("rebalance", F.col(MONTH)) \
                .observe(written, F.collect_set(MONTH).alias("months")) \
                .write.mode("overwrite").insertInto(self.table("items"))
        for month in sorted(set(touched) - set(written.get["months"])):
            self.spark.sql(f"ALTER TABLE {self.table('items')} DROP IF EXISTS PARTITION ({MONTH}='{month}')")
        return self.items()

    @contextmanager
    def _only_written_partitions(self) -> Iterator[None]:
        """Overwriting a table leaves partitions alone that get no rows."""
        setting = "spark.sql.sources.partitionOverwriteMode"
        usual = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            yield
        finally:
            self.spark.conf.set(setting, usual)

    # -- derived tables ------------------------------------------------------
    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df``, which must not read from it, and return it as stored."""
        df.write.mode("overwrite").format("parquet").saveAsTable(self.table(name))
        return self.read_table(name)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read_table(self, name: str) -> DataFrame:
        if not self.has_table(name):
            raise ValueError(f"the store has no table {name!r}")
        return self.spark.table(self.table(name))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written to the shared checkpoint folder and read back, so that later steps don't compute it again."""
        path = f"{checkpoint_dir(self.spark)}/{self.name}-{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
