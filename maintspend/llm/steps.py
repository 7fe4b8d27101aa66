"""Intermediate results of jobs with many steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from maintspend.session import checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when the query ends.

    Otherwise they stay until Spark's driver happens to collect garbage, and the
    shuffles of all steps add up on the disks. Fit for steps whose results are
    checkpointed or stored, since a query that runs again shuffles again.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``table`` written to the shared checkpoint folder and read again; takes far less room there than a checkpoint."""
    spark = table.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    with freed_shuffles(spark):  # heeded by SQL commands, not by DataFrame.write
        spark.sql("INSERT OVERWRITE DIRECTORY {path} USING parquet OPTIONS (compression {compression}) SELECT * FROM {table}",
                  path=path, compression=compression, table=table)
    return spark.read.parquet(path)


class ScratchTables:
    """Steps stored as tables of the session's current database until ``drop``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.names: list[str] = []

    def keep(self, table: DataFrame) -> DataFrame:
        name = f"scratch_{uuid.uuid4().hex}"
        with freed_shuffles(self.spark):
            self.spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {{table}}", table=table)
        self.names.append(name)
        return self.spark.table(name)

    def drop(self) -> None:
        """Drop all tables kept so far; frames that read them are of no use afterwards."""
        while self.names:
            self.spark.sql(f"DROP TABLE {self.names.pop()}")
