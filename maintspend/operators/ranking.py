"""Ordered positions, top-k and pages without pulling data into one task.

Bounded results (top-k, a page) use ``orderBy().limit()`` — planned as
TakeOrderedAndProject, a per-partition top-k merged once — and number only the
kept rows. Unbounded results are numbered after a distributed range sort: each
row gets its partition and its offset inside it, partition sizes are counted
(one small row per partition) and prefix sums turn them into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row offset in its low 33 bits


def top_rows(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position (int)."""
    kept = df.orderBy(*order).limit(n)
    return kept.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def page_rows(df: DataFrame, order: Sequence[Column], page: int, size: int,
              position: str = "position") -> DataFrame:
    """Rows of 1-based ``page`` of ``size`` rows, with global positions."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    first = (page - 1) * size
    return top_rows(df, order, page * size, position).filter(F.col(position) > first)


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "row_no") -> DataFrame:
    """All rows of ``df`` with their 1-based position in ``order`` (bigint).

    The sort is distributed (range partitioning); the sorted rows with their
    partition-local ids are checkpointed to the shared checkpoint folder, so
    that counting and numbering see the same partitioning even after a retry.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, numbered in a single small window.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select((F.coalesce(F.col("_before"), F.lit(0)) + local + 1).alias(position), *df.columns)
    )


def newest_first() -> list[Column]:
    """Log order: tx_ts descending (nulls last), then order_id and item_id."""
    return [F.col("tx_ts").desc_nulls_last(), F.col("order_id").asc_nulls_last(),
            F.col("item_id").asc_nulls_last()]
