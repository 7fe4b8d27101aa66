"""Change history of items: their deliveries as versions with periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def item_history(deliveries: DataFrame) -> DataFrame:
    """One row per version of every item, from all its deliveries, cancelled ones included.

    A version starts at the first delivery and wherever anything but
    ``extracted_at`` differs from the delivery just before (nulls equal), so values
    A, A, B, A make three versions. It is valid from its first delivery until the
    next version's. ``approved_change`` compares the approved price with the version
    before. Deliveries of one item at the same time count once.
    """
    content = F.struct(*[c for c in deliveries.columns if c not in ("item_sk", "extracted_at")])
    in_time = Window.partitionBy("item_sk").orderBy("extracted_at")
    starts = deliveries.dropDuplicates(["item_sk", "extracted_at"]) \
        .withColumn("_before", F.lag(content).over(in_time)) \
        .filter(F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before")))
    return starts.select(
        "item_sk", F.row_number().over(in_time).alias("version"), F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_time).alias("valid_to"), "service_sk", "quoted_price", "price_approved", "cancellation_ts",
        (F.col("price_approved") - F.lag("price_approved").over(in_time)).alias("approved_change"))


# The same in DuckDB SQL over the item deliveries, for tests.
ITEM_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (item_sk, extracted_at) * FROM maint_items)
, marked AS (SELECT *, lag(d) OVER w AS before, row_number() OVER w AS nth
             FROM (SELECT *, {'a': service_sk, 'b': item_code, 'c': part_sk, 'd': part_complement, 'e': labor_sk, 'f': quoted_price,
                              'g': price_approved, 'h': part_price_approved, 'i': labor_price_approved, 'j': is_preventive,
                              'k': was_part_approved, 'l': transaction_ts, 'm': review_ts, 'n': cancellation_ts} AS d FROM d)
             WINDOW w AS (PARTITION BY item_sk ORDER BY extracted_at))
SELECT item_sk, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
       service_sk, quoted_price, price_approved, cancellation_ts, price_approved - lag(price_approved) OVER w AS approved_change
FROM marked WHERE nth = 1 OR d IS DISTINCT FROM before
WINDOW w AS (PARTITION BY item_sk ORDER BY extracted_at)"""
